"""Random-hyperplane locality-sensitive hashing (LSH; Charikar, STOC 2002).

Each hyperplane contributes one signature bit, indicating which side the vector lies on. The smaller the
angle between two vectors, the more likely their signatures are to match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postkin.functions.matrices import slice_batches, to_matrix
from postkin.schemas import DIMENSION, KEY_BITS

KEY_SEPARATOR = "_"


def generate_hyperplanes(
    n_planes: int = KEY_BITS, dimension: int = DIMENSION, seed: int = 0
) -> np.ndarray:
    """Sample hyperplanes from a standard normal distribution, one per row."""
    return np.random.default_rng(seed).standard_normal((n_planes, dimension))


def lsh_signature(vector: Column | str, planes: np.ndarray) -> Column:
    """Return a bit string with one bit per hyperplane: 1 if the dot product is positive, else 0.

    Invalid vectors raise an error, since they would otherwise all hash to the same bucket.
    """

    @F.arrow_udf(StringType())
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        chunks = slice_batches([to_matrix(vectors, None)])
        projections = np.concatenate(
            [chunk.astype(np.float64) @ planes.T for chunk in chunks]
        )
        if not np.isfinite(projections).all():
            raise ValueError("unusable vectors: some coordinates are not finite")
        ascii_bits = (projections > 0).astype(np.uint8) + ord("0")
        return pa.array(ascii_bits.view(f"S{len(planes)}").ravel()).cast(pa.string())

    return compute_signatures(vector)


def hash_key(signature: Column) -> Column:
    """Format a signature as a stored hash key, such as `1_0_1`."""
    return F.concat_ws(KEY_SEPARATOR, F.split(signature, ""))


def key_bits(key: Column | str) -> Column:
    """Return the bits of a hash key as an array of integers."""
    return F.split(key, KEY_SEPARATOR).cast("array<int>")


def bucket_code(signature: Column | str, offset: int, n_bits: int) -> Column:
    """Convert up to 63 signature bits, starting at the zero-based `offset`, to a bigint."""
    return F.conv(F.substring(signature, offset + 1, n_bits), 2, 10).cast("bigint")


def table_codes(signature: Column | str, n_tables: int, n_bits: int) -> Column:
    """Return one bucket code per hash table by splitting the signature into consecutive bands of `n_bits` bits."""
    return F.array(
        *[bucket_code(signature, table * n_bits, n_bits) for table in range(n_tables)]
    )
