"""LSH hyperplanes fitted to post embeddings.

Random hyperplanes waste bits on the mean direction shared by all posts and on directions that contain only
noise. Fitted hyperplanes are instead sampled from the top principal components, whitened to decorrelate
their bits. Several candidate sets are evaluated on the posts, and the one with the highest mean
within-bucket similarity is selected.
"""

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.hashing import lsh_signature, table_codes
from postkin.functions.matrices import squared_norms, to_matrix, to_vectors, unit_rows
from postkin.functions.vectors import norm
from postkin.operators.vectors import merge_sums, sum_unit_vectors, drop_zero_vectors
from postkin.workspace import checkpoint_with_count

# Fraction of the principal components used by each candidate set.
_DIRECTION_SHARES = (1 / 8, 1 / 6, 1 / 4, 1 / 2, 1)
# A candidate must retain this fraction of the current planes' total similarity above the random-pair baseline.
_MIN_RETAINED_FRACTION = 0.9


def fit_hyperplanes(
    posts: DataFrame, current_planes: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Fit as many hyperplanes as `current_planes` has. If no candidate is better, warn and return the current ones."""
    embeddings, n_rows = checkpoint_with_count(
        drop_zero_vectors(posts).select("embedding")
    )
    plane_sets, best_idx = [current_planes], 0
    if n_rows:
        mean, second_moment = _compute_moments(embeddings)
        plane_sets += _fit_candidate_planes(
            mean, second_moment, len(current_planes), np.random.default_rng(seed)
        )
        n_pairs, cosine_sums = _evaluate_plane_sets(embeddings, plane_sets)
        gains = cosine_sums - n_pairs * squared_norms(mean[None])
        best_idx = np.where(
            gains >= _MIN_RETAINED_FRACTION * gains[0],
            cosine_sums / np.maximum(n_pairs, 1),
            -1,
        ).argmax()
    if best_idx == 0:
        logging.getLogger(__name__).warning(
            "no fitted planes beat the current ones on %d posts; these stay", n_rows
        )
    return plane_sets[best_idx]


def _compute_moments(embeddings: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and the mean outer product of the unit vectors from per-partition sums."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            vectors = unit_rows(to_matrix(batch["embedding"]))
            n = n + len(vectors)
            sums = sums + np.vstack([vectors.sum(axis=0), vectors.T @ vectors])
        if n:
            yield pa.record_batch(
                {
                    "line": np.arange(len(sums)),
                    "n": np.full(len(sums), n),
                    "total": to_vectors(sums),
                }
            )

    partial_sums = embeddings.select("embedding").mapInArrow(
        sum_partition, "line bigint, n bigint, total array<double>"
    )
    totals = merge_sums(partial_sums, "line").toArrow().sort_by("line")
    means = to_matrix(totals["total"]) / totals["n"][0].as_py()
    return means[0], means[1:]


def _fit_candidate_planes(
    mean: np.ndarray, second_moment: np.ndarray, n_planes: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Generate plane sets with normals orthogonal to the mean, so that each plane splits the posts roughly in half."""
    mean_direction = unit_rows(mean[None])
    projection = np.eye(len(mean)) - mean_direction.T @ mean_direction
    variances, components = np.linalg.eigh(projection @ second_moment @ projection)
    whitened = (components / np.sqrt(np.maximum(variances, 1e-6)))[:, :0:-1]
    bases = [
        whitened[:, : max(n_planes, int(fraction * len(mean)))]
        for fraction in _DIRECTION_SHARES
    ]
    rotations = [
        np.linalg.qr(rng.standard_normal((basis.shape[1], n_planes))).Q
        for basis in bases
    ]
    return [
        unit_rows((basis @ rotation).T) for basis, rotation in zip(bases, rotations)
    ]


def _evaluate_plane_sets(
    embeddings: DataFrame, plane_sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of within-bucket pairs and the sum of their cosine similarities for each plane set.

    Pairs are never materialized: the squared norm of a sum of n unit vectors is n plus twice the sum of their
    pairwise cosines.
    """
    n_bits = len(plane_sets[0])
    signatures = embeddings.withColumn(
        "digits", lsh_signature("embedding", np.vstack(plane_sets))
    )
    codes = signatures.select(
        "embedding",
        F.posexplode(table_codes("digits", len(plane_sets), n_bits)).alias(
            "trial", "code"
        ),
    )
    buckets = sum_unit_vectors(
        codes.withColumn("bucket", F.expr(f"shiftleft(1L * trial, {n_bits}) + code")),
        "bucket",
    )
    totals = buckets.groupBy(F.shiftright("bucket", n_bits)).agg(
        F.expr("sum(n / 2 * (n - 1))"), F.sum((norm("total") ** 2 - F.col("n")) / 2)
    )
    _, n_pairs, cosine_sums = np.array(sorted(totals.collect())).T
    return n_pairs, cosine_sums
