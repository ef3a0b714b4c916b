import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postkin.functions.encoders import embed
from postkin.functions.matrices import SLICE_ROWS, to_vectors
from postkin.operators.vectors import _sum_runs


def test_embed_splits_large_batch_into_slices(spark):
    class EchoEncoder:
        dimension = 2

        def load(self):
            return lambda texts: np.array(
                [[int(text), len(texts)] for text in texts.to_pylist()]
            )

    embedded_df = spark.range(0, 5000, 1, 1).withColumn(
        "vector", embed(F.col("id").cast("string"), EchoEncoder())
    )
    assert (
        embedded_df.filter(f"vector[0] = id AND vector[1] <= {SLICE_ROWS}").count()
        == 5000
    )


def test_vector_sum_peak_memory_is_below_batch_size():
    vectors = np.ones((10_000, 384), np.float32)
    batch = pa.record_batch(
        {
            "leaf": np.arange(10_000) // 64,
            "n": np.ones(10_000, int),
            "total": to_vectors(vectors),
        }
    )
    tracemalloc.start()
    try:
        n_summed = sum(
            sums["n"].to_numpy().sum()
            for sums in _sum_runs([batch], "leaf", scale=True)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_summed == 10_000 and peak_bytes < vectors.nbytes
