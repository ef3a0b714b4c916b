"""A lightweight sentence encoder distilled from an external model's embeddings.

A word's vector is the average mean-centred target embedding of the posts that contain it. A text is encoded
as the global mean plus a step in the direction of the sum of its word vectors. Feature hashing maps words to
a fixed number of buckets, so the model size is independent of the corpus and training takes a single pass.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.encoders import EncodeFn
from postkin.functions.matrices import to_matrix, to_vectors, unit_rows
from postkin.operators.posts import deduplicate_log
from postkin.operators.vectors import merge_sums, deduplicate_vectors, drop_zero_vectors
from postkin.schemas import DIMENSION
from postkin.sources.folders import Folder
from postkin.sources.matrices import frame_to_matrix, matrix_to_frame
from postkin.workspace import checkpoint_with_metric

N_HASH_FEATURES = 2**13

# Added to each word's document frequency to shrink the vectors of rare words toward zero.
_SHRINKAGE = 2
# Distance of a text's embedding from the mean of the unit-normalized targets.
_STEP_SIZE = 0.7


@dataclass(frozen=True, eq=False)
class LearnedEncoder:
    """A hashed bag-of-words `Encoder`. Row 0 of `weights` is the mean target; the other rows are hash buckets."""

    weights: np.ndarray = field(repr=False)

    @property
    def dimension(self) -> int:
        return self.weights.shape[1]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        dimension: int = DIMENSION,
        n_buckets: int = N_HASH_FEATURES,
    ) -> "LearnedEncoder":
        """Train on each row's `text` and valid `embedding`. With no examples, all texts encode to the zero vector."""

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_buckets + 1, np.int64)
            totals = np.zeros((n_buckets + 1, dimension))
            for batch in batches:
                for text, target in zip(
                    batch["text"].to_pylist(), unit_rows(to_matrix(batch["embedding"]))
                ):
                    buckets = [0, *_hash_word_features(text, n_buckets)]
                    counts[buckets] += 1
                    totals[buckets] += target
            nonzero_idx = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "slot": nonzero_idx,
                    "n": counts[nonzero_idx],
                    "total": to_vectors(totals[nonzero_idx]),
                }
            )

        schema = "slot bigint, n bigint, total array<double>"
        sums = merge_sums(
            examples.select("text", "embedding").mapInArrow(sum_partition, schema),
            "slot",
        ).toArrow()
        weights = np.zeros((n_buckets + 1, dimension), np.float32)
        if len(sums):
            buckets = sums["slot"].to_numpy()
            counts = sums["n"].to_numpy()[:, None]
            totals = to_matrix(sums["total"])
            mean = totals[buckets == 0] / counts[buckets == 0]
            weights[buckets] = (totals - counts * mean) / (counts + _SHRINKAGE)
            weights[0] = mean
        return cls(weights)

    @classmethod
    def read(cls, folder: Folder) -> "LearnedEncoder":
        weights_df = folder.spark.read.schema(
            "slot bigint, weights array<float>"
        ).parquet(folder.path)
        return cls(frame_to_matrix(weights_df).astype(np.float32))

    def write(self, folder: Folder) -> None:
        matrix_to_frame(folder.spark, self.weights, "slot", "weights").write.parquet(
            folder.path
        )

    def load(self) -> EncodeFn:
        return self._encode

    def _encode(self, texts: pa.Array) -> np.ndarray:
        sums = [
            self.weights[_hash_word_features(text, len(self.weights) - 1)].sum(axis=0)
            for text in texts.to_pylist()
        ]
        return self.weights[0] + _STEP_SIZE * unit_rows(
            np.array(sums, np.float64).reshape(-1, self.dimension)
        )


def assign_dataset_splits(post_log: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return each logged post that has text, with its target `embedding`, if any, and its dataset split as `role`.

    Posts with a target from the latest batch are held out as 'test', those with earlier targets are 'train', and
    those without a target are 'unlabelled'.
    """
    targets = deduplicate_vectors(drop_zero_vectors(embeddings)).select(
        "tweet_id", "batch_id", "embedding"
    )
    texts = (
        deduplicate_log(post_log).filter("text IS NOT NULL").select("tweet_id", "text")
    )
    posts, latest_batch_id = checkpoint_with_metric(
        texts.join(targets, "tweet_id", "left"), F.max("batch_id")
    )
    split = (
        F.when(F.isnull("batch_id"), "unlabelled")
        .when(F.col("batch_id") == latest_batch_id, "test")
        .otherwise("train")
    )
    return posts.withColumn("role", split)


def _hash_word_features(text: str, n_buckets: int) -> list[int]:
    return sorted(
        {
            1 + zlib.crc32(word.encode()) % n_buckets
            for word in re.findall(r"\w+", text.lower())
        }
    )
