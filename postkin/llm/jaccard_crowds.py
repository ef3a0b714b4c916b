"""Count links in large clusters of near-duplicates without comparing every pair of members.

Two sets that both overlap heavily with a third set, the centroid, must also overlap heavily with each other. For
a centroid `c`, |x & y| >= |x & c| + |y & c| - |c|. Texts close enough to the centroid for this bound to reach
the threshold form the cluster's core, in which every pair is guaranteed to be linked. Only pairs with a non-core
text need to be compared. The bound holds for any centroid, so a poor one affects runtime but never recall.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.llm.buffers import Texts, iter_text_batches
from postkin.llm.jaccard_tiles import assign_block, required_block_count
from postkin.llm.shingles import build_shingle_sets
from postkin.operators.groups import top_per_group
from postkin.operators.joins import lookup_join

# Number of members sampled per cluster. The centroid is the set of shingles found in a majority of them.
_N_CONSENSUS_SAMPLES = 5


def assign_bucket_clusters(members: DataFrame) -> DataFrame:
    """Return each `text_id` in the given large buckets with its sorted cluster ids in `crowds`.

    Every run rediscovers the same near-duplicates, so overlapping buckets are merged under the smallest path.
    """
    min_paths = members.groupBy("text_id").agg(F.min("path").alias("crowd"))
    cluster_ids = (
        members.join(min_paths, "text_id")
        .groupBy("path")
        .agg(F.min("crowd").alias("crowd"))
    )
    return (
        lookup_join(members, cluster_ids, ["path"])
        .groupBy("text_id")
        .agg(F.expr("sort_array(collect_set(crowd)) crowds"))
    )


@dataclass(frozen=True)
class CoreFinder:
    threshold: float
    shingle_words: int

    def cores(self, members: DataFrame) -> DataFrame:
        """Assign each text its `core` id, or null if it is not in a core.

        Expects the materialized output of `assign_bucket_clusters` joined with `text`. A text is only
        eligible for the core of its first cluster, so no pair belongs to two cores.
        """
        assigned = members.withColumn("home", F.col("crowds")[0])
        samples = top_per_group(
            assigned, ["home"], [F.xxhash64("home", "text_id")], _N_CONSENSUS_SAMPLES
        ).select("home", "text")
        centroids = samples.groupBy("home").applyInArrow(
            lambda group: self._centre(group), "home long, centre array<long>"
        )
        output_schema = (
            "text_id bigint, crowds array<bigint>, n_shingles bigint, core bigint"
        )
        return lookup_join(assigned, centroids, ["home"]).mapInArrow(
            self._judge, output_schema
        )

    def _centre(self, samples: pa.Table) -> pa.Table:
        sets = build_shingle_sets(
            Texts.of(samples["text"].combine_chunks()), self.shingle_words
        )
        shingles, counts = np.unique(sets.values, return_counts=True)
        return pa.table(
            {
                "home": samples["home"][:1],
                "centre": [shingles[2 * counts > len(samples)].view(np.int64)],
            }
        )

    def _judge(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            sets = build_shingle_sets(texts, self.shingle_words)
            margin = np.zeros(len(texts))
            for row, centroid in enumerate(batch["centre"]):
                shingles = sets[row : row + 1].values.view(np.int64)
                margin[row] = (
                    len(
                        np.intersect1d(
                            shingles, centroid.values.to_numpy(), assume_unique=True
                        )
                    )
                    - len(centroid) / 2
                )
            # A pair is linked if its overlap reaches the sum of both minimum margins. Borderline texts are non-core.
            min_margin = self.threshold / (1 + self.threshold) * sets.sizes() + 1e-6
            core = pa.array(batch["home"].to_numpy(), mask=margin < min_margin)
            columns = {
                "text_id": batch["text_id"],
                "crowds": batch["crowds"],
                "n_shingles": sets.sizes(),
                "core": core,
            }
            yield pa.record_batch(columns)


def build_core_links(members: DataFrame) -> DataFrame:
    """Return the links within each core in the output schema of `TileComparer.verify`. Requires `n_rows` per member."""
    core_members = members.filter("core IS NOT NULL")
    totals = core_members.groupBy("core").agg(
        *map(F.expr, ["min(text_id) AS reaches", "count(*) n", "sum(n_rows) AS rows"])
    )
    count_exprs = ["n - 1 AS linked_texts", "rows - n_rows AS linked_rows"]
    return lookup_join(core_members, totals, ["core"]).selectExpr(
        "text_id", "reaches", *count_exprs
    )


def assign_cluster_blocks(members: DataFrame, texts_per_block: int) -> DataFrame:
    """Partition each cluster into blocks, non-core blocks first. Core blocks are paired only with non-core blocks."""
    exploded = members.selectExpr("*", "explode(crowds) AS path").withColumn(
        "in_core", F.expr("core <=> path")
    )
    in_core = F.col("in_core")
    aggs = [
        required_block_count(texts_per_block, in_core).alias("cores"),
        required_block_count(texts_per_block, ~in_core).alias("fringes"),
    ]
    with_counts = lookup_join(exploded, exploded.groupBy("path").agg(*aggs), ["path"])
    block = F.when(in_core, F.col("fringes") + assign_block("cores")).otherwise(
        assign_block("fringes")
    )
    return with_counts.select(
        "path",
        "text_id",
        block.alias("block"),
        F.expr("fringes + if(in_core, 0, cores) n_partners"),
    )
