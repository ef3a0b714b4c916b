"""Incremental loads that update the bucket table and the similarity table together, one batch at a time."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.joins import broadcast_if_small, lookup_join
from postkin.operators.pairs import Scope, score_incremental_pairs
from postkin.schemas import DIMENSION, KEY_BITS
from postkin.sources.bucket_table import BucketTable, key_prefixes
from postkin.sources.folders import Folder
from postkin.sources.similarities import SimilarityTable, append_to_sql_table
from postkin.workspace import checkpoint_frame, checkpoint_with_metric


class SimilarityStore:
    """The bucket and similarity tables. No transaction spans both, so failure recovery relies on write order.

    Pairs are written first and posts last. A batch is committed once it is in the bucket table; until
    then a retry reads the same history and skips the pairs if they are already written.

    New pairs are also appended to the catalog table `sql_table`, if set. A retry can write duplicates
    there, which does not affect recommendations.
    """

    def __init__(
        self,
        folder: Folder,
        planes: np.ndarray | None = None,
        scope: Scope = "bucket",
        shape: tuple[int, int] = (KEY_BITS, DIMENSION),
        sql_table: str | None = None,
    ):
        self.folder = folder
        self.buckets = BucketTable(folder / "buckets", planes, shape)
        self.pairs = SimilarityTable(folder / "similarities")
        self.scope, self.sql_table = scope, sql_table
        self.dimension = self.buckets.planes.shape[1]

    def add(self, new_posts: DataFrame, load: int) -> None:
        """Hash, pair and store posts, which must be deduplicated and not yet stored; see `LoadTable.unseen`."""
        if not self.buckets.has_load(load):
            self.add_hashed(
                *checkpoint_with_metric(self.buckets.hashed(new_posts), key_prefixes()),
                load,
            )

    def add_hashed(self, batch_df: DataFrame, prefixes: list[str], load: int) -> None:
        """Like `add`, but for checkpointed rows in the bucket table's schema, given their `key_prefixes`."""
        if prefixes and not self.buckets.has_load(load):
            self.write_pairs(batch_df, prefixes, load)
            self.write_posts(batch_df, load)

    def write_pairs(self, batch_df: DataFrame, prefixes: list[str], load: int) -> None:
        if not self.pairs.has_load(load):
            history_df = self.buckets.history_for(prefixes, load)
            self.pairs.append(
                score_incremental_pairs(history_df, batch_df, self.scope, packed=True),
                load,
            )
        if self.sql_table:
            append_to_sql_table(
                self.pairs.read().filter(F.col("load") == load), self.sql_table
            )

    def write_posts(self, batch_df: DataFrame, load: int) -> None:
        self.buckets.append(batch_df, load)

    def expire(self, expired_posts: DataFrame) -> None:
        """Archive the rows of both tables that reference a `tweet_id` in `expired_posts`.

        Idempotent: a rerun completes an interrupted run and otherwise changes nothing. Archived posts are
        not checked during deduplication, so only expire posts that the topic can no longer redeliver.
        """
        post_ids = broadcast_if_small(expired_posts.select("tweet_id").distinct())
        for table, join_keys in (
            (self.pairs, ["tweet_id_1", "tweet_id_2"]),
            (self.buckets, ["tweet_id"]),
        ):
            df = flagged = table.read().drop("load")
            for key in join_keys:
                flagged = lookup_join(
                    flagged,
                    post_ids.selectExpr(f"tweet_id {key}", f"true old_{key}"),
                    [key],
                    "left",
                )
            expired = " OR ".join(f"old_{key} IS NOT NULL" for key in join_keys)
            table.move_to_archive(
                checkpoint_frame(
                    flagged.selectExpr(*df.columns, f"{expired} AS expired")
                ),
                "expired",
            )

    def batch_totals(self) -> DataFrame:
        """Return the post count, pair count and sum of similarity scores for each stored `batch_id`."""
        post_counts = (
            self.buckets.read().groupBy("batch_id").agg(F.count("*").alias("n_posts"))
        )
        agg_exprs = F.count("*").alias("n_pairs"), F.sum("similarity").alias(
            "similarity_sum"
        )
        pair_totals = self.pairs.read().groupBy("batch_id").agg(*agg_exprs)
        return post_counts.join(pair_totals, "batch_id", "left").fillna(0)
