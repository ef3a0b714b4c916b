"""Streaming similarity jobs that pair each new post with the new and existing posts in its bucket.

The three jobs differ only in the source of the post embeddings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.encoders import DEFAULT_ENCODER, Encoder
from postkin.operators.groups import first_per_key
from postkin.operators.joins import WantedKeys, broadcast_up_to_limit
from postkin.operators.messages import decode_messages, get_rejected_messages
from postkin.operators.posts import embed_posts
from postkin.operators.vectors import (
    get_invalid_vectors,
    has_valid_embedding,
    get_valid_vectors,
)
from postkin.schemas import POST_COLUMNS, REJECTED_MESSAGE, VECTOR
from postkin.sources.bucket_table import key_prefixes
from postkin.sources.similarity_store import SimilarityStore
from postkin.sources.tables import LoadTable
from postkin.streaming.job import MicroBatchJob
from postkin.workspace import checkpoint_with_metric


class TextSimilarity(MicroBatchJob):
    """Reads topic messages and embeds their text. Redelivered posts are deduplicated before embedding."""

    measures = (
        "count_if(status != 'ok')",
        "count(tweet_id)",
        "array(min(tweet_id), max(tweet_id))",
    )

    def __init__(self, store: SimilarityStore, encoder: Encoder = DEFAULT_ENCODER):
        self.store, self._encoder = store, encoder
        self.quarantine = LoadTable(store.folder / "quarantine", REJECTED_MESSAGE)
        super().__init__(store.folder, store.buckets, store.pairs, self.quarantine)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_messages(stream_df)

    def process(
        self,
        batch_df: DataFrame,
        load_id: int,
        n_rejected: int,
        n_valid: int,
        id_range: list[int],
    ) -> None:
        if self.store.buckets.has_load(load_id):
            return
        messages_df = batch_df.filter("status = 'ok'").select(
            "message_id", "value", *POST_COLUMNS
        )
        id_filter = WantedKeys(
            broadcast_up_to_limit(messages_df.select("tweet_id"), n_valid),
            {"tweet_id": id_range},
        )
        hashed_df = self.store.buckets.hashed(
            self._embedded(messages_df, id_filter, load_id), "reject"
        )
        metrics = F.struct(key_prefixes(), F.count("*"), F.count("reject"))
        posts_df, (prefixes, n_posts, n_missing_vectors) = checkpoint_with_metric(
            hashed_df, metrics
        )
        if n_rejected or n_missing_vectors:
            missing_vector_df = posts_df.filter("reject IS NOT NULL").select("reject.*")
            self.quarantine.append(
                get_rejected_messages(batch_df).union(missing_vector_df), load_id
            )
        if n_posts > n_missing_vectors:
            self.store.add_hashed(
                posts_df.filter("reject IS NULL").drop("reject"), prefixes, load_id
            )

    def _embedded(
        self, messages_df: DataFrame, id_filter: WantedKeys, load_id: int
    ) -> DataFrame:
        """Return new posts with an `embedding`. If it is a placeholder, `reject` holds the record to quarantine."""
        posts_df = embed_posts(
            self._new_posts(messages_df, id_filter, load_id), self._encoder
        )
        return posts_df.selectExpr(
            "*", f"CAST(NULL AS struct<{REJECTED_MESSAGE}>) AS reject"
        )

    def _new_posts(
        self, df: DataFrame, id_filter: WantedKeys, load_id: int, *extra_aggs: str
    ) -> DataFrame:
        """Return posts not yet stored, keeping each post's first message and adding `extra_aggs`, in one shuffle."""
        stored_df = id_filter.pick(self.store.buckets.read()).selectExpr(
            "tweet_id", "true AS is_stored"
        )
        base_aggs = [
            "min_by(user_id, message_id) AS user_id",
            "min_by(text, message_id) AS text",
            f"{load_id}L AS batch_id",
        ]
        grouped = df.unionByName(stored_df, allowMissingColumns=True).groupBy(
            "tweet_id"
        )
        return grouped.agg(
            *map(F.expr, [*base_aggs, *extra_aggs, "count(is_stored) AS n_stored"])
        ).filter("n_stored = 0")


class SuppliedVectorSimilarity(TextSimilarity):
    """Reads topic messages and looks up each post's first valid vector in the output of an external encoder.

    If a post has no valid vector, its message is quarantined as 'no_vector'.
    """

    def __init__(self, store: SimilarityStore, vectors_df: DataFrame):
        super().__init__(store)
        self._delivered = vectors_df.select("row_id", "tweet_id", "embedding")

    def _embedded(
        self, messages_df: DataFrame, id_filter: WantedKeys, load_id: int
    ) -> DataFrame:
        valid_df = id_filter.pick(self._delivered).filter(
            has_valid_embedding(self.store.dimension)
        )
        # Fill missing embeddings with a zero vector so one pass can hash all posts and count the missing ones.
        vector_expr = f"coalesce(min_by(embedding, row_id), array_repeat(0F, {self.store.dimension})) AS embedding"
        reject_expr = "if(count(row_id) = 0, struct(min(message_id), min_by(value, message_id), 'no_vector'), NULL) reject"
        return self._new_posts(
            messages_df.unionByName(valid_df, allowMissingColumns=True),
            id_filter,
            load_id,
            vector_expr,
            reject_expr,
        )


class VectorSimilarity(MicroBatchJob):
    """Reads an encoder's output directly. Posts and pairs keep the encoder's `batch_id`."""

    def __init__(self, store: SimilarityStore):
        self.store = store
        self.quarantine = LoadTable(
            store.folder / "faulty_vectors", f"{VECTOR}, reason string"
        )
        super().__init__(store.folder, store.buckets, store.pairs, self.quarantine)

    def process(self, batch_df: DataFrame, load_id: int) -> None:
        self.quarantine.append_if_any(
            get_invalid_vectors(batch_df, self.store.dimension), load_id
        )
        posts_df = first_per_key(
            get_valid_vectors(batch_df, self.store.dimension),
            ["tweet_id"],
            F.struct("batch_id", "row_id"),
        )
        self.store.add(self.store.buckets.unseen(posts_df), load_id)
