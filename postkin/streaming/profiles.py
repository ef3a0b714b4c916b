"""Streaming jobs that incrementally update author profiles from vectors or text."""

from pyspark.sql import DataFrame

from postkin.functions.encoders import DEFAULT_ENCODER, Encoder
from postkin.operators.groups import first_per_key
from postkin.operators.messages import (
    decode_messages,
    deduplicate_posts,
    get_rejected_messages,
)
from postkin.operators.posts import embed_posts
from postkin.operators.profiles import profiles_from_sums
from postkin.operators.vectors import merge_sums, sum_unit_vectors, get_valid_vectors
from postkin.schemas import DIMENSION, REJECTED_MESSAGE
from postkin.sources.folders import Folder
from postkin.sources.tables import KeyedTable, LoadTable
from postkin.streaming.job import MicroBatchJob
from postkin.workspace import checkpoint_frame


class ProfileUpdater(MicroBatchJob):
    """Maintains a running vector sum and count per author, and tracks processed post IDs for deduplication."""

    def __init__(self, folder: Folder, dimension: int = DIMENSION):
        self.sums = KeyedTable(
            folder / "profiles",
            "user_id string, n bigint, total array<double>",
            ["user_id"],
        )
        self.counted = LoadTable(
            folder / "counted_posts", "tweet_id bigint", hashed_by=["tweet_id"]
        )
        self._dimension = dimension
        super().__init__(folder, self.sums, self.counted)

    def process(self, batch: DataFrame, load_id: int) -> None:
        posts = first_per_key(
            get_valid_vectors(batch, self._dimension), ["tweet_id"], "row_id"
        )
        self._count(self.counted.unseen(posts), load_id)

    def result(self) -> DataFrame:
        return profiles_from_sums(self.sums.current())

    def _count(self, new_posts: DataFrame, load_id: int) -> None:
        posts = checkpoint_frame(new_posts)
        partial_sums = sum_unit_vectors(posts, "user_id").unionByName(
            self.sums.lookup(posts)
        )
        self.sums.upsert(merge_sums(partial_sums, "user_id"), load_id)
        self.counted.append(posts.select("tweet_id"), load_id)


class TextProfileUpdater(ProfileUpdater):
    """Updates profiles by embedding the text of topic messages. Posts are deduplicated before embedding."""

    def __init__(self, folder: Folder, encoder: Encoder = DEFAULT_ENCODER):
        super().__init__(folder, encoder.dimension)
        self.quarantine = LoadTable(folder / "quarantine", REJECTED_MESSAGE)
        self._tables.append(self.quarantine)
        self._encoder = encoder

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream)

    def process(self, batch: DataFrame, load_id: int) -> None:
        self.quarantine.append_if_any(get_rejected_messages(batch), load_id)
        self._count(
            embed_posts(self.counted.unseen(deduplicate_posts(batch)), self._encoder),
            load_id,
        )
