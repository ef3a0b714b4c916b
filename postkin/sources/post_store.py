"""The post store, keyed by `tweet_id` with last-write-wins semantics."""

from pyspark.sql import DataFrame

from postkin.operators.groups import last_per_key
from postkin.operators.posts import compare_posts
from postkin.schemas import POST, POST_COLUMNS
from postkin.sources.folders import Folder
from postkin.sources.tables import KeyedTable
from postkin.workspace import checkpoint_frame


class PostStore(KeyedTable):
    def __init__(self, folder: Folder):
        super().__init__(folder, POST, ["tweet_id"])

    def merge(self, posts: DataFrame, order_col: str) -> None:
        """Upsert the latest row per post by `order_col`. Only new or changed rows are written, so reruns add none."""
        updates = last_per_key(
            posts.select(*POST_COLUMNS, order_col), ["tweet_id"], order_col
        ).drop(order_col)
        if self.exists():
            updates = checkpoint_frame(updates)
            updates = (
                compare_posts(self.lookup(updates), updates)
                .filter("outcome != 'unchanged'")
                .drop("outcome")
            )
        self.upsert(updates)
