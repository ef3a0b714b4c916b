"""The LSH bucket table: all hashed posts, stored with the hyperplanes used to compute their hash keys."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.functions.hashing import KEY_SEPARATOR, generate_hyperplanes
from postkin.operators.buckets import with_hash_key
from postkin.schemas import DIMENSION, KEY_BITS
from postkin.sources.folders import Folder
from postkin.sources.planes import PlaneMismatchError, read_planes, write_planes
from postkin.sources.tables import LoadTable

_SCHEMA = "tweet_id bigint, user_id string, text string, batch_id bigint, hash_key string, embedding array<float>"
_COLUMNS = ("tweet_id", "user_id", "text", "batch_id", "hash_key", "embedding")

# History scans filter on this many leading bits of the hash key, using at most this many range predicates.
_PREFIX_BITS = 16
_MAX_RANGES = 32


def key_prefixes() -> Column:
    """Return an aggregate that collects the distinct hash key prefixes: at most 65,536, regardless of row count."""
    return F.collect_set(F.substring("hash_key", 1, 2 * _PREFIX_BITS - 1))


class BucketTable(LoadTable):
    """A table of hashed posts. Files are sorted by `hash_key`, so a scan for a few buckets skips the rest."""

    def __init__(
        self,
        folder: Folder,
        planes: np.ndarray | None = None,
        shape: tuple[int, int] = (KEY_BITS, DIMENSION),
    ):
        """Open the table and validate `planes`, or create it with them (by default, random planes of `shape`)."""
        super().__init__(folder, _SCHEMA)
        version = self._version()
        if self.exists():
            self.planes = read_planes(version / "planes")
        else:
            self.planes = generate_hyperplanes(*shape) if planes is None else planes
            with folder.staging(version) as staging_dir:
                write_planes(self.planes, staging_dir / "planes")
        self._checked_version = version.path
        if planes is not None:
            self._insist_on(planes)

    def uses(self, planes: np.ndarray) -> bool:
        return np.array_equal(self.planes, planes)

    def hashed(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        """Hash posts into this table's schema. Requires a valid `embedding` and a `batch_id`; `text` is optional."""
        self._confirm_planes()
        if "text" not in posts.columns:
            posts = posts.withColumn("text", F.lit(None).cast("string"))
        return with_hash_key(posts, self.planes).select(*_COLUMNS, *extra_cols)

    def history_for(self, prefixes: list[str], load: int) -> DataFrame:
        """Read posts from loads before `load`, skipping most that match none of `prefixes` (see `key_prefixes`)."""
        if not prefixes:
            return self.read().limit(0)
        sorted_prefixes = np.sort(prefixes)
        gaps = np.diff(
            [int(prefix.replace(KEY_SEPARATOR, ""), 2) for prefix in sorted_prefixes]
        )
        top_gap_indices = np.sort(np.argsort(-gaps, kind="stable")[: _MAX_RANGES - 1])
        groups = np.split(
            sorted_prefixes, top_gap_indices[gaps[top_gap_indices] > 1] + 1
        )
        range_filter = " OR ".join(
            f"hash_key >= '{group[0]}' AND hash_key < '{group[-1]}~'"
            for group in groups
        )
        return self.read(before=load).filter(range_filter)

    def append(self, df: DataFrame, load: int | None = None) -> None:
        super().append(df.sortWithinPartitions("hash_key"), load)

    def compact(self) -> None:
        """Compact small loads into fewer files, clustered by bucket."""
        self.rewrite(self.read().drop("load"))

    def rehash(self, planes: np.ndarray) -> None:
        """Recompute hash keys with new hyperplanes. Keys and hyperplanes are committed in a single rename."""
        if not self.uses(planes):
            with self._next_version(
                with_hash_key(self.read(), planes).select(*_COLUMNS), planes
            ):
                pass

    def _confirm_planes(self) -> None:
        """Revalidate the hyperplanes, since another job may have rehashed the table after it was opened."""
        version = self._version()
        if version.path != self._checked_version:
            self._insist_on(read_planes(version / "planes"))
            self._checked_version = version.path

    def _insist_on(self, planes: np.ndarray) -> None:
        if not self.uses(planes):
            raise PlaneMismatchError(self.folder)

    @contextmanager
    def _next_version(
        self, df: DataFrame, new_planes: np.ndarray | None = None
    ) -> Iterator[Folder]:
        """Write a new version with its hyperplanes. The secondary sort on id lets a skewed bucket span files."""
        if new_planes is None:
            self._confirm_planes()
        planes = self.planes if new_planes is None else new_planes
        with super()._next_version(df.orderBy("hash_key", "tweet_id")) as staging_dir:
            write_planes(planes, staging_dir / "planes")
            yield staging_dir
        self.planes = planes
