"""Versioned Parquet tables that support appends, retries and rewrites without exposing partial writes.

Rows are stored in `<table>/version=V/rows/load=N`. Each load or version is staged and then committed in a
single rename. Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from postkin.operators.groups import last_per_key
from postkin.operators.joins import WantedKeys, hash_slot
from postkin.sources.folders import Folder
from postkin.workspace import checkpoint_frame

# Row group size of hashed tables, which is how much a lookup reads per hash slot and file.
_HASHED_ROW_GROUP_BYTES = 1 << 20
# A batch with more hash slots than this reads much of the table anyway, so an IN filter would only slow planning.
_MAX_LISTED_SLOTS = 4096


class LoadTable:
    """An append-only table partitioned by load number. Reads include the `load` column.

    If `hashed_by` is set, files are sorted by a hash of those columns and written in small row groups.
    `matching` on those columns then reads only the row groups that contain the lookup keys, for any key type.
    """

    def __init__(self, folder: Folder, schema: str, hashed_by: Sequence[str] = ()):
        self.folder = folder
        self.schema = schema
        self.hashed_by = list(hashed_by)

    def exists(self) -> bool:
        return bool(self.folder.numbers("version="))

    def last_load(self) -> int | None:
        return max(self._rows().numbers("load="), default=None)

    def next_load(self) -> int:
        return self._rows().next_number("load=")

    def has_load(self, load: int) -> bool:
        """Return whether `load` is at or below the last committed load. Loads arrive in ascending order."""
        last = self.last_load()
        return last is not None and load <= last

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only loads numbered below `before`. A missing table is read as empty."""
        df = self._rows().read_parquet(f"{self.schema}, load bigint")
        return df if before is None else df.filter(F.col("load") < before)

    def read_evolved(self) -> DataFrame:
        """Read all rows with schema merging. Columns added by later loads are null in earlier ones."""
        if self.last_load() is None:
            return self.read()
        return self.folder.spark.read.option("mergeSchema", True).parquet(
            self._rows().path
        )

    def matching(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys appear in `keys_df`. The table is not shuffled for typical batch sizes."""
        if self.last_load() is None:
            return self.read()
        if not (self.hashed_by and set(self.hashed_by) <= set(keys)):
            return WantedKeys.of(keys_df, keys).pick(self.read())
        df = self._rows().read_parquet(f"{self.schema}, _slot int, load bigint")
        # Cast the keys to the table's types, since equal values of different types can hash differently.
        cast_keys_df = keys_df.select(
            *(F.col(key).cast(df.schema[key].dataType) for key in keys)
        )
        lookup_keys = WantedKeys.of(cast_keys_df, keys, self.hashed_by)
        if len(lookup_keys.slots) <= _MAX_LISTED_SLOTS:
            df = df.filter(
                f"_slot IN ({', '.join(map(str, lookup_keys.slots)) or 'NULL'})"
            )
        return lookup_keys.pick(df.drop("_slot"))

    def unseen(self, posts: DataFrame) -> DataFrame:
        """Return the posts whose `tweet_id` is not yet in the table."""
        return posts.join(self.matching(posts, ["tweet_id"]), "tweet_id", "left_anti")

    def append(self, df: DataFrame, load: int | None = None) -> None:
        """Append `df` as the next load. Passing `load` makes the append idempotent."""
        if load is None:
            load = self.next_load()
        elif self.has_load(load):
            return
        with self.folder.staging(self._rows() / f"load={load}") as staging_dir:
            self._writer(df).parquet(staging_dir.path)

    def append_if_any(self, df: DataFrame, load: int | None = None) -> None:
        """Append `df` unless it is empty. Use for data that is cheap to compute and often empty, such as rejects."""
        if not df.isEmpty():
            self.append(df, load)

    def append_each(self, df: DataFrame, batch_col: str) -> None:
        """Append one load per value of the integer column `batch_col`, in ascending order, in a single pass."""
        staging_dir = self.folder.draft()
        target_dir = self._rows()
        self._writer(df.withColumn("part", F.col(batch_col))).partitionBy(
            "part"
        ).parquet(staging_dir.path)
        for load, partition in enumerate(
            staging_dir.numbers("part="), self.next_load()
        ):
            (staging_dir / f"part={partition}").move_to(target_dir / f"load={load}")

    def rewrite(self, df: DataFrame) -> None:
        """Replace all rows with `df` in a new version. The previous version is retained for active readers."""
        if self.hashed_by:
            # The second hash acts as a salt, so a skewed slot can span several files.
            df = df.repartitionByRange(hash_slot(self.hashed_by), F.hash(*df.columns))
        with self._next_version(df):
            pass

    def compact(self) -> None:
        """Compact all loads into one with balanced file sizes, to keep reads efficient."""
        self.rewrite(self.read().drop("load").hint("rebalance"))

    def move_to_archive(self, flagged_df: DataFrame, flag_col: str) -> None:
        """Archive the table's rows where the boolean `flag_col` is true, and write the rest as a new version.

        Both parts are committed in a single rename, so a failure cannot lose a row or archive it twice.
        """
        archive_df = flagged_df.filter(flag_col).drop(flag_col)
        if not archive_df.isEmpty():
            with self._next_version(
                flagged_df.filter(f"NOT {flag_col}").drop(flag_col)
            ) as staging_dir:
                self._writer(archive_df).parquet((staging_dir / "leaving").path)
        for version, pending_dir in self._waiting_for_archive().items():
            pending_dir.move_to(self.folder / f"archive/version={version}")

    def archived(self) -> DataFrame:
        """Read all archived rows. They are retained when old versions are cleaned up."""
        paths = [self.folder / "archive", *self._waiting_for_archive().values()]
        return reduce(
            DataFrame.union,
            (path.read_parquet(self.schema).drop("version") for path in paths),
        )

    def _waiting_for_archive(self) -> dict[int, Folder]:
        paths = {
            version: self.folder / f"version={version}/leaving"
            for version in self.folder.numbers("version=")
        }
        return {version: path for version, path in paths.items() if path.exists()}

    @contextmanager
    def _next_version(self, df: DataFrame) -> Iterator[Folder]:
        """Stage `df` as a new version and yield its directory, so the caller can add files before the commit.

        The rows keep the last load number, so a stream that writes to the table can continue unaffected.
        """
        version = self.folder.next_number("version=")
        last = self.last_load()
        with self.folder.staging(self.folder / f"version={version}") as staging_dir:
            self._writer(df).parquet(
                (staging_dir / f"rows/load={-1 if last is None else last}").path
            )
            yield staging_dir
            if self.last_load() != last:
                raise RuntimeError(
                    f"{self.folder} got a new load while it was rewritten; stop its writer first"
                )

    def _version(self) -> Folder:
        return (
            self.folder / f"version={max(self.folder.numbers('version='), default=0)}"
        )

    def _rows(self) -> Folder:
        return self._version() / "rows"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Embedding values rarely repeat, so dictionary encoding would only add overhead.
        options = {"parquet.enable.dictionary#embedding.list.element": False}
        if self.hashed_by:
            df = df.withColumn("_slot", hash_slot(self.hashed_by)).sortWithinPartitions(
                "_slot"
            )
            options |= {
                "parquet.block.size": _HASHED_ROW_GROUP_BYTES,
                "parquet.bloom.filter.enabled#_slot": True,
                "parquet.bloom.filter.expected.ndv#_slot": 4096,
                "parquet.bloom.filter.fpp#_slot": 0.0001,
            }
        return df.write.options(**options)


class KeyedTable(LoadTable):
    """A merge-on-read table that resolves each key to its latest load, so an upsert writes only changed rows."""

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]):
        super().__init__(folder, schema, hashed_by=keys)
        self.keys = list(keys)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.read())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in `keys_df`."""
        return self._latest(self.matching(keys_df, self.keys))

    def upsert(self, df: DataFrame, load: int | None = None) -> None:
        """Insert or update one row per key."""
        self.append(df, load)

    def compact(self) -> None:
        """Compact all loads into one, dropping superseded rows."""
        self.rewrite(self.current())

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, "load").drop("load")


def quarantine_rows(df: DataFrame, folder: Folder) -> None:
    """Append rejected rows to a plain Parquet table for inspection. Reruns do not add duplicates."""
    if folder.exists():
        df = checkpoint_frame(
            df.exceptAll(folder.spark.read.schema(df.schema).parquet(folder.path))
        )
    df.write.mode("append").parquet(folder.path)
