"""The post log: an append-only folder of JSON Lines files."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from postkin.functions.messages import post_json
from postkin.operators.groups import first_available_max
from postkin.schemas import POST, POST_COLUMNS
from postkin.sources.folders import Folder, no_rows

_FILE_POSITION = """struct(
    try_cast(regexp_extract(_metadata.file_path, 'append-([0-9]+)/[^/]*$') AS bigint) AS append_no,
    try_cast(regexp_extract(_metadata.file_name, '([0-9]+)') AS bigint) AS file_no,
    _metadata.file_block_start AS first_byte
) AS place"""
_POSITION_TYPE = "struct<append_no bigint, file_no bigint, first_byte bigint>"


class PostLog:
    """A log that stores each append as a numbered subfolder of numbered files, so lines need no sequence column.

    A single JSON Lines file from another writer can also be read as a log. Appends are atomic, so
    malformed JSON indicates corruption and fails the read.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def append(self, posts: DataFrame, number: int | None = None) -> None:
        """Append one line per row, preserving row order. Passing `number` makes the append idempotent."""
        self.folder.add_entry("append-", posts.select(post_json()).write.text, number)

    def next_number(self) -> int:
        return self.folder.next_number("append-")

    def latest_id(self) -> int | None:
        """Return the highest post id in the latest non-empty append."""
        appends = (
            PostLog(entry).read() for entry in self.folder.newest_first("append-")
        )
        return first_available_max(appends, "tweet_id")

    def read(self) -> DataFrame:
        """Read all lines, including duplicates, with a `line_id` that sorts in write order."""
        if not self.folder.exists():
            return with_line_ids(
                no_rows(self.folder.spark, f"{POST}, place {_POSITION_TYPE}")
            )
        return with_line_ids(self._scan(self.folder.spark.read))

    def stream(self) -> DataFrame:
        """Stream lines as they are appended. Use `with_line_ids` to order each micro-batch."""
        self.folder.create()
        return self._scan(self.folder.spark.readStream)

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        lines = (
            reader.schema(POST)
            .options(recursiveFileLookup=True, mode="FAILFAST")
            .json(self.folder.path)
        )
        return lines.selectExpr(*POST_COLUMNS, _FILE_POSITION)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a sortable `line_id`. Call right after the scan, where one task reads each file split in order."""
    return lines.selectExpr(
        "struct(place.*, monotonically_increasing_id() AS row_no) AS line_id",
        *POST_COLUMNS,
    )
