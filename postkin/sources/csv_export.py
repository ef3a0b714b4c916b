"""CSV exports of posts: UTF-8 files with a header, RFC 4180 quoting, and LF or CRLF line endings.

Spark's CSV reader would convert a CRLF inside a field to LF, so it is only used to find record boundaries.
Records are then repartitioned across all tasks and parsed by Python's `csv` module in Arrow batches.
"""

import csv
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from postkin.functions.matrices import find_run_starts
from postkin.sources.folders import Folder

# The expected header of an export.
EXPORT_COLUMNS = ("Username", "Text", "Reposts", "Likes", "Posted")
NUMBERED_COLUMNS = ("record_id", *EXPORT_COLUMNS)

# A quote is escaped by doubling it, and no other character is special.
_RFC_4180_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_FIELDS = {"record_id": "record_id", "user_id": "Username", "text": "Text"}


def read_export(folder: Folder, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Read the `record_id`, `user_id` and `text` of each record. Empty and missing fields are null.

    The read fails if a file's header does not match `columns`. Without a `record_id` column, the id is
    built from the record's file path and position. Field values are preserved exactly. Fields may contain
    line breaks, so one task reads and numbers all records of a file. Field parsing runs in parallel.
    """
    records = _scan(folder.spark.read, folder, columns)
    return (
        records.drop("file", "place")
        if "record_id" in columns
        else with_record_ids(records)
    )


def stream_exports(
    folder: Folder, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Stream records from files that land in a folder. Use `with_record_ids` to order each micro-batch."""
    return _scan(folder.spark.readStream, folder.create(), columns)


def with_record_ids(records: DataFrame) -> DataFrame:
    """Build a sortable `record_id` from the source id, if any, then the file path and position in the file."""
    record_id_expr = "struct(record_id AS own_id, file, place) AS record_id"
    return records.selectExpr(record_id_expr, "user_id", "text")


def write_numbered_export(records: DataFrame, folder: Folder) -> None:
    """Write `record_id` and `csv_line` rows back to CSV files, with the id as the first field."""

    def prepend_header(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": [",".join(NUMBERED_COLUMNS)]})
        yield from batches

    lines = records.selectExpr("concat(record_id, ',', csv_line) AS line").mapInArrow(
        prepend_header, "line string"
    )
    lines.write.option("maxRecordsPerFile", 0).text(folder.path)


def _scan(
    reader: DataFrameReader | DataStreamReader, folder: Folder, columns: Sequence[str]
) -> DataFrame:
    """Read and parse CSV. A one-field schema sends multi-field records to the corrupt record column as raw text."""
    csv_reader = reader.schema("only_field string, record string").option(
        "columnNameOfCorruptRecord", "record"
    )
    records = csv_reader.options(
        mode="PERMISSIVE", recursiveFileLookup=True, **_RFC_4180_OPTIONS
    ).csv(folder.path)
    numbered_df = records.select(
        "_metadata.file_path", "only_field", "record"
    ).mapInArrow(
        partial(_number_records, list(columns)),
        "file_path string, only_field string, record string, place bigint",
    )
    parsed_df = numbered_df.repartition("file_path", "place").mapInArrow(
        partial(_split, list(columns)),
        "file string, place bigint, record_id string, user_id string, text string",
    )
    return parsed_df.selectExpr(
        "bigint(record_id) AS record_id", "file", "place", "user_id", "text"
    )


def _number_records(
    columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Validate and drop each file's header, skip empty records, and add a per-file record index as `place`."""
    current_file, position = None, 0
    for batch in filter(len, batches):
        for start, end in pairwise(
            [*find_run_starts(batch["file_path"]).tolist(), len(batch)]
        ):
            file, only_field, record = (
                column[start].as_py() for column in batch.columns
            )
            rows = batch[start:end]
            if file != current_file:
                current_file, position, rows, header = (
                    file,
                    0,
                    rows[1:],
                    _parse_fields(only_field, record),
                )
                if [name.removeprefix("\ufeff").lower() for name in header] != [
                    name.lower() for name in columns
                ]:
                    raise ValueError(
                        f"CSV header does not conform: {file} has {header} in place of {columns}"
                    )
            has_content = pc.or_(
                rows["record"].is_valid(),
                pc.not_equal(rows["only_field"], "\r").fill_null(True),
            )
            rows = rows.filter(has_content)
            yield rows.append_column(
                "place", pa.array(np.arange(position, position + len(rows)))
            )
            position += len(rows)


def _split(
    columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each record and extract the fields listed in `_FIELDS`."""
    schema = pa.schema(
        {"file": pa.string(), "place": pa.int64()} | dict.fromkeys(_FIELDS, pa.string())
    )
    for batch in batches:
        rows = []
        for file, only_field, record, position in zip(*batch.to_pydict().values()):
            values_by_column = dict(zip(columns, _parse_fields(only_field, record)))
            selected_fields = {
                name: values_by_column.get(column) or None
                for name, column in _FIELDS.items()
            }
            rows.append({"file": file, "place": position} | selected_fields)
        yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_fields(only_field: str | None, record: str | None) -> list[str]:
    csv.field_size_limit(2**31 - 1)
    return (
        next(csv.reader([record.lstrip("\n")]))
        if record
        else [(only_field or "").removesuffix("\r")]
    )
