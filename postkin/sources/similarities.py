"""The similarity table, stored as a path-based table or a SQL catalog table."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from postkin.operators.edges import (
    FINITE_SCORE_FILTER,
    compact_pairs,
    get_discarded_pairs,
)
from postkin.operators.pairs import PAIR_GRID_SCHEMA, unpack_pairs
from postkin.schemas import PAIR, PAIR_COLUMNS
from postkin.sources.folders import Folder, no_rows
from postkin.sources.tables import LoadTable

# Rounded scores have at most two million distinct values, so dictionary encoding stores each in under three bytes.
# Parquet keeps dictionary encoding only if it saves space within the first page, so pages must be large.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 16 << 20,
    "parquet.page.size": 8 << 20,
    "parquet.page.row.count.limit": 1 << 20,
}
# Keep row groups small: Spark decodes thousands of rows at once, regardless of array length or compression ratio.
_GRID_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": 128,
    "parquet.enable.dictionary#scores.list.element": False,
}


class SimilarityTable(LoadTable):
    """Scored pairs with the `batch_id` that added them or, after compaction, their source row count `n_rows`.

    A load stores one pair per row or many per row (`PAIR_GRID_SCHEMA`). Both formats are read as one row per pair.
    """

    def __init__(self, folder: Folder):
        super().__init__(
            folder, f"{PAIR}, batch_id bigint, origin string, n_rows bigint"
        )

    def read(self, before: int | None = None) -> DataFrame:
        stored_df = self._rows().read_parquet(
            f"{self.schema}, {PAIR_GRID_SCHEMA}, load bigint"
        )
        if before is not None:
            stored_df = stored_df.filter(F.col("load") < before)
        flat_pairs = stored_df.filter("width IS NULL").drop(
            "lefts", "rights", "width", "scores"
        )
        return flat_pairs.unionByName(
            unpack_pairs(stored_df, "load"), allowMissingColumns=True
        )

    def compact(self, source_df: DataFrame | None = None) -> None:
        """Deduplicate the pairs of this table, or `source_df`, into a new version. Save discarded rows alongside it."""
        pairs = self.read() if source_df is None else source_df
        with self._next_version(compact_pairs(pairs)) as staging_dir:
            get_discarded_pairs(pairs).write.parquet((staging_dir / "discarded").path)

    def discarded(self) -> DataFrame:
        """Return the rows discarded by the latest compaction, each with its `reason`."""
        return (self._version() / "discarded").read_parquet(f"{PAIR}, reason string")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            super()
            ._writer(df)
            .options(**(_GRID_OPTIONS if "scores" in df.columns else _PARQUET_OPTIONS))
        )


def read_similarities(folder: Folder) -> DataFrame:
    """Read pairs from a `SimilarityTable` or plain Parquet files. Return an empty DataFrame if neither exists."""
    table = SimilarityTable(folder)
    return (
        table.read().select(*PAIR_COLUMNS)
        if table.exists()
        else folder.read_parquet(PAIR)
    )


def read_sql_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read pairs from a catalog table, or return an empty DataFrame if it does not exist yet."""
    if not spark.catalog.tableExists(table_name):
        return no_rows(spark, PAIR)
    spark.catalog.refreshTable(table_name)
    return spark.sql(
        f"SELECT {', '.join(PAIR_COLUMNS)} FROM IDENTIFIER(:name)", {"name": table_name}
    )


def append_to_sql_table(pairs: DataFrame, table_name: str) -> None:
    """Append pairs to a table in any catalog, creating it on the first non-empty load.

    Non-finite scores are written as null, since few SQL stores support them.
    """
    if not pairs.isEmpty():
        output_df = pairs.selectExpr(
            *PAIR_COLUMNS[:-1],
            f"if({FINITE_SCORE_FILTER}, double(similarity), NULL) AS similarity",
        )
        output_df.write.mode("append").saveAsTable(table_name)
