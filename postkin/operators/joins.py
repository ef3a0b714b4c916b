"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.workspace import checkpoint_with_metric, checkpoint_with_count

# Assumes narrow rows, giving a broadcast hash table of a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts with potentially skewed keys to a dimension with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts `dimension` if it is small, and otherwise splits skewed
    partitions. AQE will not split a join that shares its partitioning with an upstream or downstream
    aggregate, so the join keys are wrapped in a no-op expression before and after the join.
    """
    return _hide_key_partitioning(
        facts.join(_hide_key_partitioning(dimension, keys), list(keys), how), keys
    )


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of `df` whose keys occur in `keys_df`."""
    return lookup_join(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def hash_slot(columns: Sequence[str]) -> Column:
    """Return a 16-bit hash of `columns`. Sorting a table by it enables data skipping for lookups on those columns."""
    return F.shiftright(F.hash(*columns), 16)


@dataclass(frozen=True)
class WantedKeys:
    """Materialized and counted join keys, with statistics for data skipping.

    `ranges` holds the min and max of each numeric key, and `slots` holds up to 65,536 distinct hash slots.
    """

    rows: DataFrame
    ranges: dict[str, list[int | None]]
    slots: Sequence[int] = ()

    @classmethod
    def of(
        cls, keys_df: DataFrame, keys: Sequence[str], hash_cols: Sequence[str] = ()
    ) -> "WantedKeys":
        keys_df = keys_df.select(*keys).distinct()
        numeric_keys = [key for key, dtype in keys_df.dtypes if dtype == "bigint"]
        range_exprs = [F.expr(f"array(min({key}), max({key}))") for key in numeric_keys]
        slots_expr = F.collect_set(hash_slot(hash_cols) if hash_cols else F.lit(0))
        distinct_keys, (n_keys, slots, *bounds) = checkpoint_with_metric(
            keys_df, F.struct(F.count("*"), slots_expr, *range_exprs)
        )
        return cls(
            broadcast_up_to_limit(distinct_keys, n_keys),
            dict(zip(numeric_keys, bounds)),
            slots,
        )

    def in_range(self, key: str, column: str | None = None) -> Column:
        """Return a predicate checking that `column` (default: `key`) is within the numeric key's min/max range."""
        return F.col(column or key).between(*map(F.lit, self.ranges[key]))

    def pick(self, table: DataFrame) -> DataFrame:
        """Filter `table` to rows with a matching key. A small key set is broadcast to avoid shuffling the table."""
        for key in self.ranges:
            table = table.filter(self.in_range(key))
        return lookup_join(table, self.rows, self.rows.columns, "left_semi")


def pruned_semi_join(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `semi_join`, but prune the scan of a very large table at the cost of materializing the keys first."""
    return WantedKeys.of(keys_df, keys).pick(table)


def broadcast_up_to_limit(
    df: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row count is at most `max_rows`."""
    return F.broadcast(df) if n_rows <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, and add a broadcast hint if it has at most `max_rows` rows."""
    return broadcast_up_to_limit(*checkpoint_with_count(df), max_rows)


def join_list_prefixes(
    requests: DataFrame, lists: DataFrame, key: str, depth: Column
) -> DataFrame:
    """Join each request to the list entries with the same key and a `position` up to the request's `depth`.

    Lists are split into pages that double in size, and each request joins only the pages it needs. A single
    deep request therefore adds no work to the many shallow requests with the same key.
    """

    def get_page_index(position: Column) -> Column:
        return F.floor(F.log2(1 + position / 32))

    paged_requests = requests.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), get_page_index(depth)))
    )
    joined = lookup_join(
        paged_requests,
        lists.withColumn("_page", get_page_index(F.col("position"))),
        [key, "_page"],
    )
    return joined.filter(F.col("position") <= depth).drop("_page")


def _hide_key_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so the planner no longer treats `df` as partitioned by them."""
    return df.withColumns(
        {key: F.expr(f"CASE WHEN {key} IS NOT NULL THEN {key} END") for key in keys}
    )
