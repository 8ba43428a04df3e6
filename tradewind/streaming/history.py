"""History tables that monitors append to and query by city in every micro-batch.

The tables use tiered compaction: batches append to the lowest tier, and each tier is periodically merged into the
next, so a row is rewritten only a few times and each day has a few dozen files. Files are sorted by city, so a
lookup of a few cities can skip the Parquet pages of all others.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tradewind.model import CITY_KEY, Schema
from tradewind.sources.tables import Table
from tradewind.workspace import Workspace

BATCHES_PER_MERGE = 16
MOST_NAMED_CITIES = 256

_MAX_TIER = 4
_BATCHES_PROPERTY = "tradewind.batches"
_MERGING_PROPERTY = "tradewind.merging"


class History:
    """Per-city history, partitioned by tier and, if present, `day`. `merge` drops superseded rows on compaction."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
    ):
        self.columns, self.merge = list(schema), merge
        partition_by = ["tier", "day"] if "day" in schema else ["tier"]
        self.table = open_city_sorted_table(
            workspace, name, {**schema, "tier": "int"}, partition_by
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self.columns)

    def add(self, df: DataFrame) -> None:
        """Append a batch and compact any tiers that are due. An interrupted compaction completes on batch replay."""
        self._append(df, tier=0)
        properties = self.table.properties()
        batch_count = int(properties.get(_BATCHES_PROPERTY, 0)) + 1
        for tier in range(_MAX_TIER):
            if batch_count % BATCHES_PER_MERGE ** (tier + 1) == 0:
                self.table.set_property(_MERGING_PROPERTY, batch_count)
                merged_df = self.merge(self._tier(tier)).select(*self.columns)
                is_retry = properties.get(_MERGING_PROPERTY) == str(batch_count)
                self._append(
                    merged_df.subtract(self._tier(tier + 1)) if is_retry else merged_df,
                    tier + 1,
                )
                partitions_to_drop = (
                    self.table.read()
                    .filter(col("tier") == tier)
                    .select(*self.table.partition_by)
                )
                self.table.drop_partitions(partitions_to_drop.distinct().collect())
        self.table.set_property(_BATCHES_PROPERTY, batch_count)

    def on_days(self, city_days: DataFrame) -> DataFrame:
        """Return a superset of the rows for the distinct `city_days`. Only days with many cities are read in full."""
        day_counts = sorted(
            city_days.groupBy("day").count().collect(), key=lambda row: row[1]
        )
        running_totals = accumulate(count for _, count in day_counts)
        lookup_days = [
            day
            for (day, _), total in zip(day_counts, running_totals)
            if total <= MOST_NAMED_CITIES
        ]
        keys = (
            city_days.filter(col("day").isin(lookup_days)).select(city_key()).collect()
        )
        needs_full_scan = col("day").isin(
            [day for day, _ in day_counts[len(lookup_days) :]]
        )
        return self._either(
            needs_full_scan,
            col("day").isin(lookup_days)
            & _build_key_predicate([key for (key,) in keys]),
        )

    def from_days(self, start_days: DataFrame) -> DataFrame:
        """Return a superset of each city's rows from its `day` onward. The earliest-starting cities are read by key."""
        earliest = (
            start_days.select("day", city_key())
            .orderBy("day")
            .take(MOST_NAMED_CITIES + 1)
        )
        if not earliest:
            return self.read().limit(0)
        is_recent = (
            col("day") >= earliest[-1].day
            if len(earliest) > MOST_NAMED_CITIES
            else lit(False)
        )
        matches_key = _build_key_predicate([key for _, key in earliest])
        return self._either(
            is_recent, ~is_recent & (col("day") >= earliest[0].day) & matches_key
        )

    def _either(self, first: Column, second: Column) -> DataFrame:
        """Union two filtered scans, because an OR that references partition columns is not pushed down to Parquet."""
        df = self.table.read()
        return df.filter(first).union(df.filter(second)).select(*self.columns)

    def _tier(self, tier: int) -> DataFrame:
        return self.table.read().filter(col("tier") == tier).select(*self.columns)

    def _append(self, df: DataFrame, tier: int) -> None:
        """Append to a tier. A literal tier would be folded out of the sort, so Spark would sort by partition only."""
        self.table.append(
            df.select("*", city_key(), explode(lit([tier])).alias("tier"))
        )


def open_city_sorted_table(
    workspace: Workspace, name: str, schema: Schema, partition_by: Sequence[str]
) -> Table:
    """Open or create a table whose files are sorted by a `city_key` column, which writers must supply."""
    table_schema = {**schema, "city_key": "int"}
    return Table(
        workspace.spark,
        workspace.qualified(name),
        table_schema,
        partition_by,
        sorted_by="city_key",
    ).create()


def read_for_cities(table: Table, cities: DataFrame) -> DataFrame:
    """Return a superset of the rows for `cities` from a table opened with `open_city_sorted_table`."""
    keys = [
        key
        for (key,) in cities.select(city_key()).distinct().take(MOST_NAMED_CITIES + 1)
    ]
    return (
        table.read()
        if len(keys) > MOST_NAMED_CITIES
        else table.read().filter(_build_key_predicate(keys))
    )


def city_key() -> Column:
    return F.hash(*CITY_KEY).alias("city_key")


def _build_key_predicate(keys: Sequence[int]) -> Column:
    """Build a balanced OR tree of equalities. With IN, Parquet's page index would use only the list's min and max."""

    def build_or_tree(subset: Sequence[int]) -> str:
        mid = len(subset) // 2
        return (
            f"({build_or_tree(subset[:mid])} OR {build_or_tree(subset[mid:])})"
            if mid
            else f"city_key = {subset[0]}"
        )

    return expr(build_or_tree(sorted(set(keys)))) if keys else lit(False)
