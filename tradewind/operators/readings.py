"""Deduplicated view of the weather tables, used as the input to reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, when

from tradewind.functions.times import to_date
from tradewind.model import CITY_KEY, MEASURES, READING_KEY
from tradewind.runtime import union_all


def merge_readings(tables: Sequence[DataFrame]) -> DataFrame:
    """Deduplicate readings by city and time, preferring the table listed first and then the highest `id`.

    Selecting each table's record with fixed-width aggregates keeps this a hash aggregation, which removes duplicates
    before the shuffle and lets Catalyst prune the measurements that a report does not use.
    """
    measures = [col(measure).cast("double") for measure in MEASURES]
    df = union_all(
        table.select(*READING_KEY, "id", *measures, lit(rank).alias("table_rank"))
        for rank, table in enumerate(tables)
    )
    ids_by_table = [
        when(col("table_rank") == rank, col("id")) for rank in range(len(tables))
    ]

    def select_by_priority(measure: str) -> Column:
        value = max_by(measure, ids_by_table[-1])
        for id_col in reversed(ids_by_table[:-1]):
            value = when(count(id_col) > 0, max_by(measure, id_col)).otherwise(value)
        return value.alias(measure)

    return df.groupBy(*READING_KEY).agg(*map(select_by_priority, MEASURES))


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Return the reading count and the minimum, maximum and mean temperature per city and day."""
    return readings.groupBy(*CITY_KEY, to_date("time").alias("day")).agg(
        count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("temperature").alias("mean_temperature"),
    )
