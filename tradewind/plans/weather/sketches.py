"""Approximate per-country statistics from mergeable sketches, which stay small regardless of data volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    xxhash64,
)

from tradewind.dataset import Dataset
from tradewind.functions.measures import plausible_or_null
from tradewind.functions.times import to_date
from tradewind.model import MEASURES

RANGE_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def count_active_cities(stored_df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct reporting cities per country for each day and its trailing seven-day window.

    Weekly counts merge the daily HyperLogLog sketches. With 14 bits the standard error is under one percent.
    """
    # Hash the names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("city_name"), precision_bits).alias("sketch")
    daily_df = stored_df.groupBy("country", to_date("time").alias("day")).agg(
        count("*").alias("row_count"), sketch
    )
    week_window = (
        Window.partitionBy("country").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_df.select(
        "country",
        "day",
        "row_count",
        hll_sketch_estimate("sketch").alias("cities_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
            "cities_week"
        ),
    )


def compute_measure_percentiles(
    readings_df: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of plausible values per country and measure, with relative rank error up to 1 / `accuracy`."""

    def build_stats_struct(measure: str):
        values = plausible_or_null(measure)
        estimates = percentile_approx(
            values, list(RANGE_PERCENTILES.values()), accuracy
        )
        percentiles = [
            estimates[index].alias(name) for index, name in enumerate(RANGE_PERCENTILES)
        ]
        return struct(
            lit(measure).alias("measure"),
            count(values).alias("value_count"),
            *percentiles
        )

    country_stats_df = readings_df.groupBy("country").agg(
        array(*map(build_stats_struct, MEASURES)).alias("measures")
    )
    return country_stats_df.select("country", inline("measures")).filter(
        "value_count > 0"
    )


def approx_active_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many cities reported per country for each day and its trailing seven-day window."""
    return count_active_cities(Dataset(spark, data_dir).stored_rows())


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of temperature, humidity and wind in each country."""
    return compute_measure_percentiles(Dataset(spark, data_dir).readings())
