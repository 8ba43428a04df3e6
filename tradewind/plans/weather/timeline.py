"""Per-city time series queries. `readings_df` holds merged readings with a plausible temperature."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from tradewind.dataset import Dataset
from tradewind.functions.measures import to_hundredths
from tradewind.functions.times import (
    DAY,
    HOUR,
    exact_seconds_between,
    from_epoch_seconds,
    timestamp_lit,
    seconds,
    seconds_between,
    time_bucket,
)
from tradewind.model import CITY_KEY, MEASURES, READING_KEY, stored_schema
from tradewind.operators.series import find_runs, with_neighbours, with_rolling_stats
from tradewind.runtime import union_all
from tradewind.sources.tables import conform_to_schema

SNAPSHOT_AT = datetime(2025, 7, 29)


def _round_temperatures(readings_df: DataFrame) -> DataFrame:
    """Round temperatures so that values from the float and double tables compare equal."""
    return readings_df.withColumn("temperature", F.round("temperature", 2))


def conditions_as_of(tables: Sequence[DataFrame], as_of: datetime) -> DataFrame:
    """Return each city's latest stored reading at or before `as_of`. Ties go to the earlier table, then the higher id."""
    combined_df = union_all(
        conform_to_schema(table, stored_schema()).withColumn("preference", lit(-rank))
        for rank, table in enumerate(tables)
    )
    by_city = combined_df.filter(col("time") <= timestamp_lit(as_of)).groupBy(*CITY_KEY)
    sort_key = struct("time", "preference", "id", *MEASURES)
    latest_df = by_city.agg(F.max(sort_key).alias("latest")).select(
        *CITY_KEY, "latest.*"
    )
    return latest_df.select(
        *READING_KEY,
        *MEASURES,
        seconds_between("time", timestamp_lit(as_of)).alias("age_seconds"),
    )


def resample_hourly(
    readings_df: DataFrame, max_gap_seconds: int = 6 * HOUR
) -> DataFrame:
    """Resample temperatures to whole hours, interpolating linearly across gaps of up to `max_gap_seconds`."""
    intervals_df = with_neighbours(readings_df, max_gap_seconds)
    hours = sequence(
        time_bucket("time", HOUR), time_bucket(coalesce("next.time", "time"), HOUR)
    )
    hourly_df = intervals_df.withColumn("hour", explode(hours)).withColumn(
        "hour_start", from_epoch_seconds(col("hour") * HOUR)
    )
    hourly_df = hourly_df.filter(
        "hour_start = time OR (hour_start > time AND hour_start < next.time)"
    )

    start_temp = col("temperature")
    end_temp = col("next.temperature")
    fraction = exact_seconds_between("time", "hour_start") / exact_seconds_between(
        "time", "next.time"
    )
    is_exact = col("hour_start") == col("time")
    return hourly_df.select(
        *CITY_KEY,
        "hour_start",
        when(is_exact, start_temp)
        .otherwise(start_temp + (end_temp - start_temp) * fraction)
        .alias("temperature"),
        when(is_exact, 0)
        .otherwise(seconds_between("time", "next.time"))
        .alias("gap_seconds"),
    )


def find_outages(stored_df: DataFrame, threshold_seconds: int = 12 * HOUR) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a city's consecutive rows.

    Such a gap cannot fit in a time bucket as wide as the threshold, so only each bucket's first and last times are sorted.
    """
    buckets = stored_df.groupBy(*CITY_KEY, time_bucket("time", threshold_seconds))
    buckets = buckets.agg(
        F.min("time").alias("gap_end"), F.max("time").alias("last_time")
    )
    gaps_df = buckets.withColumn(
        "gap_start",
        lag("last_time").over(Window.partitionBy(*CITY_KEY).orderBy("gap_end")),
    )
    outages_df = gaps_df.filter(
        col("gap_end") - col("gap_start") > seconds(threshold_seconds)
    )
    return outages_df.select(
        *CITY_KEY,
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
    )


def find_stuck_runs(
    readings_df: DataFrame, min_readings: int = 4, min_seconds: int = 12 * HOUR
) -> DataFrame:
    """Find runs of consecutive readings with the same temperature that meet the minimum count and duration."""
    is_long = (col("readings") >= min_readings) & (
        col("last_time") - col("first_time") >= seconds(min_seconds)
    )
    runs_df = find_runs(_round_temperatures(readings_df), col("temperature"), is_long)
    return runs_df.select(
        *CITY_KEY,
        "first_time",
        "last_time",
        "readings",
        col("state").alias("temperature"),
    )


def find_spikes(
    readings_df: DataFrame,
    threshold_degrees: float = 10,
    max_gap_seconds: int = 8 * HOUR,
) -> DataFrame:
    """Find readings more than `threshold_degrees` above both the previous and next readings, or below both."""
    neighbours_df = with_neighbours(
        _round_temperatures(readings_df), max_gap_seconds
    ).select(
        *READING_KEY,
        "temperature",
        col("previous.temperature").alias("previous_temperature"),
        col("next.temperature").alias("next_temperature"),
    )
    limit = round(100 * threshold_degrees)
    prev_diff, next_diff = (
        to_hundredths(col("temperature") - col(f"{side}_temperature"))
        for side in ("previous", "next")
    )
    return neighbours_df.filter(
        ((prev_diff > limit) & (next_diff > limit))
        | ((prev_diff < -limit) & (next_diff < -limit))
    )


def latest_city_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the weather in every city of both regions as of `SNAPSHOT_AT`."""
    return conditions_as_of(Dataset(spark, data_dir).stored_by_precision(), SNAPSHOT_AT)


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly temperature series per city, interpolated over gaps of up to six hours."""
    return resample_hourly(Dataset(spark, data_dir).readings("temperature"))


def rolling_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the city's rolling 24-hour reading count and mean, minimum and maximum temperature to each reading."""
    stat_cols = {
        "readings_24h": "count",
        "mean_24h": "mean",
        "min_24h": "min",
        "max_24h": "max",
    }
    rolling_df = with_rolling_stats(
        Dataset(spark, data_dir).readings("temperature"), DAY
    )
    return rolling_df.withColumns(
        {name: col("trailing")[stat] for name, stat in stat_cols.items()}
    ).drop("trailing")


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than twelve hours between each city's readings."""
    return find_outages(Dataset(spark, data_dir).stored_rows())


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a city's temperature stays constant while its observation time advances."""
    return find_stuck_runs(Dataset(spark, data_dir).readings("temperature"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single readings whose temperature deviates sharply from both the previous and next readings."""
    return find_spikes(Dataset(spark, data_dir).readings("temperature"))
