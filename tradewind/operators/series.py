"""Window operations on each city's temperature time series.

Readings can be heavily skewed towards one city, so no operation sorts a whole city in one task. They partition by
city and day and carry minimal state across day boundaries. Input must have one reading per city and time, which
limits a city-day to 86,400 rows for whole-second timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tradewind.functions.times import to_date, seconds, time_bucket
from tradewind.model import CITY_KEY, CITY_DAY_KEY, READING_KEY


def _city_window(period_col: str) -> WindowSpec:
    """Return a window partitioned by city and `period_col`.

    `city_name` comes first because Spark sorts by a prefix of the first key, and `country` has low cardinality.
    """
    return Window.partitionBy("city_name", period_col, "country")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _replicate_to_nearby_days(readings: DataFrame, tolerance: Column) -> DataFrame:
    """Replicate each reading to every `day` within `tolerance` of its timestamp."""
    first, last = (
        unix_date(to_date(bound))
        for bound in (col("time") - tolerance, col("time") + tolerance)
    )
    return readings.withColumn("day", explode(sequence(first, last)))


def _neighbours_within_tolerance(tolerance: Column) -> dict[str, Column]:
    return {
        "previous": when(
            col("previous.time") >= col("time") - tolerance, col("previous")
        ),
        "next": when(col("next.time") <= col("time") + tolerance, col("next")),
    }


def with_neighbours(readings: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Add the city's `previous` and `next` reading (`time`, `temperature`), each null if outside the tolerance."""
    tolerance = seconds(tolerance_seconds)
    day_window = _city_window("day").orderBy("time")
    reading = struct("time", "temperature")
    df = _replicate_to_nearby_days(readings, tolerance)
    df = df.withColumns(
        {
            "previous": lag(reading).over(day_window),
            "next": lead(reading).over(day_window),
        }
    )
    return (
        df.filter(col("day") == unix_date(to_date("time")))
        .withColumns(_neighbours_within_tolerance(tolerance))
        .drop("day")
    )


def nearest_in_time(
    targets: DataFrame, readings: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """As-of join each distinct city and time in `targets` to the `nearest` reading within the tolerance.

    Ties resolve to the earlier reading.
    """
    tolerance = seconds(tolerance_seconds)
    target_keys = (
        targets.select(*READING_KEY)
        .dropna()
        .distinct()
        .withColumn("day", unix_date(to_date("time")))
    )
    candidates = _replicate_to_nearby_days(readings, tolerance).withColumn(
        "reading", struct("time", "temperature")
    )
    df = candidates.select(*READING_KEY, "day", "reading").unionByName(
        target_keys, allowMissingColumns=True
    )

    def fill_reading(sort_order: Column) -> Column:
        day_window = _city_window("day").orderBy(sort_order, isnull("reading"))
        return F.last("reading", ignorenulls=True).over(_cumulative_window(day_window))

    df = df.withColumns(
        {"previous": fill_reading(asc("time")), "next": fill_reading(desc("time"))}
    )
    df = df.filter(isnull("reading")).withColumns(
        _neighbours_within_tolerance(tolerance)
    )
    next_is_nearer = col("next.time") - col("time") < col("time") - col("previous.time")
    nearest = when(next_is_nearer, col("next")).otherwise(coalesce("previous", "next"))
    return df.select(*READING_KEY, nearest.alias("nearest"))


def _replicate_to_next_bucket(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Emit each reading twice: unchanged, and as a `carried` copy with `clock` shifted forward by `window_seconds`.

    A trailing window covers the current time bucket up to the current row, plus the previous bucket from the window's
    start. With the shifted copies, one ascending and one descending cumulative aggregate compute both parts in linear
    time, whereas Spark's sliding frame would rescan the window for every row.
    """
    copies = readings.select(
        *READING_KEY, "temperature", explode(lit([False, True])).alias("carried")
    )
    shifted_time = when(
        col("carried"), col("time") + seconds(window_seconds)
    ).otherwise(col("time"))
    return copies.withColumn("clock", shifted_time).withColumns(
        {
            "slice": time_bucket("clock", window_seconds),
            "own": when(~col("carried"), col("temperature")),
            "older": when(col("carried"), col("temperature")),
        }
    )


def with_rolling_stats(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Add `trailing` temperature stats (`count`, `mean`, `min`, `max`) per city over (time - window_seconds, time]."""
    bucket_window = _city_window("slice")

    def build_stats(column: str, sort_order: Column) -> Column:
        window = _cumulative_window(bucket_window.orderBy(sort_order, "carried"))
        aggregates = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
        return struct(
            *[
                aggregate(column).over(window).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )

    df = _replicate_to_next_bucket(readings, window_seconds)
    df = df.withColumns(
        {
            "own": build_stats("own", asc("clock")),
            "older": build_stats("older", desc("clock")),
        }
    )
    count = col("own.count") + col("older.count")
    rolling_stats = struct(
        count.alias("count"),
        ((col("own.sum") + zeroifnull("older.sum")) / count).alias("mean"),
        least("own.min", "older.min").alias("min"),
        greatest("own.max", "older.max").alias("max"),
    )
    return df.filter("NOT carried").select(
        *READING_KEY, "temperature", rolling_stats.alias("trailing")
    )


def with_preceding_max(readings: DataFrame, lookback_seconds: int) -> DataFrame:
    """Add `earlier_high`, the city's maximum prior temperature within the lookback, or null if there is none."""
    bucket_window = _city_window("slice")
    preceding_window = bucket_window.orderBy("clock").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_bucket_window = _cumulative_window(
        bucket_window.orderBy(desc("clock"), desc("carried"))
    )
    preceding_max = greatest(
        F.max("own").over(preceding_window), F.max("older").over(prev_bucket_window)
    )
    df = _replicate_to_next_bucket(readings, lookback_seconds).withColumn(
        "earlier_high", preceding_max
    )
    return df.filter("NOT carried").select(*READING_KEY, "temperature", "earlier_high")


def find_runs(readings: DataFrame, state: Column, keep: Column) -> DataFrame:
    """Find each city's maximal runs of consecutive readings with the same non-null `state`, filtered by `keep`.

    A run has `state`, `first_time`, `last_time`, `readings`, `peak_temperature` and `next_time`, the time of the
    first reading after it. Runs are computed per day; only each day's first and last run are then sorted per city
    and merged across day boundaries.
    """
    window = _city_window("day").orderBy("time")
    df = readings.select(
        *READING_KEY, "temperature", to_date("time").alias("day"), state.alias("state")
    )
    df = df.withColumns(
        {
            "starts": ~lag("state").over(window).eqNullSafe(col("state")),
            "next_time": lead("time").over(window),
        }
    )
    df = df.withColumn("piece", count_if("starts").over(_cumulative_window(window)))
    daily_runs = df.groupBy(*CITY_DAY_KEY, "piece", "state").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count("*").alias("readings"),
        F.max("temperature").alias("peak_temperature"),
        max_by("next_time", "time").alias("next_time"),
    )

    is_boundary = (col("piece") == 1) | isnull("next_time")
    candidates = daily_runs.filter(is_boundary | keep).withColumn(
        "lane", when(~is_boundary, col("day"))
    )
    run_window = _city_window("lane").orderBy("first_time")
    is_same_run = (lag("day").over(run_window) != col("day")) & (
        lag("state").over(run_window) == col("state")
    )
    next_time = coalesce("next_time", lead("first_time").over(run_window))
    candidates = candidates.withColumns(
        {"starts": ~is_same_run.eqNullSafe(True), "next_time": next_time}
    )
    candidates = candidates.withColumn(
        "run", count_if("starts").over(_cumulative_window(run_window))
    )
    runs = candidates.groupBy(*CITY_KEY, "lane", "run", "state").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("readings").alias("readings"),
        F.max("peak_temperature").alias("peak_temperature"),
        max_by("next_time", "first_time").alias("next_time"),
    )
    return runs.filter(keep).drop("lane", "run")


def sessionise_buckets(
    buckets: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Add the session's `started_at` and `ended_at` to each time bucket (`first_at`, `last_at`).

    A bucket no wider than the session gap falls within one session. Pre-aggregating events by bucket is therefore
    lossless, and the number of rows to sort scales with the time range instead of the event count.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    is_same_session = col("first_at") - lag("last_at").over(window) <= seconds(
        max_gap_seconds
    )
    starts = buckets.withColumn(
        "started_at", when(~is_same_session.eqNullSafe(True), col("first_at"))
    )
    sessions = starts.withColumn(
        "started_at", F.max("started_at").over(_cumulative_window(window))
    )
    return sessions.withColumn(
        "ended_at", F.max("last_at").over(Window.partitionBy(*keys, "started_at"))
    )
