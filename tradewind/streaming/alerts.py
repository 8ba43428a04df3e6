"""Monitors whose findings depend on a city's other readings, so late data can add, update or retract a finding.

Each monitor appends an aggregate of the batch to a history table, then recomputes its findings over the time range
that the batch may have affected for each city.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from tradewind.dataset import Dataset
from tradewind.deployment import Deployment
from tradewind.functions.measures import to_hundredths, is_plausible
from tradewind.functions.times import DAY, HOUR, to_date, seconds, time_bucket_start
from tradewind.model import CITY_KEY, CITY_DAY_KEY, READING_KEY
from tradewind.operators.joins import Dimension
from tradewind.operators.series import find_runs, with_preceding_max
from tradewind.runtime import cached
from tradewind.sources.tables import LOAD_ID, Table
from tradewind.streaming.history import (
    History,
    city_key,
    read_for_cities,
    open_city_sorted_table,
)
from tradewind.streaming.monitor import Monitor, observation_stream
from tradewind.streaming.runner import Stream

_CITY_DAY_SCHEMA = {"country": "string", "city_name": "string", "day": "date"}
_TEMPERATURE_HISTORY_SCHEMA = {
    **_CITY_DAY_SCHEMA,
    "time": "timestamp_ntz",
    "temperature": "double",
}
_WIND_STATS_SCHEMA = {
    "first_strong_at": "timestamp_ntz",
    "last_strong_at": "timestamp_ntz",
    "observations": "bigint",
    "max_wind_speed": "double",
}


def _explode_city_days(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the distinct city-days between each row's `start` and `end` timestamps, inclusive."""
    return df.select(
        *CITY_KEY, explode(sequence(to_date(start), to_date(end))).alias("day")
    ).distinct()


def _recompute_findings(
    findings: Table,
    history: History,
    affected_days: DataFrame,
    lookahead_seconds: int,
    detect: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the findings for the affected city-days by applying `detect` to the surrounding history.

    A finding depends on data up to `lookahead_seconds` after its own time. A negative value means a lookback.
    """
    day_offsets = range(
        min(0, math.floor(lookahead_seconds / DAY)),
        max(0, math.ceil(lookahead_seconds / DAY)) + 1,
    )
    expanded_days = affected_days.withColumn(
        "shift", explode(lit(list(day_offsets)))
    ).withColumn("day", date_add("day", "shift"))
    required_days = Dimension(
        expanded_days.groupBy(*CITY_DAY_KEY).agg(
            bool_or(col("shift") == 0).alias("is_affected")
        ),
        CITY_DAY_KEY,
    )
    new_findings = detect(
        required_days.attach(history.on_days(required_days.rows), "left_semi")
    )
    findings.replace(
        required_days.rows.filter("is_affected").select(*CITY_DAY_KEY),
        required_days.attach(new_findings).filter("is_affected"),
    )


def _temperature_stream(deployment: Deployment, name: str) -> DataFrame:
    return (
        observation_stream(deployment, name)
        .filter(is_plausible("temperature"))
        .select(*READING_KEY, "temperature")
    )


def _max_temperature_per_key(readings: DataFrame) -> DataFrame:
    """Return the maximum temperature per city and time. Duplicate batches in the history do not affect the result."""
    return readings.groupBy(*READING_KEY).agg(F.max("temperature").alias("temperature"))


@contextmanager
def _append_and_cache(
    history: History, digest: DataFrame, dated_by: str
) -> Iterator[DataFrame]:
    """Append the batch aggregate `digest` to the history and keep it cached for the duration of the `with` block."""
    with cached(digest.withColumn("day", to_date(dated_by))) as df:
        history.add(df)
        yield df


def find_heat_alerts(
    readings: DataFrame, open_at: float, close_below: float
) -> DataFrame:
    """Return one alert per run of hot readings. Readings between the thresholds change no state and are ignored."""
    is_hot = col("temperature") >= open_at
    hot_or_cool_df = readings.filter(is_hot | (col("temperature") < close_below))
    return find_runs(hot_or_cool_df, is_hot, keep=col("state")).select(
        *CITY_KEY,
        col("first_time").alias("opened_at"),
        col("next_time").alias("closed_at"),
        "peak_temperature",
    )


def heat_alerts(
    deployment: Deployment, open_at: float = 35, close_below: float = 32
) -> Monitor:
    """Open an alert when a city reaches `open_at` degrees and close it at its first reading under `close_below`."""
    name = "heat_alerts"
    alert_schema = {
        "opened_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "peak_temperature": "double",
    }
    history = History(
        deployment.workspace, f"{name}_history", _TEMPERATURE_HISTORY_SCHEMA
    )
    alerts = open_city_sorted_table(
        deployment.workspace, name, {**_CITY_DAY_SCHEMA, **alert_schema}, ["day"]
    )

    def get_recompute_start_times(
        readings: DataFrame, existing_alerts: DataFrame
    ) -> Dimension:
        """Return each city's earliest hot reading or overlapping alert start. Nothing before that can change."""
        hot_at = when(col("temperature") >= open_at, col("time"))
        time_ranges = readings.groupBy(*CITY_KEY)
        time_ranges = time_ranges.agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.min(hot_at).alias("since"),
        )
        overlapping_alerts = existing_alerts.join(time_ranges, CITY_KEY).filter(
            "opened_at <= last AND (closed_at < first) IS NOT TRUE"
        )
        start_times = (
            time_ranges.select(*CITY_KEY, "since")
            .dropna()
            .union(overlapping_alerts.select(*CITY_KEY, "opened_at"))
        )
        return Dimension(
            start_times.groupBy(*CITY_KEY).agg(F.min("since").alias("since")), CITY_KEY
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with _append_and_cache(
            history, _max_temperature_per_key(batch_df), "time"
        ) as readings:
            existing_alerts = read_for_cities(alerts, readings)
            start_times = get_recompute_start_times(readings, existing_alerts)
        if start_times.is_empty:
            return
        recent_readings = start_times.attach(
            history.from_days(start_times.rows.withColumn("day", to_date("since")))
        ).filter("time >= since")
        new_alerts = find_heat_alerts(
            _max_temperature_per_key(recent_readings), open_at, close_below
        )
        with cached(
            start_times.attach(existing_alerts)
            .filter("opened_at >= since")
            .select(*CITY_DAY_KEY, "opened_at")
        ) as delete_keys_df:
            alerts.replace(
                delete_keys_df,
                new_alerts.select("*", to_date("opened_at").alias("day"), city_key()),
            )

    stream = Stream(
        deployment.workspace, name, _temperature_stream(deployment, name), write_batch
    )
    return Monitor(stream, lambda: alerts.read().drop("day", "city_key"))


def rapid_cooling(
    deployment: Deployment, min_drop: float = 8, reach_seconds: int = 4 * HOUR
) -> Monitor:
    """Report readings at least `min_drop` degrees below the city's maximum over the preceding `reach_seconds`."""
    name = "rapid_cooling"
    history = History(
        deployment.workspace, f"{name}_history", _TEMPERATURE_HISTORY_SCHEMA
    )
    cooling_events = deployment.workspace.table(
        name, {**_TEMPERATURE_HISTORY_SCHEMA, "earlier_high": "double"}, ["day"]
    )

    def detect_cooling(readings: DataFrame) -> DataFrame:
        with_max_df = with_preceding_max(
            _max_temperature_per_key(readings), reach_seconds
        ).withColumn("day", to_date("time"))
        return with_max_df.filter(
            to_hundredths(col("earlier_high") - col("temperature"))
            >= round(100 * min_drop)
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with _append_and_cache(
            history, _max_temperature_per_key(batch_df), "time"
        ) as readings:
            affected_days = _explode_city_days(
                readings, col("time"), col("time") + seconds(reach_seconds)
            )
            _recompute_findings(
                cooling_events, history, affected_days, -reach_seconds, detect_cooling
            )

    stream = Stream(
        deployment.workspace, name, _temperature_stream(deployment, name), write_batch
    )
    return Monitor(stream, lambda: cooling_events.read().drop("day"))


def strong_wind_windows(
    deployment: Deployment,
    strong_from: float = 8,
    window_seconds: int = 6 * HOUR,
    step_seconds: int = 2 * HOUR,
) -> Monitor:
    """Report each sliding window in which a city had strong wind at two or more distinct timestamps.

    The history stores one partial aggregate per city, step and batch, which are rolled up into overlapping windows.
    """
    if window_seconds % step_seconds:
        raise ValueError("A window must last a whole number of steps.")
    name = "strong_wind_windows"
    overlap_seconds = window_seconds - step_seconds
    step_schema = {
        **_CITY_DAY_SCHEMA,
        "step_start": "timestamp_ntz",
        **_WIND_STATS_SCHEMA,
        LOAD_ID: "string",
    }
    warning_schema = {
        **_CITY_DAY_SCHEMA,
        "window_start": "timestamp_ntz",
        **_WIND_STATS_SCHEMA,
    }
    history = History(deployment.workspace, f"{name}_history", step_schema)
    warnings = deployment.workspace.table(name, warning_schema, ["day"])

    def detect_strong_wind(step_stats: DataFrame) -> DataFrame:
        window = F.window(
            "step_start", f"{window_seconds} seconds", f"{step_seconds} seconds"
        )
        # Deduplicate first: a replayed batch appends identical rows, including the load ID.
        per_window = step_stats.distinct().groupBy(
            *CITY_KEY, window["start"].alias("window_start")
        )
        window_stats = per_window.agg(
            F.min("first_strong_at").alias("first_strong_at"),
            F.max("last_strong_at").alias("last_strong_at"),
            F.sum("observations").alias("observations"),
            F.max("max_wind_speed").alias("max_wind_speed"),
        )
        return window_stats.filter("first_strong_at < last_strong_at").withColumn(
            "day", to_date("window_start")
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        step_start = time_bucket_start("time", step_seconds).alias("step_start")
        strong_at = when(col("wind_speed") >= strong_from, col("time"))
        step_stats = batch_df.groupBy(*CITY_KEY, step_start).agg(
            F.min(strong_at).alias("first_strong_at"),
            F.max(strong_at).alias("last_strong_at"),
            count("*").alias("observations"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
        with _append_and_cache(
            history, step_stats.withColumn(LOAD_ID, lit(load_id)), "step_start"
        ) as step_stats:
            affected_days = _explode_city_days(
                step_stats,
                col("step_start") - seconds(overlap_seconds),
                col("step_start"),
            )
            _recompute_findings(
                warnings, history, affected_days, overlap_seconds, detect_strong_wind
            )

    wind_df = (
        observation_stream(deployment, name)
        .filter(is_plausible("wind_speed"))
        .select(*READING_KEY, "wind_speed")
    )
    return Monitor(
        Stream(deployment.workspace, name, wind_df, write_batch),
        lambda: warnings.read().drop("day"),
    )


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained messages and return heat alerts, which open at 35 degrees and close below 32."""
    return heat_alerts(Deployment.trial(Dataset(spark, data_dir))).catch_up()


def stream_rapid_cooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained messages and return temperature drops of at least eight degrees within four hours."""
    return rapid_cooling(Deployment.trial(Dataset(spark, data_dir))).catch_up()


def stream_strong_wind_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained messages and return the six-hour windows with sustained strong wind."""
    return strong_wind_windows(Deployment.trial(Dataset(spark, data_dir))).catch_up()
