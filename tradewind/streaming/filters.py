"""Monitors that filter or route each incoming observation and append the results to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tradewind.dataset import Dataset
from tradewind.deployment import Deployment, Route
from tradewind.functions.measures import is_plausible
from tradewind.functions.times import HOUR, to_date
from tradewind.model import (
    CITY_KEY,
    CITY_DAY_KEY,
    POSITION_COLUMNS,
    READING_COLUMNS,
    READING_KEY,
)
from tradewind.operators.joins import Dimension, anti_join_existing
from tradewind.operators.observations import delay_seconds
from tradewind.operators.readings import daily_temperatures
from tradewind.runtime import cached, union_all
from tradewind.streaming.history import History
from tradewind.streaming.monitor import Monitor, observation_stream
from tradewind.streaming.runner import Stream


def distinct_observations(deployment: Deployment) -> Monitor:
    """Deduplicate observations and append them to their topic's table.

    The output tables serve as the deduplication state, so duplicates are detected however far apart they arrive.
    """
    name = "distinct_observations"
    stream_df = observation_stream(deployment, name).select(
        "topic", *READING_COLUMNS, to_date("time").alias("day")
    )
    workspace = deployment.workspace
    schema = dict(stream_df.dtypes)
    histories = {
        topic: History(workspace, f"{topic}_{name}", schema)
        for topic in deployment.topic_names
    }

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        def append_new_rows(route: Route) -> None:
            history = histories[route.topic]
            new_df = route.select(distinct_df)
            if not history.table.is_unwritten():
                new_df = anti_join_existing(
                    new_df,
                    history.on_days(new_df.select(*CITY_DAY_KEY).distinct()),
                    stream_df.columns,
                )
            history.add(new_df)

        with cached(batch_df.distinct()) as distinct_df:
            deployment.for_each_route(append_new_rows)

    stream = Stream(deployment.workspace, name, stream_df, write_batch)
    return Monitor(
        stream,
        lambda: union_all(history.read() for history in histories.values()).drop("day"),
    )


def late_observations(
    deployment: Deployment, max_delay_seconds: int = HOUR, max_lead_seconds: int = 600
) -> Monitor:
    """Route late and future-dated observations to a side table and the rest to `timely_observations`."""
    name = "late_observations"
    workspace = deployment.workspace
    observations = observation_stream(deployment, name)
    delay = col("delay_seconds")
    kind = when(delay > max_delay_seconds, "late").when(
        delay < -max_lead_seconds, "ahead"
    )
    stream_df = observations.withColumn("delay_seconds", delay_seconds()).withColumn(
        "kind", kind
    )
    timely_table = workspace.table_of_loads(
        "timely_observations", dict(observations.dtypes), dated_by="sent_at"
    ).create()
    side_table = workspace.table_of_loads(
        name, dict(stream_df.dtypes), dated_by="sent_at"
    ).create()

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            timely_table.append_once(batch_df.filter(isnull("kind")), load_id)
            side_table.append_once(batch_df.filter(isnotnull("kind")), load_id)

    stream = Stream(workspace, name, stream_df, write_batch)
    return Monitor(
        stream,
        lambda: side_table.read().select(
            *POSITION_COLUMNS, *READING_KEY, "delay_seconds", "kind"
        ),
    )


def compute_city_extremes(stored_rows: DataFrame, min_days: int = 7) -> DataFrame:
    """Return the `record_high` and `record_low` for each city with at least `min_days` days of history."""
    daily_df = daily_temperatures(stored_rows.filter(is_plausible("temperature")))
    extremes = daily_df.groupBy(*CITY_KEY).agg(
        F.round(F.max("max_temperature"), 2).alias("record_high"),
        F.round(F.min("min_temperature"), 2).alias("record_low"),
        count("*").alias("days"),
    )
    return extremes.filter(col("days") >= min_days).drop("days")


def record_alerts(
    deployment: Deployment, stored_rows: DataFrame | None = None
) -> Monitor:
    """Flag observations beyond a city's record high or low, computed at startup from `stored_rows` or the sinks."""
    name = "record_alerts"
    extremes = Dimension(
        compute_city_extremes(
            deployment.stored_rows() if stored_rows is None else stored_rows
        ),
        CITY_KEY,
    )
    observations = observation_stream(deployment, name).filter(
        is_plausible("temperature")
    )
    stream_df = observations.select(*POSITION_COLUMNS, *READING_KEY, "temperature")
    schema = {
        **dict(stream_df.dtypes),
        "kind": "string",
        "record_temperature": "double",
    }
    table = deployment.workspace.table_of_loads(name, schema, dated_by="time").create()

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        is_high = col("temperature") > col("record_high")
        alerts_df = extremes.attach(batch_df).filter(
            is_high | (col("temperature") < col("record_low"))
        )
        alert_cols = {
            "kind": when(is_high, "high").otherwise("low"),
            "record_temperature": when(is_high, col("record_high")).otherwise(
                col("record_low")
            ),
        }
        table.append_once(alerts_df.withColumns(alert_cols), load_id)

    return Monitor(
        Stream(deployment.workspace, name, stream_df, write_batch),
        lambda: table.read().select(*schema),
    )


def stream_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained observations into their tables and return the deduplicated rows."""
    return distinct_observations(Deployment.trial(Dataset(spark, data_dir))).catch_up()


def stream_late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained messages and return the late and future-dated observations."""
    return late_observations(Deployment.trial(Dataset(spark, data_dir))).catch_up()


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed observations that break a record high or low in the stored weather tables."""
    dataset = Dataset(spark, data_dir)
    return record_alerts(Deployment.trial(dataset), dataset.stored_rows()).catch_up()
