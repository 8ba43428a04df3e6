"""Streaming aggregation monitors. Their state has one entry per city, country-hour or half-hour bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    length,
    struct,
    trunc,
    zeroifnull,
)

from tradewind.dataset import Dataset
from tradewind.deployment import Deployment
from tradewind.functions.measures import is_plausible
from tradewind.functions.times import (
    DAY,
    HOUR,
    to_date,
    seconds,
    time_bucket_start,
    time_bucket,
)
from tradewind.model import CITY_KEY, MEASURES, POSITION_COLUMNS
from tradewind.operators.observations import validate_messages
from tradewind.operators.series import sessionise_buckets
from tradewind.runtime import cached
from tradewind.sources.tables import Table
from tradewind.streaming.history import History
from tradewind.streaming.monitor import Monitor, message_stream, observation_stream
from tradewind.streaming.runner import BatchWriter, Stream


def _make_upsert_writer(table: Table, keys: Sequence[str]) -> BatchWriter:
    def upsert(updates_df: DataFrame, load_id: str) -> None:
        with cached(updates_df):
            table.replace(updates_df.select(*keys, *table.partition_by), updates_df)

    return upsert


def _build_latest_per_city_monitor(
    deployment: Deployment,
    name: str,
    updates_df: DataFrame,
    order_by: Sequence[str],
    view_sql: str,
) -> Monitor:
    """Build a monitor for the view `name`. `view_sql` queries the `cities` CTE: each city's latest row by `order_by`.

    Each batch appends only the cities it updated. Superseded rows are removed when history tiers are compacted.
    """
    workspace = deployment.workspace
    fields = [
        *order_by,
        *(
            column
            for column in updates_df.columns
            if column not in (*CITY_KEY, *order_by)
        ),
    ]
    latest_expr = f"max(struct({', '.join(fields)})) AS last"

    def get_latest_per_city(df: DataFrame) -> DataFrame:
        return df.groupBy(*CITY_KEY).agg(expr(latest_expr)).select(*CITY_KEY, "last.*")

    history = History(
        workspace, f"{name}_changes", dict(updates_df.dtypes), get_latest_per_city
    )
    key_sql = ", ".join(CITY_KEY)
    cities_sql = f"SELECT {key_sql}, last.* FROM (SELECT {key_sql}, {latest_expr} FROM {history.table.name} GROUP BY {key_sql})"
    workspace.spark.sql(
        f"CREATE OR REPLACE VIEW {workspace.qualified(name)} AS WITH cities AS ({cities_sql}) {view_sql}"
    )

    def read_view() -> DataFrame:
        workspace.spark.catalog.refreshTable(history.table.name)
        return workspace.spark.table(workspace.qualified(name))

    return Monitor(
        Stream(
            workspace,
            name,
            updates_df,
            lambda batch_df, load_id: history.add(batch_df),
            "update",
        ),
        read_view,
    )


def current_conditions(deployment: Deployment, max_lead_seconds: int = 600) -> Monitor:
    """Track each city's latest observation.

    Observations timestamped more than `max_lead_seconds` after their send time are dropped, as they would otherwise
    remain the latest indefinitely.
    """
    name = "current_conditions"
    order_by = ["time", "sent_at", *POSITION_COLUMNS]
    observations_df = observation_stream(deployment, name)
    valid_df = observations_df.filter(
        col("time") <= col("sent_at") + seconds(max_lead_seconds)
    )
    latest_df = (
        valid_df.groupBy(*CITY_KEY)
        .agg(F.max(struct(*order_by, *MEASURES)).alias("latest"))
        .select(*CITY_KEY, "latest.*")
    )
    view_sql = (
        f"SELECT {', '.join([*CITY_KEY, 'time', *MEASURES, 'sent_at'])} FROM cities"
    )
    return _build_latest_per_city_monitor(
        deployment, name, latest_df, order_by, view_sql
    )


def hourly_country_weather(deployment: Deployment) -> Monitor:
    """Track temperature statistics per country and event-time hour, updating them when late data arrives."""
    name = "hourly_country_weather"
    observations_df = observation_stream(deployment, name).filter(
        is_plausible("temperature")
    )
    hourly_df = observations_df.groupBy(
        "country", time_bucket_start("time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("observations"),
        avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )
    output_df = hourly_df.withColumn("month", trunc(to_date("hour_start"), "month"))
    table = deployment.workspace.table(name, dict(output_df.dtypes), ["month"])
    stream = Stream(
        deployment.workspace,
        name,
        output_df,
        _make_upsert_writer(table, ["country", "hour_start"]),
        "update",
    )
    return Monitor(stream, lambda: table.read().drop("month"))


def silent_cities(deployment: Deployment, patience_seconds: int = DAY) -> Monitor:
    """Track cities that have sent no observations for more than `patience_seconds`.

    Inactivity is measured against the latest send time seen, so a replay does not trigger false alerts.
    """
    name = "silent_cities"
    observations_df = observation_stream(deployment, name)
    last_seen_df = observations_df.groupBy(*CITY_KEY).agg(
        F.max("sent_at").alias("last_sent_at"), count("*").alias("observations")
    )
    view_sql = f"""
        SELECT * EXCEPT (silence), CAST(silence AS bigint) AS silent_seconds
        FROM (SELECT *, (SELECT max(last_sent_at) FROM cities) - last_sent_at AS silence FROM cities)
        WHERE silence > INTERVAL {patience_seconds:d} SECONDS
    """
    return _build_latest_per_city_monitor(
        deployment, name, last_seen_df, ["last_sent_at", "observations"], view_sql
    )


def sweep_sessions(deployment: Deployment, max_pause_seconds: int = 1800) -> Monitor:
    """Sessionise each topic's messages to detect sweeps, with message, rejection and byte counts per session.

    Spark's session window would shuffle a whole topic to one task. Instead, the stream is pre-aggregated into time
    buckets, and only the buckets are merged into sessions.
    """
    name = "sweep_sessions"
    metric_columns = ["messages", "rejected", "value_bytes"]
    messages_df = message_stream(deployment, name)
    validated_df = validate_messages(
        messages_df.withColumn("size", zeroifnull(length("value"))),
        deployment.countries,
    )
    buckets_df = validated_df.groupBy(
        "topic", time_bucket("sent_at", max_pause_seconds).alias("slice")
    ).agg(
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        count("*").alias("messages"),
        count("reason").alias("rejected"),
        F.sum("size").alias("value_bytes"),
    )
    time_fields = dict.fromkeys(["started_at", "ended_at"], "timestamp_ntz")
    table = deployment.workspace.table(
        name,
        {"topic": "string", **time_fields, **dict.fromkeys(metric_columns, "bigint")},
    )

    def write_sessions(all_buckets_df: DataFrame, load_id: str) -> None:
        sessions = sessionise_buckets(
            all_buckets_df, ["topic"], max_pause_seconds
        ).groupBy("topic", "started_at")
        table.overwrite(
            sessions.agg(
                F.max("last_at").alias("ended_at"),
                *[F.sum(column).alias(column) for column in metric_columns],
            )
        )

    return Monitor(
        Stream(deployment.workspace, name, buckets_df, write_sessions, "complete"),
        table.read,
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained messages and return each city's current weather."""
    return current_conditions(Deployment.trial(Dataset(spark, data_dir))).catch_up()


def stream_hourly_country_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained messages and return hourly temperature statistics per country."""
    return hourly_country_weather(Deployment.trial(Dataset(spark, data_dir))).catch_up()


def stream_silent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained messages and return the cities inactive for more than a day as of the latest send time."""
    return silent_cities(Deployment.trial(Dataset(spark, data_dir))).catch_up()


def stream_sweep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained messages and return the sweeps detected by sessionisation."""
    return sweep_sessions(Deployment.trial(Dataset(spark, data_dir))).catch_up()
