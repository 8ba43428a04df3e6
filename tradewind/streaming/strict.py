"""Replay retained messages through the strict loader to find where it would first fail."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    lit,
    substring_index,
    when,
    zeroifnull,
)

from tradewind.dataset import Dataset
from tradewind.deployment import Deployment
from tradewind.functions.times import to_date
from tradewind.model import MESSAGE_SCHEMA
from tradewind.runtime import materialise, union_all
from tradewind.sources.tables import LOAD_ID
from tradewind.sources.topics import EARLIEST
from tradewind.streaming.loader import (
    InvalidBatchError,
    create_tables,
    build_combined_stream,
)
from tradewind.streaming.runner import run_streams


def replay_strictly(
    deployment: Deployment, messages_df: DataFrame, days: list[date]
) -> date | None:
    """Replay messages into file-based topics, loading one batch per day. Return the first day that fails, if any."""
    deployment = replace(
        deployment, topics=replace(deployment.topics, files_per_batch=None)
    )
    create_tables(deployment)
    stream = build_combined_stream(deployment, EARLIEST, strict=True)
    staging_table = deployment.workspace.table_of_loads(
        "messages_to_replay", MESSAGE_SCHEMA, dated_by="sent_at"
    ).create()
    staging_table.append_once(messages_df, "copied")
    for day in sorted(days):
        deployment.topics.replay(staging_table.read().filter(col("day") == day))
        try:
            run_streams([stream])
        except InvalidBatchError:
            return day
    return None


def _count_stored_by_day(deployment: Deployment, days: list[date]) -> DataFrame:
    """Count the stored rows per topic and day. Each load id ends in its batch id, an index into the sorted days."""
    stored_df = union_all(
        route.labelled(route.file_table().read()) for route in deployment.routes
    )
    load_counts_df = stored_df.groupBy("topic", LOAD_ID).agg(
        count("*").alias("stored_rows")
    )
    day = get(
        lit(sorted(days)).cast("array<date>"),
        substring_index(LOAD_ID, "-", -1).cast("int"),
    )
    return load_counts_df.select("topic", day.alias("day"), "stored_rows")


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load day by day in strict mode and report the status per topic and day: loaded, failed or not reached."""
    dataset = Dataset(spark, data_dir)
    deployment = Deployment.trial(dataset, empty_topics=True)
    input_counts = dataset.checked_messages().groupBy(
        "topic", to_date("sent_at").alias("day")
    )
    input_counts = materialise(
        input_counts.agg(
            count("*").alias("messages"), count("reason").alias("invalid_messages")
        )
    )
    days = input_counts.agg(collect_set("day")).first()[0]
    failed_day = lit(replay_strictly(deployment, dataset.messages(), days)).cast("date")

    status = (
        when(col("day") == failed_day, "failed")
        .when(col("day") > failed_day, "not_reached")
        .otherwise("loaded")
    )
    return input_counts.join(
        _count_stored_by_day(deployment, days), ["topic", "day"], "left"
    ).select(
        *input_counts.columns,
        status.alias("status"),
        zeroifnull("stored_rows").alias("stored_rows")
    )
