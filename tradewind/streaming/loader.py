"""Streaming loader: parse, normalise and validate each topic's messages and append them to the regional table."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit

from tradewind.dataset import Dataset
from tradewind.deployment import Deployment, Route
from tradewind.functions.documents import OBSERVATION_LAYOUT, Layout
from tradewind.functions.times import now
from tradewind.model import MESSAGE_SCHEMA, PARTITION, POSITION_COLUMNS, TOPICS
from tradewind.operators.observations import (
    select_valid_observations,
    validate_messages,
    rejected,
)
from tradewind.operators.offsets import get_end_offsets
from tradewind.runtime import cached, run_in_parallel
from tradewind.sources.topics import EARLIEST, LATEST, Start
from tradewind.streaming.progress import noting_progress, take_over
from tradewind.streaming.runner import Stream, get_checkpoint_path, run_streams
from tradewind.workspace import Workspace

_LOG = logging.getLogger(__name__)
_COMBINED_STREAM_NAME = "load_together"


class InvalidBatchError(Exception):
    """Raised when a batch contains invalid messages in strict mode."""


def create_tables(deployment: Deployment) -> None:
    """Create each route's tables if they do not exist."""

    def create_route_tables(route: Route) -> None:
        route.destination.create()
        route.rejects.create()
        if route.commit_log:
            route.commit_log.create()

    deployment.for_each_route(create_route_tables)


def write_batch(
    routes: Sequence[Route],
    checked: DataFrame,
    load_id: str,
    strict: bool = False,
    stream: str | None = None,
) -> None:
    """Write a batch of validated messages and, if `stream` is given, record each route's progress.

    The whole batch is parsed, validated and counted before anything is written, and tables with no new rows are
    skipped. If `strict`, any invalid message fails the batch instead of being quarantined.
    """
    with cached(checked):
        partition_stats = checked.groupBy(*PARTITION).agg(
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            count_if(isnull("reason")).alias("valid"),
            count("reason").alias("invalid"),
        )
        partition_stats = partition_stats.collect()
        if strict and (invalid_count := sum(row.invalid for row in partition_stats)):
            raise InvalidBatchError(
                f"Batch {load_id} holds {invalid_count} invalid messages; none of it was written."
            )

        def process_route(route: Route) -> None:
            route_stats = [row for row in partition_stats if row.topic == route.topic]
            valid_count = sum(row.valid for row in route_stats)
            invalid_count = sum(row.invalid for row in route_stats)
            offset_ranges = {
                row.partition_no: (row.first, row.last) for row in route_stats
            }
            with (
                noting_progress(route, stream, load_id, offset_ranges)
                if stream and route_stats
                else nullcontext()
            ):
                _write_route(
                    route, route.select(checked), load_id, valid_count, invalid_count
                )

        run_in_parallel(checked.sparkSession, process_route, routes)


def _write_route(
    route: Route,
    validated_df: DataFrame,
    load_id: str,
    valid_count: int,
    invalid_count: int,
) -> None:
    writers = (
        [partial(route.destination.append, select_valid_observations(validated_df))]
        if valid_count
        else []
    )
    if invalid_count:
        writers.append(partial(route.rejects.append_once, rejected(validated_df)))
    if not writers:
        return
    run_in_parallel(validated_df.sparkSession, lambda writer: writer(load_id), writers)
    if route.commit_log:
        route.commit_log.append_once(
            get_end_offsets(validated_df).withColumn("committed_at", now()), load_id
        )
    _LOG.info(
        "Load %s stored %d and rejected %d messages of %s",
        load_id,
        valid_count,
        invalid_count,
        route.topic,
    )


def build_route_stream(
    deployment: Deployment,
    route: Route,
    start: Start,
    layout: Layout = OBSERVATION_LAYOUT,
) -> Stream:
    """Build the stream for one route's destination, subscribed only to that route's topic."""
    return _build_stream(
        deployment,
        _route_stream_name(route),
        {route.topic: _COMBINED_STREAM_NAME},
        [route],
        start,
        False,
        layout,
    )


def build_combined_stream(
    deployment: Deployment,
    start: Start,
    strict: bool,
    layout: Layout = OBSERVATION_LAYOUT,
) -> Stream:
    """Build a single stream that writes to all destinations, using the shortest trigger interval of any route."""
    previous_streams = {
        route.topic: _route_stream_name(route) for route in deployment.routes
    }
    return _build_stream(
        deployment,
        _COMBINED_STREAM_NAME,
        previous_streams,
        deployment.routes,
        start,
        strict,
        layout,
    )


def _route_stream_name(route: Route) -> str:
    return f"load_{route.topic}"


def _build_stream(
    deployment: Deployment,
    name: str,
    previous_streams: Mapping[str, str],
    routes: Sequence[Route],
    start: Start,
    strict: bool,
    layout: Layout,
) -> Stream:
    """Build a stream that resumes its routes from `previous_streams`, which load them in the loader's other mode."""

    def finish_load(route: Route, messages_df: DataFrame, load_id: str) -> None:
        write_batch(
            [route],
            validate_messages(messages_df, deployment.countries, layout),
            load_id,
        )

    messages_df = take_over(
        deployment, name, previous_streams, routes, start, finish_load
    )
    validated_df = validate_messages(messages_df, deployment.countries, layout)
    writer = partial(write_batch, routes, strict=strict, stream=name)
    return Stream(
        deployment.workspace,
        name,
        validated_df,
        writer,
        "append",
        min(route.cadence_seconds for route in routes),
    )


def load(
    deployment: Deployment,
    start: Start = LATEST,
    bounded: bool = False,
    strict: bool = False,
    layout: Layout = OBSERVATION_LAYOUT,
) -> None:
    """Run the loader until it is stopped or, if `bounded`, until it has caught up with the topics.

    Each destination has an independent stream with its own trigger interval and checkpoint. A `strict` load raises
    `InvalidBatchError` instead of quarantining invalid messages; it uses one stream so that all destinations stop at
    the same batch. `start` applies only to the first run; afterwards each destination resumes from its saved offsets,
    in either mode.
    """
    create_tables(deployment)
    if strict:
        streams = [build_combined_stream(deployment, start, strict, layout)]
    else:
        streams = deployment.for_each_route(
            lambda route: build_route_stream(deployment, route, start, layout)
        )
    run_streams(streams, bounded)


def load_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all retained messages into two empty regional tables and return the stored rows."""
    deployment = Deployment.trial(Dataset(spark, data_dir))
    load(deployment, EARLIEST, bounded=True)
    return deployment.stored_rows()


def resume_load_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a stopped loader's committed offsets and return the rows added to the existing tables.

    Rows that loader wrote without committing their offsets are appended again, and expired offsets are skipped.
    """
    dataset = Dataset(spark, data_dir)
    deployment = Deployment.trial_on_copies(dataset)
    max_ids = deployment.highest_ids()
    load(deployment, dataset.committed_positions(), bounded=True)
    return deployment.stored_rows(after_ids=max_ids)


def microbatch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both tables from a single stream and return each stored observation with its topic, partition and offset."""
    deployment = Deployment.trial(Dataset(spark, data_dir), keep_positions=True)
    create_tables(deployment)
    run_streams([build_combined_stream(deployment, EARLIEST, strict=False)])
    return deployment.stored_rows().drop("id")


def triggered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both streams on their own triggers until each has committed its topic's retained messages as one batch."""
    deployment = Deployment.trial(Dataset(spark, data_dir), keep_positions=True)
    deployment = replace(
        deployment, topics=replace(deployment.topics, files_per_batch=None)
    )
    create_tables(deployment)
    streams = [
        build_route_stream(deployment, route, EARLIEST) for route in deployment.routes
    ]
    run_streams(
        streams,
        bounded=False,
        until=lambda queries: all(query.lastProgress for query in queries),
    )
    return deployment.stored_rows().drop("id")


def multi_sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one stream per region and count messages by topic and outcome (stored, or the rejection reason)."""
    deployment = Deployment.trial(Dataset(spark, data_dir))
    load(deployment, EARLIEST, bounded=True)
    stored_df = deployment.stored_rows().select("topic", lit("stored").alias("fate"))
    rejected_df = deployment.rejected_messages().select(
        "topic", col("reason").alias("fate")
    )
    return (
        stored_df.union(rejected_df)
        .groupBy("topic", "fate")
        .agg(count("*").alias("messages"))
    )


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both regional topics' raw messages in a table that outlasts topic retention and return their metadata."""
    workspace = Workspace.scratch(spark)
    name = "raw_messages"
    table = workspace.table_of_loads(name, MESSAGE_SCHEMA, dated_by="sent_at").create()
    messages_df = (
        Dataset(spark, data_dir)
        .topics()
        .subscribe(TOPICS, EARLIEST, get_checkpoint_path(workspace, name))
    )
    run_streams([Stream(workspace, name, messages_df, table.append_once)])
    return table.read().select(
        *POSITION_COLUMNS,
        "sent_at",
        length("value").cast("bigint").alias("value_bytes"),
    )
