"""Maintenance jobs for file-based destinations. Stop a table's loader before running these jobs on it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from tradewind.dataset import Dataset
from tradewind.deployment import Deployment, Route
from tradewind.functions.times import to_date, timestamp_lit
from tradewind.model import (
    CITY_KEY,
    MEASURES,
    READING_KEY,
    reading_schema,
    stored_schema,
)
from tradewind.operators.joins import SparseDimension, find_duplicate_candidates
from tradewind.operators.numbering import number_rows, sort_for_numbering
from tradewind.runtime import union_all
from tradewind.sources.tables import Table
from tradewind.workspace import Workspace

ARCHIVE_BEFORE = datetime(2025, 7, 15)


def _find_duplicate_readings(df: DataFrame) -> DataFrame:
    """Return each duplicated (city, time) key with its `last_id`, number of `copies` and a `conflicting` flag."""
    conflicts = [
        f"NOT min({name}) <=> max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        for name in MEASURES
    ]
    candidates = find_duplicate_candidates(df, READING_KEY)
    key_stats = candidates.groupBy(*READING_KEY).agg(
        F.max("id").alias("last_id"),
        count("*").alias("copies"),
        expr(" OR ".join(conflicts)).alias("conflicting"),
    )
    return key_stats.filter("copies > 1")


def remove_repeats(deployment: Deployment) -> DataFrame:
    """Deduplicate by city and time, keeping the last stored row and rewriting only the affected day partitions.

    Returns the remaining rows with their original number of `copies` and whether those were `conflicting`.
    """

    def deduplicate_table(route: Route) -> DataFrame:
        table = route.file_table()
        duplicates = SparseDimension(
            _find_duplicate_readings(table.read()), READING_KEY
        )
        if not duplicates.is_empty:
            affected_partitions = table.read_partitions_of(
                duplicates.rows.select(to_date("time").alias("day"))
            )
            joined_df = duplicates.attach(
                affected_partitions, "left", grouped_by=["day"]
            )
            table.overwrite_partitions(
                joined_df.filter("(id < last_id) IS NOT TRUE"), grouped=True
            )
        deduplicated_df = route.read()
        report = duplicates.attach(deduplicated_df, "left").select(
            *deduplicated_df.columns, "copies", "conflicting"
        )
        return report.fillna({"copies": 1, "conflicting": False})

    return union_all(deployment.for_each_route(deduplicate_table))


def archive(deployment: Deployment, cutoff: datetime) -> Table:
    """Move rows observed before `cutoff` to the `weather_archive` table, partitioned by topic and day.

    Rows are deleted from the live tables only after they are archived, and archiving is idempotent, so a run
    interrupted at any point is safe to retry. The last id is recorded before deletion so the loader does not reuse it.
    """
    is_expired = col("time") < timestamp_lit(cutoff)
    partition_filter = col("day") <= cutoff.date()
    candidates = {
        route.topic: route.file_table().read().filter(partition_filter)
        for route in deployment.routes
    }
    schema = {"topic": "string", **stored_schema(), "day": "date"}
    archive_table = deployment.workspace.table(
        "weather_archive", schema, ["topic", "day"]
    )
    expired_df = union_all(
        route.labelled(candidates[route.topic]) for route in deployment.routes
    ).filter(is_expired)
    archive_table.insert_missing(expired_df, list(schema))

    def delete_expired_rows(route: Route) -> None:
        route.destination.last_given_id()
        route.file_table().rewrite(
            candidates[route.topic], deleted=is_expired, grouped=True
        )

    deployment.for_each_route(delete_expired_rows)
    return archive_table


def consolidate(workspace: Workspace, stored_rows: DataFrame) -> DataFrame:
    """Overwrite `weather_all_regions` with all rows, assigning consecutive ids ordered by time, topic and source id."""
    source_df = stored_rows.withColumnRenamed("id", "source_id")
    numbered_df, _ = number_rows(
        sort_for_numbering(source_df, ["time", "topic", "source_id"])
    )
    schema = {
        "id": "bigint",
        "topic": "string",
        "source_id": "bigint",
        **reading_schema(),
        "day": "date",
    }
    table = workspace.table("weather_all_regions", schema, ["day"])
    table.overwrite(numbered_df.withColumn("day", to_date("time")), grouped=True)
    return table.read().drop("day")


def dedupe_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate copies of the weather tables and return the remaining rows."""
    return remove_repeats(Deployment.trial_on_copies(Dataset(spark, data_dir)))


def archive_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old rows from copies of the weather tables and summarise all rows by topic, day and store."""
    deployment = Deployment.trial_on_copies(Dataset(spark, data_dir))
    archived_df = (
        archive(deployment, ARCHIVE_BEFORE).read().withColumn("store", lit("archive"))
    )
    live_df = deployment.stored_rows().withColumns(
        {"day": to_date("time"), "store": lit("live")}
    )
    by_day = archived_df.unionByName(live_df).groupBy("topic", "day", "store")
    return by_day.agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        count_distinct(*CITY_KEY).alias("cities"),
    )


def consolidate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both weather tables into a single table with a common schema and consecutive ids."""
    return consolidate(Workspace.scratch(spark), Dataset(spark, data_dir).stored_rows())
