"""Setup job that resets, seeds and validates the regional tables."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from tradewind.dataset import WEATHER_TABLE_BY_TOPIC, Dataset
from tradewind.deployment import Deployment, Route
from tradewind.model import (
    EAST_ASIA,
    MEASURE_TYPE,
    READING_COLUMNS,
    SOUTHEAST_ASIA,
    TOPICS,
    to_ddl,
    reading_schema,
)
from tradewind.runtime import create_single_row_df, union_all
from tradewind.sources.destinations import (
    Destination,
    DestinationError,
    FileDestination,
    new_load_id,
)
from tradewind.sources.tables import conform_to_schema

FIRST_ID = 1

# One sample reading per table, already in target units, used to verify that the table accepts writes.
SEED_READINGS = {
    SOUTHEAST_ASIA: ("Hà Nội", "Vietnam", "2025-08-30 10:00:00", 30.5, 70.0, 3.2),
    EAST_ASIA: ("Beijing", "China", "2025-08-30 15:00:00", 32.1, 65.0, 2.8),
}


def reset_tables(deployment: Deployment) -> None:
    """Drop and recreate each route's destination table, leaving everything else unchanged."""

    def reset_table(route: Route) -> None:
        route.destination.drop()
        route.destination.create()

    deployment.for_each_route(reset_table)


def seed_tables(
    deployment: Deployment, seeds: Mapping[str, tuple] = SEED_READINGS
) -> None:
    """Append each topic's reading in `seeds` to its destination table."""

    def seed_table(route: Route) -> None:
        if route.topic in seeds:
            seed_df = create_single_row_df(
                deployment.workspace.spark,
                **dict(zip(READING_COLUMNS, seeds[route.topic])),
            )
            route.destination.append(seed_df, new_load_id("seed"))

    deployment.for_each_route(seed_table)


def read_by_id(destination: Destination, row_id: int) -> DataFrame:
    """Read a row by primary key. The predicate is pushed down to the database or the Parquet reader."""
    return destination.read().filter(col("id") == row_id)


def check_destinations(
    spark: SparkSession,
    destinations: Mapping[str, Destination],
    probe_id: int = FIRST_ID,
) -> DataFrame:
    """Return each destination's status (`ok`, `row_missing` or `table_missing`), row count and probe row.

    The checks are read-only, and one failed check does not block the others.
    """
    null_probe = lit(None).cast(f"struct<{to_ddl(reading_schema())}>").alias("probe")
    results = []
    for name, destination in destinations.items():
        label = lit(name).alias("destination")
        results.append(
            create_single_row_df(spark, row_count=None).select(
                label, col("row_count").cast("bigint"), null_probe
            )
        )
        if destination.exists():
            probe = conform_to_schema(
                read_by_id(destination, probe_id), reading_schema()
            )
            results.append(
                probe.select(
                    label,
                    lit(0).alias("row_count"),
                    struct(*READING_COLUMNS).alias("probe"),
                )
            )
            results.append(
                destination.read().agg(label, count("*").alias("row_count"), null_probe)
            )
    report = union_all(results).groupBy("destination")
    report = report.agg(
        F.sum("row_count").alias("row_count"), F.max("probe").alias("probe")
    )
    status = (
        when(isnull("row_count"), "table_missing")
        .when(isnull("probe"), "row_missing")
        .otherwise("ok")
    )
    return report.select("destination", status.alias("status"), "row_count", "probe.*")


def require_tables(deployment: Deployment, probe_ids: Mapping[str, int]) -> None:
    """Raise `DestinationError` if a table is missing or lacks the row id given for its topic in `probe_ids`."""

    def require_table(route: Route) -> None:
        if not route.destination.exists():
            raise DestinationError(f"The table of {route.topic} does not exist.")
        if (
            route.topic in probe_ids
            and read_by_id(route.destination, probe_ids[route.topic]).isEmpty()
        ):
            raise DestinationError(
                f"The table of {route.topic} has no row with id {probe_ids[route.topic]}."
            )

    deployment.for_each_route(require_table)


def set_up(deployment: Deployment, seeds: Mapping[str, tuple] = SEED_READINGS) -> None:
    """Reset and seed the tables, then verify that the seed rows are readable. Pass empty `seeds` to skip seeding."""
    reset_tables(deployment)
    seed_tables(deployment, seeds)
    require_tables(deployment, dict.fromkeys(seeds, FIRST_ID))


def register_weather_views(dataset: Dataset) -> dict[str, FileDestination]:
    """Register a dataset's weather tables as temporary views to avoid copying or modifying them."""
    destinations = {}
    for topic in TOPICS:
        view_name = f"{WEATHER_TABLE_BY_TOPIC[topic]}_{uuid.uuid4().hex}"
        dataset.stored(topic).createTempView(view_name)
        destinations[topic] = FileDestination(
            dataset.spark, view_name, MEASURE_TYPE[topic]
        )
    return destinations


def setup_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the setup job on copies of the weather tables and return their contents: one seed row each."""
    deployment = Deployment.trial_on_copies(Dataset(spark, data_dir))
    set_up(deployment)
    return deployment.stored_rows()


def table_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset copies of the weather tables without seeding and report their row counts before and after."""
    deployment = Deployment.trial_on_copies(Dataset(spark, data_dir))
    row_counts = deployment.for_each_route(
        lambda route: route.destination.read().count()
    )
    set_up(deployment, seeds={})
    return union_all(
        route.read().agg(
            lit(route.topic).alias("topic"),
            lit(row_count).cast("bigint").alias("rows_before"),
            count("*").alias("rows_after"),
        )
        for route, row_count in zip(deployment.routes, row_counts)
    )


def seed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the seed readings to copies of the populated weather tables and return all rows."""
    deployment = Deployment.trial_on_copies(Dataset(spark, data_dir))
    seed_tables(deployment)
    return deployment.stored_rows()


def point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each weather table's first row by its primary key."""
    destinations = register_weather_views(Dataset(spark, data_dir))
    return union_all(
        read_by_id(destination, FIRST_ID).select(lit(topic).alias("topic"), "*")
        for topic, destination in destinations.items()
    )


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each weather table exists and contains its first row, and report its row count."""
    destinations = register_weather_views(Dataset(spark, data_dir))
    return check_destinations(spark, destinations).select(
        "destination", "status", "row_count"
    )
