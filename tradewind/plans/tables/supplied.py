"""Validate and load caller-supplied readings, which are already in target units. `entry_id` is their arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from tradewind.dataset import SCHEMAS, Dataset
from tradewind.deployment import Deployment, Route
from tradewind.functions.times import to_date, seconds_between
from tradewind.model import MEASURES, READING_KEY, TOPICS
from tradewind.operators.joins import Dimension, SparseDimension
from tradewind.operators.observations import first_constraint_violation
from tradewind.operators.series import nearest_in_time
from tradewind.runtime import union_all
from tradewind.sources.destinations import new_load_id
from tradewind.sources.tables import LOAD_ID


def validate_supplied(supplied: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Add a rejection `reason` to supplied readings that have an unknown topic or violate a constraint."""
    return supplied.withColumn(
        "reason",
        when(col("topic").isin(*topics), first_constraint_violation()).otherwise(
            "unknown_topic"
        ),
    )


def _quarantine_invalid(deployment: Deployment, supplied: DataFrame) -> DataFrame:
    """Idempotently write invalid readings to `supplied_rejects` and return the valid ones."""
    validated = validate_supplied(supplied, deployment.topic_names)
    rejects = deployment.workspace.table(
        "supplied_rejects", {**SCHEMAS["supplied_readings"], "reason": "string"}
    )
    rejects.insert_missing(validated.filter(isnotnull("reason")), ["entry_id"])
    return validated.filter(isnull("reason"))


def append_supplied(deployment: Deployment, supplied: DataFrame) -> None:
    """Append all valid readings unchanged, assigning ids in arrival order after each table's highest id."""
    valid_df = _quarantine_invalid(deployment, supplied)
    load_id = new_load_id("supplied")

    def append_readings(route: Route) -> None:
        route.destination.create()
        route.destination.append_in_order(route.select(valid_df), ["entry_id"], load_id)

    deployment.for_each_route(append_readings)


def apply_corrections(deployment: Deployment, supplied: DataFrame) -> DataFrame:
    """Upsert the latest supplied measurements for each city and time.

    Only day partitions with corrections are read and only those with changed values are rewritten, so reapplying
    the same corrections writes nothing. Returns all table rows with an `action`: inserted, updated or kept.
    """
    valid_df = _quarantine_invalid(deployment, supplied)
    load_id = new_load_id("corrections")

    def upsert_readings(route: Route) -> DataFrame:
        table = route.file_table()
        schema = route.destination.schema
        values = [
            max_by(col(measure).cast(schema[measure]), "entry_id").alias(measure)
            for measure in MEASURES
        ]
        by_key = route.select(valid_df).groupBy(
            *[col(key).cast(schema[key]).alias(key) for key in READING_KEY]
        )
        latest = by_key.agg(
            F.max("entry_id").alias("entry_id"), struct(*values).alias("new")
        )
        latest = SparseDimension(latest, READING_KEY)

        days = latest.rows.agg(collect_set(to_date("time"))).first()[0]
        joined_df = latest.attach(
            table.read().filter(col("day").isin(days)), "left", grouped_by=["day"]
        )
        joined_df = joined_df.withColumn("differs", col("new") != struct(*MEASURES))
        update_exprs = {
            name: when(isnull("new"), col(name)).otherwise(col("new")[name])
            for name in MEASURES
        }
        table.rewrite(
            joined_df.withColumns(update_exprs), changed=col("differs"), grouped=True
        )

        stored_keys = latest.attach(
            route.destination.read_days(days).select(*READING_KEY), "left_semi"
        ).distinct()
        unmatched_df = latest.rows.join(stored_keys, READING_KEY, "left_anti").select(
            *READING_KEY, "entry_id", "new.*"
        )
        route.destination.append_in_order(unmatched_df, ["entry_id"], load_id)

        action = (
            when(col(LOAD_ID) == load_id, "inserted")
            .when(isnull("new"), "kept")
            .otherwise("updated")
        )
        return route.labelled(
            latest.attach(table.read(), "left").select(*schema, action.alias("action"))
        )

    return union_all(deployment.for_each_route(upsert_readings))


def join_nearest_stored(
    supplied: DataFrame, readings: DataFrame, tolerance_seconds: int = 5400
) -> DataFrame:
    """Left join each supplied reading to its city's nearest stored reading within `tolerance_seconds`."""
    nearest = nearest_in_time(supplied, readings, tolerance_seconds).filter(
        isnotnull("nearest")
    )
    joined_df = Dimension(nearest, READING_KEY).attach(supplied, "left")
    return joined_df.select(
        "entry_id",
        col("temperature").alias("supplied_temperature"),
        col("nearest.time").alias("stored_time"),
        col("nearest.temperature").alias("stored_temperature"),
        seconds_between("time", "nearest.time").alias("seconds_apart"),
    )


def append_supplied_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the supplied readings to copies of the weather tables and return the appended rows."""
    dataset = Dataset(spark, data_dir)
    deployment = Deployment.trial_on_copies(dataset)
    last_ids = deployment.highest_ids()
    append_supplied(deployment, dataset.table("supplied_readings"))
    return deployment.stored_rows(after_ids=last_ids)


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the supplied readings into copies of the weather tables and return all rows."""
    dataset = Dataset(spark, data_dir)
    return apply_corrections(
        Deployment.trial_on_copies(dataset), dataset.table("supplied_readings")
    )


def match_supplied_to_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each supplied reading to its city's nearest stored reading by time, for review before loading."""
    dataset = Dataset(spark, data_dir)
    return join_nearest_stored(
        dataset.table("supplied_readings"), dataset.readings("temperature")
    )
