"""Batch backfills of retained messages into tables partitioned by topic and send date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    get_json_object,
    length,
    size,
    timestamp_add,
    transform,
    when,
)

from tradewind.dataset import Dataset
from tradewind.functions.documents import OBSERVATION_LAYOUT, Field, Layout
from tradewind.functions.times import to_date
from tradewind.model import COUNTRIES, POSITION_COLUMNS, READING_COLUMNS, Countries
from tradewind.operators.observations import (
    select_valid_observations,
    validate_messages,
    rejected,
)
from tradewind.workspace import Workspace

# The fields that the extract forwards and the loader ignores.
EXTRA_FIELDS = {
    "lon": Field("coord.lon", "double"),
    "lat": Field("coord.lat", "double"),
    "pressure": Field("main.pressure", "int"),
    "wind_deg": Field("wind.deg", "int"),
    "wind_gust": Field("wind.gust", "double"),
    "cloud_cover": Field("clouds.all", "int"),
    "rain_mm": Field("rain.1h", "double"),
}

# Read conditions as strings so that one malformed element cannot break parsing of the rest of the document.
CONDITIONS_FIELD = {"conditions": Field("weather", "array<string>")}


def weather_condition_names() -> Column:
    """Extract the non-null `main` values, such as Rain, from a document's `conditions`."""
    return array_compact(
        transform("conditions", lambda condition: get_json_object(condition, "$.main"))
    )


def _overwrite_daily_partitions(
    workspace: Workspace, table_name: str, messages: DataFrame, rows: DataFrame
) -> DataFrame:
    """Idempotently overwrite the (topic, day) partitions covered by `messages` with `rows`, and return the table."""
    dated_messages, dated_rows = (
        df.withColumn("day", to_date("sent_at")) for df in (messages, rows)
    )
    table = workspace.table(table_name, dict(dated_rows.dtypes), ["topic", "day"])
    table.replace_partitions(dated_messages, dated_rows)
    return table.read().drop("day")


def backfill(
    workspace: Workspace, messages: DataFrame, countries: Countries = COUNTRIES
) -> DataFrame:
    """Write normalised observations to the `observations` table. `messages` must cover complete days."""
    observations = select_valid_observations(validate_messages(messages, countries))
    return _overwrite_daily_partitions(
        workspace,
        "observations",
        messages,
        observations.select(*POSITION_COLUMNS, "sent_at", *READING_COLUMNS),
    )


def quarantine(
    workspace: Workspace, messages: DataFrame, countries: Countries = COUNTRIES
) -> DataFrame:
    """Write the messages a backfill rejects to the `quarantine` table, with the rejection reason and raw payload."""
    return _overwrite_daily_partitions(
        workspace,
        "quarantine",
        messages,
        rejected(validate_messages(messages, countries)),
    )


def backfill_wide(
    workspace: Workspace,
    messages: DataFrame,
    countries: Countries = COUNTRIES,
    extra_fields: Layout = EXTRA_FIELDS,
) -> DataFrame:
    """Write each observation's local time, weather conditions and `extra_fields` to the `wide_observations` table."""
    layout = {
        **OBSERVATION_LAYOUT,
        **extra_fields,
        **CONDITIONS_FIELD,
        "utc_offset": Field("timezone", "int"),
    }
    observations = select_valid_observations(
        validate_messages(messages, countries, layout)
    ).withColumn("skies", weather_condition_names())
    wide_observations = observations.select(
        *POSITION_COLUMNS,
        "sent_at",
        "city_name",
        "country",
        "time",
        timestamp_add("SECOND", "utc_offset", "time").alias("local_time"),
        *extra_fields,
        when(size("skies") > 0, array_join("skies", ",")).alias("sky"),
    )
    return _overwrite_daily_partitions(
        workspace, "wide_observations", messages, wide_observations
    )


def backfill_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all retained messages into a table of normalised observations and read it back."""
    dataset = Dataset(spark, data_dir)
    return backfill(Workspace.scratch(spark), dataset.messages(), dataset.countries)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that violate table constraints, and return each one's rejection reason and payload size."""
    dataset = Dataset(spark, data_dir)
    quarantined = quarantine(
        Workspace.scratch(spark), dataset.messages(), dataset.countries
    )
    return quarantined.select(
        *POSITION_COLUMNS,
        "sent_at",
        "reason",
        length("value").cast("bigint").alias("value_bytes"),
    )


def flatten_full_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten fields the loader ignores, such as coordinates, pressure, rain and conditions, into a wide table."""
    dataset = Dataset(spark, data_dir)
    return backfill_wide(
        Workspace.scratch(spark), dataset.messages(), dataset.countries
    ).drop("sent_at")
