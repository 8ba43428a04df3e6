"""Parse raw messages into observations. All functions support batch and streaming input, and none shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, length, when

from tradewind.functions.documents import (
    OBSERVATION_LAYOUT,
    Layout,
    with_optimizer_barrier,
    parse_with_sentinel,
    extract_valid_document,
)
from tradewind.functions.measures import to_celsius
from tradewind.functions.names import name_of_code
from tradewind.functions.times import epoch_seconds, from_epoch_seconds
from tradewind.model import (
    COUNTRIES,
    MAX_TEXT_LENGTH,
    READING_COLUMNS,
    REJECT_SCHEMA,
    Countries,
)


def parse_documents(
    df: DataFrame, json_col: str = "value", layout: Layout = OBSERVATION_LAYOUT
) -> DataFrame:
    """Parse the JSON in `json_col` and add the columns defined by `layout`, keeping every row.

    A missing or mistyped field becomes null without affecting the others. Anything but a JSON object yields all nulls.
    """
    parsed = df.withColumn(
        "_parsed", with_optimizer_barrier(parse_with_sentinel(col(json_col), layout))
    )
    documents = parsed.withColumn(
        "_document", extract_valid_document(col("_parsed"), col(json_col))
    )
    fields = [
        col(f"_document.{field.path}").alias(name) for name, field in layout.items()
    ]
    return documents.select(*df.columns, *fields)


def normalise(parsed: DataFrame, countries: Countries = COUNTRIES) -> DataFrame:
    """Convert the service's country code, epoch seconds and Kelvin to `country`, `time` and `temperature`."""
    conversions = {
        "country": name_of_code(col("country_code"), countries),
        "time": from_epoch_seconds("dt"),
        "temperature": to_celsius(col("kelvin")),
    }
    return parsed.withColumns(conversions).drop("country_code", "dt", "kelvin")


def first_constraint_violation() -> Column:
    """Return the first weather table constraint that a reading violates, or null if it is valid."""
    return (
        when(isnull("city_name"), "missing_city")
        .when(isnull("country"), "missing_country")
        .when(isnull("time"), "missing_time")
        .when(length("city_name") > MAX_TEXT_LENGTH, "city_too_long")
        .when(length("country") > MAX_TEXT_LENGTH, "country_too_long")
    )


def validate_messages(
    messages: DataFrame,
    countries: Countries = COUNTRIES,
    layout: Layout = OBSERVATION_LAYOUT,
) -> DataFrame:
    """Parse and normalise messages, setting a rejection `reason` on invalid ones. Only those keep their raw `value`."""
    readings = normalise(parse_documents(messages, layout=layout), countries)
    all_null = expr(" AND ".join(f"{column} IS NULL" for column in READING_COLUMNS))
    validated = readings.withColumn(
        "reason", when(all_null, "unreadable").otherwise(first_constraint_violation())
    )
    return validated.withColumn("value", when(isnotnull("reason"), col("value")))


def select_valid_observations(validated: DataFrame) -> DataFrame:
    """Return the readings that passed validation, with their message position and send time."""
    return validated.filter(isnull("reason")).drop("reason", "value")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their rejection reason and raw payload."""
    return validated.filter(isnotnull("reason")).select(*REJECT_SCHEMA)


def delay_seconds() -> Column:
    """Return the seconds from observation time to send time; negative for a future-dated observation."""
    return epoch_seconds("sent_at") - epoch_seconds("time")
