"""Lookup request planning and response classification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, regexp_substr, when

from tradewind.functions.documents import (
    OBSERVATION_LAYOUT,
    is_json_value,
    with_optimizer_barrier,
)
from tradewind.functions.names import lookup_key, country_code_to_topic
from tradewind.model import COUNTRIES, RATE_LIMITED_STATUS, Countries
from tradewind.operators.observations import parse_documents

LANGUAGE = "en"

OK = "ok"
RATE_LIMITED = "rate_limited"
HTTP_ERROR = "http_error"
TRANSPORT_ERROR = "transport_error"
INVALID_JSON = "invalid_json"


def filter_regional_entries(
    catalog: DataFrame, countries: Countries = COUNTRIES
) -> DataFrame:
    """Filter the catalog to named entries in `countries` and add the regional `topic`. Duplicates are kept."""
    entries = catalog.filter(
        col("country").isin([country.code for country in countries]) & isnotnull("name")
    )
    return entries.withColumn("topic", country_code_to_topic(col("country"), countries))


def plan_requests(catalog: DataFrame, countries: Countries = COUNTRIES) -> DataFrame:
    """Build one request per regional entry. The service handles the API key, which is never stored in a column."""
    return filter_regional_entries(catalog, countries).select(
        "city_id",
        "name",
        "country",
        "topic",
        lookup_key("name", "country").alias("q"),
        lit(LANGUAGE).alias("lang"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add an `outcome` to each response, and replace `error` with `error_class` to avoid leaking the API key."""
    outcome = (
        when(isnotnull("error") | isnull("status"), TRANSPORT_ERROR)
        .when(col("status") == RATE_LIMITED_STATUS, RATE_LIMITED)
        .when(col("status").between(400, 599), HTTP_ERROR)
        .when(is_json_value(col("body")), OK)
        .otherwise(INVALID_JSON)
    )
    error_class = regexp_substr("error", lit("^[A-Za-z]+"))
    return responses.withColumns(
        {"outcome": with_optimizer_barrier(outcome), "error_class": error_class}
    ).drop("error")


def extract_resolved_places(lookups: DataFrame) -> DataFrame:
    """Return the lookup key and resolved place for each successful classified lookup that includes a place."""
    layout = {
        "answered_name": OBSERVATION_LAYOUT["city_name"],
        "answered_country": OBSERVATION_LAYOUT["country_code"],
    }
    bodies = lookups.filter(col("outcome") == OK).select("q", "body")
    return (
        parse_documents(bodies, "body", layout).dropna(subset=list(layout)).drop("body")
    )
