"""Data model for the feed: topics, countries, column groups and table schemas.

All timestamps in the library are timezone-naive UTC, so results do not depend on the session time zone.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

SOUTHEAST_ASIA = "southeast_asia"
EAST_ASIA = "east_asia"
TOPICS = [SOUTHEAST_ASIA, EAST_ASIA]

# Measurement precision and load trigger interval for each regional table.
MEASURE_TYPE = {SOUTHEAST_ASIA: "float", EAST_ASIA: "double"}
TRIGGER_INTERVAL_SECONDS = {SOUTHEAST_ASIA: 10, EAST_ASIA: 30}

MAX_TEXT_LENGTH = 100

NOT_FOUND_STATUS = 404
RATE_LIMITED_STATUS = 429

CITY_KEY = ["country", "city_name"]
CITY_DAY_KEY = [*CITY_KEY, "day"]
READING_KEY = [*CITY_KEY, "time"]
MEASURES = ["temperature", "humidity", "wind_speed"]
READING_COLUMNS = ["city_name", "country", "time", *MEASURES]
PARTITION = ["topic", "partition_no"]
POSITION_COLUMNS = [*PARTITION, "msg_offset"]


class Country(NamedTuple):
    """A country covered by the feed, with its code, stored name and regional topic."""

    code: str
    name: str
    topic: str


Countries = Sequence[Country]

# Default countries and territories. Deployments can override this list.
COUNTRIES = (
    Country("VN", "Vietnam", SOUTHEAST_ASIA),
    Country("LA", "Laos", SOUTHEAST_ASIA),
    Country("TH", "Thailand", SOUTHEAST_ASIA),
    Country("KH", "Cambodia", SOUTHEAST_ASIA),
    Country("MY", "Malaysia", SOUTHEAST_ASIA),
    Country("SG", "Singapore", SOUTHEAST_ASIA),
    Country("PH", "Philippines", SOUTHEAST_ASIA),
    Country("ID", "Indonesia", SOUTHEAST_ASIA),
    Country("CN", "China", EAST_ASIA),
    Country("JP", "Japan", EAST_ASIA),
    Country("KR", "South Korea", EAST_ASIA),
    Country("TW", "Taiwan", EAST_ASIA),
    Country("HK", "Hong Kong", EAST_ASIA),
    Country("MO", "Macau", EAST_ASIA),
)

Schema = Mapping[str, str]

POSITION_SCHEMA = {"topic": "string", "partition_no": "bigint", "msg_offset": "bigint"}
MESSAGE_SCHEMA = {**POSITION_SCHEMA, "sent_at": "timestamp_ntz", "value": "binary"}
REJECT_SCHEMA = {**MESSAGE_SCHEMA, "reason": "string"}
CATALOG_SCHEMA = {
    "city_id": "bigint",
    "name": "string",
    "country": "string",
    "coord": "struct<lon:double,lat:double>",
}
RESPONSE_SCHEMA = {
    "requested_at": "timestamp_ntz",
    "elapsed_ms": "int",
    "status": "int",
    "body": "string",
    "error": "string",
}


def reading_schema(measure_type: str = "double") -> Schema:
    """Return the six-column reading schema, using `measure_type` for the measurements."""
    measures = dict.fromkeys(MEASURES, measure_type)
    return {
        "city_name": "string",
        "country": "string",
        "time": "timestamp_ntz",
        **measures,
    }


def stored_schema(measure_type: str = "double") -> Schema:
    """Return the schema of a regional weather table: a generated id plus the reading columns."""
    return {"id": "bigint", **reading_schema(measure_type)}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
