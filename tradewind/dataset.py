"""Readers and common views for a folder of feed tables stored as `NAME.parquet`."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradewind.functions.documents import OBSERVATION_LAYOUT, Layout
from tradewind.functions.measures import is_plausible
from tradewind.model import (
    RESPONSE_SCHEMA,
    CATALOG_SCHEMA,
    EAST_ASIA,
    MEASURE_TYPE,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    SOUTHEAST_ASIA,
    TOPICS,
    Countries,
    Country,
    to_ddl,
    reading_schema,
    stored_schema,
)
from tradewind.operators.lookups import classify_responses
from tradewind.operators.observations import (
    select_valid_observations,
    validate_messages,
)
from tradewind.operators.offsets import NEXT_OFFSET_SCHEMA, committed_positions
from tradewind.operators.places import located_cities
from tradewind.operators.readings import daily_temperatures, merge_readings
from tradewind.runtime import union_all
from tradewind.sources import storage
from tradewind.sources.tables import conform_to_schema
from tradewind.sources.topics import FileTopics

SCHEMAS = {
    "country_regions": {
        "country": "string",
        "country_name": "string",
        "topic": "string",
    },
    "city_catalog": CATALOG_SCHEMA,
    "lookup_responses": {
        "request_id": "bigint",
        "sweep_id": "bigint",
        "q": "string",
        **RESPONSE_SCHEMA,
    },
    "topic_messages": MESSAGE_SCHEMA,
    "committed_offsets": {
        **NEXT_OFFSET_SCHEMA,
        "batch_id": "bigint",
        "committed_at": "timestamp_ntz",
    },
    "weather_southeast": stored_schema(MEASURE_TYPE[SOUTHEAST_ASIA]),
    "weather_east": stored_schema(MEASURE_TYPE[EAST_ASIA]),
    "supplied_readings": {"entry_id": "bigint", "topic": "string", **reading_schema()},
}
WEATHER_TABLE_BY_TOPIC = {
    SOUTHEAST_ASIA: "weather_southeast",
    EAST_ASIA: "weather_east",
}

_MAX_COUNTRY_CODES = 26 * 26
_MIN_BYTES_PER_TASK = 256 << 10
_MIN_SPLIT_BYTES = 4 << 20


class Dataset:
    """Read-only access to the tables in `folder`, with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(self.path(name))

    @cached_property
    def countries(self) -> Countries:
        """Country names and topic routing, inlined as literals in query plans to avoid a join."""
        rows = self.table("country_regions").take(_MAX_COUNTRY_CODES + 1)
        if len(rows) > _MAX_COUNTRY_CODES:
            raise ValueError(
                "country_regions has more rows than there are two-letter country codes."
            )
        return [Country(*row) for row in rows]

    def lookups(self) -> DataFrame:
        """Return the lookup log with each response classified by outcome."""
        return classify_responses(self._spread("lookup_responses", ["request_id"]))

    def located_cities(self) -> DataFrame:
        return located_cities(self.table("city_catalog"), self.countries)

    def topics(self) -> FileTopics:
        """Expose the retained messages as file-backed topics."""
        return FileTopics(
            self.spark,
            self.path("topic_messages"),
            tasks=self.json_tasks("topic_messages"),
        )

    def committed_positions(self) -> DataFrame:
        return committed_positions(
            self.table("committed_offsets").filter(col("topic").isin(TOPICS))
        )

    def json_tasks(self, name: str) -> int | None:
        """Return the partition count for JSON processing, or None if the scan has enough parallelism.

        JSON processing costs far more than a scan, so repartitioning pays off for a table with very few row groups.
        For a large table, the shuffle is not worthwhile.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        files = self.table(name).inputFiles()
        if len(files) >= num_cores:
            return None
        size_bytes = storage.size_in_bytes(self.spark, self.path(name))
        num_splits = len(files) + size_bytes // _MIN_SPLIT_BYTES
        scan_tasks = min(
            num_splits,
            sum(storage.count_row_groups(self.spark, file) for file in files),
        )
        target_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
        return target_tasks if target_tasks > 1.5 * scan_tasks else None

    def _spread(self, name: str, unique_key: Sequence[str]) -> DataFrame:
        num_partitions = self.json_tasks(name)
        return (
            self.table(name).repartition(num_partitions, *unique_key)
            if num_partitions
            else self.table(name)
        )

    def all_messages(self) -> DataFrame:
        """Return retained messages from all topics, repartitioned if needed for parallel parsing."""
        return self._spread("topic_messages", POSITION_COLUMNS)

    def messages(self) -> DataFrame:
        """Return retained messages from the two regional topics."""
        return self.all_messages().filter(col("topic").isin(TOPICS))

    def checked_messages(self, layout: Layout = OBSERVATION_LAYOUT) -> DataFrame:
        return validate_messages(self.messages(), self.countries, layout)

    def observations(self, layout: Layout = OBSERVATION_LAYOUT) -> DataFrame:
        return select_valid_observations(self.checked_messages(layout))

    def stored(self, topic: str, for_json: bool = False) -> DataFrame:
        """Read the regional weather table for `topic`."""
        return (
            self._spread(WEATHER_TABLE_BY_TOPIC[topic], ["id"])
            if for_json
            else self.table(WEATHER_TABLE_BY_TOPIC[topic])
        )

    def stored_rows(self, for_json: bool = False) -> DataFrame:
        """Union both weather tables, adding a `topic` column and casting measurements to double."""
        return union_all(
            conform_to_schema(self.stored(topic, for_json), stored_schema()).select(
                lit(topic).alias("topic"), "*"
            )
            for topic in TOPICS
        )

    def stored_by_precision(self) -> list[DataFrame]:
        """Return both weather tables, higher precision first. The first takes precedence for duplicate readings."""
        return [self.stored(EAST_ASIA), self.stored(SOUTHEAST_ASIA)]

    def readings(self, *measures_to_check: str) -> DataFrame:
        """Deduplicate readings by city and time, then keep those where the given measurements are plausible."""
        readings_df = merge_readings(self.stored_by_precision())
        return (
            readings_df.filter(is_plausible(*measures_to_check))
            if measures_to_check
            else readings_df
        )

    def daily_temperatures(self) -> DataFrame:
        """Aggregate plausible stored temperatures by city and day."""
        return daily_temperatures(self.readings("temperature"))
