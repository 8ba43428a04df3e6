"""Individual loader steps run over all retained messages, for debugging incorrect values.

Every row keeps its message's topic, partition and offset, so the outputs of different steps can be joined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from tradewind.dataset import WEATHER_TABLE_BY_TOPIC, Dataset
from tradewind.functions.documents import (
    OBSERVATION_LAYOUT,
    decode_text,
    encode_document,
)
from tradewind.functions.measures import to_celsius
from tradewind.functions.names import name_of_code
from tradewind.functions.times import from_epoch_seconds
from tradewind.model import (
    MEASURE_TYPE,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    READING_COLUMNS,
    TOPICS,
    reading_schema,
)
from tradewind.operators.observations import parse_documents
from tradewind.runtime import union_all
from tradewind.sources.tables import conform_to_schema


def _read_field(dataset: Dataset, name: str) -> DataFrame:
    return parse_documents(
        dataset.messages(), layout={name: OBSERVATION_LAYOUT[name]}
    ).select(*POSITION_COLUMNS, name)


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's payload to text."""
    messages = Dataset(spark, data_dir).table("topic_messages")
    return messages.select(*POSITION_COLUMNS, decode_text(col("value")).alias("text"))


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each regional message with the loader's schema and re-encode it as a nested JSON document."""
    parsed = parse_documents(Dataset(spark, data_dir).messages())
    return parsed.select(*POSITION_COLUMNS, encode_document().alias("document"))


def flatten_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the six nested fields of each regional message into columns, keeping the service's units."""
    return parse_documents(Dataset(spark, data_dir).messages()).select(
        *POSITION_COLUMNS, *OBSERVATION_LAYOUT
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, parse and flatten messages from all topics without dropping any rows."""
    parsed = parse_documents(Dataset(spark, data_dir).all_messages()).withColumn(
        "time", from_epoch_seconds("dt")
    )
    return parsed.select(
        *POSITION_COLUMNS,
        "city_name",
        "country_code",
        "time",
        "kelvin",
        "humidity",
        "wind_speed"
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regional message's epoch seconds and the corresponding UTC timestamp."""
    return _read_field(Dataset(spark, data_dir), "dt").withColumn(
        "time", from_epoch_seconds("dt")
    )


def country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regional message's country code and the corresponding country name."""
    dataset = Dataset(spark, data_dir)
    codes = _read_field(dataset, "country_code")
    return codes.withColumn(
        "country", name_of_code(col("country_code"), dataset.countries)
    )


def kelvin_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regional message's temperature in Kelvin and converted to Celsius."""
    return _read_field(Dataset(spark, data_dir), "kelvin").withColumn(
        "temperature", to_celsius(col("kelvin"))
    )


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regional message's required fields and the table constraint they violate, if any."""
    return (
        Dataset(spark, data_dir)
        .checked_messages()
        .select(*POSITION_COLUMNS, "city_name", "country", "time", "reason")
    )


def topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's destination table. Routing is by topic, not by country."""
    table_by_topic = create_map(
        *[lit(item) for entry in WEATHER_TABLE_BY_TOPIC.items() for item in entry]
    )
    observations = Dataset(spark, data_dir).observations()
    return observations.select(
        *POSITION_COLUMNS, "country", table_by_topic[col("topic")].alias("destination")
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each observation's measurements to the precision of its regional table."""
    observations = Dataset(spark, data_dir).observations()
    return union_all(
        conform_to_schema(
            observations.filter(col("topic") == topic),
            {**POSITION_SCHEMA, **reading_schema(MEASURE_TYPE[topic])},
        )
        for topic in TOPICS
    )


def weather_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all steps and return the normalised observations for each regional table."""
    return Dataset(spark, data_dir).observations().select("topic", *READING_COLUMNS)
