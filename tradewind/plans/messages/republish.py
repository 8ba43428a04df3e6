"""Republishing of stored rows as messages, to repopulate a topic or bootstrap a new consumer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradewind.dataset import Dataset
from tradewind.functions.documents import OBSERVATION_LAYOUT, Field, encode_document
from tradewind.functions.measures import finite_or_null, to_kelvin
from tradewind.functions.names import country_name_to_code
from tradewind.functions.times import epoch_seconds
from tradewind.model import COUNTRIES, MEASURES, TOPICS, Countries
from tradewind.operators.observations import parse_documents
from tradewind.sources.topics import FileTopics, Topics
from tradewind.workspace import Workspace


def to_documents(stored_rows: DataFrame, countries: Countries = COUNTRIES) -> DataFrame:
    """Serialise each row to a JSON `document` in the service's response format, keeping `topic` and `id`.

    Values that cannot be represented in strict JSON or the loader's types become null.
    """
    temperature, humidity, wind_speed = (
        finite_or_null(col(measure).cast("double")) for measure in MEASURES
    )
    fields = stored_rows.withColumns(
        {
            "country_code": country_name_to_code(col("country"), countries),
            "dt": epoch_seconds("time"),
            "kelvin": to_kelvin(temperature),
            "humidity": F.round(humidity).try_cast("int"),
            "wind_speed": F.round(wind_speed, 2),
        }
    )
    return fields.select("topic", "id", encode_document().alias("document"))


def republish(
    topics: Topics, stored_rows: DataFrame, countries: Countries = COUNTRIES
) -> None:
    """Publish every row to its `topic`, with its id as the message's origin."""
    documents = to_documents(stored_rows, countries)
    topics.publish(
        documents.selectExpr("topic", "document AS value", "string(id) AS origin")
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise every stored row to the JSON document used for republishing."""
    dataset = Dataset(spark, data_dir)
    return to_documents(dataset.stored_rows(for_json=True), dataset.countries)


def republish_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both weather tables to new topics and return the messages as a consumer reads them."""
    dataset = Dataset(spark, data_dir)
    topics = FileTopics(spark, Workspace.scratch(spark).path("topics"))
    republish(topics, dataset.stored_rows(for_json=True), dataset.countries)
    consumed = parse_documents(
        topics.read(TOPICS), layout={**OBSERVATION_LAYOUT, "dt": Field("dt", "bigint")}
    )
    return consumed.select(
        "topic",
        col("origin").cast("bigint").alias("id"),
        *OBSERVATION_LAYOUT,
        col("value").cast("string").alias("document"),
    ).withColumnRenamed("city_name", "name")
