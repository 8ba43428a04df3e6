"""Data quality checks for the weather tables. Inputs are all stored rows with their `topic`, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    min_by,
    struct,
)

from tradewind.dataset import Dataset
from tradewind.functions.measures import is_plausible
from tradewind.functions.names import folded_name, country_name_to_topic
from tradewind.functions.times import to_date
from tradewind.model import CITY_KEY, COUNTRIES, READING_KEY, Countries
from tradewind.operators.joins import with_group_aggregates
from tradewind.runtime import materialise

_SHORT_NAMES = {
    "temperature": "temperature",
    "humidity": "humidity",
    "wind_speed": "wind",
}


def quality_by_day(stored_rows: DataFrame) -> DataFrame:
    """Count rows, cities, duplicates, and null and out-of-range measurements per topic, country and day."""
    checks = {
        f"null_{suffix}": isnull(measure) for measure, suffix in _SHORT_NAMES.items()
    }
    checks |= {
        f"bad_{suffix}": ~is_plausible(measure)
        for measure, suffix in _SHORT_NAMES.items()
    }
    readings = stored_rows.groupBy("topic", *READING_KEY).agg(
        count("*").alias("copies"),
        *[count_if(condition).alias(name) for name, condition in checks.items()],
    )
    return readings.groupBy("topic", "country", to_date("time").alias("day")).agg(
        F.sum("copies").alias("row_count"),
        count_distinct("city_name").alias("cities"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *[F.sum(name).alias(name) for name in checks],
    )


def find_misrouted_cities(
    stored_rows: DataFrame, countries: Countries = COUNTRIES
) -> DataFrame:
    """Find cities stored in the wrong region for their country. Routing is based on the country in the request."""
    df = stored_rows.withColumn(
        "expected_topic", country_name_to_topic(col("country"), countries)
    )
    misrouted_by_city = df.filter("NOT expected_topic <=> topic").groupBy(
        "topic", *CITY_KEY, "expected_topic"
    )
    return misrouted_by_city.agg(
        count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def find_spelling_variants(stored_rows: DataFrame) -> DataFrame:
    """Find city names that differ only in accents, case or spaces, and map each to the most frequent spelling."""
    spellings = stored_rows.groupBy(*CITY_KEY).agg(count("*").alias("row_count"))
    spellings = materialise(
        spellings.withColumn("folded", folded_name(col("city_name")))
    ).filter("folded != ''")
    canonical_name = min_by("city_name", struct(-col("row_count"), "city_name")).alias(
        "usual_name"
    )
    grouped = with_group_aggregates(
        spellings, ["country", "folded"], canonical_name, count("*").alias("spellings")
    )
    return grouped.filter("spellings > 1").select(
        *CITY_KEY, "usual_name", "row_count", "spellings"
    )


def destination_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily data quality report for the weather tables: duplicates, nulls and out-of-range values."""
    return quality_by_day(Dataset(spark, data_dir).stored_rows())


def misrouted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities stored in the wrong region for their country."""
    dataset = Dataset(spark, data_dir)
    return find_misrouted_cities(dataset.stored_rows(), dataset.countries)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variants that fragment a city's history, each mapped to its most frequent spelling."""
    return find_spelling_variants(Dataset(spark, data_dir).stored_rows())
