"""City geocoding from catalog coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tradewind.functions.names import name_of_code
from tradewind.model import COUNTRIES, Countries
from tradewind.operators.lookups import filter_regional_entries


def located_cities(catalog: DataFrame, countries: Countries = COUNTRIES) -> DataFrame:
    """Return regional cities with exactly one valid coordinate: `country_code`, `country`, `city_name`, `point`.

    Same-named cities at different locations in a country are excluded, because stored readings cannot distinguish them.
    """
    has_valid_coord = col("coord.lon").between(-180, 180) & col("coord.lat").between(
        -90, 90
    )
    entries = filter_regional_entries(catalog, countries).filter(has_valid_coord)
    cities = entries.groupBy("country", "name").agg(
        struct(F.min("coord.lon").alias("lon"), F.min("coord.lat").alias("lat")).alias(
            "point"
        ),
        (
            (F.min("coord.lon") == F.max("coord.lon"))
            & (F.min("coord.lat") == F.max("coord.lat"))
        ).alias("is_unique"),
    )
    return cities.filter("is_unique").select(
        col("country").alias("country_code"),
        name_of_code(col("country"), countries).alias("country"),
        col("name").alias("city_name"),
        "point",
    )
