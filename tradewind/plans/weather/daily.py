"""Daily weather reports by city. Input `readings` are combined and deduplicated to one row per city and time.

Window functions run over daily aggregates, so partition size is bounded by the number of days regardless of how
often a city reports.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from tradewind.dataset import Dataset
from tradewind.functions.measures import apparent_temperature, plausible_or_null
from tradewind.functions.names import country_name_to_topic
from tradewind.functions.times import to_date
from tradewind.model import CITY_KEY, CITY_DAY_KEY, COUNTRIES, MEASURES, Countries

# Tolerance added to difference thresholds so that float32 rounding in storage cannot push a value over them.
STORAGE_TOLERANCE = 0.00001


def summarise_days(readings: DataFrame) -> DataFrame:
    """Compute temperature statistics, mean humidity and max wind per city and day, ignoring out-of-range values."""
    cleaned = readings.withColumns(
        {measure: plausible_or_null(measure) for measure in MEASURES}
    )
    hottest_sort_key = when(
        isnotnull("temperature"), struct(-col("temperature"), "time")
    )
    return cleaned.groupBy(*CITY_KEY, to_date("time").alias("day")).agg(
        count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("temperature").alias("mean_temperature"),
        avg("humidity").alias("mean_humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.min(hottest_sort_key)["time"].alias("hottest_at"),
    )


def roll_up(daily_df: DataFrame, countries: Countries = COUNTRIES) -> DataFrame:
    """Roll up daily temperatures to country-day, country, region and total levels, weighting city-days equally.

    Higher levels are aggregated from one row per city, which avoids a distinct count of cities.
    """
    region = coalesce(country_name_to_topic(col("country"), countries), lit("other"))
    city_days = daily_df.withColumns({"region": region, "city_days": lit(1)})
    agg_exprs = [
        count("*").alias("cities"),
        F.sum("city_days").alias("city_days"),
        F.sum("readings").alias("readings"),
        (F.sum(col("mean_temperature") * col("city_days")) / F.sum("city_days")).alias(
            "mean_temperature"
        ),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    ]
    level = (
        when(isnull("region"), "total")
        .when(isnull("country"), "region")
        .otherwise("country")
    )
    by_day = city_days.groupBy(
        lit("country_day").alias("level"), "region", "country", "day"
    ).agg(*agg_exprs)
    rollup_df = (
        city_days.groupBy("region", *CITY_KEY)
        .agg(*agg_exprs)
        .rollup("region", "country")
        .agg(*agg_exprs)
    )
    return by_day.unionByName(
        rollup_df.withColumn("level", level), allowMissingColumns=True
    )


def rank_hottest(daily_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` hottest cities per country and day. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy("country", "day").orderBy(
        desc("max_temperature"), "city_name"
    )
    rounded = daily_df.withColumn("max_temperature", F.round("max_temperature", 2))
    ranked = rounded.withColumn("rank_no", row_number().over(window)).filter(
        col("rank_no") <= top_n
    )
    return ranked.select("country", "day", "rank_no", "city_name", "max_temperature")


def find_anomalies(
    daily_df: DataFrame, threshold: float = 3, baseline_days: int = 7, min_days: int = 4
) -> DataFrame:
    """Find days whose mean temperature deviates from the city's trailing mean by more than `threshold` degrees."""
    baseline_window = (
        Window.partitionBy(*CITY_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    df = daily_df.select(
        *CITY_DAY_KEY,
        "mean_temperature",
        avg("mean_temperature").over(baseline_window).alias("baseline"),
        count("*").over(baseline_window).cast("int").alias("baseline_days"),
    )
    deviation = col("mean_temperature") - col("baseline")
    anomalies = df.filter(
        (col("baseline_days") >= min_days)
        & (F.abs(deviation) > threshold + STORAGE_TOLERANCE)
    )
    return anomalies.withColumn(
        "direction", when(deviation > 0, "warm").otherwise("cold")
    )


def find_heat_spells(
    daily_df: DataFrame, threshold: float = 35, min_days: int = 3
) -> DataFrame:
    """Find each city's runs of consecutive hot days. A day without readings ends a run."""
    hot_days = daily_df.filter(col("max_temperature") >= threshold)
    spell_id = unix_date("day") - row_number().over(
        Window.partitionBy(*CITY_KEY).orderBy("day")
    )
    spells = hot_days.withColumn("spell", spell_id).groupBy(*CITY_KEY, "spell")
    spells = spells.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").cast("int").alias("hot_days"),
        F.max("max_temperature").alias("peak_temperature"),
    )
    return spells.filter(col("hot_days") >= min_days).drop("spell")


def count_heat_stress(readings: DataFrame, threshold: float = 40) -> DataFrame:
    """Count the cities whose maximum apparent temperature reached `threshold`, per country and day."""
    apparent = apparent_temperature(*map(col, MEASURES))
    city_days = readings.groupBy(*CITY_KEY, to_date("time").alias("day")).agg(
        F.max(apparent).alias("apparent")
    )
    return city_days.groupBy("country", "day").agg(
        count("*").alias("cities"),
        count_if(col("apparent") >= threshold).alias("stressed_cities"),
        F.max("apparent").alias("max_apparent"),
    )


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily min, max and mean temperature, mean humidity and max wind speed."""
    return summarise_days(Dataset(spark, data_dir).readings())


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by country, region and overall, without overweighting frequently polled cities."""
    dataset = Dataset(spark, data_dir)
    return roll_up(dataset.daily_temperatures(), dataset.countries)


def hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest cities per country and day."""
    return rank_hottest(Dataset(spark, data_dir).daily_temperatures())


def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city was more than three degrees warmer or colder than in the preceding week."""
    return find_anomalies(Dataset(spark, data_dir).daily_temperatures())


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's heat waves: three or more consecutive days that reach 35 degrees."""
    return find_heat_spells(Dataset(spark, data_dir).daily_temperatures())


def heat_stress_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities under heat stress per country and day, based on apparent temperature."""
    return count_heat_stress(Dataset(spark, data_dir).readings(*MEASURES))
