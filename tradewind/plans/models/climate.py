"""Per-city climate models: daily temperature cycle fitting and climate zone clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    covar_pop,
    lit,
    sin,
    stddev_pop,
    struct,
)

from tradewind.dataset import Dataset
from tradewind.functions.times import time_of_day_radians
from tradewind.model import CITY_KEY, MEASURES
from tradewind.runtime import materialise

# A standard deviation below this is floating-point error in the means, not real variation between cities.
_VARIANCE_EPSILON = 1e-12


def fit_daily_cycles(
    readings: DataFrame, min_readings: int = 30, min_hours: int = 6
) -> DataFrame:
    """Fit temperature = level + a cos x + b sin x per city by least squares, where x is the time of day.

    The fit uses only means and covariances, which support partial aggregation, so a city's readings never have to
    be shuffled to a single task.
    """
    angle = time_of_day_radians("time")
    features_df = readings.withColumns(
        {"t": col("temperature"), "c": cos(angle), "s": sin(angle)}
    )
    city_stats = features_df.groupBy(*CITY_KEY).agg(
        count("*").alias("readings"),
        F.expr("bit_count(bit_or(shiftleft(1, hour(time))))").alias("hours"),
        *[avg(name).alias(f"mean_{name}") for name in "tcs"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("tt", "tc", "ts", "cc", "cs", "ss")
        ],
    )
    fitted = city_stats.filter(
        (col("readings") >= min_readings) & (col("hours") >= min_hours)
    ).withColumns(
        {
            "a": F.expr("(tc * ss - ts * cs) / (cc * ss - cs * cs)"),
            "b": F.expr("(ts * cc - tc * cs) / (cc * ss - cs * cs)"),
        }
    )
    return fitted.selectExpr(
        *CITY_KEY,
        "readings",
        "mean_t - a * mean_c - b * mean_s AS mean_level",
        "hypot(a, b) AS amplitude",
        "sqrt(greatest(tt - a * tc - b * ts, 0)) AS rmse",
    )


def assign_zones(
    readings: DataFrame, num_zones: int = 4, min_readings: int = 30, seed: int = 1
) -> DataFrame:
    """Cluster cities into zones using k-means on their standardised weather features."""
    features = {
        "mean_temperature": avg("temperature"),
        "temperature_spread": stddev_pop("temperature"),
        "mean_humidity": avg("humidity"),
        "mean_wind_speed": avg("wind_speed"),
    }
    agg_exprs = [expr.alias(name) for name, expr in features.items()]
    city_stats = readings.groupBy(*CITY_KEY).agg(
        count("*").alias("readings"), *agg_exprs
    )
    city_stats = materialise(
        city_stats.filter(col("readings") >= min_readings).drop("readings")
    )
    moment_exprs = [struct(avg(name), stddev_pop(name)) for name in features]
    city_count, *moments = city_stats.agg(count("*"), *moment_exprs).first()
    if city_count == 0:
        return city_stats.withColumn("zone", lit(0))
    standardised = [
        (col(name) - mean) / stddev if stddev > _VARIANCE_EPSILON else lit(0.0)
        for name, (mean, stddev) in zip(features, moments)
    ]
    features_df = city_stats.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(
        k=num_zones, seed=seed, maxIter=100, tol=1e-3, predictionCol="zone"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's daily temperature cycle so that readings taken at different hours can be compared."""
    return fit_daily_cycles(Dataset(spark, data_dir).readings("temperature"))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four zones with similar weather."""
    return assign_zones(Dataset(spark, data_dir).readings(*MEASURES))
