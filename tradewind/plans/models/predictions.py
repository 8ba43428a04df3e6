"""Models trained on historical data and applied to a holdout period, returning predictions alongside actuals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    cos,
    date_add,
    isnotnull,
    sin,
    unix_date,
    zeroifnull,
)

from tradewind.dataset import Dataset
from tradewind.functions.documents import OBSERVATION_LAYOUT
from tradewind.functions.measures import (
    PLAUSIBLE_RANGE,
    clamp,
    is_plausible,
    plausible_or_null,
)
from tradewind.functions.times import time_of_day_radians, timestamp_lit
from tradewind.model import CITY_KEY, MEASURES, POSITION_COLUMNS, READING_KEY
from tradewind.operators.joins import Dimension
from tradewind.plans.messages.backfill import CONDITIONS_FIELD, weather_condition_names
from tradewind.plans.models.linear import fit_least_squares, fit_logistic_regression
from tradewind.runtime import materialise

STORED_HOLD_OUT_FROM = datetime(2025, 7, 22)
MESSAGES_HOLD_OUT_FROM = datetime(2025, 8, 1)

_TRAILING_DAYS = (3, 7, 28)
_MAX_PLAUSIBLE_SWING = 10


def forecast_next_day(daily_df: DataFrame, holdout_start: date) -> DataFrame:
    """Forecast each city's daily mean temperature from its preceding days.

    A single model for all cities predicts next-day reversion towards each city's trailing means.
    """
    window = Window.partitionBy(*CITY_KEY).orderBy(unix_date("day"))
    mean = col("mean_temperature")
    features = {
        f"pull_{span}": avg(mean).over(window.rangeBetween(1 - span, 0)) - mean
        for span in _TRAILING_DAYS
    }
    df = daily_df.withColumns(
        {**features, "actual_mean": F.max(mean).over(window.rangeBetween(1, 1))}
    )
    forecast_day = date_add("day", 1).alias("day")
    df = materialise(
        df.select(
            *CITY_KEY,
            forecast_day,
            mean.alias("previous_mean"),
            "actual_mean",
            *features,
        )
    )

    train_df = df.filter((col("day") < holdout_start) & isnotnull("actual_mean"))
    predicted_change = fit_least_squares(
        train_df, list(features), col("actual_mean") - col("previous_mean")
    )
    holdout_df = df.filter(col("day") >= holdout_start)
    return holdout_df.withColumn(
        "forecast", col("previous_mean") + predicted_change
    ).drop(*features)


def estimate_humidity(readings: DataFrame, holdout_start: datetime) -> DataFrame:
    """Estimate humidity for readings where it is null or out of range, and for all holdout readings.

    The model predicts the deviation from the city's mean humidity using temperature, wind speed and time of day.
    """
    readings = materialise(
        readings.withColumns(
            {name: plausible_or_null(name) for name in ("humidity", "wind_speed")}
        )
    )
    is_training = isnotnull("humidity") & (col("time") < timestamp_lit(holdout_start))
    means = (
        readings.filter(is_training)
        .groupBy(*CITY_KEY)
        .agg(*[avg(name).alias(f"usual_{name}") for name in MEASURES])
    )
    temperature_deviation = col("temperature") - col("usual_temperature")
    features = {
        "warmer": clamp(
            temperature_deviation, -_MAX_PLAUSIBLE_SWING, _MAX_PLAUSIBLE_SWING
        ),
        "windier": zeroifnull(col("wind_speed") - col("usual_wind_speed")),
        "day_cosine": cos(time_of_day_radians("time")),
        "day_sine": sin(time_of_day_radians("time")),
    }
    df = (
        Dimension(means, CITY_KEY)
        .attach(readings)
        .withColumns({**features, "city_mean": col("usual_humidity")})
    )

    deviation = fit_least_squares(
        df.filter(is_training), list(features), col("humidity") - col("city_mean")
    )
    estimate = clamp(col("city_mean") + deviation, *PLAUSIBLE_RANGE["humidity"])
    return df.filter(~is_training).select(
        *READING_KEY, "humidity", "city_mean", estimate.alias("estimate")
    )


def score_rain(observations: DataFrame, holdout_start: datetime) -> DataFrame:
    """Train an `is_rain` classifier on the three measures and score observations sent at or after `holdout_start`."""
    df = materialise(
        observations.filter(is_plausible(*MEASURES)).select(
            *POSITION_COLUMNS, "sent_at", "is_rain", *MEASURES
        )
    )
    is_training = col("sent_at") < timestamp_lit(holdout_start)
    probability = fit_logistic_regression(
        df.filter(is_training), MEASURES, col("is_rain")
    )
    return df.filter(~is_training).select(
        *POSITION_COLUMNS, "is_rain", probability.alias("rain_probability")
    )


def next_day_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to forecast each city's next-day mean temperature and apply it to the last week."""
    return forecast_next_day(
        Dataset(spark, data_dir).daily_temperatures(), STORED_HOLD_OUT_FROM.date()
    )


def impute_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a humidity imputation model and apply it to null or out-of-range values and to the last week."""
    return estimate_humidity(
        Dataset(spark, data_dir).readings("temperature"), STORED_HOLD_OUT_FROM
    )


def rain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rain from the stored measures. Labels come from raw documents, as the tables omit weather conditions."""
    observations = Dataset(spark, data_dir).observations(
        {**OBSERVATION_LAYOUT, **CONDITIONS_FIELD}
    )
    is_rain = array_contains(weather_condition_names(), "Rain").eqNullSafe(True)
    return score_rain(
        observations.withColumn("is_rain", is_rain), MESSAGES_HOLD_OUT_FROM
    )
