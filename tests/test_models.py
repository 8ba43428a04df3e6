"""Tests for the models: agreement with NumPy, holdout accuracy and data leakage from the holdout period."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_rows_equal, time_at, make_df, run_sql
from tradewind.dataset import Dataset
from tradewind.functions.measures import PLAUSIBLE_RANGE
from tradewind.functions.times import timestamp_lit
from tradewind.model import CITY_KEY, POSITION_SCHEMA, READING_KEY, reading_schema
from tradewind.plans.models import climate, faults, predictions
from tradewind.plans.models.predictions import (
    MESSAGES_HOLD_OUT_FROM,
    STORED_HOLD_OUT_FROM,
)
from tradewind.registry import expected_sql

FEATURES = [
    "mean_temperature",
    "temperature_spread",
    "mean_humidity",
    "mean_wind_speed",
]


def run_expected_sql(query_name: str, folder: str) -> pd.DataFrame:
    return run_sql(expected_sql(query_name), folder).to_pandas()


def filter_plausible(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[
        np.all(
            [
                pdf[measure].between(*bounds)
                for measure, bounds in PLAUSIBLE_RANGE.items()
            ],
            axis=0,
        )
    ]


def error(predicted: pd.Series, actual: pd.Series) -> float:
    return ((predicted - actual) ** 2).mean() ** 0.5


@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_daily_cycle_fit_matches_numpy_least_squares(spark, datasets, dataset):
    expected = []
    for city, readings in run_expected_sql(
        "plausible_readings", datasets[dataset]
    ).groupby(CITY_KEY):
        if len(readings) >= 30 and readings.time.dt.hour.nunique() >= 6:
            angle = (
                2
                * np.pi
                * (readings.time - readings.time.dt.floor("D")).dt.total_seconds()
                / 86_400
            )
            design_matrix = np.column_stack(
                [np.ones(len(angle)), np.cos(angle), np.sin(angle)]
            )
            intercept, *harmonic_weights = weights = np.linalg.lstsq(
                design_matrix, readings.temperature
            )[0]
            expected.append(
                (
                    *city,
                    len(angle),
                    intercept,
                    np.hypot(*harmonic_weights),
                    error(design_matrix @ weights, readings.temperature),
                )
            )
    assert_rows_equal(climate.daily_cycle_fit(spark, datasets[dataset]), expected)


@pytest.mark.parametrize(
    ("dataset", "unexplained_share"), [("sample", 0.5), ("odd", 0.8)]
)
def test_climate_zones_have_low_within_cluster_variance(
    spark, datasets, dataset, unexplained_share
):
    zones = climate.climate_zones(spark, datasets[dataset]).toArrow()
    expected_profiles = [
        (
            *city,
            readings.temperature.mean(),
            readings.temperature.std(ddof=0),
            readings.humidity.mean(),
            readings.wind_speed.mean(),
        )
        for city, readings in filter_plausible(
            run_expected_sql("pooled_readings", datasets[dataset])
        ).groupby(CITY_KEY)
        if len(readings) >= 30
    ]
    assert_rows_equal(zones.drop_columns("zone"), expected_profiles)

    features = zones.to_pandas()[FEATURES]
    labels = zones["zone"].to_numpy()
    scaled = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    squared_distances = np.column_stack(
        [((scaled - scaled[labels == zone].mean(0)) ** 2).sum(1) for zone in range(4)]
    )
    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        np.choose(labels, squared_distances.T).sum()
        <= unexplained_share * (scaled**2).sum()
    )


def test_four_distinct_profiles_get_separate_zones_despite_imbalance(spark):
    temperatures = [20.0] * 40 + [20.5, 21.0, 35.0]
    rows = [
        (str(city), "X", time_at(), value, 50.0, 2.0)
        for city, value in enumerate(temperatures)
    ] * 2
    zones_df = climate.assign_zones(
        make_df(spark, reading_schema(), rows), min_readings=2
    )
    assert sorted(
        zone
        for _, zone in zones_df.select("mean_temperature", "zone").distinct().collect()
    ) == [0, 1, 2, 3]


@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_forecast_covers_holdout_and_beats_persistence_baseline(
    spark, datasets, dataset
):
    daily_pdf = run_expected_sql("daily_temperatures", datasets[dataset])
    means = {
        (row.country, row.city_name, row.day): row.mean_temperature
        for row in daily_pdf.itertuples()
    }
    lagged_means = {
        (*city, day + pd.Timedelta(days=1)): mean
        for (*city, day), mean in means.items()
    }
    expected = [
        (*key, lagged_means[key], means.get(key))
        for key in lagged_means
        if key[2] >= STORED_HOLD_OUT_FROM.date()
    ]
    forecasts = predictions.next_day_temperature_forecast(
        spark, datasets[dataset]
    ).toArrow()
    assert_rows_equal(forecasts.drop_columns("forecast"), expected)
    result_pdf = forecasts.to_pandas()
    assert np.isfinite(result_pdf.forecast).all()
    assert error(result_pdf.forecast, result_pdf.actual_mean) <= 0.95 * error(
        result_pdf.previous_mean, result_pdf.actual_mean
    )


def test_forecast_has_no_leakage_from_target_day(spark, datasets):
    daily_df = Dataset(spark, datasets["odd"]).daily_temperatures()
    target_day = time_at(days=23).date()
    masked_df = daily_df.withColumn(
        "mean_temperature",
        when(col("day") < target_day, col("mean_temperature")).otherwise(0.0),
    )
    forecasts = [
        predictions.forecast_next_day(df, STORED_HOLD_OUT_FROM.date())
        for df in (daily_df, masked_df)
    ]
    assert_rows_equal(
        *[df.where(col("day") <= target_day).drop("actual_mean") for df in forecasts]
    )


def test_humidity_imputation_covers_gaps_and_holdout_and_beats_city_mean(
    spark, datasets
):
    readings = run_expected_sql("plausible_readings", datasets["sample"])
    is_training = readings.humidity.between(0, 100) & (
        readings.time < STORED_HOLD_OUT_FROM
    )
    city_means = (
        readings[is_training].groupby(CITY_KEY).humidity.mean().rename("city_mean")
    )
    expected = readings[~is_training].join(city_means, CITY_KEY, "inner")[
        [*READING_KEY, "city_mean"]
    ]
    result_pdf = (
        predictions.impute_humidity(spark, datasets["sample"]).toArrow().to_pandas()
    )
    assert_rows_equal(
        result_pdf[expected.columns].itertuples(index=False),
        expected.itertuples(index=False),
    )
    assert result_pdf.estimate.between(0, 100).all()
    assert error(result_pdf.estimate, result_pdf.humidity) <= 0.85 * error(
        result_pdf.city_mean, result_pdf.humidity
    )


def test_humidity_imputation_has_no_leakage_from_holdout(spark, datasets):
    readings_df = Dataset(spark, datasets["odd"]).readings("temperature")
    masked_df = readings_df.withColumn(
        "humidity",
        when(col("time") < timestamp_lit(STORED_HOLD_OUT_FROM), col("humidity")),
    )
    estimates = [
        predictions.estimate_humidity(df, STORED_HOLD_OUT_FROM)
        for df in (readings_df, masked_df)
    ]
    assert_rows_equal(*[df.drop("humidity") for df in estimates])


def test_rain_classifier_meets_minimum_auc_on_holdout(spark, datasets):
    observations = filter_plausible(
        run_expected_sql("observations", datasets["sample"])
    )
    holdout_pdf = observations[observations.sent_at >= MESSAGES_HOLD_OUT_FROM]
    scores = predictions.rain_classifier(spark, datasets["sample"]).toArrow()
    expected = [
        (row.topic, row.partition_no, row.msg_offset, '"Rain"' in row.doc)
        for row in holdout_pdf.itertuples()
    ]
    assert_rows_equal(scores.drop_columns("rain_probability"), expected)
    result_pdf = scores.to_pandas()
    rain_scores, dry_scores = (
        result_pdf.rain_probability[result_pdf.is_rain == label].to_numpy()
        for label in (True, False)
    )
    assert result_pdf.rain_probability.between(0, 1).all()
    assert (1 + np.sign(rain_scores[:, None] - dry_scores).mean()) / 2 >= 0.75


def test_rain_probability_is_zero_without_positive_training_labels(spark):
    schema = {
        **POSITION_SCHEMA,
        "sent_at": "timestamp_ntz",
        "is_rain": "boolean",
        **reading_schema(),
    }
    rows = [
        ("t", 0, day, time_at(days=day), False, "a", "X", time_at(), 20.0, 50.0, 1.0)
        for day in range(4)
    ]
    scores_df = predictions.score_rain(make_df(spark, schema, rows), time_at(days=3))
    assert_rows_equal(scores_df.select("rain_probability"), [(0.0,)])


def test_faulty_feeds_rank_first_with_their_symptom(spark):
    def make_feed(
        city,
        temperature_fn=lambda step: 20.0 + step % 8,
        wind_speed=2.0,
        interval_hours=3,
    ):
        return [
            (
                city,
                "X",
                time_at(hours=interval_hours * step),
                temperature_fn(step),
                60.0,
                wind_speed,
            )
            for step in range(40)
        ]

    faulty_feeds = {
        "stuck": make_feed("stuck", lambda step: 20.0),
        "jumping": make_feed("jumping", lambda step: 10.0 + 20 * (step % 2)),
        "impossible": make_feed("impossible", wind_speed=999.9),
        "incomplete": make_feed("incomplete", wind_speed=None),
        "interrupted": make_feed("interrupted", interval_hours=13),
        "repeated": 2 * make_feed("repeated"),
    }
    healthy_feeds = [make_feed(f"healthy {index}") for index in range(20)]
    scores = faults.score_feeds(
        make_df(
            spark, reading_schema(), sum([*faulty_feeds.values(), *healthy_feeds], [])
        )
    ).collect()
    assert sorted(row.rank_no for row in scores) == list(range(1, 27))
    assert {row.city_name: row.main_symptom for row in scores if row.rank_no <= 6} == {
        name: name for name in faulty_feeds
    }
    assert all(row.score == 0 for row in scores if row.rank_no > 6)
