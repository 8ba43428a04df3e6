"""Tests that the approximate reports match exact results within their error bounds."""

from datetime import timedelta

import pytest

from tests.support import assert_rows_equal, run_sql
from tradewind.functions.measures import PLAUSIBLE_RANGE
from tradewind.plans.messages.delivery import DELAY_PERCENTILES, approx_delivery_delays
from tradewind.plans.weather import sketches
from tradewind.registry import expected_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, datasets):
    return datasets[request.param]


def assert_percentiles(row, quantiles, values, rank_error):
    for column, quantile in quantiles.items():
        assert (values == row[column]).any()
        assert (values < row[column]).mean() <= quantile + rank_error and (
            values <= row[column]
        ).mean() >= quantile - rank_error


def test_active_cities(spark, folder):
    stored_pdf = run_sql(expected_sql("stored_rows"), folder).to_pandas()
    stored_pdf["day"] = stored_pdf.time.dt.date
    report = sketches.approx_active_cities(spark, folder).collect()
    rows_by_country = dict(list(stored_pdf.groupby("country")))
    assert_rows_equal(
        [row[:3] for row in report],
        [(*key, len(rows)) for key, rows in stored_pdf.groupby(["country", "day"])],
    )
    for row in report:
        rows = rows_by_country[row.country]
        for approx_count, window_days in [(row.cities_day, 1), (row.cities_week, 7)]:
            exact_count = rows.city_name[
                rows.day.between(row.day - timedelta(window_days - 1), row.day)
            ].nunique()
            assert approx_count == pytest.approx(exact_count, rel=0.05, abs=2)


def test_active_cities_at_high_cardinality(spark):
    time_expr = "timestampadd(DAY, id % 2, TIMESTAMP_NTZ '2025-07-01') AS time"
    readings_df = spark.range(300_000).selectExpr(
        "'X' AS country", "string(id % 200001) AS city_name", time_expr
    )
    second_day = sketches.count_active_cities(readings_df).orderBy("day").collect()[1]
    assert (second_day.cities_day, second_day.cities_week) == pytest.approx(
        (150_000, 200_001), rel=0.03
    )


def test_weather_percentiles(spark, folder):
    groups = {
        (country, measure): rows[measure][rows[measure].between(*bounds)]
        for country, rows in run_sql(expected_sql("pooled_readings"), folder)
        .to_pandas()
        .groupby("country")
        for measure, bounds in PLAUSIBLE_RANGE.items()
    }
    report = sketches.approx_weather_percentiles(spark, folder).collect()
    assert_rows_equal(
        [row[:3] for row in report],
        [(*key, len(values)) for key, values in groups.items() if len(values)],
    )
    for row in report:
        assert_percentiles(row, sketches.RANGE_PERCENTILES, groups[row[:2]], 0.01)


def test_delivery_delays(spark, folder):
    observations = run_sql(expected_sql("observations"), folder).to_pandas()
    groups = dict(
        list(
            observations.groupby(["topic", observations.sent_at.dt.date]).delay_seconds
        )
    )
    report = approx_delivery_delays(spark, folder).collect()
    assert_rows_equal(
        [row[:4] for row in report],
        [(*key, len(delays), int(delays.max())) for key, delays in groups.items()],
    )
    for row in report:
        assert_percentiles(row, DELAY_PERCENTILES, groups[row[:2]], 0.002)
