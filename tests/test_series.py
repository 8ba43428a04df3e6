"""Tests for time series operators partitioned by city and day, against plain loops over each city's full series."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, make_df
from tradewind.functions.times import DAY, HOUR
from tradewind.model import READING_KEY
from tradewind.operators import series

SCHEMA = "country string, city_name string, time timestamp_ntz, temperature double"


def make_series(seed: int, time: datetime, length: int) -> list[tuple[datetime, float]]:
    rng = Random(seed)
    readings = []
    temperature = 20.0
    for _ in range(length):
        time += timedelta(
            seconds=rng.choice(
                [0.5, 1800, HOUR, HOUR, 3 * HOUR, 4 * HOUR, 20 * HOUR, 3 * DAY]
            )
        )
        temperature = rng.choice([temperature, temperature, float(rng.randint(18, 22))])
        readings.append((time, temperature))
    return readings


SERIES = {
    "over a change of clocks": make_series(1, datetime(2025, 3, 7), 150),
    "over the start of 1970": make_series(2, datetime(1969, 12, 25), 80),
    "alone": make_series(3, datetime(2025, 7, 1), 1),
}
ROWS = [
    ("X", city, *reading) for city, readings in SERIES.items() for reading in readings
]


@pytest.fixture
def readings(spark):
    return make_df(spark, SCHEMA, Random(4).sample(ROWS, len(ROWS)))


def get_temperatures_with_age(city: str, as_of: datetime) -> list[tuple[float, float]]:
    """Return the city's readings in time order as (seconds before `as_of`, temperature) pairs."""
    return [
        ((as_of - reading_time).total_seconds(), temperature)
        for reading_time, temperature in SERIES[city]
    ]


@pytest.mark.parametrize("reach", [HOUR, 20 * HOUR])
def test_finds_neighbours_within_max_gap(readings, reach):
    expected = []
    for *key, time, _ in ROWS:
        earlier = [None] + [
            value
            for age, value in get_temperatures_with_age(key[1], time)
            if 0 < age <= reach
        ]
        later = [
            value
            for age, value in get_temperatures_with_age(key[1], time)
            if -reach <= age < 0
        ] + [None]
        expected.append((*key, time, earlier[-1], later[0]))
    result_df = series.with_neighbours(readings, reach)
    assert_rows_equal(
        result_df.selectExpr(
            *READING_KEY, "previous.temperature AS a", "next.temperature AS b"
        ),
        expected,
    )


@pytest.mark.parametrize("width", [4 * HOUR, DAY])
def test_rolling_stats_exclude_window_lower_bound(readings, width):
    expected = []
    for row in ROWS:
        values = [
            value
            for age, value in get_temperatures_with_age(*row[1:3])
            if 0 <= age < width
        ]
        expected.append((*row, len(values), fmean(values), min(values), max(values)))
    result_df = series.with_rolling_stats(readings, width)
    assert_rows_equal(
        result_df.select(*READING_KEY, "temperature", "trailing.*"), expected
    )


def test_preceding_max_includes_window_lower_bound(readings):
    highs = [
        max(
            (
                value
                for age, value in get_temperatures_with_age(*row[1:3])
                if 0 < age <= 4 * HOUR
            ),
            default=None,
        )
        for row in ROWS
    ]
    assert_rows_equal(
        series.with_preceding_max(readings, 4 * HOUR),
        [(*row, high) for row, high in zip(ROWS, highs)],
    )


def test_nearest_in_time_prefers_earlier_reading_on_tie(spark, readings):
    lookup_keys = {
        (*key, time + timedelta(seconds=shift))
        for *key, time, _ in ROWS
        for shift in (0, 1800, -5400, 5401)
    }
    expected = []
    for *key, time in lookup_keys:
        candidates = [
            (abs(age), -age, value)
            for age, value in get_temperatures_with_age(key[1], time)
            if abs(age) <= 5400
        ]
        expected.append((*key, time, min(candidates, default=[None])[-1]))
    result_df = series.nearest_in_time(
        make_df(spark, SCHEMA, [(*lookup_key, None) for lookup_key in lookup_keys]),
        readings,
        5400,
    )
    assert_rows_equal(result_df.select(*READING_KEY, "nearest.temperature"), expected)


@pytest.mark.parametrize("min_readings", [1, 4])
def test_runs_span_day_boundaries_and_gaps(readings, min_readings):
    expected = []
    for city, city_readings in SERIES.items():
        runs = [
            (value, [time for time, _ in run])
            for value, run in groupby(city_readings, key=lambda reading: reading[1])
        ]
        next_times = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (city, value, times[0], times[-1], len(times), next_time)
            for (value, times), next_time in zip(runs, next_times)
            if len(times) >= min_readings
        ]
    result_df = series.find_runs(
        readings, col("temperature"), col("readings") >= min_readings
    )
    assert_rows_equal(
        result_df.select(
            "city_name", "state", "first_time", "last_time", "readings", "next_time"
        ),
        expected,
    )
