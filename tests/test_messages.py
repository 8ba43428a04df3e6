"""Tests for queries that return or profile JSON, using Python's JSON parser as the reference."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, messages, to_sorted_rows, run_sql
from tradewind.model import COUNTRIES, POSITION_COLUMNS, TOPICS
from tradewind.operators.json_paths import profile_json_paths_by_day
from tradewind.plans.end_to_end import catalog_to_tables
from tradewind.plans.messages import drift, republish, steps
from tradewind.registry import expected_sql

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "decimal",
}


@pytest.fixture(params=["sample", "odd"])
def folder(request, datasets):
    return datasets[request.param]


def retained(folder):
    return pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()


def parse_required_fields(text):
    document = json.loads(text)
    assert document.keys() == {"name", "sys", "dt", "main", "wind"}
    sys_fields = document["sys"]
    main_fields = document["main"]
    wind_fields = document["wind"]
    return (
        document["name"],
        sys_fields["country"],
        document["dt"],
        main_fields["temp"],
        main_fields["humidity"],
        wind_fields["speed"],
    )


def round_half_up(value, decimals, offset=0):
    if value is None or not math.isfinite(value):
        return None
    rounded = Decimal(repr(value + offset)).quantize(
        Decimal(10) ** -decimals, ROUND_HALF_UP
    )
    return float(rounded) if decimals else int(rounded)


def walk_json(value, path="$"):
    yield path, JSON_TYPES.get(type(value), "null")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_json(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from walk_json(element, f"{path}[]")


def test_payload_decode_matches_python_utf8_decoding(spark, folder):
    expected = [
        (
            *map(message.get, POSITION_COLUMNS),
            (
                None
                if message["value"] is None
                else message["value"].decode(errors="replace")
            ),
        )
        for message in retained(folder)
    ]
    assert_rows_equal(steps.payload_decode(spark, folder), expected)


def test_json_parse_keeps_required_fields(spark, folder):
    parsed_rows = [
        (*position, *parse_required_fields(text))
        for *position, text in to_sorted_rows(steps.json_parse(spark, folder))
    ]
    normalised_rows = [
        [float(value) if value in ("NaN", "Infinity") else value for value in row]
        for row in parsed_rows
    ]
    assert_rows_equal(
        normalised_rows,
        to_sorted_rows(run_sql(expected_sql("flatten_observation"), folder)),
    )


def test_stored_rows_are_republished_in_source_api_units(spark, folder):
    country_codes = {country.name: country.code for country in COUNTRIES}
    expected = []
    for *key, name, country, time, temperature, humidity, wind in to_sorted_rows(
        run_sql(expected_sql("stored_rows"), folder)
    ):
        measures = (
            round_half_up(temperature, 2, offset=273.15),
            round_half_up(humidity, 0),
            round_half_up(wind, 2),
        )
        epoch_seconds = (time - datetime(1970, 1, 1)) // timedelta(seconds=1)
        expected.append(
            (*key, name, country_codes.get(country, country), epoch_seconds, *measures)
        )
    published_rows = to_sorted_rows(republish.republish_stored_rows(spark, folder))
    assert_rows_equal([row[:-1] for row in published_rows], expected)
    for rows in (published_rows, to_sorted_rows(republish.json_encode(spark, folder))):
        assert_rows_equal(
            [(*row[:2], *parse_required_fields(row[-1])) for row in rows], expected
        )


def test_schema_drift_counts_each_node_once_per_message(spark, folder):
    sent_times_by_key = defaultdict(list)
    for message in retained(folder):
        try:
            nodes = set(
                walk_json(
                    json.loads((message["value"] or b"").decode(), parse_constant=int)
                )
            )
        except ValueError:
            nodes = {("$", "unreadable")}
        for node in nodes if message["topic"] in TOPICS else []:
            sent_times_by_key[message["sent_at"].date(), *node].append(
                message["sent_at"]
            )
    expected = [
        (*key, len(times), min(times)) for key, times in sent_times_by_key.items()
    ]
    assert_rows_equal(drift.document_schema_drift(spark, folder), expected)


def test_schema_drift_infers_types_from_literal_syntax(spark):
    values = [
        b'{"a": [1, 1e2, -0], "": {"b.c": 70.0}}',
        b'{"a": {"b": 1, "b": 1}}',
        b"9" * 5000,
    ]
    expected = [
        ("$", "object"),
        ("$", "unreadable"),
        ("$", "integer"),
        ("$.", "object"),
        ("$..b.c", "decimal"),
    ]
    expected += [("$.a", "array"), ("$.a[]", "integer"), ("$.a[]", "decimal")]
    assert_rows_equal(
        profile_json_paths_by_day(messages(spark, values)).select("path", "json_type"),
        expected,
    )


def test_schema_drift_handles_deeply_nested_json(spark):
    paths_df = profile_json_paths_by_day(
        messages(spark, [b"[" * 1500 + b"]" * 1500])
    ).select("path", "json_type")
    assert_rows_equal(
        paths_df, [("$" + "[]" * depth, "array") for depth in range(1500)]
    )


def test_schema_drift_reports_malformed_json_as_unreadable(spark):
    payloads = [
        "01",
        "1.",
        "-",
        "1e",
        "[1,]",
        "[1 2]",
        "{",
        '{"a"}',
        '{"a":1,}',
        "{1:2}",
        '"a\nb"',
        r'"\x"',
        '"a',
        "[}",
    ]
    payloads += [
        '{"a":1,"\\u0061":2}',
        "[] []",
        "tru",
        "NaN",
        '["a":1]',
        "\x0c1",
        ",",
        '{"a":',
    ]
    drift_df = profile_json_paths_by_day(
        messages(spark, [*map(str.encode, payloads), b'"\xff"', None])
    )
    assert_rows_equal(
        drift_df.select("path", "json_type", "messages"),
        [("$", "unreadable", len(payloads) + 2)],
    )
