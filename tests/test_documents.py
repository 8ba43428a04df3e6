"""Tests for message parsing, conversion and validation. The malformed documents are synthetic."""

import json
import math
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import START, assert_rows_equal, document, make_df, messages
from tradewind.functions.documents import (
    OBSERVATION_LAYOUT,
    Field,
    decode_text,
    encode_document,
    is_json_value,
)
from tradewind.functions.measures import to_celsius
from tradewind.functions.names import code_of_key, folded_name, lookup_key, name_of_code
from tradewind.functions.times import epoch_seconds, from_epoch_seconds
from tradewind.model import COUNTRIES, READING_COLUMNS
from tradewind.operators.observations import (
    select_valid_observations,
    validate_messages,
    parse_documents,
    rejected,
)

DEFAULT_FIELDS = {
    "city_name": "Alpha",
    "country_code": "VN",
    "dt": 1751328000,
    "kelvin": 303.15,
    "humidity": 70,
}
DEFAULT_FIELDS |= {"wind_speed": 3.5}
NULL_FIELDS = dict.fromkeys(DEFAULT_FIELDS)

# JSON values that exceed the default limits of Spark's JSON reader.
OVERSIZED_JSON = {
    "deep": "[" * 30_000 + "]" * 30_000,
    "long number": "1" * 1100,
    "long key": '{"%s": 1}' % ("k\\n" * 60_000),
}

# Each case is a message payload and the expected fields that differ from DEFAULT_FIELDS.
PARSING_CASES = {
    "whole": (document(), {}),
    "surrounded by white space": (b" \n" + document() + b"\r\n", {}),
    "extra field": (document().replace(b'"dt"', b'"air": {"index": [2]}, "dt"'), {}),
    "escaped key": (document().replace(b'"name"', rb'"name"'), {}),
    "repeated key": (document().replace(b'"dt"', b'"dt": 5, "dt"'), {}),
    "repeated key, then mistyped": (
        document().replace(b'"main"', b'"dt": "x", "main"'),
        {},
    ),
    "repeated key, then null": (
        document().replace(b'"main"', b'"dt": null, "main"'),
        {"dt": None},
    ),
    **{
        name: (document().replace(b'"dt"', b'"x": %b, "dt"' % text.encode()), {})
        for name, text in OVERSIZED_JSON.items()
    },
    "long text": (
        document('"' + "é" * 60_000 + '":'),
        {"city_name": '"' + "é" * 60_000 + '":'},
    ),
    "key in other case": (
        document().replace(b'"name"', b'"Name"'),
        {"city_name": None},
    ),
    "numeric name": (document(name=12), {"city_name": "12"}),
    "object as name": (
        document(name={"en": [1, "a"]}),
        {"city_name": '{"en":[1,"a"]}'},
    ),
    "undecodable byte": (
        document().replace(b"Alpha", b"Al\xffha"),
        {"city_name": "Al�ha"},
    ),
    "parent is text": (
        document().replace(b'{"country": "VN"}', b'"VN"'),
        {"country_code": None},
    ),
    "parent is a list": (
        document().replace(b'{"country": "VN"}', b'[{"country": "VN"}]'),
        {"country_code": None},
    ),
    "humidity with a fraction": (document(humidity=70.0), {"humidity": None}),
    "humidity is an object": (document(humidity={"temp": 1}), {"humidity": None}),
    "quoted temperature": (
        document().replace(b"303.15", b'"303.15"'),
        {"kelvin": None},
    ),
    "whole temperature": (document().replace(b"303.15", b"300"), {"kelvin": 300.0}),
    "bare NaN": (document(wind=math.nan), {"wind_speed": math.nan}),
    "quoted infinity": (document(wind="Infinity"), {"wind_speed": math.inf}),
    "last 32-bit second": (
        document().replace(b"1751328000", b"2147483647"),
        {"dt": 2147483647},
    ),
    "time beyond 32 bits": (
        document().replace(b"1751328000", b"2147483648"),
        {"dt": None},
    ),
    "no value": (None, NULL_FIELDS),
    "empty": (b"", NULL_FIELDS),
    "null": (b"null", NULL_FIELDS),
    "cut off": (document()[:-1], NULL_FIELDS),
    "followed by text": (document() + b"x", NULL_FIELDS),
    "forged marker": (document() + b',{"end_of_document":true}] junk', NULL_FIELDS),
    "guessed marker": (document() + b',{"end_of_document":42}] junk', NULL_FIELDS),
    "two documents": (document() + b"," + document(), NULL_FIELDS),
    "inside a list": (b"[" + document() + b"]", NULL_FIELDS),
    "single quotes": (document().replace(b'"', b"'"), NULL_FIELDS),
}


def evaluate(spark, column_func, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_func(col("x"))).collect()]


@pytest.fixture(scope="module")
def parsed(spark):
    parsed_df = parse_documents(
        messages(spark, [value for value, _ in PARSING_CASES.values()])
    )
    return dict(
        zip(
            PARSING_CASES,
            parsed_df.orderBy("msg_offset").select(*OBSERVATION_LAYOUT).collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", PARSING_CASES)
def test_parsing(parsed, case):
    assert_rows_equal(
        [parsed[case]], [(DEFAULT_FIELDS | PARSING_CASES[case][1]).values()]
    )


def fuzz_json(rng, value, depth=2):
    """Return a JSON value with its keys shuffled and random elements replaced by values of arbitrary types."""
    if depth and rng.random() < 0.2:
        scalar = rng.choice(
            [None, True, -7, 70.0, 2**31, 10**30, "", "7", "NaN", "北\n"]
        )
        return fuzz_json(
            rng,
            rng.choice([scalar, [scalar, value], {"temp": scalar, "dt": value}]),
            depth - 1,
        )
    if isinstance(value, dict):
        return {
            key: fuzz_json(rng, value[key], depth)
            for key in rng.sample(list(value), len(value))
        }
    return value


def extract_expected_value(value, field):
    for key in field.path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    if field.data_type == "int":
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if field.data_type == "double":
        return float(value) if type(value) in (int, float) or value == "NaN" else None
    return (
        value
        if isinstance(value, str | None)
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    rng = Random(6)
    values = [fuzz_json(rng, json.loads(document())) for _ in range(3000)]
    parsed_df = parse_documents(
        messages(spark, [json.dumps(value).encode() for value in values])
    )
    expected = [
        [extract_expected_value(value, field) for field in OBSERVATION_LAYOUT.values()]
        for value in values
    ]
    assert_rows_equal(parsed_df.select(*OBSERVATION_LAYOUT), expected)


def test_supports_custom_layout(spark):
    value = document(time=datetime(2040, 1, 1), humidity=70.5)
    layout = {
        **OBSERVATION_LAYOUT,
        "dt": Field("dt", "bigint"),
        "humidity": Field("main.humidity", "double"),
    }
    observations_df = select_valid_observations(
        validate_messages(messages(spark, [value]), layout=layout)
    )
    assert_rows_equal(
        observations_df.select("time", "humidity"), [(datetime(2040, 1, 1), 70.5)]
    )


def test_parse_and_encode_round_trip(spark):
    values = [document('Hà "Nội"\n', humidity=None), document("北京", "CN", wind=0.0)]
    encoded = (
        parse_documents(messages(spark, values))
        .orderBy("msg_offset")
        .select(encode_document())
        .collect()
    )
    assert [json.loads(text) for (text,) in encoded] == [
        json.loads(value) for value in values
    ]
    assert "北京" in encoded[1][0]


def test_decode_text_replaces_invalid_utf8(spark):
    assert evaluate(spark, decode_text, "binary", ["é".encode(), b"a\xff", None]) == [
        "é",
        "a�",
        None,
    ]


def test_is_json_value_requires_exactly_one_value(spark):
    valid = [
        "{}",
        "null",
        " [1, 2] ",
        '"text"',
        "-0.5e3",
        '{"cod": "404"}',
        '{"end_of_document": []}',
    ]
    valid += [
        "NaN",
        "[Infinity, -Infinity]",
        '{"a": 1, "a": "+INF"}',
        *OVERSIZED_JSON.values(),
    ]
    invalid = [
        None,
        "",
        " ",
        "1 2",
        "1,2",
        "{} x",
        "[1]]",
        "[1,]",
        "{'a': 1}",
        "01",
        '"a\nb"',
        "<html>",
        '1,"x":2',
    ]
    invalid += [
        "nan",
        "-NaN",
        "+Infinity",
        "-INF",
        "{},{}",
        "{} // note",
        '{"a": "\\x"}',
        '{"a": [1,]}',
        '{"a": 1',
    ]
    assert evaluate(spark, is_json_value, "string", valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_to_celsius_rounds_half_up_without_range_check(spark):
    kelvin = [273.15, 0.0, 300.0, 293.715, 1000.0, None]
    assert evaluate(spark, to_celsius, "double", kelvin) == [
        0.0,
        -273.15,
        26.85,
        20.56,
        726.85,
        None,
    ]


def test_country_name_lookup_requires_exact_code_match(spark):
    unmatched_codes = ["US", "vn", "VN ", "", None]
    codes, names, _ = zip(*COUNTRIES)
    assert evaluate(spark, name_of_code, "string", [*codes, *unmatched_codes]) == [
        *names,
        *unmatched_codes,
    ]


def test_lookup_key_is_not_escaped(spark):
    assert evaluate(
        spark, lambda name: lookup_key(name, lit("VN")), "string", ["A, B", None]
    ) == ["A, B,VN", None]
    assert evaluate(spark, code_of_key, "string", ["A, B,VN", "no comma", "A,"]) == [
        "VN",
        "no comma",
        "",
    ]


def test_name_normalisation_only_affects_accents_case_and_spaces(spark):
    names = ["Hà Nội", "Hà Nội", "  HA   NOI ", "Ha-Noi", "Ha\tNoi", "Đà"]
    assert evaluate(spark, folded_name, "string", names) == [
        "ha noi",
        "ha noi",
        "ha noi",
        "ha-noi",
        "ha\tnoi",
        "đa",
    ]


def test_epoch_conversions_use_utc_during_session_dst_gap(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59)]
    assert evaluate(spark, from_epoch_seconds, "int", [1741487400, -1]) == timestamps
    fractional_timestamps = [
        timestamp.replace(microsecond=500_000) for timestamp in timestamps
    ]
    assert evaluate(spark, epoch_seconds, "timestamp_ntz", fractional_timestamps) == [
        1741487400,
        -1,
    ]


def test_messages_are_accepted_or_rejected_with_first_failure_reason(spark):
    valid = [document("界" * 100), document("", "", humidity=None, wind=None)]
    invalid = {
        b"foo": "unreadable",
        document(None, None): "missing_city",
        document("x" * 101, None): "missing_country",
        document("x" * 101).replace(b'"dt"', b'"at"'): "missing_time",
        document("x" * 101, "y" * 101): "city_too_long",
        document(country="y" * 101): "country_too_long",
    }
    validated_df = validate_messages(messages(spark, [*valid, *invalid]))
    expected_readings = [
        ("界" * 100, "Vietnam", START, 30.0, 70, 3.5),
        ("", "", START, 30.0, None, None),
    ]
    assert_rows_equal(
        select_valid_observations(validated_df).select(*READING_COLUMNS),
        expected_readings,
    )
    assert_rows_equal(rejected(validated_df).select("value", "reason"), invalid.items())
