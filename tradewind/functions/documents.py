"""Parse, validate and serialise the weather service's JSON documents.

Spark's JSON readers stop after the first value and ignore trailing content. To detect such content, the text is
parsed as the first element of an array whose second element is a sentinel. The sentinel stays in position only if
the text is a single, well-formed value, so no second parse is needed. The sentinel is a hash of the text, which
prevents the input from spoofing it.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)


class Field(NamedTuple):
    """A column's source JSON field: a case-sensitive dotted path and the expected Spark type."""

    path: str
    data_type: str


Layout = Mapping[str, Field]

# Document fields read by the loader.
OBSERVATION_LAYOUT = {
    "city_name": Field("name", "string"),
    "country_code": Field("sys.country", "string"),
    "dt": Field("dt", "int"),
    "kelvin": Field("main.temp", "double"),
    "humidity": Field("main.humidity", "int"),
    "wind_speed": Field("wind.speed", "double"),
}

ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
UNESCAPED = r'[^"\\\x00-\x1F]'
ANY_STRING = r'"(?:[^"\\]++|\\[\s\S])*+"?'

_SENTINEL_KEY = "end_of_document"
_CHARACTER = f"(?:{UNESCAPED}|{ESCAPE})"
_MAX_KEY_LENGTH = 20_000
_READER_OPTIONS = {"allowSingleQuotes": "false"} | dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)


def _build_field_tree(leaves: Mapping[str, object]) -> dict:
    tree = {}
    for path, leaf in leaves.items():
        *parents, key = path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = leaf
    return tree


def _to_ddl_type(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    return (
        "struct<"
        + ",".join(f"`{key}`:{_to_ddl_type(child)}" for key, child in node.items())
        + ">"
    )


def _to_nested_column(node: dict | Column) -> Column:
    if isinstance(node, Column):
        return node
    return struct(*[_to_nested_column(child).alias(key) for key, child in node.items()])


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Catalyst cannot inline it into downstream filters."""
    return explode(array(expr))


def decode_text(value: Column) -> Column:
    """Decode message bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def _truncate_long_keys(text: Column) -> Column:
    """Truncate oversized keys, since no reader option raises the key length limit. No layout uses such keys."""
    long_key_pattern = (
        rf'("{_CHARACTER}{{{_MAX_KEY_LENGTH}}}+){_CHARACTER}*+("\s*+:)|({ANY_STRING})'
    )
    return when(
        octet_length(text) > _MAX_KEY_LENGTH,
        regexp_replace(text, long_key_pattern, "$1$2$3"),
    ).otherwise(text)


def _sentinel_value(text: Column) -> Column:
    return xxhash64(text.cast("string"))


def _append_sentinel(element: Column, sentinel: Column) -> Column:
    return concat(
        lit("["),
        element,
        lit(f',{{"{_SENTINEL_KEY}":'),
        sentinel.cast("string"),
        lit("}]"),
    )


def parse_with_sentinel(text: Column, layout: Layout) -> Column:
    """Parse a document with a trailing sentinel. Use `extract_valid_document` to unpack the result."""
    element_type = _to_ddl_type(
        _build_field_tree({**dict(layout.values()), _SENTINEL_KEY: "bigint"})
    )
    wrapped_json = _append_sentinel(
        _truncate_long_keys(text.cast("string")), _sentinel_value(text)
    )
    return from_json(wrapped_json, f"array<{element_type}>", _READER_OPTIONS)


def extract_valid_document(parsed: Column, text: Column) -> Column:
    """Return the document as a nested struct, or null if `text` is not exactly one JSON object."""
    return when(
        (size(parsed) == 2) & (get(parsed, 1)[_SENTINEL_KEY] == _sentinel_value(text)),
        get(parsed, 0),
    )


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into an array of strings, or return null if `text` is not exactly one array."""
    sentinel = _sentinel_value(text).cast("string")
    wrapped_json = concat(
        lit("["), _truncate_long_keys(text), lit(",["), sentinel, lit("]]")
    )
    parsed = from_json(wrapped_json, "array<array<string>>", _READER_OPTIONS)
    return _evaluate_once(
        parsed,
        lambda arr: when((size(arr) == 2) & (get(arr, 1) == array(sentinel)), arr[0]),
    )


def is_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type. Never returns null.

    Duplicate keys and the literals NaN, Infinity and -Infinity are accepted. The reader's other spellings of infinity
    are first replaced with a placeholder that is valid only inside strings. Non-object values are parsed as both an
    object member and an array element, because a comma-separated sequence cannot be valid in both contexts.
    """
    value = replace(
        replace(_truncate_long_keys(text), lit("+I"), lit("?")), lit("-INF"), lit("?")
    )
    wrapped_value = concat(
        lit('{"member":'), value, lit(',"elements":['), value, lit("]}")
    )
    element = when(text.startswith("{"), value).otherwise(wrapped_value)
    parsed = from_json(
        _append_sentinel(element, _sentinel_value(text)),
        f"array<struct<{_SENTINEL_KEY}:bigint>>",
        _READER_OPTIONS,
    )
    return _evaluate_once(
        parsed, lambda arr: extract_valid_document(arr, text).isNotNull()
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once even if `func` references it multiple times."""
    return transform(array(expr), func)[0]


def encode_document(layout: Layout = OBSERVATION_LAYOUT) -> Column:
    """Serialise columns to JSON at their layout paths, keeping null fields and leaving non-ASCII text unescaped."""
    tree = _build_field_tree({field.path: col(name) for name, field in layout.items()})
    return to_json(_to_nested_column(tree), {"ignoreNullFields": "false"})
