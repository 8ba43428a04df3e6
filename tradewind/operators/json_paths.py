"""Profile the paths and types in JSON documents with an unknown schema.

The JVM masks each document into a skeleton (string values emptied, digits zeroed) and aggregates by skeleton.
A skeleton is valid if and only if its document is, and preserves the distinction between 70 and 70.0, since that type
change breaks the loader. Only the few distinct skeletons are parsed in Python, iteratively to support any depth.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    inline,
    regexp_replace,
    try_validate_utf8,
)

from tradewind.functions.documents import ANY_STRING, ESCAPE, UNESCAPED
from tradewind.functions.times import to_date
from tradewind.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_TOKEN = re.compile(rf"{ANY_STRING}|[-+.\w]++|[^ \t\n\r]")
_SCALAR = re.compile(
    r'(?P<string>"")|(?P<boolean>true|false)|(?P<null>null)|(?P<integer>-?0)|(?P<decimal>-?0(?:\.0+)?(?:[eE][-+]?0+)?)'
)
_NODES = pa.list_(pa.struct({"path": pa.string(), "json_type": pa.string()}))


def profile_json_paths_by_day(messages: DataFrame) -> DataFrame:
    """Return the message count and earliest `sent_at` for each day, `path` and `json_type`.

    A value that is not strict UTF-8 JSON is reported as the single path `$` with type `unreadable`.
    """

    def extract_nodes(skeletons: pa.Array) -> pa.Array:
        return pa.array(map(_distinct_nodes, skeletons.to_pylist()), _NODES)

    by_skeleton = messages.groupBy(
        to_date("sent_at").alias("day"),
        _mask_json_values(col("value")).alias("skeleton"),
    )
    counts = by_skeleton.agg(
        count("*").alias("messages"), F.min("sent_at").alias("first_sent_at")
    )
    nodes = arrow_udf(extract_nodes, "array<struct<path:string,json_type:string>>")(
        "skeleton"
    )
    by_node = counts.select("day", "messages", "first_sent_at", inline(nodes)).groupBy(
        "day", "path", "json_type"
    )
    return by_node.agg(
        F.sum("messages").alias("messages"),
        F.min("first_sent_at").alias("first_sent_at"),
    )


def _mask_json_values(value: Column) -> Column:
    """Empty string values and replace digit runs with zeros, leaving keys and malformed strings unchanged.

    Leading zeros are masked separately, so invalid numbers such as 07 remain invalid.
    """
    string_pattern = rf'(")(?:{UNESCAPED}++|{ESCAPE})*+(")(?!\s*+:)|({ANY_STRING})'
    digits_pattern = rf'\G((?:[^"0-9]++|{ANY_STRING})*+)(?:0|[1-9][0-9]*+)'
    strings_masked = regexp_replace(
        try_validate_utf8(value.cast("string")), string_pattern, "$1$2$3"
    )
    return regexp_replace(strings_masked, digits_pattern, r"$1\0")


def _distinct_nodes(skeleton: str | None) -> list[tuple[str, str]]:
    try:
        return list(set(_iter_nodes(skeleton or "")))
    except ValueError:
        return [("$", "unreadable")]


def _iter_nodes(skeleton: str) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value.

    `stack` holds the path and closing token of each open container, plus the keys seen so far for objects.
    """
    tokens = ["", *reversed(_TOKEN.findall(skeleton))]
    stack = []
    path = "$"
    while True:
        token = tokens.pop()
        at_container_start = token in ("{", "[")
        if at_container_start:
            yield path, "object" if token == "{" else "array"
            stack.append((path, "}" if token == "{" else "]", set()))
        else:
            yield path, _require(_SCALAR.fullmatch(token)).lastgroup
        while stack and tokens[-1] == stack[-1][1]:
            del tokens[-1], stack[-1]
            at_container_start = False
        if not stack:
            _require(tokens == [""])
            return

        _require(at_container_start or tokens.pop() == ",")
        parent_path, closing_token, seen_keys = stack[-1]
        path = f"{parent_path}[]"
        if closing_token == "}":
            key = json.loads(tokens.pop())
            _require(
                isinstance(key, str) and key not in seen_keys and tokens.pop() == ":"
            )
            seen_keys.add(key)
            path = f"{parent_path}.{key.encode(errors='replace').decode()}"


def _require[Found](value: Found | None) -> Found:
    if not value:
        raise ValueError("This is not strict JSON.")
    return value
