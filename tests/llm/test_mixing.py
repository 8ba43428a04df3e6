"""Tests for source mixing targets and systematic sampling."""

import math
import re
from collections import Counter, defaultdict
from random import Random

from tests.llm import brute_force
from tests.llm.samples import (
    assert_columns_preserved,
    fields,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, get_executed_plan
from tradewind.llm.mixing import (
    explode_copies,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_each_source_is_within_one_document_of_target(spark):
    rng = Random(11)
    doc_counts = {
        "hot": 900,
        "B": 3,
        "a": 60,
        "é": 130,
        "𝔘": 200,
        "￿": 20,
        "": 100,
        None: 150,
    }
    docs = [
        (rng.randrange(2000), "w\t" * rng.randint(0, 90), s)
        for s, n in doc_counts.items()
        for _ in range(n)
    ]
    docs += (
        [(*doc, "odd") for doc in make_edge_case_docs()]
        + [(1, None, "wordless")]
        + [(None, "x y", "a")] * 5
    )
    mix_plan_df = plan_mix(
        with_conflicting_columns(make_df(spark, SOURCE_DOCS_SCHEMA, docs)),
        round_robin_weights([1, 2, 3]),
    )
    result = mix_plan_df.toArrow().to_pylist()
    rows_by_source = defaultdict(list)
    for row in result:
        assert row["size"] == len(brute_force.split_words(row["text"]))
        rows_by_source[row["source"]].append(row)

    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.mix_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    for source, rows in rows_by_source.items():
        sampling_rate = targets[source] / (sizes[source] or 1)
        assert_rows_equal(
            {(row["source_size"], row["target"]) for row in rows},
            [(sizes[source], targets[source])],
        )
        assert {row["copies"] for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row["copies"] for row in rows) - sampling_rate * len(rows)) < 1
        assert abs(
            sum(row["copies"] * row["size"] for row in rows) - targets[source]
        ) <= max(r["size"] for r in rows)
    assert len(result) == len(docs)
    assert_columns_preserved(result, "size", "copies")
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(mix_plan_df))


def test_mix_with_named_weights_is_independent_of_row_order(spark):
    docs = [(i, "one two", "abc"[i % 3]) for i in range(90)]
    weight_fn = weights_by_name({"a": 5, "b": 1})
    mix = explode_copies(
        plan_mix(make_df(spark, SOURCE_DOCS_SCHEMA, docs), weight_fn)
    ).toArrow()
    counts = mix.group_by(["source", "copy_no"]).aggregate([([], "count_all")])
    assert_rows_equal(counts, [("a", 0, 30), ("a", 1, 30), ("a", 2, 15), ("b", 0, 15)])
    assert_rows_equal(
        explode_copies(
            plan_mix(
                make_df(spark, SOURCE_DOCS_SCHEMA, docs[::-1]).repartition(5), weight_fn
            )
        ),
        mix,
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "8")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = [(i, "one two", "a") for i in range(1200)] + [(None, "one two", "b")] * 600
    mix_plan_df = plan_mix(
        make_df(spark, SOURCE_DOCS_SCHEMA, docs), weights_by_name({"a": 1, "b": 1})
    )
    result = (
        mix_plan_df.selectExpr("source", "copies", "spark_partition_id() AS task")
        .toArrow()
        .to_pylist()
    )
    assert Counter(fields(result, "source", "copies")) == {
        ("a", 0): 300,
        ("a", 1): 900,
        ("b", 1): 300,
        ("b", 2): 300,
    }
    assert (
        max(Counter(row["task"] for row in result if row["source"] == "b").values())
        < 200
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(
            make_df(spark, SOURCE_DOCS_SCHEMA, []), round_robin_weights([1])
        ).collect()
        == []
    )
