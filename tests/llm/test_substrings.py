"""Tests for substring deduplication and repeat length measurement, using a brute-force reference."""

from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, get_executed_plan
from tradewind.llm import substrings
from tradewind.llm.substrings import find_longest_repeats, remove_repeated_passages


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.mark.parametrize(("window", "first_level"), [(20, 5), (7, 2), (3, 5)])
def test_removal_matches_brute_force(spark, window, first_level):
    rng = Random(window)
    source_words = make_numbered_words("w", 200).split()

    def make_overlapping_text():
        spans = [(rng.randrange(170), rng.randint(1, 30)) for _ in range(4)]
        words = [
            word
            for start, length in spans
            for word in source_words[start : start + length]
        ]
        return "".join(
            word + rng.choice([" ", "\n", " \t"])
            for word in words + rng.choices("ab", k=40)
        )

    docs = [
        (doc_id, make_overlapping_text()) for doc_id in rng.sample(range(-50, 50), 40)
    ] + [(60, "la " * 50), *make_edge_case_docs()]
    result = (
        remove_repeated_passages(documents(spark, docs), window, first_level, 200_000)
        .toArrow()
        .to_pylist()
    )
    actual = [
        (row["doc_id"], row["n_words"], brute_force.split_words(row["text"]))
        for row in result
    ]
    assert_rows_equal(actual, brute_force.remove_repeats(docs, window))
    assert all(
        row["n_removed"] == row["n_words"] - len(words)
        for row, (*_, words) in zip(result, actual)
    )
    assert_columns_preserved(result, "n_words")


def test_preserves_first_occurrence_and_whitespace_and_shuffles_text_once(spark):
    docs = [
        (2, f"Start\n{make_numbered_words('w', 20)}  end\tof it"),
        (1, make_numbered_words("w", 20)),
        (3, make_numbered_words("w", 19)),
        (4, None),
    ]
    deduplicated_df = remove_repeated_passages(
        make_df(spark, DOCS_SCHEMA, docs)
    ).select("doc_id", "text", "removed_words")
    unchanged_rows = [(*doc, []) for doc in docs[1:]]
    assert_rows_equal(
        deduplicated_df,
        [(2, "Start\nend\tof it", [{"start": 1, "end": 21}]), *unchanged_rows],
    )
    assert get_executed_plan(deduplicated_df).count("ReusedExchange") == 3


def test_window_doubles_until_no_repeats_remain(spark):
    cases = {"a": (4, 0), "b": (5, 5), "c": (39, 20), "d": (40, 40)}
    docs = [
        (f"{marker} {make_numbered_words(prefix, n)} {marker}", level)
        for prefix, (n, level) in cases.items()
        for marker in "xy"
    ]
    docs += [(None, 0), ("", 0)]
    repeats_df = find_longest_repeats(
        make_df(spark, DOCS_SCHEMA, [(None, text) for text, _ in docs])
    )
    assert_rows_equal(repeats_df.select("text", "repeat_words"), docs)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_heavily_duplicated_rows_do_not_skew_buckets(spark):
    rng = Random(6)
    text = generate_text(rng, 40)
    docs = (
        [(doc_id, generate_text(rng, 40)) for doc_id in range(200)]
        + [(7, text)] * 150
        + [(None, "too short")] * 150
    )
    docs += [(7, f"{generate_text(rng, 3)} {text}"), (9, text)]
    docs_df = make_df(spark, DOCS_SCHEMA, docs)
    bucket_counts_df = (
        substrings._HashBuckets(docs_df, piece_bytes=8_000)
        .rows.groupBy("piece")
        .count()
    )
    assert max(row["count"] for row in bucket_counts_df.collect()) < 50
    assert_rows_equal(
        remove_repeated_passages(docs_df, piece_bytes=8_000),
        remove_repeated_passages(docs_df).toArrow(),
    )
