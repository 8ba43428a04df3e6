"""Tests for benchmark contamination detection against a brute-force reference. All benchmark items are synthetic."""

from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    documents,
    fields,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, get_executed_plan
from tradewind.llm.decontamination import find_benchmark_passages, prefilter_documents

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"automaton_states": 10_000},
        {"automaton_states": 7_000, "screen_windows": 99},
    ],
)
def test_hits_match_brute_force_with_and_without_sharding(spark, sizes):
    rng = Random(3)
    items = [(i, generate_text(rng, rng.randint(8, 40))) for i in range(12)]
    items += [
        (100, items[0][1]),
        (20, "Déjà vu"),
        (21, None),
        (22, "?!"),
        (None, "no id here"),
        items[1],
        (2, "x y"),
    ]

    def make_contaminated_text():
        words = (rng.choice(items)[1] or "").split()
        excerpt = words[rng.randint(0, 3) :][: rng.randint(8, 20)]
        return rng.choice([" ", "\n", " -- ", "_"]).join(
            [generate_text(rng, 5), *excerpt, generate_text(rng, 5)]
        )

    docs = [
        (
            i,
            rng.choice([str, str.upper])(
                make_contaminated_text() + " " + make_contaminated_text()
            ),
        )
        for i in range(60)
    ]
    docs += [
        (60, "déjà VU, DÉJÀ vu, déjà vus"),
        (61, "No id here"),
        *make_edge_case_docs(),
    ]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    result = (
        find_benchmark_passages(documents(spark, docs), benchmark_df, **sizes)
        .toArrow()
        .to_pylist()
    )
    assert_rows_equal(
        fields(result, "doc_id", "n_words", "n_hit", "item_ids"),
        brute_force.benchmark_hits(docs, items, 10),
    )
    assert_columns_preserved(result, "n_words", "n_hit", "spans")


def test_prefilter_keeps_only_documents_with_matching_ngram(spark):
    rng = Random(4)
    items = [(1, generate_text(rng, 30)), (2, "Forty two"), (3, "?")]
    words = items[0][1].upper().split()
    docs = [(i, generate_text(rng, 50)) for i in range(100)] + make_edge_case_docs()
    docs += [
        (100, " ".join(words[5:15])),
        (101, " ".join(words[5:14])),
        (102, words[14]),
        (103, "It is forty-two."),
    ]
    assert_rows_equal(
        prefilter_documents(
            make_df(spark, DOCS_SCHEMA, docs),
            make_df(spark, "id int, field string", items),
            10,
        ),
        [docs[-4], docs[-1]],
    )


def test_sharded_benchmark_without_words_returns_no_hits(spark):
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, "?!"), (2, "")])
    hits_df = find_benchmark_passages(
        make_df(spark, DOCS_SCHEMA, [(1, "a b")]), benchmark_df, automaton_states=40
    )
    assert_rows_equal(hits_df, [(1, "a b", 2, 0, [], [])])


def test_spans_use_original_text_offsets_without_shuffle(spark):
    text = "𝔘é — WHAT is...\n two  plus two? No idea. The answer: is Four!"
    item = ("q", "what is two plus two", "is four")
    benchmark_df = make_df(
        spark, "item_id string, question string, answer string", [item]
    )
    hits_df = find_benchmark_passages(
        make_df(spark, DOCS_SCHEMA, [(1, text)]),
        benchmark_df,
        ["question", "answer"],
        window=4,
    )
    assert [text[span.start : span.end] for span in hits_df.first().spans] == [
        "WHAT is...\n two  plus two",
        "is Four",
    ]
    assert "Exchange" not in get_executed_plan(hits_df)


def test_empty_tables_return_no_hits(spark):
    hits_df = find_benchmark_passages(
        make_df(spark, DOCS_SCHEMA, [(1, "a b")]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert_rows_equal(hits_df, [(1, "a b", 2, 0, [], [])])
    assert (
        find_benchmark_passages(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
