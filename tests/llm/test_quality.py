"""Tests for pairwise quality ranking and quantile thresholding. The low-quality texts are synthetic."""

from random import Random

import pytest

from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import make_df, to_sorted_rows
from tradewind.llm.quality import (
    fit_ranker,
    preferences_from_labels,
    quantile_threshold,
    with_scores,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: (text.split()[0] + " ") * 70,
]


def test_rejects_low_quality_unlabelled_documents(spark):
    rng = Random(6)
    texts = [generate_text(rng, rng.randint(40, 300)) for _ in range(400)]
    docs = [
        (doc_id, text if doc_id % 4 else rng.choice(TEXT_CORRUPTIONS)(text))
        for doc_id, text in enumerate(texts)
    ]
    docs.append((400, texts[1] + TEXT_CORRUPTIONS[1](generate_text(rng, 5000))))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (None, 1),
        (5, None),
        (1, 1),
        (7777, 0),
    ]
    corpus_df = documents(spark, docs + make_edge_case_docs())

    rated_df = fit_ranker(
        corpus_df, preferences_from_labels(make_df(spark, LABELS_SCHEMA, labels), 2000)
    ).rate(corpus_df)
    result = with_scores(rated_df, quantile_threshold(rated_df)).toArrow().to_pylist()
    holdout_correct = [
        row["predicted"] == (row["doc_id"] % 4 > 0)
        for row in result
        if row["doc_id"] in range(200, 401)
    ]
    assert (
        len(holdout_correct) == 201
        and sum(holdout_correct) >= 199
        and holdout_correct[-1]
    )
    assert len(result) == len(docs + make_edge_case_docs())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in result
    )
    assert len({row["score"] for row in result if not row["text"]}) == 1
    assert_columns_preserved(result, "score", "strength")


def test_ranker_orders_documents_by_corruption_level(spark):
    rng = Random(7)
    docs = [
        (doc_id, generate_text(rng, 200).replace(" ", "#", 4 * doc_id))
        for doc_id in range(40)
    ]
    pairs_df = make_df(
        spark,
        "winner bigint, loser bigint",
        [(n, n + gap) for n in range(0, 30, 2) for gap in (6, 10)],
    )
    strengths = fit_ranker(make_df(spark, DOCS_SCHEMA, docs), pairs_df).strengths(
        [docs[n][1].encode() for n in (1, 13, 25, 37)]
    )
    assert list(strengths) == sorted(strengths, reverse=True)


@pytest.mark.parametrize(
    ("share", "kept"),
    [(0, 10), (0.2, 8), (0.3, 8), (0.5, 5), (0.9, 1), (1, 0), (None, 8)],
)
def test_threshold_is_exact_quantile_and_keeps_ties(spark, share, kept):
    rated_df = make_df(
        spark,
        "strength double",
        [(float(value),) for value in (-20, -9, 7, 7, 7, 8, 9, 10, 11, 12)],
    )
    assert (
        with_scores(rated_df, quantile_threshold(rated_df, share))
        .filter("predicted = 1")
        .count()
        == kept
    )


def test_single_class_labels_reject_no_documents(spark):
    docs_df = make_df(spark, DOCS_SCHEMA, [(1, "$$$"), (2, None)])
    ranker = fit_ranker(
        docs_df, preferences_from_labels(make_df(spark, LABELS_SCHEMA, [(1, 1)]), 10)
    )
    for rated_df, expected in (
        (ranker.rate(docs_df), [(1,), (1,)]),
        (ranker.rate(documents(spark, [])), []),
    ):
        assert (
            to_sorted_rows(
                with_scores(rated_df, quantile_threshold(rated_df)).select("predicted")
            )
            == expected
        )
