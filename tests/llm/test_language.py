"""Tests for GRU gradients and language identification on two synthetic languages."""

from random import Random

import numpy as np
import pytest

from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, make_df
from tradewind.llm.gru import PAD, Network
from tradewind.llm.language import fit_identifier

LABELLED_SCHEMA = "text string, lang string"

# Both languages have the same letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"forth": "tak ser pil mon", "back": "kat res lip nom"}


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(8)
    rows = [
        (generate_text(rng, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    return fit_identifier(
        make_df(
            spark, LABELLED_SCHEMA, [*rows, (None, "none"), ("12", "none"), ("a", None)]
        ),
        20,
        steps=120,
    )


@pytest.fixture
def network():
    return Network.random(3, 2, np.random.default_rng(0), np.float64)


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = np.array([[5, 9, 5, 200, 7], [9, 7, 5, PAD, PAD]])
    labels = rng.integers(2, size=(2, 5))
    _, gradients = network.gradient(windows, labels)
    for name, weights, gradient in zip(Network._fields, network, gradients):
        delta = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: weights + d}).gradient(windows, labels)[0]
            for d in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * delta), rel=1e-5
        )


def test_inference_matches_training_is_bidirectional_and_ignores_padding(network):
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]])
    probs = network.probabilities(windows)
    assert -np.log(probs[:, 0]).mean() == pytest.approx(
        network.gradient(windows, np.zeros_like(windows))[0]
    )
    assert len(set(probs[1, 0])) == 3
    padded_probs = network.probabilities(np.hstack([windows, np.full((3, 2), PAD)]))
    assert np.allclose(padded_probs[:3], probs) and not padded_probs[3:].any()


def test_identification_uses_full_text_and_handles_edge_cases(spark, identifier):
    rng, languages = Random(9), list(SYLLABLES)
    docs = [
        (i, generate_text(rng, 12, SYLLABLES[languages[i % 2]])) for i in range(100)
    ]
    docs.append(
        (
            101,
            generate_text(rng, 2000, SYLLABLES["forth"])
            + generate_text(rng, 6000, SYLLABLES["back"]),
        )
    )
    result = (
        identifier.identify(documents(spark, docs + make_edge_case_docs()))
        .toArrow()
        .to_pylist()
    )
    rows_by_id = {row["doc_id"]: row for row in result}
    assert all(
        rows_by_id[doc_id]["lang_pred"] == languages[doc_id % 2] for doc_id, _ in docs
    )
    assert rows_by_id[101]["score"] == pytest.approx(0.75, abs=0.05)
    assert [
        (row["doc_id"], row["score"]) for row in result if row["lang_pred"] == "und"
    ] == [(doc_id, 0) for doc_id in range(1000, 1005)]
    assert len(result) == len(docs + make_edge_case_docs()) and all(
        0 <= row["score"] <= 1 for row in result
    )
    assert_columns_preserved(result, "score")


def test_predicts_language_per_byte(identifier):
    first, second = (
        generate_text(Random(10), 40, SYLLABLES[lang]).encode()
        for lang in identifier.languages
    )
    labels = identifier.byte_probabilities(first + second).argmax(axis=1)
    assert np.mean(labels == [0] * len(first) + [1] * len(second)) > 0.95


def test_empty_tables(spark, identifier):
    assert identifier.identify(documents(spark, [])).collect() == []
    untrained = fit_identifier(make_df(spark, LABELLED_SCHEMA, []))
    assert_rows_equal(
        untrained.identify(make_df(spark, DOCS_SCHEMA, [(1, "text")])),
        [(1, "text", "und", 0.0, [])],
    )
