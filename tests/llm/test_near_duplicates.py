"""Tests for min-max hash signatures, and for near-duplicate grouping against an all-pairs reference."""

from random import Random

import numpy as np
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
from tradewind.llm import near_duplicates
from tradewind.llm.minmax import Similarity
from tradewind.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def make_near_duplicate_docs():
    """Build near-threshold variants, a transitive match chain, shared boilerplate, exact duplicates and short texts."""
    rng, texts = Random(2), []
    base, chain, boilerplate = (
        generate_text(rng, num_words).split() for num_words in (150, 400, 100)
    )
    for i in range(60):
        edit_positions = rng.sample(range(150), rng.randint(1, 4))
        texts.append(
            " ".join(
                f"edit{i}" if pos in edit_positions else word
                for pos, word in enumerate(base)
            )
        )
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 210, 7)]
    texts += [
        " ".join([*boilerplate, generate_text(rng, rng.randint(5, 30))])
        for _ in range(40)
    ]
    texts += [texts[0]] * 30 + ["a b c", "A  b\nC", "a b", "É b", "é b", None, ""]
    threshold_words = [f"w{i}" for i in range(25)]
    texts += [
        " ".join(threshold_words[:21]),
        " ".join(threshold_words[:24]),
        " ".join(threshold_words[4:]),
    ]
    return list(zip(rng.sample(range(900), len(texts)), texts))


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    elements = (
        np.random.default_rng(0).integers(2**63, size=(1500, 4)).astype(np.uint64)
    )
    similarity = Similarity()
    left, right = (
        similarity.signatures(list(subsets))
        for subsets in (elements[:, :3], elements[:, 1:])
    )
    estimates = (left == right).mean(axis=1)
    assert left.shape[1] == 2 * similarity.permutations
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.85 * 0.25 / left.shape[1]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_band_count_satisfies_miss_rate(percent):
    similarity = Similarity(percent)
    num_bands = 2 * similarity.permutations // similarity.band_values
    assert (
        1 - (percent / 100) ** similarity.band_values
    ) ** num_bands <= similarity.miss_rate


@pytest.mark.parametrize("block_docs", [200, 3])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_docs):
    docs = make_near_duplicate_docs() + make_edge_case_docs()
    docs += [
        (None, docs[0][1]),
        (docs[1][0], "an unrelated text under an id that is taken"),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, docs), Similarity(percent=85), block_docs
    )
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(docs, 85))


@pytest.mark.parametrize(("percent", "group_count"), [(80, 1), (85, 401)])
def test_avoids_all_pairs_comparison_for_variants_of_one_text(
    spark, monkeypatch, percent, group_count
):
    """Each variant has a similarity of 0.81 to the original and less than 0.8 to every other variant."""
    base = [f"w{i}" for i in range(100)]
    tiled_dfs = []
    original_tiles = near_duplicates._tiles
    variants = [
        [
            f"own{n}" if pos in (5 + n % 40, 50 + n % 43) else w
            for pos, w in enumerate(base)
        ]
        for n in range(400)
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, enumerate(map(" ".join, [*variants, base])))
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda members_df: tiled_dfs.append(original_tiles(members_df))
        or tiled_dfs[-1],
    )

    groups_df = near_duplicate_groups(docs_df, Similarity(percent), block_docs=10)
    assert groups_df.select("component_id").distinct().count() == group_count
    assert tiled_dfs and all(
        df.count() <= 3 * df.select("cell", "node").distinct().count()
        for df in tiled_dfs
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs = make_near_duplicate_docs() + make_edge_case_docs()
    result = drop_near_duplicates(documents(spark, docs)).toArrow().to_pylist()
    expected = {
        doc
        for doc, (*_, is_kept) in zip(docs, brute_force.near_duplicate_groups(docs, 80))
        if is_kept
    }
    assert_rows_equal(fields(result, "doc_id", "text"), expected)
    assert_columns_preserved(result)


def test_rows_are_partially_deduplicated_before_shuffle(spark):
    text = generate_text(Random(5), 100)
    docs = (
        [(None, text)] * 300
        + [(7, text + " more")] * 300
        + [(None, "another text")] * 300
    )
    deduped_df = drop_near_duplicates(make_df(spark, DOCS_SCHEMA, docs))
    assert_rows_equal(deduped_df, [(7, text + " more"), (None, "another text")])
    assert "row_number(), 1, Partial" in get_executed_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
