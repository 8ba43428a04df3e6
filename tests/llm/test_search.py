"""Tests for top-k vector search against a brute-force reference."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tradewind.llm.search import BlockIndex, quantise, top_k

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize(("largest", "k"), [(2, 7), (30_000, 3), (10**9, 500)])
def test_top_k_is_exact_with_ties_and_edge_cases_across_segments_and_batches(
    spark, largest, k
):
    rng = Random(k)
    valid_rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(5)])
        for vec_id in range(-20, 180)
    ]
    valid_rows += [(vec_id, valid_rows[0][1]) for vec_id in range(200, 260)] + [
        (300, []),
        (310, [1] * 9),
        (320, [0] * 5),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1] * 5),
        (400, None),
        (410, [1, None]),
        (420, [2**40] * 5),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k,
        True,
        segment_rows=80,
        lot_rows=16,
        block_rows=4,
    )
    queries = [row for row in valid_rows if row[0] % 10 == 0]
    assert_rows_equal(
        result_df, brute_force.top_k(queries, [*valid_rows, valid_rows[0]], k)
    )


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(12)
    vectors = rng.integers(-40, 40, (30, 16))[
        rng.integers(30, size=6400)
    ] + rng.integers(-3, 4, (6400, 16))
    scores, _, blocks_scored = BlockIndex.of(np.arange(6400), vectors, 32).search(
        vectors[:100], 10, 32
    )
    assert (scores == -np.sort(-vectors[:100] @ vectors.T)[:, :10]).all()
    assert blocks_scored < 0.25 * 100 * 200


def test_quantise_rounds_down_and_nulls_invalid_values(spark):
    embeddings_df = make_df(
        spark,
        "embedding array<float>",
        [([0.02, -0.02, math.nan, math.inf, None, 1e30],), (None,)],
    )
    assert_rows_equal(
        embeddings_df.select(quantise(col("embedding"), 64)),
        [([1, -2, None, None, None, None],), (None,)],
    )


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        top_k(vectors_df, empty_df, 3).collect()
        == top_k(empty_df, vectors_df, 3).collect()
        == []
    )
