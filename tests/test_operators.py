"""Tests for the join, numbering, offset and graph operators against plain Python, with low limits to cover every code path."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, spark_partition_id, when

from tests.brute_force import connected_sets
from tests.support import (
    assert_rows_equal,
    time_at,
    make_df,
    messages,
    get_executed_plan,
    to_sorted_rows,
)
from tradewind.dataset import SCHEMAS
from tradewind.model import MESSAGE_SCHEMA, stored_schema
from tradewind.operators import joins
from tradewind.operators.components import connected_components
from tradewind.operators.joins import Dimension, SparseDimension, anti_join_existing
from tradewind.operators.numbering import number_rows, sort_for_numbering
from tradewind.operators.offsets import find_offset_gaps, with_commit_time
from tradewind.operators.readings import merge_readings
from tradewind.runtime import cached


@pytest.fixture
def skewed_facts(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 10 != 1, col("id") % 50)
    return spark.range(900, numPartitions=9).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit_bytes", [0, 1 << 20])
def test_dimension_join_matches_plain_join(spark, skewed_facts, how, limit_bytes):
    dimension_df = spark.range(40).selectExpr("id AS key", "string(id) AS label")
    joined_df = Dimension(dimension_df, ["key"], limit_bytes, rows_per_salt=20).attach(
        skewed_facts, how
    )
    assert_rows_equal(joined_df, skewed_facts.join(dimension_df, "key", how))


def test_large_dimension_skips_broadcast_and_salts_hot_key(
    spark, skewed_facts, setting
):
    setting("spark.sql.adaptive.enabled", False)
    dimension = Dimension(
        spark.range(40).toDF("key"), ["key"], broadcast_limit_bytes=10, rows_per_salt=20
    )
    joined_df = dimension.attach(skewed_facts)
    hot_key_counts = Counter(
        partition_id
        for key, partition_id in to_sorted_rows(
            joined_df.select("key", spark_partition_id())
        )
        if key == 7
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("most_blocks", [1, 1000])
def test_sparse_dimension_join_is_exact_regardless_of_filter_saturation(
    spark, skewed_facts, monkeypatch, how, most_blocks
):
    monkeypatch.setattr(joins, "_MOST_BLOCKS", most_blocks)
    dimension_df = spark.range(1, 3000, 3).selectExpr(
        "nullif(id, 4) AS key", "string(id) AS label"
    )
    assert_rows_equal(
        SparseDimension(dimension_df, ["key"]).attach(skewed_facts, how),
        skewed_facts.join(dimension_df, "key", how),
    )


def test_sparse_dimension_rejects_mismatched_join_key_types(spark, skewed_facts):
    with pytest.raises(ValueError, match="same types"):
        SparseDimension(spark.range(9).selectExpr("int(id) AS key"), ["key"]).attach(
            skewed_facts
        )


def test_anti_join_existing_is_null_and_nan_safe(spark):
    incoming_df = make_df(
        spark,
        "a string, b double",
        [("x", None), (None, math.nan), ("x", 1.0), ("x", 1.0), ("y", 0.0)],
    )
    existing_df = make_df(
        spark,
        "a string, b double",
        [("x", None), ("x", None), (None, math.nan), ("y", -0.0)],
    )
    assert_rows_equal(
        anti_join_existing(incoming_df, existing_df, ["a", "b"]),
        [("x", 1.0), ("x", 1.0)],
    )


def test_numbering_follows_sort_order_across_partitions(spark, skewed_facts, setting):
    setting("spark.sql.adaptive.enabled", False)
    sorted_df = sort_for_numbering(skewed_facts.dropna(), ["key", "id"])
    numbered_df, row_count = number_rows(sorted_df, first=10, name="number")
    expected = sorted(to_sorted_rows(skewed_facts.dropna()), key=lambda row: row[::-1])
    assert sorted_df.select(spark_partition_id()).distinct().count() > 1
    assert row_count == len(expected)
    assert_rows_equal(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(expected, 10)]
    )


def test_numbering_survives_loss_of_cache_and_shuffle_files(spark, skewed_facts):
    with cached(skewed_facts.repartition(5, "key")) as cached_df:
        numbered_df, _ = number_rows(cached_df, name="number")
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        ids, row_numbers = zip(*numbered_df.select("id", "number").collect())
    assert (sorted(ids), sorted(row_numbers)) == (list(range(900)), list(range(1, 901)))


def test_merge_readings_prefers_first_table_then_highest_id_and_preserves_nulls(spark):
    def make_stored_df(*rows):
        return make_df(
            spark,
            stored_schema(),
            [(row_id, name, "X", time_at(), *values) for row_id, name, *values in rows],
        )

    first_df = make_stored_df((-9, "A", 1.0, 1.0, 1.0), (-2, "A", None, 2.0, None))
    second_df = make_stored_df(
        (5, "A", 3.0, 3.0, 3.0), (1, "B", 4.0, 4.0, 4.0), (2, "B", 5.0, None, 5.0)
    )
    assert_rows_equal(
        merge_readings([first_df, second_df]).drop("country", "time"),
        [("A", None, 2.0, None), ("B", 5.0, None, 5.0)],
    )


@pytest.mark.parametrize("offsets_per_block", [1, 7, 1000])
def test_finds_offset_gaps_within_and_across_blocks(spark, offsets_per_block):
    offsets = {
        0: sorted(Random(1).sample(range(-20, 150), 90)) + [900],
        1: [5],
        2: [3, 4],
    }
    rows = [
        ("t", partition, offset, time_at(seconds=-offset), None)
        for partition in offsets
        for offset in offsets[partition]
    ]
    expected = [
        (
            "t",
            partition,
            low + 1,
            high - 1,
            high - low - 1,
            time_at(seconds=-low),
            time_at(seconds=-high),
        )
        for partition in offsets
        for low, high in pairwise(offsets[partition])
        if high - low > 1
    ]
    assert_rows_equal(
        find_offset_gaps(make_df(spark, MESSAGE_SCHEMA, rows), offsets_per_block),
        expected,
    )


def test_commit_times_are_independent_of_block_boundaries(spark):
    rng = Random(8)
    commits = [
        ("t", 0, rng.randrange(10 * batch_id + 1), batch_id, time_at(seconds=batch_id))
        for batch_id in range(12)
    ]
    messages_df = messages(spark, [b""] * 130, "t")
    result_df = with_commit_time(
        messages_df,
        make_df(spark, SCHEMAS["committed_offsets"], commits),
        offsets_per_block=7,
    )
    expected = [
        (offset, next((row[4] for row in commits if row[2] > offset), None))
        for offset in range(130)
    ]
    assert_rows_equal(result_df.select("msg_offset", "committed_at"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = Random(2)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (5000, 5000)]
    labels_df = connected_components(
        make_df(spark, "a int, b int", edges), batches_per_contraction=1
    )
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == connected_sets(edges)
