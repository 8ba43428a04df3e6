"""Tests for the reports and pipeline on a realistic corpus, and for the pipeline stages on edge-case and empty input."""

from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import (
    assert_columns_preserved,
    fields,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, make_df, to_sorted_rows
from tradewind.llm import queries
from tradewind.registry import expected_sql

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def table(folder, name, *columns):
    return fields(pq.read_table(f"{folder}/{name}.parquet").to_pylist(), *columns)


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("name", ["line_dedup", "substring_dedup", "nearest_vectors"])
def test_report_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.execute(
                f"CREATE TABLE {table_name} AS FROM read_parquet(?)",
                [f"{folder}/{table_name}.parquet"],
            )
        expected = pa.table(conn.sql(expected_sql(name)).arrow())
    assert_rows_equal(getattr(queries, name)(spark, folder), expected)


def test_contamination_report(spark, folder):
    docs = table(folder, "documents", "doc_id", "text")
    items = table(folder, "benchmark", "item_id", "text")
    expected = [
        (*row, len(ids), digest(ids), row[2] > 0)
        for *row, ids in brute_force.benchmark_hits(docs, items, 10)
    ]
    assert_rows_equal(queries.benchmark_contamination(spark, folder), expected)


def test_near_duplicate_report(spark, folder):
    docs = table(folder, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.near_dedup(spark, folder), brute_force.near_duplicate_groups(docs, 85)
    )


def test_personal_data_report(spark, folder):
    expected = []
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        spans = brute_force.base_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in brute_force.BASE_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, digest(":".join(map(str, span)) for span in spans))
        )
    assert_rows_equal(
        queries.personal_data_spans(spark, folder).drop("spans"), expected
    )


def test_mix_report_targets_sum_to_total_word_count(spark, folder):
    mix = queries.source_mix(spark, folder).toArrow().to_pylist()
    source_by_id = dict(table(folder, "documents", "doc_id", "source"))
    targets = {source_by_id[row["doc_id"]]: row["target"] for row in mix}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in mix)
    ) and len(mix) == len(source_by_id)
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in mix)


@pytest.mark.parametrize(
    ("query", "prediction", "truth"),
    [
        (queries.quality_scores, "predicted", ("labels", "doc_id", "quality")),
        (queries.document_languages, "lang_pred", ("documents", "doc_id", "lang")),
    ],
)
def test_held_out_accuracy(spark, query, prediction, truth):
    sf_dir = data_dir("sf0.01")
    labels = dict(table(sf_dir, *truth))
    predictions_df = (
        query(spark, sf_dir).filter("held_out").select("doc_id", prediction)
    )
    is_correct = [
        value == labels[doc_id]
        for doc_id, value in to_sorted_rows(predictions_df)
        if doc_id in labels
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.97 * len(is_correct)


def run_pipeline_stages(spark, docs_df, sf_dir, tmp_path):
    """Yield the input rows, then the output rows of each stage."""
    yield docs_df.toArrow().to_pylist()
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, sf_dir)
        assert result_df.drop("copy_no").dtypes == docs_df.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        yield docs_df.toArrow().to_pylist()


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    rows = table(folder, "documents", "doc_id", "text", "lang", "source", "n_chars")
    rows += (
        [(*doc, None, None, None) for doc in make_edge_case_docs()]
        + rows[:20]
        + rows[20:24] * 10
    )
    results = list(
        run_pipeline_stages(
            spark,
            with_conflicting_columns(make_df(spark, SCHEMA, rows)),
            folder,
            tmp_path,
        )
    )
    raw, filtered, trimmed, deduped, decontaminated, mixed = (
        fields(result, "doc_id", "text") for result in results
    )

    is_correct = [
        (doc_id in dict(filtered)) == quality
        for doc_id, quality in table(folder, "labels", "doc_id", "quality")
    ]
    assert set(filtered) < set(raw) and sum(is_correct) >= 0.97 * len(is_correct)
    line_dedup_pairs = zip(
        filtered, brute_force.remove_common_lines(filtered, filtered, 10)
    )
    assert_rows_equal(
        trimmed,
        [
            new[:2]
            for old, new in line_dedup_pairs
            if new[:2] == old or brute_force.split_words(new[1])
        ],
    )
    assert len(trimmed) < len(filtered)
    assert_rows_equal(
        deduped,
        {
            doc
            for doc, row in zip(trimmed, brute_force.near_duplicate_groups(trimmed, 80))
            if row[3]
        },
    )
    hits = brute_force.benchmark_hits(
        deduped, table(folder, "benchmark", "item_id", "text"), 10
    )
    assert_rows_equal(
        decontaminated, [doc for doc, row in zip(deduped, hits) if not row[2]]
    )
    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    assert all(
        row["n_chars"] == (row["text"] and len(row["text"]))
        for row in results[-1]
        if row["text"] != ""
    )
    assert_columns_preserved(results[-1])


def test_empty_corpus_returns_empty_mix(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
