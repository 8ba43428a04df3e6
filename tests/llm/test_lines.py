"""Tests for the cuckoo filter, line deduplication and incremental line index updates."""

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
)
from tests.support import assert_rows_equal, make_df
from tradewind.llm import lines
from tradewind.llm.cuckoo import CuckooFilter, FilterFullError
from tradewind.llm.lines import LineIndex, drop_common_lines, restore_lines


def random_keys(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count)


def test_filter_membership_after_insertion_and_removal():
    keys = random_keys(60_000, 1)
    cuckoo = CuckooFilter.holding(keys)
    assert (
        cuckoo.contains(keys).all()
        and cuckoo.contains(random_keys(200_000, 2)).mean() < 1 / 8000
    )
    cuckoo.remove(keys[::2])
    restored = CuckooFilter(cuckoo.to_bytes())
    assert (
        restored.contains(keys[1::2]).all()
        and restored.contains(keys[::2]).mean() < 0.001
    )
    cuckoo.remove(keys[1::2])
    assert not any(cuckoo.to_bytes())


def test_filter_reaches_90_percent_load_factor_and_raises_when_full():
    cuckoo = CuckooFilter(bytearray(2 * 4096))
    keys = random_keys(4097, 3)
    cuckoo.add(keys[:3700])
    assert cuckoo.contains(keys[:3700]).all()
    with pytest.raises(FilterFullError):
        cuckoo.add(keys[3700:])


def test_filter_counts_duplicate_keys():
    key = random_keys(1, 4)
    cuckoo = CuckooFilter.holding(key)
    cuckoo.add(key)
    for is_present in (True, False):
        cuckoo.remove(key)
        assert cuckoo.contains(key).tolist() == [is_present]
    with pytest.raises(KeyError):
        cuckoo.remove(key)


@pytest.mark.parametrize("broadcast_bytes", [lines.FILTER_BROADCAST_BYTES, 0])
def test_line_dedup_matches_brute_force_and_is_reversible(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lines, "FILTER_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(1)
    line_pool = [
        "Menu",
        " MENU\t",
        "menu\r",
        "É",
        "é",
        "",
        " ",
        " ",
        *(f"line {i}" for i in range(60)),
    ]
    docs = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randint(1, 7)))) for i in range(50)
    ]
    docs += [(50, "only here\n" * 9), *make_edge_case_docs()]
    cleaned_df = drop_common_lines(documents(spark, docs), min_docs=3)
    result = cleaned_df.toArrow().to_pylist()
    assert_rows_equal(
        fields(result, "doc_id", "text", "n_lines"),
        brute_force.remove_common_lines(docs, docs, 3),
    )
    assert_columns_preserved(result, "n_lines")
    assert_rows_equal(restore_lines(cleaned_df).select("doc_id", "text"), docs)


def test_filter_false_positives_do_not_drop_lines(spark, monkeypatch):
    monkeypatch.setattr(
        CuckooFilter, "contains", lambda cuckoo, keys: np.ones(len(keys), bool)
    )
    cleaned_df = drop_common_lines(
        make_df(spark, DOCS_SCHEMA, [(n, f"shared\nown {n}") for n in range(20)]),
        min_docs=2,
    )
    assert_rows_equal(cleaned_df.select("text"), [(f"own {n}",) for n in range(20)])


def test_index_handles_inserts_overflow_persistence_and_deletes(spark, tmp_path):
    long_text = "\n".join(f"line {i}" for i in range(500))
    first_batch = [(1, "a\nb"), (2, "a\nc"), (3, long_text)]
    second_batch = [(4, "B\nd"), (5, long_text)]
    all_docs_df = make_df(spark, DOCS_SCHEMA, first_batch + second_batch)

    def verify_and_count_fingerprints(index, indexed_docs):
        cleaned_df = index.drop_common_lines(all_docs_df).select(
            "doc_id", "text", "n_lines"
        )
        assert_rows_equal(
            cleaned_df,
            brute_force.remove_common_lines(
                first_batch + second_batch, indexed_docs, 2
            ),
        )
        return sum(
            np.count_nonzero(CuckooFilter(slots).buckets)
            for _, slots in index.filters.collect()
        )

    initial_index = LineIndex.empty(spark, min_docs=2, shards=2).insert(
        make_df(spark, DOCS_SCHEMA, first_batch)
    )
    initial_index.insert(make_df(spark, DOCS_SCHEMA, second_batch)).save(
        str(tmp_path / "index")
    )
    updated_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert verify_and_count_fingerprints(
        updated_index, first_batch + second_batch
    ) == len(["a", "b", *long_text.split("\n"), long_text])
    assert (
        verify_and_count_fingerprints(
            updated_index.delete(make_df(spark, DOCS_SCHEMA, second_batch)), first_batch
        )
        == 1
    )
    with pytest.raises(ValueError, match="were inserted"):
        initial_index.delete(make_df(spark, DOCS_SCHEMA, [(1, "b\nc")]))


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
