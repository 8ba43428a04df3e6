"""Find and remove duplicate passages by iteratively doubling the window length.

A window of words can only be a duplicate if both of its halves are. The first level compares all short windows across
the corpus, and each later level doubles the length and compares only windows whose halves are both duplicated.
Texts are shuffled once, into buckets of bounded size (the `piece` column); later shuffles move only packed hashes.

Pruning levels use a 32-bit hash per window, since a false positive only adds work. Levels that determine the result
use 64 bits, sharded by a second hash, so the false match probability per window stays below 1e-12 at any corpus size.
"""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tradewind.llm import shards
from tradewind.llm.frames import as_bytes, group_count, build_dimension, unpack_row
from tradewind.llm.words import WORD_PATTERN, Words, merge_ranges
from tradewind.runtime import materialise, union_all

WINDOW_WORDS = 20
FIRST_LEVEL_WORDS = 5
CHUNK_BYTES = 6 << 20

_WORD = re.compile(WORD_PATTERN.encode())
_ROW_BYTES = 64


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    initial_window: int = FIRST_LEVEL_WORDS,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus, keeping first occurrences.

    Occurrences are ordered by `doc_id` (nulls last), then by position in the text. Rows that share an id are ordered
    deterministically by a hash of their text, so among duplicate rows one keeps its text. Doubling stops at `window`,
    since any longer duplicate consists of duplicate windows.

    Returns `docs` with the deduplicated `text`, preserving whitespace between the remaining words, plus `n_words`
    (the original count), `n_removed` and `removed_words` (half-open ranges of word indices). Null text has no words
    and stays null.
    """
    buckets = _HashBuckets(docs, piece_bytes)
    length = min(initial_window, window)
    prev_level = None
    while length < window:
        prev_level = buckets.repeated(length, prev_level, np.uint32)
        length = min(2 * length, window)
    duplicates_df = shards.answers(
        buckets.candidates(length, prev_level, np.uint64, with_ids=True),
        np.uint64,
        _has_earlier_occurrence,
    )
    result_schema = "text string, n_words bigint, n_removed bigint, removed_words array<struct<start: int, end: int>>"
    return buckets.finish(
        duplicates_df, partial(_remove_duplicate_spans, window), result_schema
    )


def find_longest_repeats(
    docs: DataFrame,
    initial_window: int = FIRST_LEVEL_WORDS,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add `repeat_words`, the largest tested window length at which a document has a duplicated window.

    The length doubles until no duplicates remain, so the document's longest duplicated passage is at least that long
    and less than twice as long. Documents with no duplicated window of `initial_window` words, including null and
    empty ones, get 0. Identical rows count as duplicates of each other.
    """
    buckets = _HashBuckets(docs, piece_bytes, settled=True)
    levels = [buckets.repeated(initial_window, None, np.uint64).settled()]
    while not levels[-1].keys.isEmpty():
        levels.append(
            buckets.repeated(2 * levels[-1].length, levels[-1], np.uint64).settled()
        )
    duplicates_df = union_all(
        level.keys.withColumn("length", lit(level.length)) for level in levels
    )
    return buckets.finish(
        duplicates_df, _longest_repeat_lengths, "text string, repeat_words int"
    )


class _Level(NamedTuple):
    """Keys of the duplicated windows of one length, as packets addressed to the buckets that contain them."""

    keys: DataFrame
    length: int
    dtype: type

    def settled(self) -> "_Level":
        return self._replace(keys=materialise(self.keys))


class _HashBuckets:
    """Documents bucketed by hash range, so that bucket order also breaks ties between equal ids."""

    def __init__(self, docs: DataFrame, piece_bytes: int, settled: bool = False):
        row_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 1)
        stats_df = docs.groupBy(row_hash).agg(
            F.sum(_row_bytes()).alias("bytes"), _duplicate_bytes().alias("repeated")
        )
        total_bytes, max_duplicate_bytes = stats_df.agg(
            F.sum("bytes"), F.max("repeated")
        ).first()
        self.count = group_count(docs.sparkSession, total_bytes, piece_bytes)
        rows = docs.select(
            shiftright(shiftright(row_hash, 32) * self.count, 31)
            .cast("int")
            .alias("piece"),
            coalesce(col("doc_id").cast("bigint"), lit(np.iinfo(np.int64).max)).alias(
                "rank"
            ),
            row_hash.alias("tie"),
            col("text").alias("text"),
            struct("*").withField("text", lit("")).alias("row"),
        )
        if (max_duplicate_bytes or 0) > piece_bytes:
            rows = self._with_repeats_spread(rows, piece_bytes)
        rows = rows.repartition("piece")
        self.rows = materialise(rows) if settled else rows

    def _with_repeats_spread(self, rows: DataFrame, piece_bytes: int) -> DataFrame:
        """Salt duplicates that would overfill a bucket across overflow buckets, which sort last when breaking ties."""
        numbered_df = materialise(
            rows.withColumn("row_no", monotonically_increasing_id())
        )
        stats_df = numbered_df.groupBy("tie").agg(
            F.min("row_no").alias("first_no"), _duplicate_bytes().alias("repeated")
        )
        joined_df = build_dimension(
            stats_df.where(col("repeated") > piece_bytes), "tie"
        ).attach(numbered_df, "left")
        overflow_bucket = (self.count + pmod(xxhash64("row_no"), lit(self.count))).cast(
            "int"
        )
        bucket_id = when(col("row_no") > col("first_no"), overflow_bucket).otherwise(
            col("piece")
        )
        return joined_df.withColumn("piece", bucket_id).select(*rows.columns)

    def repeated(self, length: int, prev_level: _Level | None, dtype: type) -> _Level:
        return _Level(
            shards.answers(
                self.candidates(length, prev_level, dtype), dtype, _is_duplicated
            ),
            length,
            dtype,
        )

    def candidates(
        self,
        length: int,
        prev_level: _Level | None,
        dtype: type,
        with_ids: bool = False,
    ) -> DataFrame:
        """Build key packets for `length`-word windows with both halves in `prev_level`, or for all if it is None."""
        shard_count = self.count
        prev_length, prev_dtype = (
            (prev_level.length, prev_level.dtype) if prev_level else (None, None)
        )

        def build_candidates(rows: pa.Table, prev_packets: pa.Table | None) -> pa.Table:
            rows, words = _sort_and_tokenize(rows)
            starts = words.window_starts(length)
            if prev_packets is not None:
                duplicate_keys = shards.unpack(prev_packets["keys"], prev_dtype)
                duplicate_mask = shards.is_in(
                    words.window_keys(prev_length).astype(prev_dtype), duplicate_keys
                )
                starts = starts[
                    duplicate_mask[starts]
                    & duplicate_mask[starts + length - prev_length]
                ]
            keys = words.window_keys(length)[starts]
            emit_mask = (
                ~shards.is_duplicate(keys)
                if with_ids
                else shards.is_first_or_second_occurrence(keys)
            )
            starts = starts[emit_mask]
            keys = keys[emit_mask].astype(dtype)
            prefix_sums = np.cumulative_sum(words.hashes, include_initial=True)
            shard_ids = (
                (prefix_sums[starts + length] - prefix_sums[starts]) >> np.uint64(16)
            ) % np.uint64(shard_count)
            ids = rows["rank"].to_numpy()[words.owners()[starts]] if with_ids else None
            return shards.build_packets(rows["piece"][0].as_py(), shard_ids, keys, ids)

        grouped = self.rows.groupBy("piece")
        if prev_level is None:
            return grouped.applyInArrow(
                lambda rows: build_candidates(rows, None), shards.PACKET_SCHEMA
            )
        return grouped.cogroup(prev_level.keys.groupBy("piece")).applyInArrow(
            build_candidates, shards.PACKET_SCHEMA
        )

    def finish(
        self,
        packets: DataFrame,
        compute_results: Callable[..., list[tuple]],
        result_schema: str,
    ) -> DataFrame:
        """Return the documents with the columns of `result_schema` added or replaced.

        `compute_results(rows, words, bucket_packets)` is called for each bucket and must return one tuple per row.
        """
        fields = StructType.fromDDL(result_schema)
        arrow_type = to_arrow_type(fields)

        def process_bucket(rows: pa.Table, bucket_packets: pa.Table) -> pa.Table:
            rows, words = _sort_and_tokenize(rows)
            results = pa.Table.from_struct_array(
                pa.array(compute_results(rows, words, bucket_packets), arrow_type)
            )
            return results.append_column("row", rows["row"])

        cogrouped = self.rows.groupBy("piece").cogroup(packets.groupBy("piece"))
        result_df = cogrouped.applyInArrow(
            process_bucket, StructType([*fields, self.rows.schema["row"]])
        )
        return unpack_row(result_df, *fields.names)


def _row_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)) + _ROW_BYTES


def _duplicate_bytes() -> Column:
    """Return the size in bytes of a group of identical rows, excluding the first."""
    return F.sum(_row_bytes()) - F.max(_row_bytes())


def _sort_and_tokenize(rows: pa.Table) -> tuple[pa.Table, Words]:
    rows = rows.sort_by([("rank", "ascending"), ("tie", "ascending")])
    return rows, Words.of(as_bytes(rows["text"]))


def _is_duplicated(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    return pd.Series(keys).duplicated(keep=False).to_numpy()


def _has_earlier_occurrence(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order = np.argsort(ids, kind="stable")
    mask = np.empty(len(keys), bool)
    mask[order] = shards.is_duplicate(keys[order])
    return mask


def _remove_duplicate_spans(
    window: int, rows: pa.Table, words: Words, earlier_elsewhere: pa.Table
) -> list[tuple]:
    starts = words.window_starts(window)
    keys = words.window_keys(window)[starts]
    duplicate_starts = starts[
        shards.is_duplicate(keys)
        | shards.is_in(keys, shards.unpack(earlier_elsewhere["keys"], np.uint64))
    ]
    starts_by_doc = np.split(
        duplicate_starts, np.searchsorted(duplicate_starts, words.bounds[1:-1])
    )
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    results = []
    for text, offset, word_count, doc_starts in zip(
        texts, words.bounds, np.diff(words.bounds).tolist(), starts_by_doc
    ):
        ranges = merge_ranges(doc_starts - offset, doc_starts - offset + window)
        removed_count = sum(end - start for start, end in ranges)
        results.append(
            (
                _remove_word_ranges(text, ranges) if ranges else text,
                word_count,
                removed_count,
                ranges,
            )
        )
    return results


def _remove_word_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """Remove the given word ranges, including their trailing whitespace."""
    offsets = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    split_points = [
        0,
        *(offsets[word_index] for bounds in ranges for word_index in bounds),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(split_points[0::2], split_points[1::2])
    )


def _longest_repeat_lengths(
    rows: pa.Table, words: Words, levels: pa.Table
) -> list[tuple]:
    max_lengths = np.zeros(rows.num_rows, int)
    for length in sorted(set(levels["length"].to_pylist())):
        duplicate_keys = shards.unpack(
            levels.filter(pc.field("length") == length)["keys"], np.uint64
        )
        starts = words.window_starts(length)
        max_lengths[
            words.owners()[
                starts[shards.is_in(words.window_keys(length)[starts], duplicate_keys)]
            ]
        ] = length
    return list(
        zip(rows["text"].cast(pa.large_binary()).to_pylist(), max_lengths.tolist())
    )
