"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z are lowercased, and non-alphanumeric ASCII characters
separate words. The automaton contains every window (word n-gram) of the normalised items, so each text is scanned once
regardless of the number of items.

A benchmark too large for one automaton is split into shards. A window takes kilobytes in an automaton but only eight
bytes as a hash, so the corpus is then prefiltered by hash, and only the candidate documents are rescanned per shard.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tradewind.llm.frames import (
    Texts,
    row_key,
    make_text_udf,
    unpack_row,
    with_struct_fields,
)
from tradewind.llm.words import Words, merge_ranges
from tradewind.runtime import materialise, union_all

WINDOW_WORDS = 10
MAX_AUTOMATON_STATES = 4_000_000
MAX_PREFILTER_WINDOWS = 8_000_000

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_states: int = MAX_AUTOMATON_STATES,
    screen_windows: int = MAX_PREFILTER_WINDOWS,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` to `docs`. `n_hit` counts words in any matched benchmark window.

    An item has an `item_id` and text `fields`, such as question and answer. A window is `window` consecutive words of
    one field, or the whole field if it is shorter. `item_ids` are sorted strings, with "" for a null id; rows that
    share an id count as one item. `spans` are the half-open ranges of matched words, as word indices and as code point
    offsets in the original text. Null and empty texts have no words in either input, and each document row is
    evaluated independently.

    The benchmark's size is measured first. If its windows need more than `automaton_states` states (about 50 bytes
    each), it is sharded, which costs one extra pass over the corpus per `screen_windows` windows. Sharding does not
    change the results.
    """
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, explode(array(*fields)).alias("field")).filter(
        "field IS NOT NULL"
    )
    estimated_states = window * (
        items.agg(F.sum(octet_length("field") + octet_length("item_id") + 2)).first()[0]
        or 0
    )
    *other_shards, last_shard = _split_by_hash(
        items, estimated_states, automaton_states
    )
    if not other_shards:
        return with_struct_fields(docs, _find_matches(last_shard, window, "text"))

    candidates = materialise(
        prefilter_documents(
            docs.select(row_key(), "text"),
            items.select("field"),
            window,
            screen_windows,
        )
    )

    def match_shard(shard: DataFrame) -> DataFrame:
        scanned = with_struct_fields(candidates, _find_matches(shard, window, "text"))
        return materialise(
            scanned.filter("n_hit > 0").select("row_key", "item_ids", "spans")
        )

    matches_agg = struct(
        *[flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")]
    )
    prior_matches = (
        union_all(map(match_shard, other_shards))
        .groupBy("row_key")
        .agg(matches_agg.alias("earlier"))
    )
    joined = docs.select(struct("*").alias("row"), row_key()).join(
        prior_matches, "row_key", "left"
    )
    joined = with_struct_fields(
        joined, _find_matches(last_shard, window, "row.text", "earlier")
    )
    return unpack_row(joined, "n_words", "n_hit", "item_ids", "spans")


def prefilter_documents(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    screen_windows: int = MAX_PREFILTER_WINDOWS,
) -> DataFrame:
    """Return the distinct rows of `docs` whose `text` shares a window hash with any item's `field`.

    There are no false negatives. The hashes are counted, then broadcast in shards of about `screen_windows`.
    """
    hashed = with_struct_fields(
        items,
        make_text_udf(partial(_window_keys, window), "words int, keys array<bigint>")(
            "field"
        ),
    )
    windows = materialise(
        hashed.select("words", explode("keys").alias("key")).distinct()
    )
    return union_all(
        _filter_by_window_hashes(docs, shard)
        for shard in _split_by_hash(windows, windows.count(), screen_windows)
    ).distinct()


def _split_by_hash(df: DataFrame, total_size: int, shard_size: int) -> list[DataFrame]:
    num_shards = max(1, -(-total_size // shard_size))
    return [
        df.filter(pmod(xxhash64(*df.columns), lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    ]


def _window_keys(window: int, texts: Texts) -> Iterator[tuple[int, np.ndarray]]:
    for text in texts:
        words = Words.of([text.translate(_NORMALIZATION_TABLE)])
        length = min(window, len(words.hashes))
        yield length, words.window_keys(length).view(np.int64)


def _filter_by_window_hashes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    window_table = windows.toArrow()
    lengths = window_table["words"].unique().to_pylist()
    broadcast_keys = docs.sparkSession.sparkContext.broadcast(
        np.sort(window_table["key"].to_numpy())
    )

    def contains_any_window(texts: Texts) -> np.ndarray:
        words = Words.of([text.translate(_NORMALIZATION_TABLE) for text in texts])
        has_match = np.zeros(len(texts), bool)
        for length in lengths:
            starts = words.window_starts(length)
            keys = words.window_keys(length)[starts].view(np.int64)
            is_match = (
                broadcast_keys.value.take(
                    np.searchsorted(broadcast_keys.value, keys), mode="clip"
                )
                == keys
            )
            has_match[words.owners()[starts[is_match]]] = True
        return has_match

    return docs.filter(make_text_udf(contains_any_window, "boolean")("text"))


def _find_matches(items: DataFrame, window: int, *columns: str) -> Column:
    """Match `items` against a text column, merging in prior matches from an optional second column."""
    fields = items.select("item_id", col("field").cast("binary")).collect()
    return make_text_udf(
        _BenchmarkScanner([tuple(field) for field in fields], window).scan,
        _MATCHES_SCHEMA,
    )(*columns)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that matches align with word boundaries."""
    return b" %b " % b" ".join(words)


class _BenchmarkScanner:
    """Scans texts for benchmark items. Each task builds the automaton, as item texts are far smaller to serialise."""

    def __init__(self, fields: list[tuple[str, bytes]], window: int):
        self.fields = fields
        self.window = window
        self.automaton = None

    def _build(self) -> ahocorasick.Automaton:
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in self.fields:
            words = _tokenize(text)
            length = min(self.window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                item_ids_by_pattern[
                    _join_padded(words[start : start + length]), length
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for (pattern, length), item_ids in item_ids_by_pattern.items():
            automaton.add_word(pattern.decode("latin-1"), (length, frozenset(item_ids)))
        automaton.make_automaton()
        return automaton

    def scan(
        self, texts: Texts, prior_matches: Iterable[dict | None] | None = None
    ) -> Iterator[tuple]:
        if self.automaton is None:
            self.automaton = self._build()
        for text, prior in zip(texts, prior_matches or repeat(None)):
            words = _tokenize(text)
            ranges, item_ids = self._matches(_join_padded(words))
            if prior:
                ranges += [
                    (span["first_word"], span["end_word"]) for span in prior["spans"]
                ]
                ranges, item_ids = merge_ranges(*np.array(ranges).T), item_ids.union(
                    prior["item_ids"]
                )
            yield len(words), sum(end - start for start, end in ranges), sorted(
                item_ids
            ), _add_text_offsets(text, ranges)

    def _matches(self, padded_text: bytes) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the matched word ranges in a normalised, padded text and the ids of the matching items."""
        matches = (
            list(self.automaton.iter(padded_text.decode("latin-1")))
            if len(self.automaton)
            else []
        )
        if not matches:
            return [], set()
        end_offsets, payloads = zip(*matches)
        lengths, item_id_sets = zip(*payloads)
        ends = np.searchsorted(
            np.flatnonzero(np.frombuffer(padded_text, np.uint8) == 0x20), end_offsets
        )
        return merge_ranges(ends - lengths, ends), set().union(*set(item_id_sets))


def _add_text_offsets(
    text: bytes, ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Extend each word range with its code point offsets in the original text."""
    word_spans = (
        [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        if ranges
        else []
    )
    return [
        (start, end, word_spans[start][0], word_spans[end - 1][1])
        for start, end in ranges
    ]
