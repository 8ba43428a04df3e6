"""Remove lines shared by many documents, using an index that supports incremental inserts and deletes.

The index stores the exact document frequency of each line, plus one cuckoo filter per shard containing the lines
that are currently common. A line is added to its filter when its count reaches the threshold, and removed when
deletions take it below. The filters rule out the great majority of lines, which are not common; only their
positives are looked up in the counts.

Lines are compared by a 128-bit hash, after trimming ASCII whitespace and lowercasing A-Z. Blank lines are always
kept. Every row counts as a document, even if it is a duplicate or has no id.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    inline,
    length,
    lit,
    pmod,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from tradewind.llm.cuckoo import CuckooFilter, FilterFullError
from tradewind.llm.frames import (
    Texts,
    build_dimension,
    row_key,
    make_text_udf,
    unpack_row,
    with_struct_fields,
)
from tradewind.runtime import create_single_row_df, materialise

MIN_DOCS = 10
FILTER_BROADCAST_BYTES = 64 << 20

_KEY_COLUMNS = ["high", "low"]
_KEY_ARRAY_TYPE = "array<struct<high: bigint, low: bigint>>"
_FILTERS_SCHEMA = "shard int, slots binary"
_CLEANED_SCHEMA = "text string, n_lines bigint, dropped_lines array<struct<line_no: int, line: string>>"


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document counts per line. `insert` and `delete` return a new index.

    `ledger` holds signed reference count deltas, so an update writes entries only for its own documents.
    A shard's filter must fit in a task: allow one shard for every few million common lines.
    """

    ledger: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = MIN_DOCS, shards: int | None = None
    ) -> "LineIndex":
        """Create an empty index, by default with one shard per shuffle partition."""
        if min_docs < 1:
            raise ValueError("min_docs must be at least 1.")
        ledger = spark.sql("SELECT 0L AS high, 0L AS low, 0L AS n_docs LIMIT 0")
        filters = spark.sql("SELECT 0 AS shard, X'' AS slots LIMIT 0")
        return cls(
            ledger,
            filters,
            min_docs,
            shards or int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        ledger, filters, settings = (
            spark.read.parquet(f"{folder}/{n}")
            for n in ("counts", "filters", "settings")
        )
        return cls(ledger, filters, **settings.first().asDict())

    def save(self, folder: str) -> None:
        """Write the index to a new folder, compacting the ledger to one count per key."""
        self.counts().write.parquet(f"{folder}/counts")
        self.filters.write.parquet(f"{folder}/filters")
        settings = create_single_row_df(
            self.ledger.sparkSession, min_docs=self.min_docs, shards=self.shards
        )
        settings.write.parquet(f"{folder}/settings")

    def counts(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the exact document count per key, optionally restricted to the distinct `keys`."""
        entries = (
            self.ledger
            if keys is None
            else self.ledger.join(keys, _KEY_COLUMNS, "left_semi")
        )
        return (
            entries.groupBy(*_KEY_COLUMNS)
            .agg(F.sum("n_docs").alias("n_docs"))
            .filter("n_docs != 0")
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        return self._changed(docs, +1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove `docs`, which must have their original texts. Raises ValueError for texts not in the index."""
        return self._changed(docs, -1)

    def drop_common_lines(self, docs: DataFrame) -> DataFrame:
        """Remove from `docs` the lines that occur in at least `min_docs` indexed documents.

        Adds `n_lines`, the original line count, and `dropped_lines`, from which `restore_lines` rebuilds the text.
        A null or empty text counts as one blank line and is unchanged; a text with all lines removed becomes empty.
        """
        occurrences, candidate_keys = self._screened(docs)
        common = build_dimension(
            self._common(self.counts(candidate_keys)), *_KEY_COLUMNS
        ).attach(occurrences, "left_semi")
        common = common.groupBy("row_key").agg(collect_set("low").alias("common"))
        rows = docs.select(struct("*").alias("row"), row_key()).join(
            common, "row_key", "left"
        )
        rows = with_struct_fields(
            rows, make_text_udf(_remove_lines, _CLEANED_SCHEMA)("row.text", "common")
        )
        rows = rows.withColumn("text", when(col("row.text").isNotNull(), col("text")))
        return unpack_row(rows, "text", "n_lines", "dropped_lines")

    def _shard(self) -> Column:
        return pmod("high", lit(self.shards)).cast("int").alias("shard")

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_docs") >= self.min_docs).select(*_KEY_COLUMNS)

    def _changed(self, docs: DataFrame, sign: int) -> "LineIndex":
        references = docs.select(
            inline(make_text_udf(_refcount_keys, _KEY_ARRAY_TYPE)("text"))
        )
        deltas = materialise(
            references.groupBy(*_KEY_COLUMNS).agg((count("*") * sign).alias("n_docs"))
        )
        old_counts = self.counts(deltas.select(*_KEY_COLUMNS)).withColumnRenamed(
            "n_docs", "before"
        )
        changes = (
            deltas.join(old_counts, _KEY_COLUMNS, "left")
            .fillna(0, "before")
            .withColumn("after", expr("before + n_docs"))
        )
        if sign < 0 and not changes.filter("after < 0").isEmpty():
            raise ValueError("Only documents that were inserted can be deleted.")
        crossed_threshold = changes.filter(
            (col("before") >= self.min_docs) != (col("after") >= self.min_docs)
        )
        filters = materialise(self._updated(self.filters, crossed_threshold, sign))
        return replace(
            self, ledger=self.ledger.unionByName(deltas), filters=filters
        )._with_full_filters_rebuilt()

    def _updated(self, filters: DataFrame, keys: DataFrame, sign: int) -> DataFrame:
        """Add keys to their shards' filters, or remove them. A filter that overflows is left with null `slots`."""

        def update_filter(
            shard: tuple, changed_keys: pa.Table, stored: pa.Table
        ) -> pa.Table:
            low_hashes = np.sort(changed_keys["low"].to_numpy())
            try:
                if stored.num_rows:
                    cuckoo = CuckooFilter(bytearray(stored["slots"][0].as_py()))
                    (cuckoo.add if sign > 0 else cuckoo.remove)(low_hashes)
                else:
                    cuckoo = CuckooFilter.holding(low_hashes)
                slots = cuckoo.to_bytes()
            except FilterFullError:
                slots = None
            return pa.table(
                {
                    "shard": pa.array(shard, pa.int32()),
                    "slots": pa.array([slots], pa.binary()),
                }
            )

        by_shard = keys.select(self._shard(), "low").groupBy("shard")
        return by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
            update_filter, _FILTERS_SCHEMA
        )

    def _with_full_filters_rebuilt(self) -> "LineIndex":
        full_shards = self.filters.filter("slots IS NULL").select("shard")
        if full_shards.isEmpty():
            return self
        keys = (
            self._common(self.counts())
            .select(*_KEY_COLUMNS, self._shard())
            .join(full_shards, "shard", "left_semi")
        )
        return replace(
            self,
            filters=materialise(
                self._updated(self.filters.filter("slots IS NOT NULL"), keys, +1)
            ),
        )

    def _screened(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return occurrences of potentially common lines by `row_key`, and the distinct keys that match the filters.

        The filters are broadcast if their measured size is small enough. Otherwise the distinct keys are shuffled by shard.
        """
        filter_bytes = self.filters.agg(F.sum(length("slots"))).first()[0] or 0
        if filter_bytes > FILTER_BROADCAST_BYTES:
            occurrences = materialise(
                docs.select(
                    row_key(),
                    inline(make_text_udf(_line_keys, _KEY_ARRAY_TYPE)("text")),
                )
            )
            by_shard = (
                occurrences.select(*_KEY_COLUMNS)
                .distinct()
                .select(*_KEY_COLUMNS, self._shard())
                .groupBy("shard")
            )
            candidate_keys = by_shard.cogroup(
                self.filters.groupBy("shard")
            ).applyInArrow(_probe_filter, "high bigint, low bigint")
            return occurrences, candidate_keys

        filters = docs.sparkSession.sparkContext.broadcast(dict(self.filters.collect()))
        shards = self.shards

        def get_candidate_keys(texts: Texts) -> pa.ListArray:
            keys = _line_keys(texts)
            shard_ids = keys.values.field("high").to_numpy() % shards
            low_hashes = keys.values.field("low").to_numpy()
            is_match = np.zeros(len(low_hashes), bool)
            for shard_id in filters.value.keys() & set(shard_ids.tolist()):
                is_match[shard_ids == shard_id] = CuckooFilter(
                    filters.value[shard_id]
                ).contains(low_hashes[shard_ids == shard_id])
            return pa.ListArray.from_arrays(
                np.append(0, np.cumsum(is_match))[keys.offsets],
                keys.values.filter(is_match),
            )

        occurrences = materialise(
            docs.select(
                row_key(),
                inline(make_text_udf(get_candidate_keys, _KEY_ARRAY_TYPE)("text")),
            )
        )
        return occurrences, occurrences.select(*_KEY_COLUMNS).distinct()


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Index `docs` and drop lines that occur in at least `min_docs` of them. Empty input gives an empty result."""
    return (
        LineIndex.empty(docs.sparkSession, min_docs)
        .insert(docs)
        .drop_common_lines(docs)
    )


def restore_lines(cleaned: DataFrame) -> DataFrame:
    """Reconstruct the original documents from the output of `drop_common_lines`."""
    restored = make_text_udf(_reinsert_lines, "string")(
        "text", "n_lines", "dropped_lines"
    )
    return cleaned.withColumn("text", when(col("text").isNotNull(), restored)).drop(
        "n_lines", "dropped_lines"
    )


def _hash_lines(text: bytes) -> set[bytes]:
    return set(
        map(xxh3_128_digest, filter(None, map(bytes.strip, text.lower().split(b"\n"))))
    )


def _to_key_arrays(digests: list[set[bytes]]) -> pa.ListArray:
    digest_halves = np.frombuffer(b"".join(map(b"".join, digests)), "<i8")
    keys = pa.StructArray.from_arrays(
        [digest_halves[0::2], digest_halves[1::2]], _KEY_COLUMNS
    )
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, digests)]), keys)


def _line_keys(texts: Texts) -> pa.ListArray:
    return _to_key_arrays([_hash_lines(text) for text in texts])


def _refcount_keys(texts: Texts) -> pa.ListArray:
    """Return each text's line keys, plus a whole-text key used to detect deletion of a document never inserted."""
    return _to_key_arrays(
        [_hash_lines(text) | {xxh3_128_digest(text, seed=1)} for text in texts]
    )


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    if not stored.num_rows:
        return keys.select(_KEY_COLUMNS).slice(0, 0)
    return keys.select(_KEY_COLUMNS).filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(keys["low"].to_numpy())
    )


def _remove_lines(texts: Texts, common: list[list[int] | None]) -> Iterator[tuple]:
    for text, low_hashes in zip(texts, common):
        if not low_hashes:
            yield text, text.count(b"\n") + 1, []
            continue
        digest_suffixes = {low.to_bytes(8, "little", signed=True) for low in low_hashes}
        retained = []
        dropped = []
        for line_no, line in enumerate(text.split(b"\n")):
            if xxh3_128_digest(line.strip().lower())[8:] in digest_suffixes:
                dropped.append((line_no, line))
            else:
                retained.append(line)
        yield b"\n".join(retained), len(retained) + len(dropped), dropped


def _reinsert_lines(
    texts: Texts, line_counts: list[int], dropped_lines: list[list[dict]]
) -> Iterator[bytes]:
    for text, n_lines, dropped in zip(texts, line_counts, dropped_lines):
        retained, dropped_by_index = iter(text.split(b"\n")), {
            entry["line_no"]: entry["line"].encode() for entry in dropped
        }
        yield b"\n".join(
            dropped_by_index[i] if i in dropped_by_index else next(retained)
            for i in range(n_lines)
        )
