"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

All documents of a source have the same expected number of copies: the source's target divided by its size. Documents
are sorted, one random offset per source is added to the cumulative sum of expected copies, and a document is emitted
once for each integer in its interval of that sum. Sorting by size keeps a source's sampled word count within one
document's size of its target. The sort is range-partitioned across the cluster, so no source has to fit in one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    signum,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tradewind.llm.frames import build_dimension, unpack_row, find_duplicate_keys
from tradewind.llm.words import WORD_PATTERN
from tradewind.operators.joins import Dimension
from tradewind.operators.numbering import number_rows, sort_for_numbering
from tradewind.runtime import materialise

MAX_COPIES = 3

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a `weight` column to a DataFrame with one row per `source`."""


def weights_by_name(weights: dict[str | None, float]) -> WeightFunction:
    """Assign weights by source name, with None as the key for the null source. Unlisted sources get weight 0."""
    if any(not weight >= 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = number_rows(
            sort_for_numbering(sources, [asc_nulls_last("source")]),
            first=0,
            name="turn",
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("turn") % len(weights)).cast("int"),
        )
        return numbered.withColumn("weight", weight).drop("turn")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and its number of `copies`.

    A fraction `share` of all words is allocated to sources by weight. Targets are capped at `max_copies` times the source
    size: the excess is redistributed by weight, or dropped if all sources are capped. Null is treated as a regular source.
    A null text has size 0, and a source without words is not sampled. Duplicate rows are sampled as separate documents.
    The result depends on `seed` and the rows, not on their order or partitioning.
    """
    key = struct(
        struct("source").alias("origin"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("key")
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    positions = _with_row_index(
        docs.select(key, size),
        ["key.origin", "size", _seeded_hash("key", seed)],
        "place",
    )
    positions, duplicate_keys = positions.withColumn(
        "origin", col("key.origin")
    ), find_duplicate_keys(positions, "key")

    sources = positions.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")
    )
    sources = materialise(weight_fn(sources.withColumn("source", col("origin.source"))))
    positions = build_dimension(
        _with_targets(sources, share, max_copies), "origin"
    ).attach(positions)

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    rank = col("place") - col("first_place")
    offset = shiftrightunsigned(_seeded_hash("origin", seed), 48) / 2**16
    n_copies = floor(offset + (rank + 1) * expected_copies) - floor(
        offset + rank * expected_copies
    )
    positions = positions.withColumn(
        "copies", least(n_copies, lit(max_copies)).cast("int")
    )

    rows = _join_positions(
        docs.select(struct("*").alias("row"), key), positions, duplicate_keys
    )
    return unpack_row(rows, "size", "source_size", "target", "copies")


def explode_copies(plan: DataFrame) -> DataFrame:
    """Expand a mix plan to one row per document copy, with a zero-based `copy_no`."""
    copy_numbers = F.slice(sequence(lit(0), "copies"), 1, col("copies"))
    return plan.withColumn("copy_no", explode(copy_numbers))


def _seeded_hash(column: str, seed: int) -> Column:
    return xxhash64(column, lit(seed))


def _with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based row index in the given order. A unique tiebreaker lets range partitioning split equal keys."""
    df = materialise(df.withColumn(name, monotonically_increasing_id()))
    return number_rows(sort_for_numbering(df, [*order_by, name]), first=0, name=name)[0]


def _join_positions(
    df: DataFrame, positions: DataFrame, duplicate_keys: Dimension
) -> DataFrame:
    """Join rows one-to-one with sort positions. Rows with the same source, id and text are paired by row number."""
    if duplicate_keys.is_empty:
        return df.join(positions, "key")
    unique_rows = duplicate_keys.attach(df, "left_anti").join(
        duplicate_keys.attach(positions, "left_anti"), "key"
    )
    duplicate_rows = _with_row_index(
        duplicate_keys.attach(df, "left_semi"),
        ["key", to_json(col("row").dropFields("text"))],
        "turn",
    )
    duplicate_positions = _with_row_index(
        duplicate_keys.attach(positions, "left_semi"), ["key", "place"], "turn"
    )
    return unique_rows.unionByName(
        duplicate_rows.join(duplicate_positions, ["key", "turn"]).drop("turn")
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate word targets by weight, capping sources and redistributing the excess until none exceeds its limit."""
    limit = col("source_size") * float(max_copies)
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    is_capped, n_capped = lit(False), -1
    while True:
        totals = sources.agg(
            count_if(is_capped).alias("n_capped"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, limit)).alias("capped_words"),
            F.sum(when(~is_capped, weight)).alias("free_weight"),
        ).first()
        if totals.n_capped <= n_capped:
            break
        remaining_words = share * (totals.words or 0) - (totals.capped_words or 0)
        allocation = (
            remaining_words * weight / totals.free_weight
            if totals.free_weight
            else signum(weight) * limit
        )
        is_capped = allocation > limit
        n_capped = totals.n_capped
    return sources.select(
        "origin", "source_size", "first_place", least(allocation, limit).alias("target")
    )
