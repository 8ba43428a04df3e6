"""Topic offset tracking. A partition's position is its `next_offset`, the first offset not yet consumed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from tradewind.model import PARTITION

NEXT_OFFSET_SCHEMA = {
    "topic": "string",
    "partition_no": "bigint",
    "next_offset": "bigint",
}

OFFSETS_PER_BLOCK = 1 << 16


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return each partition's position after its latest committed batch."""
    return commits.groupBy(*PARTITION).agg(
        max_by("next_offset", "batch_id").alias("next_offset")
    )


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset, one past its last message."""
    return messages.groupBy(*PARTITION).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def filter_from_offsets(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's position. Partitions without a position are not filtered."""
    is_consumed = [messages[key] == positions[key] for key in PARTITION] + [
        messages.msg_offset < positions.next_offset
    ]
    return messages.join(positions, is_consumed, "left_anti")


def with_commit_time(
    messages: DataFrame, commits: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Add `committed_at` from the first batch that committed past each message's offset, or null if none has.

    Messages and commits are sorted within offset blocks, and each block is seeded with the earliest commit from all
    later blocks, so no task sorts an entire topic partition.
    """
    commit = struct("batch_id", "committed_at").alias("commit")
    commit_markers = commits.select(
        *PARTITION, (col("next_offset") - 1).alias("msg_offset"), commit
    )
    df = messages.unionByName(commit_markers, allowMissingColumns=True)
    df = df.withColumn("block", expr(f"msg_offset div {offsets_per_block}"))

    later_blocks = (
        Window.partitionBy(*PARTITION)
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = df.groupBy(*PARTITION, "block").agg(
        F.min("commit.batch_id").alias("batch_id"),
        min_by("commit.committed_at", "commit.batch_id").alias("committed_at"),
    )
    seed_commit = (
        F.min(when(isnotnull("batch_id"), commit)).over(later_blocks).alias("commit")
    )
    df = df.unionByName(
        blocks.select(*PARTITION, "block", seed_commit).dropna(),
        allowMissingColumns=True,
    )

    desc_window = Window.partitionBy(*PARTITION, "block").orderBy(
        desc_nulls_first("msg_offset")
    )
    df = df.withColumn(
        "committed_at", F.min("commit").over(desc_window)["committed_at"]
    )
    return df.filter(isnull("commit")).select(*messages.columns, "committed_at")


def find_offset_gaps(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition, with both messages' send times.

    Messages are first compared within offset blocks. Only the first and last message of each block are then compared
    across blocks, so no task sorts an entire topic partition.
    """
    df = messages.select(
        *PARTITION,
        "msg_offset",
        struct("msg_offset", "sent_at").alias("here"),
        expr(f"msg_offset div {offsets_per_block}").alias("block"),
    )
    block_window = Window.partitionBy(*PARTITION, "block").orderBy("msg_offset")
    df = df.withColumns(
        {
            "next": lead("here").over(block_window),
            "previous": lag("msg_offset").over(block_window),
        }
    )
    is_gap = col("next.msg_offset") - 1 > col("msg_offset")
    is_boundary = isnull("previous") | isnull("next")

    candidates = df.filter(is_boundary | is_gap).withColumn(
        "lane", when(~is_boundary, col("block"))
    )
    merge_window = Window.partitionBy(*PARTITION, "lane").orderBy("msg_offset")
    gaps = candidates.withColumn(
        "next", coalesce("next", lead("here").over(merge_window))
    ).filter(is_gap)
    return gaps.select(
        *PARTITION,
        (col("msg_offset") + 1).alias("first_missing"),
        (col("next.msg_offset") - 1).alias("last_missing"),
        (col("next.msg_offset") - 1 - col("msg_offset")).alias("missing_offsets"),
        col("here.sent_at").alias("sent_before"),
        col("next.sent_at").alias("sent_after"),
    )
