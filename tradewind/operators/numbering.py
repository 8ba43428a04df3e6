"""Gapless row numbering without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tradewind.runtime import materialise

# monotonically_increasing_id stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def sort_for_numbering(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally and materialise the result, since Spark resamples range partition bounds on every action."""
    return materialise(df.orderBy(*order_by))


def number_rows(
    df: DataFrame, first: int = 1, name: str = "id"
) -> tuple[DataFrame, int]:
    """Number rows consecutively in their current order, and return the result with its row count.

    Only one count per partition is collected. Partitioning must be stable across actions, as it is for a
    micro-batch or a cached or materialised DataFrame.
    """
    counts = dict(
        df.select(spark_partition_id().alias("task")).groupBy("task").count().collect()
    )
    offsets = list(
        accumulate(
            (counts.get(partition, 0) for partition in range(max(counts, default=0))),
            initial=first,
        )
    )
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), spark_partition_id()
    )
    return df.withColumn(name, partition_offset + row_index_in_partition()), sum(
        counts.values()
    )
