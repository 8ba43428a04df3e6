"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count, explode, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tradewind.operators.joins import Dimension

Texts = Sequence[bytes]

_CHUNK_BYTES = 1 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The struct is wrapped in `explode` so that a later filter on one of its fields does not evaluate it again.
    """
    name = unique_column_name(df, "result")
    df = df.select("*", explode(array(struct_col)).alias(name))
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct, which isolates input columns from intermediate ones, and add `result_cols`."""
    name = unique_column_name(df.select("row.*"), "results")
    return with_struct_fields(
        df.select("row.*", struct(*result_cols).alias(name)), F.col(name)
    ).drop(name)


def row_key() -> Column:
    """Build a join key that tolerates null or duplicate ids. Identical texts with different ids get different keys."""
    return struct(
        F.col("doc_id").alias("id"), xxhash64("text").alias("text_hash")
    ).alias("row_key")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def build_dimension(df: DataFrame, *keys: str) -> Dimension:
    """Prepare `df` for a join on possibly skewed keys: broadcast if its measured size fits the limit, else salted."""
    return Dimension(df, keys, max(get_broadcast_threshold(df.sparkSession), 0))


def find_duplicate_keys(df: DataFrame, key: str, *aggregates: Column) -> Dimension:
    """Return the keys that occur in multiple rows, with optional aggregates, as a dimension for a skew-safe join."""
    return build_dimension(
        df.groupBy(key)
        .agg(*aggregates, count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        key,
    )


def group_count(spark: SparkSession, total: int | None, max_per_group: int) -> int:
    """Return how many groups of at most `max_per_group` cover `total`, with at least one per shuffle partition."""
    return max(
        -(-(total or 0) // max_per_group),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> Texts:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and optional extra columns. `return_type` is a DDL string.

    `func` receives about a megabyte of whole texts per call, as returned by `as_bytes`, plus a list for each extra
    column. This bounds its working memory regardless of the Arrow batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts, *extra_cols = columns
        results = (
            func(as_bytes(texts[s]), *[col[s].to_pylist() for col in extra_cols])
            for s in _chunk_slices(texts)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return arrow_udf(apply_in_chunks, spark_type)
