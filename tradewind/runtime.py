"""Spark session helpers for shared storage, checkpointing, caching and concurrent jobs."""

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradewind.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

_TASK_BYTES = 4 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tradewind-"))
    return sc.getCheckpointDir()


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, so the result survives executor loss and changes to its inputs."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_coalesced(rows: DataFrame) -> DataFrame:
    """Materialise `rows`, then coalesce based on data size and default parallelism. Row order may not be preserved."""
    spark = rows.sparkSession
    checkpoint_df = materialise(rows)
    rdd = checkpoint_df._jdf.queryExecution().logical().rdd()
    parallelism = spark.sparkContext.defaultParallelism
    if rdd.getNumPartitions() <= parallelism:
        return checkpoint_df
    return checkpoint_df.coalesce(
        max(
            parallelism,
            storage.size_in_bytes(spark, rdd.getCheckpointFile().get()) // _TASK_BYTES,
        )
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across the actions in a `with` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    return spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in values.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run Spark jobs concurrently for a few independent items, such as regions, using one thread per item."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialise a module's code with the tasks that use it, so it need not be installed on executors.

    Code called by those tasks must not depend on any other module of this library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
