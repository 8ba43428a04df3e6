"""Shared test helpers for Spark sessions, test data and assertions."""

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradewind.dataset import SCHEMAS
from tradewind.model import MESSAGE_SCHEMA, SOUTHEAST_ASIA, Schema, to_ddl
from tradewind.registry import expand_sql
from tradewind.streaming.runner import Stream

START = datetime(2025, 7, 1)

Rows = DataFrame | pa.Table | Iterable[Iterable]


def start_session(warehouse_dir: str) -> SparkSession:
    """Start a local session in a time zone with daylight saving, to expose any dependence on the session time zone.

    The JVM's optimising compiler is disabled because it costs more than it saves across thousands of tiny test jobs.
    """
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", warehouse_dir)
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def make_arrow_table(schema: Schema | str, rows: Iterable[Sequence]) -> pa.Table:
    struct_type = StructType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema)
    )
    return pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        schema if isinstance(schema, str) else to_ddl(schema),
    )


def document(
    name="Alpha", country="VN", time=START, celsius=30.0, humidity=70, wind=3.5
) -> bytes:
    """Build a synthetic weather API response as JSON bytes."""
    fields = {
        "name": name,
        "sys": {"country": country},
        "dt": int((time - datetime(1970, 1, 1)).total_seconds()),
        "main": {"temp": round(celsius + 273.15, 2), "humidity": humidity},
        "wind": {"speed": wind},
    }
    return json.dumps(fields, ensure_ascii=False).encode()


def messages(
    spark: SparkSession,
    values: Iterable,
    topic=SOUTHEAST_ASIA,
    first_offset=0,
    sent_at=START,
) -> DataFrame:
    """Build a DataFrame of messages with consecutive offsets in partition 0 of one topic."""
    rows = [
        (topic, 0, offset, sent_at, value)
        for offset, value in enumerate(values, first_offset)
    ]
    return make_df(spark, MESSAGE_SCHEMA, rows)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure at a chosen point."""


def with_crash_after_write(stream: Stream, successful_batches: int = 0) -> Stream:
    """Return a copy of the stream that fails after writing a batch but before Spark commits it."""
    written_load_ids = []

    def write(batch_df: DataFrame, load_id: str) -> None:
        stream.write(batch_df, load_id)
        written_load_ids.append(load_id)
        if len(written_load_ids) > successful_batches:
            raise SimulatedCrash

    return replace(stream, write=write)


def write_dataset(dataset_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a Parquet dataset, using an empty table for any that is missing from `tables`."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable, *param_names: str
) -> dict[tuple, Future]:
    """Run `func` once per distinct combination of `param_names` values in the selected tests that use the fixture.

    The calls run concurrently because a single small job leaves most cores idle.
    """
    tests = [item for item in request.session.items if item.parent is request.node]
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    distinct_args = dict.fromkeys(
        tuple(case[name] for name in param_names) for case in cases
    )
    with ThreadPoolExecutor(5) as pool:
        return {args: pool.submit(func, *args) for args in distinct_args}


def run_sql(sql: str, dataset_dir: str) -> pa.Table:
    """Run DuckDB SQL, which may start with `-- uses:`, against the dataset in `dataset_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)",
                [f"{dataset_dir}/{name}.parquet"],
            )
        return pa.table(connection.sql(expand_sql(sql)).arrow())


def to_sorted_rows(table: Rows) -> list[tuple]:
    """Return rows as sorted tuples, using a null-safe sort key that tolerates floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_keys, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, table), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, ignoring order. If `expected` is an Arrow table, also check column names and types."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert (actual.schema.names, actual.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(map(_values_equal, *pair)) or len(pair[0]) != len(pair[1])
    ]
    assert (
        len(actual) == len(expected) and not mismatches
    ), f"{len(actual)} / {len(expected)} rows: {mismatches[:3]}"


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows output by its file scans. The plan must not contain shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).longMetric("numOutputRows").value()
        for i in range(leaves.size())
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages that ran inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
