"""Sweep reports: outcomes, throttling and requests to retry. Inputs are classified lookup logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    try_divide,
    when,
)

from tradewind.dataset import Dataset
from tradewind.functions.names import code_of_key
from tradewind.functions.times import time_bucket
from tradewind.model import NOT_FOUND_STATUS, RATE_LIMITED_STATUS
from tradewind.operators.joins import Dimension
from tradewind.operators.lookups import (
    HTTP_ERROR,
    INVALID_JSON,
    OK,
    RATE_LIMITED,
    TRANSPORT_ERROR,
    plan_requests,
)
from tradewind.operators.series import sessionise_buckets
from tradewind.workspace import Workspace

_OUTCOME_COLUMNS = {
    "ok": OK,
    "rate_limited": RATE_LIMITED,
    "http_errors": HTTP_ERROR,
    "transport_errors": TRANSPORT_ERROR,
    "invalid_json": INVALID_JSON,
}


def outcomes_by_sweep(lookups: DataFrame) -> DataFrame:
    """Aggregate outcome counts, cities with no successful lookup, and timings per sweep and country."""
    per_key = lookups.groupBy("sweep_id", "q").agg(
        count("*").alias("requests"),
        *[
            count_if(col("outcome") == outcome).alias(column)
            for column, outcome in _OUTCOME_COLUMNS.items()
        ],
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        F.sum("elapsed_ms").alias("elapsed_ms"),
        count("elapsed_ms").alias("timed"),
    )
    return per_key.groupBy("sweep_id", code_of_key("q").alias("country")).agg(
        *[F.sum(column).alias(column) for column in ("requests", *_OUTCOME_COLUMNS)],
        count_if(col("ok") == 0).alias("lost_cities"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        try_divide(F.sum("elapsed_ms"), F.sum("timed")).alias("mean_elapsed_ms"),
    )


def find_unfinished_requests(
    planned_requests: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return planned requests with no successful or not-found response in the last sweep, ready to run as a sweep."""
    in_last_sweep = col("sweep_id") == lookups.agg(F.max("sweep_id")).first()[0]
    is_ok = col("outcome") == OK
    history = lookups.groupBy("q").agg(
        count_if(in_last_sweep).alias("attempts"),
        max_by("outcome", when(in_last_sweep, col("request_id"))).alias("reason"),
        F.max(when(is_ok, col("requested_at"))).alias("last_ok_at"),
        bool_or(in_last_sweep & (is_ok | (col("status") == NOT_FOUND_STATUS))).alias(
            "finished"
        ),
    )
    with_history = (
        planned_requests.select("q", "topic", "lang")
        .distinct()
        .join(history, "q", "left")
    )
    return (
        with_history.filter("finished IS NOT TRUE")
        .drop("finished")
        .fillna({"attempts": 0, "reason": "not_asked"})
    )


def find_throttling_bursts(lookups: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Sessionise each sweep's rate-limited requests into bursts, and count limited and total requests per burst."""
    requests = lookups.select(
        "sweep_id",
        "requested_at",
        time_bucket("requested_at", max_gap_seconds).alias("slice"),
        when(col("status") == RATE_LIMITED_STATUS, col("q")).alias("limited_key"),
    )
    buckets = requests.filter(isnotnull("limited_key")).groupBy("sweep_id", "slice")
    buckets = buckets.agg(
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")
    )
    # Every time bucket a burst overlaps contains one of its requests, so an equi-join can match requests to bursts.
    bursts = Dimension(
        sessionise_buckets(buckets, ["sweep_id"], max_gap_seconds),
        ["sweep_id", "slice"],
    )
    burst_requests = bursts.attach(requests).filter(
        "requested_at BETWEEN started_at AND ended_at"
    )
    return burst_requests.groupBy("sweep_id", "started_at", "ended_at").agg(
        count("limited_key").alias("limited_requests"),
        count_distinct("limited_key").alias("limited_cities"),
        count("*").alias("all_requests"),
    )


def classify_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lookup with its outcome, without exposing API keys."""
    return (
        Dataset(spark, data_dir)
        .lookups()
        .select("request_id", "sweep_id", "q", "status", "outcome", "error_class")
    )


def response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful responses eligible for publishing, with their full bodies."""
    return (
        Dataset(spark, data_dir)
        .lookups()
        .filter(col("outcome") == OK)
        .select("request_id", "q", "body")
    )


def sweep_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful, rate-limited and failed lookup counts and timings per sweep and country."""
    return outcomes_by_sweep(Dataset(spark, data_dir).lookups())


def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of requests needed to complete the last sweep."""
    dataset = Dataset(spark, data_dir)
    requests = find_unfinished_requests(
        plan_requests(dataset.table("city_catalog"), dataset.countries),
        dataset.lookups(),
    )
    table = Workspace.scratch(spark).table("retry_requests", dict(requests.dtypes))
    table.overwrite(requests)
    return table.read().drop("lang")


def rate_limit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods when the service throttled a sweep, with counts of affected requests and cities."""
    return find_throttling_bursts(Dataset(spark, data_dir).table("lookup_responses"))
