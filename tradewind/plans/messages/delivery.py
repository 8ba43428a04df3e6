"""Audits of message delivery from the extract through the topics to the tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from tradewind.dataset import Dataset
from tradewind.functions.times import (
    HOUR,
    to_date,
    exact_seconds_between,
    time_bucket_start,
)
from tradewind.model import (
    CITY_KEY,
    COUNTRIES,
    PARTITION,
    READING_KEY,
    TOPICS,
    Countries,
)
from tradewind.operators.joins import Dimension
from tradewind.operators.observations import (
    select_valid_observations,
    validate_messages,
    delay_seconds,
)
from tradewind.operators.offsets import find_offset_gaps, with_commit_time
from tradewind.runtime import materialise

DELAY_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def lag_by_partition(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Compute consumer lag and expired unread offsets for each partition with messages or a committed offset."""
    committed = Dimension(committed_offsets, PARTITION)
    is_pending = isnull("next_offset") | (col("msg_offset") >= col("next_offset"))
    per_partition = committed.attach(messages, "left").groupBy(*PARTITION)
    partition_stats = per_partition.agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        count_if(is_pending).alias("pending_messages"),
        F.sum(when(is_pending, length("value"))).alias("pending_bytes"),
        F.min(when(is_pending, col("sent_at"))).alias("oldest_pending_at"),
    )
    lag = committed.rows.withColumnRenamed("next_offset", "committed_offset").join(
        partition_stats, PARTITION, "full"
    )
    expired_count = greatest(col("first_offset") - col("committed_offset"), lit(0))
    return lag.fillna(0, ["pending_messages", "pending_bytes"]).withColumn(
        "expired_offsets", expired_count
    )


def reconcile(
    messages: DataFrame,
    committed_offsets: DataFrame,
    stored_rows: DataFrame,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Reconcile committed observation counts with stored row counts per topic, city and time."""
    keys = ["topic", *READING_KEY]
    committed = (
        Dimension(committed_offsets, PARTITION)
        .attach(messages)
        .filter("msg_offset < next_offset")
    )
    observations = select_valid_observations(validate_messages(committed, countries))
    message_counts = Dimension(
        observations.groupBy(*keys).agg(count("*").alias("messages")), keys
    )
    stored_counts = (
        message_counts.attach(stored_rows, "left_semi")
        .groupBy(*keys)
        .agg(count("*").alias("stored_rows"))
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("stored_rows") < col("messages"), "short")
        .when(col("stored_rows") == col("messages"), "matched")
        .otherwise("surplus")
    )
    return (
        message_counts.rows.join(stored_counts, keys, "left")
        .fillna(0, ["stored_rows"])
        .withColumn("status", status)
    )


def delay_percentiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate publish delay percentiles per topic and send date, with a relative rank error of 1 / `accuracy`."""
    delays = observations.select(
        "topic", to_date("sent_at").alias("day"), delay_seconds().alias("delay")
    )
    percentiles = percentile_approx("delay", list(DELAY_PERCENTILES.values()), accuracy)
    return delays.groupBy("topic", "day").agg(
        count("*").alias("observations"),
        F.max("delay").alias("max_delay"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(DELAY_PERCENTILES)
        ],
    )


def find_heavy_hitter_cities(
    observations: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return the cities that account for at least `min_percent` of all observations.

    Partial aggregation leaves one row per city and task, so exact counts are cheap enough.
    """
    counts = materialise(
        observations.groupBy(*CITY_KEY).agg(count("*").alias("estimated_observations"))
    )
    total = counts.agg(F.sum("estimated_observations")).first()[0] or 0
    heavy_hitters = counts.filter(
        100 * col("estimated_observations") >= min_percent * total
    )
    return heavy_hitters.withColumn("total_observations", lit(total).cast("bigint"))


def commit_latency_by_hour(
    messages: DataFrame, commits: DataFrame, percentile: int = 95
) -> DataFrame:
    """Compute publish-to-commit latency and pending message counts per topic and send hour."""
    keys = ["topic", "hour_start"]
    latencies = with_commit_time(
        messages.select(*PARTITION, "msg_offset", "sent_at"), commits
    ).select(
        "topic",
        time_bucket_start("sent_at", HOUR).alias("hour_start"),
        exact_seconds_between("sent_at", "committed_at").alias("wait"),
    )
    latencies = materialise(
        latencies.groupBy(*keys, "wait").agg(count("*").alias("messages"))
    )
    committed_count = F.sum(when(isnotnull("wait"), col("messages")))
    metrics = latencies.groupBy(*keys).agg(
        zeroifnull(committed_count).alias("committed_messages"),
        (F.sum("messages") - zeroifnull(committed_count)).alias("pending_messages"),
        (F.sum(col("wait") * col("messages")) / committed_count).alias(
            "mean_wait_seconds"
        ),
        F.max("wait").alias("max_wait_seconds"),
    )
    report = metrics.join(
        _exact_latency_percentile(latencies.dropna(), keys, percentile), keys, "left"
    )
    return report.select(
        *metrics.columns[:-1],
        col("wait").alias(f"p{percentile}_wait_seconds"),
        "max_wait_seconds",
    )


def _exact_latency_percentile(
    latencies: DataFrame, keys: list[str], percentile: int
) -> DataFrame:
    """Compute each group's exact percentile by locating its one-second bucket, then searching only that bucket."""
    latencies = latencies.withColumn("second", floor("wait"))
    window = Window.partitionBy(*keys)
    buckets = latencies.groupBy(*keys, "second").agg(
        F.sum("messages").alias("messages")
    )
    preceding_count = F.sum("messages").over(window.orderBy("second")) - col("messages")
    buckets = buckets.withColumn(
        "missing", percentile * F.sum("messages").over(window) - 100 * preceding_count
    )
    target_buckets = Dimension(
        buckets.filter("missing > 0 AND missing <= 100 * messages").drop("messages"),
        [*keys, "second"],
    )
    candidates = target_buckets.attach(latencies).withColumn(
        "reached", 100 * F.sum("messages").over(window.orderBy("wait"))
    )
    return (
        candidates.filter("reached >= missing")
        .groupBy(*keys)
        .agg(F.min("wait").alias("wait"))
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loader's publish-to-commit latency as a measure of table freshness."""
    dataset = Dataset(spark, data_dir)
    is_regional = col("topic").isin(TOPICS)
    return commit_latency_by_hour(
        *(
            dataset.table(name).filter(is_regional)
            for name in ("topic_messages", "committed_offsets")
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stopped loader's consumer lag and expired unread offsets per partition."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.table("topic_messages").filter(col("topic").isin(TOPICS))
    return lag_by_partition(messages, dataset.committed_positions())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges that the loader silently skips."""
    return find_offset_gaps(Dataset(spark, data_dir).table("topic_messages"))


def reconcile_topics_with_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile committed messages with their target tables to detect missing or duplicate rows."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.table("topic_messages")
    return reconcile(
        messages,
        dataset.committed_positions(),
        dataset.stored_rows(),
        dataset.countries,
    )


def approx_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay from event time to publish time, to help choose late-data thresholds."""
    return delay_percentiles(Dataset(spark, data_dir).observations())


def frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter cities that dominate the topics because many catalog entries resolve to them."""
    return find_heavy_hitter_cities(Dataset(spark, data_dir).observations())
