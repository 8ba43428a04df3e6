"""Capacity planning metrics: partition skew, loader throughput and duplicate counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    length,
    lit,
    zeroifnull,
)

from tradewind.dataset import Dataset
from tradewind.functions.times import (
    HOUR,
    to_date,
    exact_seconds_between,
    time_bucket_start,
)
from tradewind.model import TRIGGER_INTERVAL_SECONDS, PARTITION, READING_KEY


def load_by_partition(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per partition. `load_factor` is the message count relative to the topic's mean."""
    partitions = messages.groupBy(*PARTITION).agg(
        count("*").alias("messages"),
        zeroifnull(F.sum(length("value"))).alias("value_bytes"),
    )
    return partitions.withColumn(
        "load_factor",
        col("messages") / avg("messages").over(Window.partitionBy("topic")),
    )


def throughput_by_hour(
    commits: DataFrame,
    trigger_interval_seconds: Mapping[str, int] = TRIGGER_INTERVAL_SECONDS,
) -> DataFrame:
    """Count committed batches, offsets read and slow batches (over twice the trigger interval) per topic and hour.

    Each batch is compared with the previous one, using only the partitions that both committed.
    """
    previous = commits.selectExpr(
        *PARTITION,
        "batch_id + 1 AS batch_id",
        "struct(next_offset, committed_at) AS before"
    )
    per_batch = commits.join(previous, [*PARTITION, "batch_id"]).groupBy(
        "topic", "batch_id"
    )
    batches = per_batch.agg(
        time_bucket_start(F.max("committed_at"), HOUR).alias("hour_start"),
        F.sum(col("next_offset") - col("before.next_offset")).alias("offsets"),
        exact_seconds_between(
            F.max("before.committed_at"), F.max("committed_at")
        ).alias("seconds"),
    )
    interval_by_topic = create_map(
        *[lit(item) for entry in trigger_interval_seconds.items() for item in entry]
    )
    return batches.groupBy("topic", "hour_start").agg(
        count("*").alias("batches"),
        F.sum("offsets").alias("offsets_read"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        count_if(col("seconds") > 2 * interval_by_topic[col("topic")]).alias(
            "slow_batches"
        ),
    )


def duplicates_by_day(observations: DataFrame) -> DataFrame:
    """Count observations and duplicates (city and time already seen in the topic) per topic, country and send date."""
    keys = ["topic", *READING_KEY]
    daily_counts = observations.groupBy(*keys, to_date("sent_at").alias("day")).agg(
        count("*").alias("copies")
    )
    flagged = daily_counts.withColumn(
        "is_new", col("day") == F.min("day").over(Window.partitionBy(*keys))
    )
    return flagged.groupBy("topic", "country", "day").agg(
        F.sum("copies").alias("observations"),
        (F.sum("copies") - count_if("is_new")).alias("repeats"),
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew for each topic; the largest partition determines batch duration."""
    return load_by_partition(Dataset(spark, data_dir).table("topic_messages"))


def loader_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loader's hourly throughput and whether it kept up with its trigger interval."""
    return throughput_by_hour(Dataset(spark, data_dir).table("committed_offsets"))


def repeated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate published observations to assess whether sweeps run too often."""
    return duplicates_by_day(Dataset(spark, data_dir).observations())
