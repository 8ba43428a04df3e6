"""Topics that connect the extract job to the loader, backed by Kafka or a shared directory.

Both backends return `topic`, `partition_no`, `msg_offset`, `sent_at` and `value`. Both publish unkeyed messages from
the columns `topic`, `value` and `origin`, a short description of the message's source that is sent as a header.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    spark_partition_id,
    struct,
    timestamp_add,
    unix_micros,
    zeroifnull,
)

from tradewind.functions.times import timestamp_lit, now
from tradewind.model import (
    MESSAGE_SCHEMA,
    PARTITION,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    to_ddl,
)
from tradewind.operators.joins import Dimension
from tradewind.operators.numbering import row_index_in_partition
from tradewind.operators.offsets import (
    NEXT_OFFSET_SCHEMA,
    get_end_offsets,
    filter_from_offsets,
)
from tradewind.runtime import union_all
from tradewind.sources import storage
from tradewind.sources.tables import conform_to_schema

EARLIEST = "earliest"
LATEST = "latest"

# Starting offsets for a stream without a checkpoint: EARLIEST, LATEST, or each partition's `next_offset`.
Start = str | DataFrame

# Maps topic -> partition -> offset.
Offsets = dict[str, dict[int, int]]

# Producers wait only for the partition leader's acknowledgement and send a batch at 64 KiB or after 100 ms.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.batch.size": "65536",
    "kafka.linger.ms": "100",
    "kafka.request.timeout.ms": "10000",
}

_FILE_SCHEMA = {**MESSAGE_SCHEMA, "origin": "string"}


class Topics(Protocol):
    """A set of append-only message logs."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages. The job fails if any message cannot be written."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read the retained messages from the given topics as a batch."""

    def subscribe(
        self, topics: Sequence[str], start: Start, checkpoint: str
    ) -> DataFrame:
        """Stream the given topics. `start` applies only the first time `checkpoint` is used."""

    def beginning(self, checkpoint: str) -> Offsets | None:
        """Return the stream's initial offsets, omitting partitions read in full, or None if it never started."""


def _starts_at(start: Start, expected: str) -> bool:
    if isinstance(start, str) and start not in (EARLIEST, LATEST):
        raise ValueError(
            f"A stream starts at {EARLIEST!r}, {LATEST!r} or given positions, not at {start!r}."
        )
    return isinstance(start, str) and start == expected


@dataclass
class _EndOffsets:
    """Cached end offsets and the log files they were computed from."""

    files: frozenset[str] = frozenset()
    positions: Dimension | None = None


@dataclass(frozen=True)
class FileTopics:
    """Topics stored as Parquet files in a single directory. Supports one publisher at a time.

    `files_per_batch` limits the micro-batch size. `tasks` repartitions each batch across that many tasks, for logs
    with too few files to keep the cluster busy.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = 10_000
    tasks: int | None = None
    _ends: _EndOffsets = field(
        default_factory=_EndOffsets, init=False, repr=False, compare=False
    )

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read the retained messages from the given topics, including their `origin`."""
        return (
            self.spark.read.schema(to_ddl(_FILE_SCHEMA))
            .parquet(self._pattern())
            .filter(col("topic").isin(*topics))
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages without a shuffle: each task writes one partition per topic, starting at its end offset."""
        topics = messages.agg(collect_set("topic")).first()[0]
        if not topics:
            return
        metadata_cols = {
            "partition_no": spark_partition_id().cast("bigint"),
            "msg_offset": row_index_in_partition(),
            "sent_at": now(),
        }
        records = union_all(
            messages.filter(col("topic") == topic).withColumns(metadata_cols)
            for topic in topics
        )
        if end_offsets := self._end_positions():
            records = end_offsets.attach(records, "left")
            records = records.withColumn(
                "msg_offset", zeroifnull("next_offset") + col("msg_offset")
            )
        conform_to_schema(records, _FILE_SCHEMA).write.mode("append").parquet(self.path)

    def _end_positions(self) -> Dimension | None:
        """Return each partition's end offset. Subsequent calls read only newly added files."""
        reader = self.spark.read.schema(to_ddl(POSITION_SCHEMA))
        cache = self._ends
        log_df = reader.parquet(self._pattern())
        files = frozenset(log_df.inputFiles())
        if new_files := files - cache.files:
            if cache.positions:
                last_offsets_df = cache.positions.rows.selectExpr(
                    *PARTITION, "next_offset - 1"
                )
                log_df = reader.parquet(*map(unquote, new_files)).union(last_offsets_df)
            cache.files, cache.positions = files, Dimension(
                get_end_offsets(log_df), PARTITION
            )
        return cache.positions

    def replay(self, messages: DataFrame) -> None:
        """Append messages from another log, preserving their partitions, offsets and send times."""
        conform_to_schema(messages, MESSAGE_SCHEMA).write.mode("append").parquet(
            self.path
        )

    def subscribe(
        self, topics: Sequence[str], start: Start, checkpoint: str
    ) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(MESSAGE_SCHEMA))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        messages = reader.parquet(self._pattern()).filter(col("topic").isin(*topics))
        offsets_df = self._first_positions(topics, start, checkpoint)
        if offsets_df is not None:
            messages = filter_from_offsets(messages, offsets_df)
        return (
            messages.repartition(self.tasks, *POSITION_COLUMNS)
            if self.tasks
            else messages
        )

    def beginning(self, checkpoint: str) -> Offsets | None:
        offsets_df = self._first_positions([], EARLIEST, checkpoint)
        offsets = {}
        if offsets_df is None:
            return (
                offsets
                if storage.exists(self.spark, f"{checkpoint}/metadata")
                else None
            )
        for topic, partition, offset in offsets_df.collect():
            offsets.setdefault(topic, {})[partition] = offset
        return offsets

    def _first_positions(
        self, topics: Sequence[str], start: Start, checkpoint: str
    ) -> DataFrame | None:
        """Resolve the starting offsets on first use and save them in the checkpoint, so restarts skip no messages."""
        offsets_path = f"{checkpoint}/first_positions"
        is_new = not any(
            storage.exists(self.spark, path)
            for path in (f"{checkpoint}/metadata", f"{offsets_path}/_SUCCESS")
        )
        if not _starts_at(start, EARLIEST) and is_new:
            offsets_df = (
                get_end_offsets(self.read(topics))
                if _starts_at(start, LATEST)
                else start
            )
            conform_to_schema(offsets_df, NEXT_OFFSET_SCHEMA).write.mode(
                "append"
            ).parquet(offsets_path)
        if not storage.exists(self.spark, offsets_path):
            return None
        return self.spark.read.schema(to_ddl(NEXT_OFFSET_SCHEMA)).parquet(offsets_path)

    def _pattern(self) -> str:
        """Return the path or glob for Spark's readers. A streaming source accepts a single file only as a glob."""
        if storage.is_file(self.spark, self.path):
            directory, _, filename = self.path.rpartition("/")
            return f"{directory}/{{{filename}}}"
        if not storage.exists(self.spark, self.path):
            storage.make_folder(self.spark, self.path)
        return self.path


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. The session requires the spark-sql-kafka package.

    `partitions` maps each topic to its partition count. It is required only for explicit starting offsets, which
    must cover every partition. `client_options` holds additional `kafka.` settings, such as credentials.
    """

    spark: SparkSession
    bootstrap_servers: str
    messages_per_batch: int | None = None
    partitions: Mapping[str, int] = field(default_factory=dict)
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **PRODUCER_OPTIONS,
            **self.client_options,
        }

    def reader_options(self, topics: Sequence[str], start: Start) -> dict[str, str]:
        """Build the Kafka source options. Offsets that expire unread are skipped instead of failing the stream."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": self._starting_offsets(topics, start),
            "failOnDataLoss": "false",
            **rate_limit,
            **self.client_options,
        }

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def read(self, topics: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.reader_options(topics, EARLIEST)
        )
        return from_kafka_records(reader.load())

    def subscribe(
        self, topics: Sequence[str], start: Start, checkpoint: str
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(topics, start)
        )
        return from_kafka_records(reader.load())

    def beginning(self, checkpoint: str) -> Offsets | None:
        """Read the initial offsets, which Spark's Kafka source stores as JSON on the last line of a checkpoint file."""
        path = f"{checkpoint}/sources/0/0"
        if not storage.exists(self.spark, path):
            return None
        saved = json.loads(storage.read_text(self.spark, path).splitlines()[-1])
        return {
            topic: {int(partition): offset for partition, offset in offsets.items()}
            for topic, offsets in saved.items()
        }

    def _starting_offsets(self, topics: Sequence[str], start: Start) -> str:
        if _starts_at(start, EARLIEST) or _starts_at(start, LATEST):
            return start
        if missing_topics := sorted(set(topics) - set(self.partitions)):
            raise ValueError(
                f"Starting from given positions needs the partition count of {', '.join(missing_topics)}."
            )
        kafka_earliest = -2
        offsets = {
            topic: dict.fromkeys(range(self.partitions[topic]), kafka_earliest)
            for topic in topics
        }
        for topic in topics:
            is_valid_partition = (col("topic") == topic) & col("partition_no").between(
                0, self.partitions[topic] - 1
            )
            offsets[topic].update(
                start.filter(is_valid_partition)
                .select("partition_no", "next_offset")
                .collect()
            )
        return json.dumps(offsets)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    origin_header = struct(
        lit("origin").alias("key"), col("origin").cast("binary").alias("value")
    )
    return messages.select(
        "topic", col("value").cast("binary"), array(origin_header).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    sent_at = timestamp_add(
        "MICROSECOND", unix_micros("timestamp"), timestamp_lit(datetime(1970, 1, 1))
    )
    renamed_df = records.withColumnsRenamed(
        {"partition": "partition_no", "offset": "msg_offset"}
    )
    return conform_to_schema(renamed_df.withColumn("sent_at", sent_at), MESSAGE_SCHEMA)
