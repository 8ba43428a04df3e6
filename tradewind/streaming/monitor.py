"""Shared building blocks for monitors: streaming jobs that keep a table up to date from the topics.

Observations can arrive days late and none may be dropped, so no monitor uses a watermark. State that grows only with
the number of cities or time buckets lives in Spark's state store. State that grows with the number of observations
lives in a `History`; each batch appends to it and reads only the cities and days it affects. All writes are idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradewind.deployment import Deployment
from tradewind.operators.observations import (
    select_valid_observations,
    validate_messages,
)
from tradewind.settings import SettingsError
from tradewind.sources.topics import EARLIEST
from tradewind.streaming.runner import Stream, get_checkpoint_path, run_streams

CHECKPOINT_CLEANER = "spark.cleaner.referenceTracking.cleanCheckpoints"


@dataclass(frozen=True)
class Monitor:
    """A stream paired with a function that reads its output table."""

    stream: Stream
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process the messages that arrived since the last run and return the output table."""
        run_streams([self.stream])
        return self.read()


def run_monitors(monitors: Sequence[Monitor], bounded: bool) -> None:
    """Run monitors concurrently. Batches checkpoint to truncate lineage, so unbounded runs need checkpoint cleanup."""
    for monitor in monitors:
        cleanup_enabled = (
            monitor.stream.workspace.spark.sparkContext.getConf()
            .get(CHECKPOINT_CLEANER, "")
            .lower()
            == "true"
        )
        if not bounded and not cleanup_enabled:
            raise SettingsError(
                f"Start the session with {CHECKPOINT_CLEANER}=true, or checkpoints pile up."
            )
    run_streams([monitor.stream for monitor in monitors], bounded)


def message_stream(deployment: Deployment, name: str) -> DataFrame:
    """Subscribe the stream called `name` to all regional topics, starting from the earliest offsets."""
    return deployment.topics.subscribe(
        deployment.topic_names,
        EARLIEST,
        get_checkpoint_path(deployment.workspace, name),
    )


def observation_stream(deployment: Deployment, name: str) -> DataFrame:
    """Return the valid, normalised observations from `message_stream`."""
    return select_valid_observations(
        validate_messages(message_stream(deployment, name), deployment.countries)
    )
