"""Fault injection for the extract: simulate a topic outage mid-sweep, restart, and report delivery before and after."""

from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradewind.dataset import Dataset
from tradewind.deployment import Deployment
from tradewind.functions.times import from_epoch_seconds
from tradewind.model import PARTITION
from tradewind.operators.joins import Dimension
from tradewind.operators.lookups import filter_regional_entries
from tradewind.operators.observations import parse_documents
from tradewind.operators.offsets import get_end_offsets
from tradewind.plans.extract.catalog import export_catalog
from tradewind.plans.extract.sweep import run_sweep
from tradewind.sources.services import RecordedService
from tradewind.sources.topics import Topics

MIN_BATCHES = 3


class SimulatedOutageError(Exception):
    """Raised to simulate a topic outage."""


@dataclass
class FailingTopics:
    """Topics wrapper that publishes `lots_left` batches and then raises `SimulatedOutageError`."""

    topics: Topics
    lots_left: int

    def publish(self, messages: DataFrame) -> None:
        if not self.lots_left:
            raise SimulatedOutageError
        self.lots_left -= 1
        self.topics.publish(messages)


def resume_interrupted_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a sweep with its second batch logged but unpublished, restart it, and return all published messages.

    `before_stop` flags messages published before the failure. The sweep is restarted twice; the second restart is
    a no-op.
    """
    dataset = Dataset(spark, data_dir)
    deployment = Deployment.trial(dataset, empty_topics=True)
    catalog = export_catalog(dataset, deployment.workspace)
    request_count = filter_regional_entries(
        dataset.table("city_catalog"), dataset.countries
    ).count()
    service = RecordedService(
        dataset.table("lookup_responses"),
        requests_per_lot=max(request_count // MIN_BATCHES, 1),
    )

    with suppress(SimulatedOutageError):
        run_sweep(
            replace(deployment, topics=FailingTopics(deployment.topics, lots_left=1)),
            catalog,
            service,
            1,
        )
    offsets_at_failure = Dimension(
        get_end_offsets(deployment.retained_messages()), PARTITION
    )
    for _ in range(2):
        run_sweep(deployment, catalog, service, 1)

    return parse_documents(
        offsets_at_failure.attach(deployment.retained_messages(), "left")
    ).select(
        "topic",
        "city_name",
        "country_code",
        from_epoch_seconds("dt").alias("time"),
        col("value").cast("string").alias("document"),
        (col("msg_offset") < col("next_offset")).eqNullSafe(True).alias("before_stop"),
    )
