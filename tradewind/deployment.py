"""Deployment configuration for a feed: a workspace, topics, and one route per region."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tradewind.dataset import Dataset
from tradewind.model import (
    TRIGGER_INTERVAL_SECONDS,
    COUNTRIES,
    MEASURE_TYPE,
    MEASURES,
    REJECT_SCHEMA,
    TOPICS,
    Countries,
)
from tradewind.operators.offsets import NEXT_OFFSET_SCHEMA
from tradewind.runtime import Result, run_in_parallel, union_all
from tradewind.sources.destinations import (
    Destination,
    DestinationError,
    FileDestination,
)
from tradewind.sources.tables import Table
from tradewind.sources.topics import FileTopics, Topics
from tradewind.workspace import Workspace

DEFAULT_CADENCE_SECONDS = 30


@dataclass(frozen=True)
class Route:
    """Sinks and trigger interval for one topic. Valid messages go to `destination`, invalid ones to `rejects`.

    If `commit_log` is set, the loader records each batch's end offsets there for lag and delivery audits.
    """

    topic: str
    destination: Destination
    rejects: Table
    cadence_seconds: int
    commit_log: Table | None = None

    @classmethod
    def of(
        cls,
        workspace: Workspace,
        topic: str,
        destination: Destination | None = None,
        cadence_seconds: int | None = None,
        keep_positions: bool = False,
    ) -> "Route":
        """Create a route to `destination`, defaulting to a file-based workspace table with the region's precision."""
        spark = workspace.spark
        measure_type = MEASURE_TYPE.get(topic, "double")
        return cls(
            topic,
            destination
            or FileDestination(
                spark, cls.table_name(workspace, topic), measure_type, keep_positions
            ),
            workspace.table_of_loads(
                f"{topic}_rejects", REJECT_SCHEMA, dated_by="sent_at"
            ),
            cadence_seconds
            or TRIGGER_INTERVAL_SECONDS.get(topic, DEFAULT_CADENCE_SECONDS),
        )

    def with_commit_log(self, workspace: Workspace) -> "Route":
        schema = {**NEXT_OFFSET_SCHEMA, "committed_at": "timestamp_ntz"}
        return replace(
            self,
            commit_log=workspace.table_of_loads(
                f"{self.topic}_commits", schema, "committed_at"
            ),
        )

    @staticmethod
    def table_name(workspace: Workspace, topic: str) -> str:
        return workspace.qualified(f"{topic}_weather_data")

    def file_table(self) -> Table:
        """Return the underlying table of a file-based destination, for jobs that rewrite stored rows."""
        if not isinstance(self.destination, FileDestination):
            raise DestinationError(
                f"This job rewrites Parquet tables, but {self.topic} goes to a database."
            )
        return self.destination.table

    def select(self, df: DataFrame) -> DataFrame:
        """Filter rows to this route's topic. A row's country does not affect routing."""
        return df.filter(col("topic") == self.topic)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Prepend a `topic` column to destination rows and cast measurements to double."""
        widened_df = df.withColumns(
            {measure: col(measure).cast("double") for measure in MEASURES}
        )
        return widened_df.select(lit(self.topic).alias("topic"), "*")

    def read(self, after_id: int | None = None) -> DataFrame:
        df = self.labelled(self.destination.read())
        return df if after_id is None else df.filter(col("id") > after_id)


@dataclass(frozen=True)
class Deployment:
    """Configuration shared by the setup, extract, load, monitoring and table maintenance jobs."""

    workspace: Workspace
    topics: Topics
    routes: Sequence[Route]
    countries: Countries = COUNTRIES

    def __post_init__(self) -> None:
        if len({route.rejects.name for route in self.routes}) < len(self.routes):
            raise DestinationError(
                "Topics that differ only in case or punctuation would share their tables."
            )

    @classmethod
    def trial(
        cls, dataset: Dataset, empty_topics: bool = False, keep_positions: bool = False
    ) -> "Deployment":
        """Create a deployment in a scratch workspace to run jobs without modifying `dataset`.

        Topics contain the dataset's retained messages, or are new and empty if `empty_topics` is set.
        Tables are not created.
        """
        workspace = Workspace.scratch(dataset.spark)
        topics = (
            FileTopics(dataset.spark, workspace.path("topics"))
            if empty_topics
            else dataset.topics()
        )
        routes = [
            Route.of(workspace, topic, keep_positions=keep_positions)
            for topic in TOPICS
        ]
        return cls(workspace, topics, routes, dataset.countries)

    @classmethod
    def trial_on_copies(cls, dataset: Dataset) -> "Deployment":
        """Create a trial deployment seeded with copies of the dataset's weather tables."""

        def copy_table(route: Route) -> None:
            route.destination.create()
            route.file_table().append_once(dataset.stored(route.topic), "copied")

        deployment = cls.trial(dataset)
        deployment.for_each_route(copy_table)
        return deployment

    @property
    def topic_names(self) -> list[str]:
        return [route.topic for route in self.routes]

    def for_each_route(self, func: Callable[[Route], Result]) -> list[Result]:
        """Apply `func` to all routes in parallel."""
        return run_in_parallel(self.workspace.spark, func, self.routes)

    def highest_ids(self) -> dict[str, int | None]:
        """Map each topic to the maximum id in its table, or None if the table is empty."""
        max_ids = self.for_each_route(
            lambda route: route.destination.read().agg(F.max("id")).first()[0]
        )
        return dict(zip(self.topic_names, max_ids))

    def stored_rows(
        self, after_ids: Mapping[str, int | None] | None = None
    ) -> DataFrame:
        """Union all destinations, with a `topic` column identifying the source table.

        Pass an earlier `highest_ids` result as `after_ids` to read only the rows added since then.
        """
        return union_all(
            route.read((after_ids or {}).get(route.topic)) for route in self.routes
        )

    def retained_messages(self) -> DataFrame:
        return self.topics.read(self.topic_names)

    def rejected_messages(self) -> DataFrame:
        return union_all(
            route.rejects.read().select(*REJECT_SCHEMA) for route in self.routes
        )
