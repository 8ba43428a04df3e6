"""The loader's destination interface for regional weather tables, and its file-based implementation."""

import uuid
from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradewind.model import stored_schema
from tradewind.operators.numbering import number_rows, sort_for_numbering
from tradewind.sources.tables import Table

_LAST_ID_PROPERTY = "tradewind.last_id"


class DestinationError(Exception):
    """Raised when a destination table is missing, lacks its probe row or is the wrong type for a job."""


def new_load_id(job_type: str) -> str:
    """Generate a unique load id for a batch job's write."""
    return f"{job_type}-{uuid.uuid4().hex}"


def stream_load_id(stream_id: str, batch_id: int) -> str:
    """Return a deterministic load id for a micro-batch, so a replay reuses the same id."""
    return f"stream-{stream_id}-{batch_id}"


class Destination(Protocol):
    """A weather table that assigns an id to every appended reading."""

    def exists(self) -> bool: ...

    def create(self) -> None:
        """Create the table if it does not exist."""

    def drop(self) -> None:
        """Drop the table, if it exists, along with its id sequence."""

    def read(self) -> DataFrame: ...

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the rows observed on the given days."""

    def append(self, readings_df: DataFrame, load_id: str) -> None:
        """Append valid readings from a micro-batch or a cached or materialised DataFrame. `load_id` identifies the write."""

    def append_in_order(
        self, readings_df: DataFrame, order_by: Sequence[str], load_id: str
    ) -> None:
        """Append valid readings, assigning increasing ids in `order_by` order."""


class FileDestination:
    """A Parquet weather table, partitioned by the date of `time` so maintenance jobs read only the days they need.

    Ids are reserved in a table property before they are written, like a database sequence,
    so loading a batch never scans the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        measure_type: str = "double",
        keep_positions: bool = False,
    ):
        position_schema = (
            {"partition_no": "bigint", "msg_offset": "bigint"} if keep_positions else {}
        )
        self.schema = {**position_schema, **stored_schema(measure_type)}
        self.table = Table.of_loads(spark, name, self.schema, dated_by="time")

    def exists(self) -> bool:
        return self.table.exists()

    def create(self) -> None:
        self.table.create()

    def drop(self) -> None:
        self.table.drop()

    def read(self) -> DataFrame:
        return Table(self.table.spark, self.table.name, self.schema).read()

    def read_days(self, days: Sequence[date]) -> DataFrame:
        return self.table.read().filter(col("day").isin(days)).select(*self.schema)

    def successor(self, name: str) -> "FileDestination":
        """Create an empty table with the same schema that inherits this table's id sequence and load history."""
        successor = FileDestination(
            self.table.spark,
            name,
            self.schema["temperature"],
            "msg_offset" in self.schema,
        )
        if successor.exists():
            raise DestinationError(f"The table {name} exists already.")
        successor.table.create().set_property(_LAST_ID_PROPERTY, self.last_given_id())
        successor.table.continue_loads_of(self.table)
        return successor

    def highest_id(self) -> int:
        """Return the highest stored id, or 0 if the table is empty."""
        return (
            0
            if self.table.is_unwritten()
            else self.read().agg(F.max("id")).first()[0] or 0
        )

    def last_given_id(self) -> int:
        """Return the highest id ever assigned. For rows with pre-existing ids, compute it once and store it as a property."""
        if self.table.get_property(_LAST_ID_PROPERTY) is None:
            self.table.set_property(_LAST_ID_PROPERTY, max(self.highest_id(), 0))
        return int(self.table.get_property(_LAST_ID_PROPERTY))

    def append(self, readings_df: DataFrame, load_id: str) -> None:
        """Append readings. Each task numbers messages by partition and offset, so recomputing it yields the same ids."""
        if "msg_offset" in readings_df.columns:
            readings_df = readings_df.sortWithinPartitions("partition_no", "msg_offset")
        self._append_after(
            self.last_given_id(), self._still_to_load(readings_df, load_id)
        )

    def append_in_order(
        self, readings_df: DataFrame, order_by: Sequence[str], load_id: str
    ) -> None:
        """Append readings with consecutive ids in `order_by` order, starting right after the highest stored id."""
        sorted_df = sort_for_numbering(readings_df, order_by)
        if not sorted_df.isEmpty():
            self._append_after(
                self.highest_id(), self._still_to_load(sorted_df, load_id)
            )

    def _still_to_load(self, readings_df: DataFrame, load_id: str) -> DataFrame:
        return self.table.still_to_load(
            readings_df, load_id, [name for name in self.schema if name != "id"]
        )

    def _append_after(self, last_id: int, readings_df: DataFrame) -> None:
        numbered_df, count = number_rows(readings_df, first=last_id + 1)
        if count:
            self.table.set_property(
                _LAST_ID_PROPERTY,
                max(
                    last_id + count,
                    int(self.table.get_property(_LAST_ID_PROPERTY) or 0),
                ),
            )
            self.table.append(numbered_df)
