"""Storage locations for job output."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradewind.model import Schema
from tradewind.runtime import get_shared_dir
from tradewind.sources.tables import Table


class Workspace:
    """A catalog namespace for tables and a shared directory for checkpoints, topics and exports."""

    def __init__(self, spark: SparkSession, namespace: str, folder: str):
        self.spark = spark
        self.namespace = namespace
        self.folder = folder.rstrip("/")
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :location",
            {"namespace": namespace, "location": self.path("tables")},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty, uniquely named workspace in the cluster's shared directory."""
        name = f"tradewind_{uuid.uuid4().hex[:16]}"
        return cls(spark, name, f"{get_shared_dir(spark)}/{name}")

    def path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])

    def qualified(self, name: str) -> str:
        """Return the qualified table name. Characters valid in topic names but not table names become underscores."""
        return f"{self.namespace}.{re.sub('[^a-z0-9]', '_', name.lower())}"

    def table(
        self, name: str, schema: Schema, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a workspace table, creating it if it does not exist."""
        return Table(self.spark, self.qualified(name), schema, partition_by).create()

    def table_of_loads(self, name: str, schema: Schema, dated_by: str) -> Table:
        """Define a table for streaming appends, partitioned by the date of `dated_by`, without creating it."""
        return Table.of_loads(self.spark, self.qualified(name), schema, dated_by)
