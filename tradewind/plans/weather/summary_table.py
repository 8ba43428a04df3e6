"""A daily temperature summary table, updated incrementally from late-arriving supplied readings."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tradewind.dataset import Dataset
from tradewind.functions.measures import is_plausible
from tradewind.functions.times import to_date
from tradewind.model import CITY_DAY_KEY, stored_schema
from tradewind.operators.joins import Dimension
from tradewind.operators.readings import daily_temperatures, merge_readings
from tradewind.plans.tables.supplied import validate_supplied
from tradewind.workspace import Workspace


def _summarise(tables: Sequence[DataFrame]) -> DataFrame:
    return daily_temperatures(
        merge_readings(tables).filter(is_plausible("temperature"))
    )


class DailySummary:
    """Maintains the `daily_summary` table over `weather_tables`, which are given in order of precedence.

    Supplied readings override stored ones, and later ones override earlier ones. Minimum and maximum cannot be
    updated from deltas, so the city-days affected by a batch are recomputed from all their readings. The merged
    readings are stored partitioned by day, so a batch reads only the affected partitions and never the weather tables.
    """

    def __init__(self, workspace: Workspace, weather_tables: Sequence[DataFrame]):
        self.weather_tables = weather_tables
        self.summary = workspace.table(
            "daily_summary", dict(_summarise(weather_tables).dtypes), ["day"]
        )
        self.pooled = workspace.table(
            "daily_summary_pooled", {**stored_schema(), "day": "date"}, ["day"]
        )
        self.supplied = workspace.table(
            "daily_summary_supplied", {**stored_schema(), "day": "date"}, ["day"]
        )

    def read(self) -> DataFrame:
        return self.summary.read()

    def rebuild(self) -> None:
        """Recompute the full summary from the current contents of the weather tables."""
        self.pooled.overwrite(
            merge_readings(self.weather_tables).withColumns(
                {"id": lit(0), "day": to_date("time")}
            )
        )
        self.summary.overwrite(_summarise([self.supplied.read(), self.pooled.read()]))

    def apply(self, batch_df: DataFrame) -> None:
        """Merge a batch of supplied readings into the summary idempotently, rewriting only the affected days."""
        valid_df = (
            validate_supplied(batch_df)
            .filter(isnull("reason"))
            .withColumn("day", to_date("time"))
        )
        affected_keys = Dimension(
            valid_df.select(*CITY_DAY_KEY).distinct(), CITY_DAY_KEY
        )
        if affected_keys.is_empty:
            return
        self.supplied.append(valid_df.withColumnRenamed("entry_id", "id"))

        source_dfs = [
            table.read_partitions_of(affected_keys.rows)
            for table in (self.supplied, self.pooled)
        ]
        affected_dfs = [affected_keys.attach(df, "left_semi") for df in source_dfs]
        self.summary.replace(affected_keys.rows, _summarise(affected_dfs))


def split_into_batches(supplied_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split supplied readings into `num_batches` batches that cover equal ranges of `entry_id`."""
    min_id, max_id = supplied_df.agg(F.min("entry_id"), F.max("entry_id")).first()
    if min_id is None:
        return []
    boundaries = [
        min_id + (max_id - min_id + 1) * index // num_batches
        for index in range(num_batches + 1)
    ]
    return [
        supplied_df.filter(col("entry_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary table, merge the supplied readings into it in two batches and return the result."""
    dataset = Dataset(spark, data_dir)
    summary = DailySummary(Workspace.scratch(spark), dataset.stored_by_precision())
    summary.rebuild()
    for batch_df in split_into_batches(dataset.table("supplied_readings"), 2):
        summary.apply(batch_df)
    return summary.read()
