"""Parquet tables in the Spark catalog, with the write operations that idempotent jobs need.

Tables are addressed by name and modified only through SQL statements. Spark refuses to create a table over existing
files, and rows are deleted only from tables created by this library, so a misconfiguration cannot destroy anyone
else's data. Each table supports one writer at a time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, collect_set, lit

from tradewind.functions.times import to_date
from tradewind.model import Schema, to_ddl
from tradewind.operators.joins import anti_join_existing
from tradewind.runtime import materialise

LOAD_ID = "load_id"

_CREATED_PROPERTY = "tradewind.created"
_UNWRITTEN_PROPERTY = "tradewind.unwritten"
_LAST_LOAD_PROPERTY_PREFIX = "tradewind.last_load."
_ROWS_PER_SORTED_PAGE = 500


class ForeignTableError(Exception):
    """Raised when a job tries to delete rows from a table that this library did not create."""


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        ]
    )


@dataclass(frozen=True)
class Table:
    """A catalog table. `schema` includes the columns in `partition_by`.

    Writes shuffle by the partition columns unless `grouped` indicates that each task already holds few partitions.
    If `dated_by` names a timestamp column, writes derive `day` from it. If `sorted_by` names a column, files are
    sorted by it and use small Parquet pages, so selective filters read only the matching pages.
    """

    spark: SparkSession
    name: str
    schema: Schema
    partition_by: Sequence[str] = ()
    dated_by: str | None = None
    sorted_by: str | None = None

    @classmethod
    def of_loads(
        cls, spark: SparkSession, name: str, schema: Schema, dated_by: str
    ) -> "Table":
        """Define a table for `append_once`, with one partition per day regardless of the number of loads."""
        return cls(
            spark, name, {**schema, LOAD_ID: "string", "day": "date"}, ["day"], dated_by
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> "Table":
        """Create the table or, if it exists, recover any partitions that an interrupted job left unregistered."""
        if not self.exists():
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
            page_option = (
                f", 'parquet.page.row.count.limit' '{_ROWS_PER_SORTED_PAGE}'"
                if self.sorted_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} ({to_ddl(self.schema)}) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic'{page_option}) {partition_clause} "
                f"TBLPROPERTIES ('{_CREATED_PROPERTY}' = 'true', '{_UNWRITTEN_PROPERTY}' = 'true')"
            )
        elif self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def drop(self) -> None:
        if self.exists():
            self._require_own()
            self.spark.sql(f"DROP TABLE {self.name}")

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def get_property(self, key: str) -> str | None:
        return self.properties().get(key)

    def set_property(self, key: str, value: int | str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_sql_literal(key)} = {_sql_literal(value)})"
        )

    def read(self) -> DataFrame:
        """Refresh and read the table, so rows written by a stream's cloned session are included."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.schema)

    def is_unwritten(self) -> bool:
        """Return True if no write has started since table creation, without listing partitions or files."""
        return self.get_property(_UNWRITTEN_PROPERTY) == "true"

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the partition values present in `df`."""
        existing_df = self.read()
        partition_cols = [
            column for column in self.partition_by if column in df.columns
        ]
        if partition_cols:
            for column, values in zip(
                partition_cols, df.agg(*map(collect_set, partition_cols)).first()
            ):
                existing_df = existing_df.filter(col(column).isin(values))
        return existing_df

    def append(self, df: DataFrame, grouped: bool = False) -> None:
        self._insert(df, grouped, overwrite=False)

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Append a load idempotently. A retry adds only the rows that earlier attempts did not write."""
        self.append(self.still_to_load(df, load_id, self._given_columns()))

    def still_to_load(
        self, df: DataFrame, load_id: str, columns: Sequence[str]
    ) -> DataFrame:
        """Record the start of a load and return the rows that no earlier attempt has written.

        Load IDs have the form `writer-number`. A writer only retries its latest load, so one table property per
        writer is enough to detect a retry. Existing rows are read only on a retry, and only for the load's days.
        """
        schema = {name: self.schema[name] for name in columns}
        last_load_key = _LAST_LOAD_PROPERTY_PREFIX + load_id.rpartition("-")[0]
        df = conform_to_schema(df, schema)
        if self.get_property(last_load_key) == load_id:
            existing_df = self.read_partitions_of(
                df.select(to_date(self.dated_by).alias("day"))
            )
            df = materialise(
                df.exceptAll(
                    existing_df.filter(col(LOAD_ID) == load_id).select(*columns)
                )
            )
        else:
            self.set_property(last_load_key, load_id)
        return df.withColumn(LOAD_ID, lit(load_id))

    def continue_loads_of(self, source: "Table") -> None:
        """Copy the latest load IDs from `source`, so retries are still detected after its rows migrate here."""
        for key, value in source.properties().items():
            if key.startswith(_LAST_LOAD_PROPERTY_PREFIX):
                self.set_property(key, value)

    def overwrite(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite all rows. A partitioned table retains its existing rows until the new ones are computed."""
        if self.partition_by and not self.is_unwritten():
            self.replace_partitions(
                materialise(self.read().select(*self.partition_by).distinct()),
                df,
                grouped,
            )
        else:
            self.overwrite_partitions(df, grouped)

    def overwrite_partitions(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._require_own()
        self._insert(df, grouped, overwrite=True)

    def replace_partitions(
        self, partitions_df: DataFrame, df: DataFrame, grouped: bool = False
    ) -> None:
        """Replace the partitions listed in `partitions_df` with `df`, dropping any that receive no rows."""
        if self.is_unwritten():
            self.append(df, grouped)
            return
        df = materialise(df)
        self.overwrite_partitions(df, grouped)
        self.drop_partitions(
            partitions_df.select(*self.partition_by)
            .subtract(df.select(*self.partition_by))
            .collect()
        )

    def drop_partitions(self, partitions: Iterable[Sequence]) -> None:
        """Drop partitions, each identified by its partition column values."""
        self._require_own()
        specs = [
            f"PARTITION ({', '.join(f'{name} = {_sql_literal(value)}' for name, value in zip(self.partition_by, values))})"
            for values in partitions
        ]
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)}")

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not yet in the table. Key comparison is null-safe, and NaN equals NaN."""
        if not self.is_unwritten():
            df = anti_join_existing(df, self.read_partitions_of(df.select(*keys)), keys)
        self.append(df)

    def replace(self, delete_keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match `delete_keys_df` on all of its columns, and insert `df`.

        Both must contain the partition column. `delete_keys_df` is read twice, so cache or materialise it if costly.
        """
        if self.is_unwritten():
            self.append(df)
            return
        df = materialise(df)
        existing_df = self.read_partitions_of(
            delete_keys_df.select(*self.partition_by).union(
                df.select(*self.partition_by)
            )
        )
        flagged_df = existing_df.join(
            delete_keys_df.withColumn("_outdated", lit(True)),
            delete_keys_df.columns,
            "left",
        )
        new_df = conform_to_schema(df, self.schema).withColumn("_fresh", lit(True))
        self.rewrite(
            flagged_df.unionByName(new_df, allowMissingColumns=True),
            changed=col("_fresh"),
            deleted=col("_outdated"),
        )

    def rewrite(
        self,
        df: DataFrame,
        changed: Column | bool = False,
        deleted: Column | bool = False,
        grouped: bool = False,
    ) -> None:
        """Apply updates and deletes by rewriting only the partitions that contain a changed or deleted row.

        `df` must contain every row of those partitions, with updated values. Unless the rows are still `grouped` as
        they were read, they have been shuffled and are materialised to avoid recomputation.
        """
        (partition_col,) = self.partition_by
        df = df if grouped else materialise(df)
        changed = lit(changed).eqNullSafe(True)
        deleted = lit(deleted).eqNullSafe(True)
        flags_df = df.groupBy(partition_col).agg(
            bool_or(changed | deleted).alias("touched"), bool_and(deleted)
        )
        affected_partitions = flags_df.filter("touched").drop("touched").collect()
        partitions_to_rewrite = [
            value for value, all_deleted in affected_partitions if not all_deleted
        ]
        if partitions_to_rewrite:
            self.overwrite_partitions(
                df.filter(col(partition_col).isin(partitions_to_rewrite) & ~deleted),
                grouped,
            )
        self.drop_partitions(
            [value] for value, all_deleted in affected_partitions if all_deleted
        )

    def _require_own(self) -> None:
        if self.get_property(_CREATED_PROPERTY) is None:
            raise ForeignTableError(
                f"Tradewind did not create the table {self.name} and will not discard its rows."
            )

    def _data_schema(self) -> Schema:
        return {
            name: data_type
            for name, data_type in self.schema.items()
            if name not in self.partition_by
        }

    def _given_columns(self) -> list[str]:
        return [name for name in self._data_schema() if name != LOAD_ID]

    def _insert(self, df: DataFrame, grouped: bool, overwrite: bool) -> None:
        """Insert `df` with the partition columns last. Rebalancing avoids small files and splits skewed partitions."""
        if self.dated_by:
            df = df.withColumn("day", to_date(self.dated_by))
        df = conform_to_schema(
            df,
            {
                **self._data_schema(),
                **{name: self.schema[name] for name in self.partition_by},
            },
        )
        if self.partition_by and not grouped:
            df = df.hint("rebalance", *self.partition_by)
        if self.sorted_by:
            df = df.sortWithinPartitions(*self.partition_by, self.sorted_by)
        if self.is_unwritten():
            self.set_property(_UNWRITTEN_PROPERTY, "false")
        df.write.insertInto(self.name, overwrite)


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
