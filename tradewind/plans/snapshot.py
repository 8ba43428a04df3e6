"""Snapshot a live deployment to a dataset so that reports and trial runs put no load on its topics and databases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tradewind.dataset import SCHEMAS, WEATHER_TABLE_BY_TOPIC, Dataset
from tradewind.deployment import Deployment
from tradewind.model import to_ddl
from tradewind.plans.extract.sweep import lookup_log
from tradewind.runtime import union_all
from tradewind.sources.catalog import CatalogFiles
from tradewind.sources.tables import conform_to_schema


def _commits(deployment: Deployment) -> DataFrame:
    """Union the routes' commit logs and assign each topic's batches a `batch_id` in commit order."""
    commits = union_all(
        route.commit_log.create().read()
        for route in deployment.routes
        if route.commit_log
    )
    window = Window.partitionBy("topic").orderBy("committed_at")
    batches = (
        commits.select("topic", "committed_at")
        .distinct()
        .withColumn("batch_id", row_number().over(window))
    )
    return commits.join(batches, ["topic", "committed_at"])


def write_snapshot(
    deployment: Deployment, output_dir: str, catalog: CatalogFiles | None = None
) -> Dataset:
    """Write a snapshot to a new directory. Weather tables are included only for the two built-in regions."""
    spark = deployment.workspace.spark
    tables = {
        "country_regions": spark.createDataFrame(
            map(tuple, deployment.countries), to_ddl(SCHEMAS["country_regions"])
        ),
        "lookup_responses": lookup_log(deployment.workspace)
        .read()
        .withColumn("error", col("error_class")),
        "topic_messages": deployment.retained_messages(),
        **{
            WEATHER_TABLE_BY_TOPIC[route.topic]: route.read()
            for route in deployment.routes
            if route.topic in WEATHER_TABLE_BY_TOPIC
        },
    }
    if any(route.commit_log for route in deployment.routes):
        tables["committed_offsets"] = _commits(deployment)
    if catalog:
        tables["city_catalog"] = catalog.read(spark)
    dataset = Dataset(spark, output_dir)
    for name, df in tables.items():
        conform_to_schema(df, SCHEMAS[name]).write.parquet(dataset.path(name))
    return dataset
