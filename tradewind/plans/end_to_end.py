"""End-to-end pipeline: setup, extract and load. The stages share only the topics and the tables."""

from pyspark.sql import DataFrame, SparkSession

from tradewind.dataset import Dataset
from tradewind.deployment import Deployment
from tradewind.plans.extract.catalog import export_catalog
from tradewind.plans.extract.sweep import run_sweep
from tradewind.plans.tables.setup import set_up
from tradewind.sources.catalog import CatalogFiles
from tradewind.sources.services import RecordedService, WeatherService
from tradewind.sources.topics import EARLIEST
from tradewind.streaming.loader import load


def run_feed_once(
    deployment: Deployment, catalog: CatalogFiles, service: WeatherService
) -> None:
    """Reset and seed the tables, run one sweep, and load the published messages."""
    set_up(deployment)
    run_sweep(deployment, catalog, service)
    load(deployment, EARLIEST, bounded=True)


def catalog_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the city catalog with recorded responses, and return the rows of both regional tables."""
    dataset = Dataset(spark, data_dir)
    deployment = Deployment.trial(dataset, empty_topics=True)
    service = RecordedService(dataset.table("lookup_responses"))
    run_feed_once(deployment, export_catalog(dataset, deployment.workspace), service)
    return deployment.stored_rows()
