"""Schema drift monitoring for the service's documents: new fields and changed types."""

from pyspark.sql import DataFrame, SparkSession

from tradewind.dataset import Dataset
from tradewind.operators.json_paths import profile_json_paths_by_day


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages in the regional topics by day, JSON path and type."""
    return profile_json_paths_by_day(Dataset(spark, data_dir).messages())
