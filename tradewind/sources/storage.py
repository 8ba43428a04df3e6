"""File system helpers that use the Hadoop FileSystem configured for each path."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Return the number of row groups in a Parquet file, which limits how many tasks can read it in parallel."""
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    _, hadoop_path = _locate(spark, unquote(parquet_file))
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)
