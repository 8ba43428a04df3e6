"""Helpers for a corpus directory: `documents.parquet` plus the `labels`, `benchmark` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tradewind.llm.quality import Ranker, fit_ranker, preferences_from_labels
from tradewind.sources import storage

_NUM_FOLDS = 5
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from Parquet if its files have too few row groups to use the available cores.

    Also limits Arrow batches to 2 MB unless the session already sets a size. With ten thousand full texts per batch,
    every core would repeatedly allocate and free hundreds of megabytes in both the JVM and Python.
    """
    spark = df.sparkSession
    spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "2m"))
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    needs_repartition = (
        0 < 2 * len(files) <= cores
        and 2 * sum(storage.count_row_groups(spark, file) for file in files) <= cores
    )
    return df.repartition(cores) if needs_repartition else df


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, corpus_dir, "documents"))


def is_held_out() -> Column:
    """Flag the 20% of documents held out from training. Null ids yield null and are also excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0


def train_quality_ranker(spark: SparkSession, corpus_dir: str) -> Ranker:
    """Train a ranker to score documents labelled good above those labelled bad, excluding the held-out set."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    labels = labels.filter(~is_held_out()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return fit_ranker(ensure_parallelism(docs), preferences_from_labels(labels))
