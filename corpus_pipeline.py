"""Build a training mix from raw documents: quality filtering, line and fuzzy deduplication, decontamination, mixing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing `documents`, `labels` and
`benchmark`. Each stage's output is written as Parquet to the cluster's shared directory before the next stage reads it.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from tradewind.llm.corpus import train_quality_ranker, ensure_parallelism, read_table
from tradewind.llm.decontamination import find_benchmark_passages
from tradewind.llm.lines import drop_common_lines
from tradewind.llm.minmax import Similarity
from tradewind.llm.mixing import explode_copies, plan_mix, round_robin_weights
from tradewind.llm.near_duplicates import drop_near_duplicates
from tradewind.llm.quality import quantile_threshold, with_scores
from tradewind.llm.words import WORD_PATTERN
from tradewind.runtime import get_shared_dir


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select ID and text, and nest the other columns in a `document` struct so operators cannot overwrite them."""
    return ensure_parallelism(docs).select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
    )


def _unpack_documents(df: DataFrame) -> DataFrame:
    return df.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Null text is scored as empty; without labels, nothing is dropped."""
    rated_df = train_quality_ranker(spark, sf_dir).rate(_pack_documents(docs))
    return _unpack_documents(
        with_scores(rated_df, quantile_threshold(rated_df)).filter("predicted = 1")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that appear in at least ten documents, and any documents left without words as a result.

    Recomputes `n_chars` if present. Text that was already null or empty passes through unchanged.
    """
    trimmed_df = drop_common_lines(_pack_documents(docs), min_docs=10)
    cleaned_df = _unpack_documents(
        trimmed_df.filter(
            (size("dropped_lines") == 0) | col("text").rlike(WORD_PATTERN)
        )
    )
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity, keeping one row with the lowest ID per group. Texts without words never match."""
    return drop_near_duplicates(ensure_parallelism(docs), Similarity(percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with null or empty text are kept."""
    hits_df = find_benchmark_passages(
        _pack_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_documents(hits_df.filter("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to round-robin weights of 1, 2 and 3. Adds `copy_no`."""
    mix_plan_df = plan_mix(
        _pack_documents(docs).withColumn("source", col("document.source")),
        round_robin_weights([1, 2, 3]),
    )
    copies_df = explode_copies(mix_plan_df)
    return _unpack_documents(
        copies_df.withColumn(
            "document", col("document").withField("copy_no", col("copy_no"))
        )
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir` and return the training mix. An empty corpus produces an empty mix."""
    staging_dir = f"{get_shared_dir(spark)}/corpus_{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into a training mix."
    )
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.corpus).write.parquet(
        arguments.output
    )
