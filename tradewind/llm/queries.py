"""Report queries that run each corpus operator on a full table of a corpus directory, hashing long outputs.

Each report has one row per document or search result, which makes runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tradewind.llm.corpus import (
    is_held_out,
    train_quality_ranker,
    read_documents,
    read_table,
)
from tradewind.llm.decontamination import find_benchmark_passages
from tradewind.llm.language import fit_identifier
from tradewind.llm.lines import drop_common_lines
from tradewind.llm.minmax import Similarity
from tradewind.llm.mixing import plan_mix, round_robin_weights
from tradewind.llm.near_duplicates import near_duplicate_groups
from tradewind.llm.personal_data import COMMON_KINDS, find_personal_data
from tradewind.llm.quality import quantile_threshold, with_scores
from tradewind.llm.search import quantise, top_k
from tradewind.llm.substrings import remove_repeated_passages
from tradewind.llm.words import WHITESPACE_PATTERN
from tradewind.runtime import materialise


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after dropping all occurrences of lines that appear in ten or more documents."""
    deduped_df = drop_common_lines(_read_texts(spark, data_dir), min_docs=10)
    return deduped_df.select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        _sha256(col("text")).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which benchmark items match."""
    matches_df = find_benchmark_passages(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and pass/fail prediction, flagging held-out rows for evaluation."""
    rated_df = materialise(
        train_quality_ranker(spark, data_dir)
        .rate(_read_texts(spark, data_dir))
        .drop("text")
    )
    scored_df = with_scores(rated_df, quantile_threshold(rated_df))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every 20-word sequence that occurs earlier in the corpus."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir), window=20)
    normalised_text = trim(regexp_replace("text", WHITESPACE_PATTERN, " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on the documents that are not held out."""
    docs = read_documents(spark, data_dir)
    predictions_df = fit_identifier(docs.filter(~is_held_out())).identify(
        docs.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document with round-robin source weights of 1, 2 and 3, preserving corpus size."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    n_sampled = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, round_robin_weights([1, 2, 3])).select(
        "doc_id", "size", "source_size", "target", n_sampled, "copies"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 over five-word shingles."""
    return near_duplicate_groups(_read_texts(spark, data_dir), Similarity(percent=85))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data spans, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in COMMON_KINDS],
        _sha256(format_spans(filter_spans(*COMMON_KINDS))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, after quantising with a scale of 64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64).alias("vector")
    )
    return top_k(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20, skip_own_id=True
    )
