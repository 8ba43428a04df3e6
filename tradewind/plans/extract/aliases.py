"""Reports on lookups that resolve to a different place than requested. Inputs are classified lookup logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from tradewind.dataset import Dataset
from tradewind.functions.names import lookup_key
from tradewind.operators.components import connected_components
from tradewind.operators.joins import with_group_aggregates
from tradewind.operators.lookups import extract_resolved_places
from tradewind.runtime import materialise


def find_mismatches(lookups: DataFrame) -> DataFrame:
    """Count responses per lookup key and mismatched place, alongside the key's total response count."""
    responses = extract_resolved_places(lookups).groupBy(
        "q", "answered_name", "answered_country"
    )
    responses = materialise(responses.agg(count("*").alias("answers")))
    is_same_country = col("q").endswith(concat(lit(","), "answered_country"))
    with_totals = with_group_aggregates(
        responses, ["q"], F.sum("answers").alias("all_answers")
    )
    return with_totals.filter(
        lookup_key("answered_name", "answered_country") != col("q")
    ).select(
        "q",
        "answered_name",
        "answered_country",
        when(is_same_country, "other_name").otherwise("other_country").alias("kind"),
        "answers",
        "all_answers",
    )


def build_alias_groups(lookups: DataFrame) -> DataFrame:
    """Group requested and resolved keys into connected components, each labelled with its smallest key."""
    responses = extract_resolved_places(lookups).filter(
        "answered_name != '' AND answered_country != ''"
    )
    edges = responses.select(
        col("q").alias("a"), lookup_key("answered_name", "answered_country").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "lookup_key")
    aggregates = [
        F.min("lookup_key").alias("group_key"),
        count("*").alias("group_size"),
    ]
    return with_group_aggregates(components, ["component"], *aggregates).drop(
        "component"
    )


def lookup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookups that resolved to a different city or country than requested."""
    return find_mismatches(Dataset(spark, data_dir).lookups())


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of lookup keys that the service treats as the same place."""
    return build_alias_groups(Dataset(spark, data_dir).lookups())
