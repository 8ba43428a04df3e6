"""Detect faulty feeds by ranking cities on data quality anomalies in their stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tradewind.dataset import Dataset
from tradewind.functions.measures import is_plausible, plausible_or_null
from tradewind.functions.times import HOUR
from tradewind.model import CITY_KEY, MEASURES, READING_KEY
from tradewind.operators.numbering import number_rows, sort_for_numbering
from tradewind.operators.series import with_neighbours
from tradewind.runtime import materialise

SYMPTOMS = ["repeated", "incomplete", "impossible", "stuck", "jumping", "interrupted"]

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_symptom_rates(
    stored_rows: DataFrame, jump_degrees: float = 10, gap_seconds: int = 12 * HOUR
) -> DataFrame:
    """Return each city's count of distinct `readings` and the fraction of them with each symptom."""
    readings = stored_rows.groupBy(*READING_KEY).agg(
        F.round(F.max(plausible_or_null("temperature")), 2).alias("temperature"),
        (count("*") > 1).alias("repeated"),
        bool_or(expr(" OR ".join(f"{measure} IS NULL" for measure in MEASURES))).alias(
            "incomplete"
        ),
        bool_or(~is_plausible(*MEASURES)).alias("impossible"),
    )
    temperature_delta = F.abs(col("temperature") - col("previous.temperature"))
    counts = {
        "repeated": count_if("repeated"),
        "incomplete": count_if("incomplete"),
        "impossible": count_if("impossible"),
        "stuck": count_if(temperature_delta == 0),
        "jumping": count_if(temperature_delta > jump_degrees),
        # A city's first reading has no predecessor, so do not count it as a gap.
        "interrupted": count_if(isnull("previous")) - 1,
    }
    rates = [
        (counts[symptom] / count("*")).alias(f"{symptom}_share") for symptom in SYMPTOMS
    ]
    return (
        with_neighbours(readings, gap_seconds)
        .groupBy(*CITY_KEY)
        .agg(count("*").alias("readings"), *rates)
    )


def score_feeds(stored_rows: DataFrame) -> DataFrame:
    """Rank all cities by anomaly `score` and report the largest contributor as `main_symptom`.

    The baseline is the median and interquartile range of each symptom rate, which are robust to outlier cities.
    Each z-score accounts for both that dispersion and the sampling variance at the city's reading count, so a
    single bad reading does not inflate the score of a city with a small sample.
    """
    city_rates = materialise(compute_symptom_rates(stored_rows))
    quartile_exprs = [
        percentile_approx(f"{symptom}_share", [0.25, 0.5, 0.75]) for symptom in SYMPTOMS
    ]
    z_scores = {}
    for symptom, quartiles in zip(SYMPTOMS, city_rates.agg(*quartile_exprs).first()):
        q1, median, q3 = quartiles or (0, 0, 0)
        sampling_variance = (median + 1 / col("readings")) / col("readings")
        stddev = sqrt(((q3 - q1) / _NORMAL_IQR) ** 2 + sampling_variance)
        z_scores[symptom] = greatest(
            (col(f"{symptom}_share") - median) / stddev, lit(0.0)
        )

    worst = greatest(
        *[
            struct(z_scores[name].alias("excess"), lit(name).alias("name"))
            for name in SYMPTOMS
        ]
    )
    score = sqrt(sum(z_score**2 for z_score in z_scores.values()))
    scored = city_rates.withColumns(
        {"score": score, "main_symptom": when(worst["excess"] > 0, worst["name"])}
    )
    ranked, _ = number_rows(
        sort_for_numbering(scored, [desc("score"), *CITY_KEY]), name="rank_no"
    )
    return ranked.select("rank_no", *scored.columns)


def faulty_feed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by how strongly their readings, gaps and duplicates indicate a faulty source."""
    return score_feeds(Dataset(spark, data_dir).stored_rows())
