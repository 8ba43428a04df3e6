"""Rank documents by quality with a Bradley-Terry model and reject the lowest quantile of a corpus.

A document's strength is a weighted sum of its features. The probability that one document is preferred over another
is the sigmoid of their difference in strength. Weights are fitted to preference pairs. Scores depend only on text.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tradewind.llm.frames import Texts, make_text_udf, with_struct_fields
from tradewind.llm.text_features import FEATURES, extract_text_features
from tradewind.operators.numbering import number_rows, sort_for_numbering
from tradewind.runtime import materialise

MAX_PAIRS = 20_000
PASSING_SCORE = 0.3

# Strengths are clipped and quantised so that they do not depend on batching and their histogram has at most
# 32,769 rows for any corpus.
_MAX_STRENGTH = 64
_STEPS_PER_UNIT = 256


@dataclass(frozen=True)
class Ranker:
    """Additive strength model with one piecewise linear function per feature, constant outside the training range.

    At strength 0, a document from the training pairs is equally likely to be a winner or a loser.
    """

    knots: np.ndarray
    weights: np.ndarray
    offset: float

    def strengths(self, texts: Texts) -> np.ndarray:
        raw_strengths = (
            _piecewise_linear_basis(extract_text_features(texts), self.knots)
            @ self.weights
            + self.offset
        )
        return (
            np.round(
                np.clip(raw_strengths, -_MAX_STRENGTH, _MAX_STRENGTH) * _STEPS_PER_UNIT
            )
            / _STEPS_PER_UNIT
        )

    def rate(self, docs: DataFrame) -> DataFrame:
        """Add a `strength` column. Null text is treated as empty, and identical texts get the same strength."""
        return with_struct_fields(
            docs,
            struct(make_text_udf(self.strengths, "double")("text").alias("strength")),
        )


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample `max_pairs` pairs of `doc_id`s, each a `winner` with `quality` 1 and a `loser` with `quality` 0.

    Rows with nulls are ignored and duplicates count once. The result is empty unless both classes are present.
    """
    pairs = labels.sparkSession.range(max_pairs)
    for role, quality in (("winner", 1), ("loser", 0)):
        ids = (
            labels.filter(col("quality") == quality)
            .select(col("doc_id").alias(role))
            .dropna()
            .distinct()
        )
        sample = ids.orderBy(xxhash64(role), role).limit(max_pairs)
        numbered_df, count = number_rows(
            sort_for_numbering(sample, [role]), first=0, name="place"
        )
        sample_index = pmod(xxhash64("id", lit(role)), lit(max(count, 1)))
        pairs = pairs.withColumn("place", sample_index).join(
            broadcast(numbered_df), "place"
        )
    return pairs.select("winner", "loser")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1e-5,
) -> Ranker:
    """Fit a ranker on at most `max_pairs` (`winner`, `loser`) pairs of document ids, sampled by hash.

    Pairs with a null or unknown id are ignored, and documents are deduplicated by id. If no pairs remain, every
    document gets the maximum strength so that none is rejected.
    """
    pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs = materialise(
        pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(max_pairs)
    )
    ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    features_udf = make_text_udf(
        lambda texts: list(extract_text_features(texts)), "array<double>"
    )
    train_df = docs.select("doc_id", "text").join(broadcast(ids), "doc_id", "left_semi")
    features_df = (
        train_df.select("doc_id", features_udf("text").alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features"))
    )

    features = dict(sorted(features_df.collect()))
    row_by_id = {doc_id: index for index, doc_id in enumerate(features)}
    index_pairs = [
        (row_by_id[a], row_by_id[b])
        for a, b in sorted(pairs.collect())
        if a in row_by_id and b in row_by_id
    ]
    if not index_pairs:
        return Ranker(
            np.zeros((2, len(FEATURES))), np.zeros(len(FEATURES)), _MAX_STRENGTH
        )
    return _fit_pairwise(
        np.array(list(features.values())), *np.array(index_pairs).T, penalty
    )


def quantile_threshold(
    rated_df: DataFrame, reject_fraction: float | None = None
) -> float:
    """Return the strength threshold that rejects `reject_fraction` of the documents, keeping ties at the quantile.

    The default is the fraction that the ranker expects to lose to a borderline document (strength 0), which avoids
    over-filtering a clean corpus. The threshold is as close to 0 as the quantile allows.
    """
    histogram = np.array(
        sorted(rated_df.groupBy("strength").count().collect())
    ).reshape(-1, 2)
    strengths, counts = histogram.T
    reject_count = round(
        counts @ _sigmoid(-strengths)
        if reject_fraction is None
        else reject_fraction * counts.sum()
    )
    first_kept = np.searchsorted(np.cumsum(counts), reject_count, side="right")
    lower, upper = np.concatenate([[-np.inf], strengths, [np.inf]])[
        first_kept : first_kept + 2
    ]
    return float(
        np.clip(0, lower + 0.5 / _STEPS_PER_UNIT, upper - 0.5 / _STEPS_PER_UNIT)
    )


def with_scores(
    rated_df: DataFrame, threshold: float, passing_score: float = PASSING_SCORE
) -> DataFrame:
    """Add `score` (0 to 1, equal to `passing_score` at `threshold`) and `predicted` (1 for documents to keep).

    The strength is halved before the sigmoid so that even the highest scores stay distinct in double precision.
    """
    score = 1 / (
        1
        + exp(
            (threshold - col("strength")) / 2
            - math.log(passing_score / (1 - passing_score))
        )
    )
    return rated_df.withColumns(
        {"score": score, "predicted": (score >= passing_score).cast("int")}
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into ramp functions that rise from 0 to 1 between adjacent knots."""
    widths = np.diff(knots, axis=0)
    ramps = (features[:, None, :] - knots[:-1]) / np.where(widths > 0, widths, np.inf)
    return np.clip(ramps, 0, 1).reshape(len(features), widths.size)


def _fit_pairwise(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> Ranker:
    """Fit the weights to pairwise feature differences, then calibrate the strengths.

    Pairs determine only the ranking, not the decision boundary. The strengths are therefore shifted, and scaled up if
    the classes are well separated, to represent the log odds of being a winner.
    """
    knots = np.linspace(*np.quantile(features, [0.001, 0.999], axis=0), 7)
    basis = _piecewise_linear_basis(features, knots)
    weights = _fit_logistic_regression(basis[winners] - basis[losers], penalty)

    strengths = basis @ weights
    midpoint = (strengths[winners].mean() + strengths[losers].mean()) / 2
    design_matrix = np.column_stack([strengths - midpoint, np.ones(len(strengths))])
    signed_samples = np.vstack(
        [design_matrix[np.unique(winners)], -design_matrix[np.unique(losers)]]
    )
    scale, intercept = _fit_logistic_regression(signed_samples, penalty / 100)
    scale = max(scale, 1)
    return Ranker(knots, scale * weights, float(intercept - scale * midpoint))


def _fit_logistic_regression(samples: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularised logistic regression weights with Newton's method, treating every sample as positive."""
    weights = np.zeros(samples.shape[1])

    def loss(trial_weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(samples @ trial_weights)).mean()
            + penalty / 2 * trial_weights @ trial_weights
        )

    for _ in range(50):
        error_probs = _sigmoid(-(samples @ weights))
        gradient = penalty * weights - error_probs @ samples / len(samples)
        hessian = (
            (samples.T * (error_probs * (1 - error_probs))) @ samples / len(samples)
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
