"""Language identification with a byte-level bidirectional GRU.

Each text is split into windows, which are run through the network in batches. Every byte gets a probability for each
language based on its left and right context within the window. A document's probabilities are the mean over its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tradewind.llm.frames import Texts, make_text_udf, with_struct_fields
from tradewind.llm.gru import PAD, Network
from tradewind.runtime import materialise

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000
EXCERPT_BYTES = 1024
MAX_LANGUAGES = 200
WINDOW_BYTES = 96

_TRAINING_BATCH_SIZE = 48
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    network: Network

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its probability `score`, and `lang_scores`, a map from language to probability.

        Texts that are null or contain no letters get "und", a score of 0 and an empty map, as do all texts if the model
        has no languages. Ties go to the language that sorts first. Each row is classified independently.
        """
        result_schema = (
            "lang_pred string, score double, lang_scores map<string, double>"
        )
        return with_struct_fields(
            docs, make_text_udf(self._verdicts, result_schema)("text")
        )

    def byte_probabilities(self, text: bytes) -> np.ndarray:
        """Return probabilities of shape (byte, language) for one text, showing where it switches language."""
        windows, _ = _encode_windows([text])
        return (
            self.network.probabilities(windows)
            .transpose(2, 0, 1)
            .reshape(-1, len(self.languages))[: len(text)]
        )

    def _verdicts(self, texts: Texts) -> Iterator[tuple]:
        texts = [
            text if self.languages and _has_letter(text) else b"" for text in texts
        ]
        windows, text_indices = _encode_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            np.add.at(
                totals,
                text_indices[batch],
                self.network.probabilities(windows[batch]).sum(axis=0).T,
            )
        for text, total in zip(texts, totals):
            if text:
                probs = total / total.sum()
                yield self.languages[probs.argmax()], probs.max(), list(
                    zip(self.languages, probs.tolist())
                )
            else:
                yield UNDETERMINED, 0.0, []


def fit_identifier(
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    excerpt_bytes: int = EXCERPT_BYTES,
    hidden_size: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on `text` and `lang`, ignoring rows with a null language or no letters.

    The training sample is bounded: at most `docs_per_language` documents, selected by hash, for each of up to
    `MAX_LANGUAGES` languages. Each document contributes up to `excerpt_bytes` bytes from a hash-derived offset.
    """
    sample = _sample_by_language(docs, docs_per_language, excerpt_bytes, seed)
    by_language = sample.group_by("lang").aggregate([("excerpt", "list")])
    excerpts = dict(
        sorted(
            zip(
                by_language["lang"].to_pylist(), by_language["excerpt_list"].to_pylist()
            )
        )
    )
    rng = np.random.default_rng(seed)
    network = Network.random(hidden_size, len(excerpts), rng)
    if excerpts:
        streams = [
            b"\n".join(sorted(lang_excerpts)) + b"\n"
            for lang_excerpts in excerpts.values()
        ]
        network = network.trained(_generate_batches(streams, rng), steps)
    return LanguageIdentifier(list(excerpts), network)


def _sample_by_language(
    docs: DataFrame, docs_per_language: int, excerpt_bytes: int, seed: int
) -> pa.Table:
    """Collect a sample of excerpts, stratified by language.

    Each language is downsampled to about twice its quota before the shuffle to avoid skew.
    """
    text_hash = shiftrightunsigned(xxhash64("text", lit(seed)), 1)
    text_bytes = col("text").cast("binary")
    start = (
        text_hash % (greatest(length(text_bytes) - excerpt_bytes, lit(0)) + 1)
    ).cast("int") + 1
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    excerpts = labelled.select(
        "lang",
        text_hash.alias("draw"),
        substring(text_bytes, start, excerpt_bytes).alias("excerpt"),
    )

    lang_counts = materialise(
        excerpts.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    is_sampled = col("draw") / 2.0**63 * col("texts") < 2 * docs_per_language
    downsampled = (
        excerpts.join(broadcast(lang_counts), "lang").filter(is_sampled).distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        downsampled.withColumn("place", row_number)
        .filter(col("place") <= docs_per_language)
        .toArrow()
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _encode_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-length token windows and the text index of each. The last window of each text is padded."""
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    tokens = np.full(sum(window_counts) * WINDOW_BYTES, PAD, np.int16)
    for text, start in zip(texts, np.cumsum([0, *window_counts]) * WINDOW_BYTES):
        tokens[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return tokens.reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(texts)), window_counts
    )


def _generate_batches(
    streams: list[bytes], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield training batches of windows and per-position labels, sampling languages uniformly.

    A third of the windows switch language partway through, so the network learns to label positions rather than whole
    windows. A quarter are truncated and padded to mimic the last window of a text.
    """
    tokens = np.frombuffer(b"".join(streams), np.uint8).astype(np.int16)
    sizes = np.array(list(map(len, streams)))
    positions = np.arange(WINDOW_BYTES)
    shape = (_TRAINING_BATCH_SIZE, 1)
    while True:
        is_after_switch = positions >= rng.integers(1, 3 * WINDOW_BYTES, shape)
        labels = np.where(
            is_after_switch, *rng.integers(len(streams), size=(2, *shape))
        )
        offsets = (np.cumsum(sizes) - sizes)[labels] + (
            rng.integers(1 << 40, size=shape) + positions
        ) % sizes[labels]
        yield np.where(
            positions < rng.integers(1, 4 * WINDOW_BYTES, shape), tokens[offsets], PAD
        ), labels
