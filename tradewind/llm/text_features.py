"""Language-agnostic text quality features based on character, word, line and repetition statistics."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np

from tradewind.llm.frames import Texts

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\x0b\x0c\r",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "brackets_and_quotes": b"()[]{}<>\"'",
    "symbols": b"#$%&*+=@\\^_`|~/-",
    "controls": bytes([*range(9), *range(14, 32), 127]),
}
_MEMBERSHIP = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"', "。".encode())

FEATURES = [
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "vocabulary",
    "commonest_word",
    "stutters",
    "repeated_lines",
    "finished_lines",
]


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for an empty text."""
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    ).reshape(-1, 256)
    class_ratios = (
        counts @ _MEMBERSHIP / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    return np.hstack(
        [
            class_ratios,
            np.array([_word_and_line_stats(text) for text in texts]).reshape(
                len(texts), 8
            ),
        ]
    )


def _word_and_line_stats(text: bytes) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * 8
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    return [
        math.log1p(len(words)),
        math.log(lengths.sum() / len(words)),
        np.count_nonzero(lengths <= 3) / len(words),
        math.log1p(len(counts)) / math.log1p(len(words)),
        (max(counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines) / len(lines),
    ]
