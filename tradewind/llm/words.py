"""Word and n-gram hashing. Words are split on ASCII whitespace, as in `bytes.split`."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a 64-bit hash, using the SplitMix64 multipliers."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


class Words(NamedTuple):
    """Concatenated word hashes for a batch of texts. Text `i` spans `hashes[bounds[i]:bounds[i+1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        """Hash all words in vectorised 8-byte chunks. Only words over 32 bytes are hashed individually."""
        data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        starts = np.flatnonzero(is_space[:-1] > is_space[1:]) + 1
        lengths = np.flatnonzero(is_space[:-1] < is_space[1:]) + 1 - starts

        u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        hashes = combine_hashes(
            lengths.view(np.uint64),
            u64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"),
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining = lengths[pending] - offset
            chunks = u64_view[starts[pending] + offset] & _BYTE_PREFIX_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[remaining > 8]
        hashes[pending] = [
            xxh3_64_intdigest(data[i : i + size])
            for i, size in zip(starts[pending], lengths[pending])
        ]
        return cls(
            hashes,
            np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])),
        )

    def owners(self) -> np.ndarray:
        """Return the text index for each word position."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of the `length`-word n-grams that do not cross a text boundary."""
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(length, len(ends) + length) <= ends)

    def window_keys(self, length: int) -> np.ndarray:
        """Hash the `length`-word n-gram starting at each position. Only the hashes at `window_starts` are valid."""
        keys, width = self.hashes, 1
        while width < length:
            step = min(width, length - width)
            keys = combine_hashes(keys[:-step], keys[step:])
            width = width + step
        return keys


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            max_ends[np.append(gaps, -1)].tolist(),
        )
    )
