"""Shingling, min-max hash signatures (Ji et al., 2013), and exact Jaccard comparison within a block of sets."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from tradewind.llm.frames import Texts
from tradewind.llm.words import Words, combine_hashes


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent` %.

    The number of LSH bands, each of `band_values` values, is chosen so that a pair at the threshold shares no band
    with probability at most `miss_rate`. This false negative rate falls steeply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_values: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100.")

    @property
    def permutations(self) -> int:
        """The number of hash permutations. Each gives two signature values, so this is half of what MinHash needs."""
        band_miss_rate = max(
            1 - (self.percent / 100) ** self.band_values, self.miss_rate
        )
        return self.band_values * math.ceil(
            math.log(self.miss_rate, band_miss_rate) / 2
        )

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, lowercasing A-Z. A text with too few words is one shingle."""
        width = self.shingle_words
        words = Words.of([text.lower() for text in texts])
        keys, sets = words.window_keys(width), []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                hashes = np.sort(keys[start : end - width + 1])
                sets.append(
                    np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
                )
            else:
                sets.append(
                    np.array(
                        (
                            [xxh3_64_intdigest(words.hashes[start:end])]
                            if end > start
                            else []
                        ),
                        np.uint64,
                    )
                )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each non-empty set's signature: its minimum under every permutation, followed by its maxima.

        The fraction of equal values is an unbiased estimate of Jaccard similarity. As one element cannot be both extremes
        of a union, the minimum and maximum both match less often than independent values do, which lowers the variance.
        """
        values = np.concatenate(sets).astype(np.uint32)
        offsets = np.cumsum([0, *map(len, sets[:-1])])
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.permutations, 2), dtype=np.uint32
        )
        extremes = np.empty((2, len(coefficients), len(sets)), np.uint32)
        permuted = np.empty_like(values)
        for i, (multiplier, increment) in enumerate(coefficients):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, offsets, out=extremes[0, i])
            np.maximum.reduceat(permuted, offsets, out=extremes[1, i])
        return extremes.reshape(-1, len(sets)).T

    def sketches(self, texts: Texts) -> list[tuple[int, np.ndarray]]:
        """Return each text's shingle count and one LSH bucket per band. A band's values use distinct permutations."""
        sets = self.shingle_sets(texts)
        non_empty = [shingles for shingles in sets if len(shingles)]
        if not non_empty:
            return [(0, [])] * len(sets)
        bands = self.signatures(non_empty).reshape(len(non_empty), -1, self.band_values)
        buckets = np.broadcast_to(
            np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]
        )
        for i in range(self.band_values):
            buckets = combine_hashes(buckets, bands[:, :, i])
        bucket_rows = iter(np.ascontiguousarray(buckets).view(np.int64))
        return [
            (len(shingles), next(bucket_rows) if len(shingles) else [])
            for shingles in sets
        ]

    def private_and_slack(
        self, is_shared: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unshared shingle count and the slack of each of the concatenated non-empty sets.

        Slack is the most extra shingles a matching set can have. Any more take the pair below the threshold, even if
        the other set contains all of this set's shared shingles.
        """
        shared_counts = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return sizes - shared_counts, 100 * shared_counts // self.percent - sizes

    def merged_labels(self, sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Assign each group of directly or transitively similar non-empty sets its smallest label.

        Sets are compared exactly, as bitmasks over shingles that occur more than once, and only while their labels differ.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        labels = labels.copy()
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[codes] > 1
        candidates = np.flatnonzero(self.private_and_slack(is_shared, sizes)[1] >= 0)
        if len(candidates) < 2:
            return labels
        bit_indices = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
        masks = np.zeros((len(sets), bit_indices.max() // 64 + 1), np.uint64)
        flat_indices = (
            np.repeat(np.arange(len(sets)), sizes)[is_shared] * masks.shape[1]
            + bit_indices // 64
        )
        np.add.at(
            masks.reshape(-1),
            flat_indices,
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )
        for start, current in enumerate(candidates[:-1], 1):
            others = candidates[start:][labels[candidates[start:]] != labels[current]]
            if not len(others):
                break
            intersection = np.bitwise_count(masks[others] & masks[current]).sum(
                axis=1, dtype=np.int64
            )
            matches = others[
                100 * intersection
                >= self.percent * (sizes[others] + sizes[current] - intersection)
            ]
            if len(matches):
                labels_to_merge = labels[np.append(matches, current)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels
