"""A cuckoo filter (Fan et al., 2014) over arrays of 64-bit hashes, with four 16-bit fingerprints per bucket."""

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """An insert hit the eviction limit and dropped a fingerprint. The filter must be rebuilt with more capacity."""


class CuckooFilter:
    """An approximate multiset of keys with no false negatives and a false positive rate of at most 1 in 8,000."""

    def __init__(self, slots: bytes | bytearray):
        self.buckets = np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct `keys`, with capacity for at least 50% more."""
        num_buckets = 1 << max(len(keys) // 2, 8).bit_length()
        while True:
            cuckoo_filter = cls(bytearray(2 * _SLOTS_PER_BUCKET * num_buckets))
            try:
                cuckoo_filter.add(keys)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's primary bucket and fingerprint. Fingerprints are never 0, which marks an empty slot."""
        return keys & (len(self.buckets) - 1), ((keys >> 40) % 0xFFFF + 1).astype(
            np.uint16
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8)) & (
            len(self.buckets) - 1
        )

    def contains(self, keys: np.ndarray) -> np.ndarray:
        primary, fingerprints = self._locate(keys)
        candidates = np.hstack(
            [self.buckets[primary], self.buckets[self._other(primary, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, one per bucket per round. A full bucket evicts a fingerprint to its alternate bucket."""
        targets, fingerprints = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            buckets, selected = np.unique(targets, return_index=True)
            is_free = self.buckets[buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(buckets)),
            )
            self.buckets[buckets, slots], fingerprints[selected] = (
                fingerprints[selected],
                self.buckets[buckets, slots],
            )
            targets[selected] = self._other(buckets, fingerprints[selected])
            targets = targets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
            if not len(fingerprints):
                return
        raise FilterFullError

    def remove(self, keys: np.ndarray) -> None:
        """Remove one fingerprint per key. Every key must have been added previously."""
        targets, fingerprints = self._locate(keys)
        for _ in range(2 * _SLOTS_PER_BUCKET):
            matches = self.buckets[targets] == fingerprints[:, None]
            found = np.flatnonzero(matches.any(axis=1))
            flat_slots, selected = np.unique(
                targets[found] * _SLOTS_PER_BUCKET + matches[found].argmax(axis=1),
                return_index=True,
            )
            self.buckets.flat[flat_slots] = 0
            targets = np.delete(targets, found[selected])
            fingerprints = np.delete(fingerprints, found[selected])
            targets = self._other(targets, fingerprints)
        if len(fingerprints):
            raise KeyError("The filter does not hold all of the keys to remove.")
