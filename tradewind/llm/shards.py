"""Compare hashes across a corpus without shuffling one row per hash.

The corpus is partitioned into buckets of bounded size, identified by the `piece` column. Each bucket packs its keys
into one row, or packet, per shard. A shard sees every occurrence of its keys and returns the selected ones to their
source buckets. A bucket sends each key at most twice, which prevents skew from keys that are frequent in the corpus.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tradewind.llm.frames import as_bytes

PACKET_SCHEMA = "piece int, shard int, keys binary, owners binary"


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a key after its first."""
    return pd.Series(keys).duplicated().to_numpy()


def is_in(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    return pd.Series(keys).isin(lookup_keys).to_numpy()


def is_first_or_second_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first two occurrences of each key."""
    duplicate_indices = np.flatnonzero(is_duplicate(keys))
    mask = np.ones(len(keys), bool)
    mask[duplicate_indices[is_duplicate(keys[duplicate_indices])]] = False
    return mask


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a packed binary column into one flat array of `dtype`."""
    return np.frombuffer(b"".join(as_bytes(column)), dtype)


def build_packets(
    bucket_id: int,
    shard_ids: np.ndarray,
    keys: np.ndarray,
    owners: np.ndarray | None = None,
) -> pa.Table:
    """Pack a bucket's keys into one row per target shard. `owners` optionally attaches a 64-bit integer to each key."""
    shard_and_index = np.sort(shard_ids.astype(np.int64) << 32 | np.arange(len(keys)))
    shard_ids = shard_and_index >> 32
    order = shard_and_index & 0xFFFFFFFF
    bounds = np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(keys))
    packet_count = len(bounds) - 1
    return pa.table(
        {
            "piece": np.full(packet_count, bucket_id, np.int32),
            "shard": shard_ids[bounds[:-1]].astype(np.int32),
            "keys": _pack(keys[order], bounds),
            "owners": (
                pa.nulls(packet_count, pa.binary())
                if owners is None
                else _pack(owners[order], bounds)
            ),
        }
    )


def answers(
    packets: DataFrame,
    dtype: type,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return (`piece`, `keys`) packets of the keys selected by `predicate(keys, owners)`.

    The predicate receives each shard's keys ordered by `piece`.
    """

    def filter_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("piece")
        keys = unpack(shard["keys"], dtype)
        selected = np.flatnonzero(predicate(keys, unpack(shard["owners"], np.int64)))
        bounds = np.searchsorted(
            selected,
            np.cumsum([0, *map(len, as_bytes(shard["keys"]))]) // keys.itemsize,
        )
        return pa.table(
            {"piece": shard["piece"], "keys": _pack(keys[selected], bounds)}
        ).filter(np.diff(bounds) > 0)

    return packets.groupBy("shard").applyInArrow(filter_shard, "piece int, keys binary")
