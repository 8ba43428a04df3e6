"""Exact top-k search by integer inner product with block-max pruning (based on Mallia et al., 2024).

Vectors are partitioned into segments of bounded size. Each segment is reordered to cluster similar vectors and split
into blocks. A block stores its vectors as a forward index, along with the minimum and maximum of every component.
Multiplying each query component by the maximum (if positive) or minimum (if negative) and summing gives an upper bound
on the block's scores. A query visits blocks by descending bound and stops once the next is below its k-th best score.

Queries are partitioned into batches, identified by the `lot` column. Each (segment, batch) pair, or tile, is searched
in its own task, and the per-segment results are merged.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tradewind.runtime import materialise

SEGMENT_ROWS = 32_768
QUERY_BATCH_ROWS = 4_096
BLOCK_ROWS = 64

_QUERY_CHUNK_SIZE = 512
_LOWEST = np.iinfo(np.int64).min + 1
_HIGHEST = np.iinfo(np.int64).max


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to `floor(scale * x)`, or to null if it is null, non-finite or too large to search."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(scale * x) < 2**32, floor(scale * x)),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    segment_rows: int = SEGMENT_ROWS,
    lot_rows: int = QUERY_BATCH_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top `k` matches as (`query_id`, `rank`, `vec_id`, `score`), breaking ties by smaller id.

    Both DataFrames need a `vec_id` and an integer `vector`; other columns are ignored. A row is dropped if its id, its
    vector or any component is null, or if its squared norm is 9e18 or more, since scores must fit in 64 bits.
    Shorter vectors are zero-padded. Duplicate candidates are ranked once per occurrence. Identical queries are
    deduplicated, and different queries that share an id are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = materialise(_select_valid_vectors(queries).distinct())
    vectors = materialise(_select_valid_vectors(vectors))
    batch_count = max(1, -(-queries.count() // lot_rows))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    segment_count = max(
        -(-vectors.count() // segment_rows), -(-parallelism // batch_count)
    )

    def build_index(segment_key: tuple, table: pa.Table) -> pa.Table:
        index = BlockIndex.of(
            table["vec_id"].to_numpy(), _to_matrix(table["vector"]), block_rows
        )
        return pa.table(
            {
                "segment": pa.array(segment_key, pa.int32()),
                "arrays": [_serialize_arrays(*index)],
            }
        )

    def serialize_batch(batch_key: tuple, table: pa.Table) -> pa.Table:
        payload = _serialize_arrays(
            table["vec_id"].to_numpy(),
            table["variant"].to_numpy(),
            _to_matrix(table["vector"]),
        )
        return pa.table({"lot": pa.array(batch_key, pa.int32()), "arrays": [payload]})

    queries = queries.withColumn("variant", xxhash64("vector"))
    segments = _group_evenly(vectors, "segment", segment_count).applyInArrow(
        build_index, "segment int, arrays binary"
    )
    batches = _group_evenly(queries, "lot", batch_count).applyInArrow(
        serialize_batch, "lot int, arrays binary"
    )
    tiles = _replicate_to_tiles(materialise(segments), "lot", batch_count).cogroup(
        _replicate_to_tiles(materialise(batches), "segment", segment_count)
    )
    hits_df = tiles.applyInArrow(
        lambda segment, batch: _search_tile(segment, batch, k, skip_own_id, block_rows),
        "query_id bigint, variant bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class BlockIndex(NamedTuple):
    """A segment's ids and vectors in block order, with each block's component-wise maximum and minimum."""

    ids: np.ndarray
    forward: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> "BlockIndex":
        order = np.concatenate(
            list(
                _bisect_into_blocks(np.argsort(ids, kind="stable"), vectors, block_rows)
            )
        )
        forward = vectors[order]
        starts = np.arange(0, len(ids), block_rows)
        return cls(
            ids[order],
            forward,
            np.maximum.reduceat(forward, starts),
            np.minimum.reduceat(forward, starts),
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        block_rows: int,
        exclude_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k scores (padded with `_LOWEST`), their ids, and the number of blocks scored.

        The number of blocks per query doubles each round, so queries that need the same block can share one matrix
        multiplication.
        """
        max_abs_score = np.abs(queries, dtype=float).sum(axis=1).max() * max(
            int(self.highest.max()), -int(self.lowest.min())
        )
        exact_dtype = (
            np.float32
            if max_abs_score < 2**24
            else np.float64 if max_abs_score < 2**53 else np.int64
        )
        tolerance = max_abs_score * 1e-9 if exact_dtype is np.int64 else 0
        positive_part = np.maximum(queries, 0, dtype=float)
        negative_part = np.minimum(queries, 0, dtype=float)
        bounds = (
            positive_part @ self.highest.T + negative_part @ self.lowest.T + tolerance
        )
        order = np.argsort(-bounds, axis=1)
        queries = queries.astype(exact_dtype)
        bounds = np.take_along_axis(bounds, order, axis=1)

        scores = np.full((len(queries), k), _LOWEST)
        ids = np.full((len(queries), k), _HIGHEST)
        offset, blocks_scored = 0, 0
        while (
            candidates := np.nonzero(
                bounds[:, offset : 2 * offset + 1] >= scores[:, -1:]
            )
        )[0].size:
            blocks = order[candidates[0], offset + candidates[1]]
            by_block = np.argsort(blocks)
            block_ids, group_starts = np.unique(blocks[by_block], return_index=True)
            hits = []
            for block_id, query_indices in zip(
                block_ids, np.split(candidates[0][by_block], group_starts[1:])
            ):
                block = slice(block_id * block_rows, (block_id + 1) * block_rows)
                products = (
                    queries[query_indices] @ self.forward[block].T.astype(exact_dtype)
                ).astype(np.int64)
                rows, cols = np.nonzero(products >= scores[query_indices, -1:])
                hit_queries = query_indices[rows]
                hit_scores = products[rows, cols]
                hit_ids = self.ids[block][cols]
                is_better = (hit_scores > scores[hit_queries, -1]) | (
                    hit_ids < ids[hit_queries, -1]
                )
                if exclude_ids is not None:
                    is_better &= hit_ids != exclude_ids[hit_queries]
                hits.append(np.stack([hit_queries, hit_scores, hit_ids])[:, is_better])
            scores, ids = _merge_top_k(scores, ids, *np.hstack(hits))
            offset = 2 * offset + 1
            blocks_scored = blocks_scored + len(blocks)
        return scores, ids, blocks_scored


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<bigint>")
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(col("vec_id").isNotNull() & (squared_norm < 9e18))
    return df.select(
        col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")
    )


def _group_evenly(df: DataFrame, group_col: str, count: int) -> GroupedData:
    """Split `df` into `count` balanced groups. It must be materialised so that task retries assign rows identically."""
    group_id = pmod(xxhash64(monotonically_increasing_id()), lit(count)).cast("int")
    return df.withColumn(group_col, group_id).groupBy(group_col)


def _replicate_to_tiles(df: DataFrame, group_col: str, count: int) -> GroupedData:
    return df.withColumn(group_col, explode(sequence(lit(0), lit(count - 1)))).groupBy(
        "segment", "lot"
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded rows of a matrix, using the smallest signed integer dtype that fits."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), max(lengths.max(), 1)),
        np.min_scalar_type(-1 - np.abs(values).max(initial=0)),
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _bisect_into_blocks(
    indices: np.ndarray, vectors: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Yield index blocks of similar vectors by recursively bisecting along the direction of greatest spread."""
    if len(indices) <= block_rows:
        yield indices
        return
    centred = vectors[indices].astype(np.float32)
    centred -= centred.mean(axis=0)
    projection = centred[:, centred.std(axis=0).argmax()]
    for _ in range(3):
        projection = centred @ (np.sign(projection) @ centred / len(indices))
    indices, mid = (
        indices[np.argsort(projection, kind="stable")],
        -(-len(indices) // block_rows) // 2 * block_rows,
    )
    yield from _bisect_into_blocks(indices[:mid], vectors, block_rows)
    yield from _bisect_into_blocks(indices[mid:], vectors, block_rows)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    hit_queries: np.ndarray,
    hit_scores: np.ndarray,
    hit_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits into each query's current top-k scores and ids."""
    query_count, k = scores.shape
    hit_queries = np.concatenate([np.repeat(np.arange(query_count), k), hit_queries])
    hit_scores = np.concatenate([scores.ravel(), hit_scores])
    hit_ids = np.concatenate([ids.ravel(), hit_ids])
    order = np.lexsort((hit_ids, -hit_scores, hit_queries))
    top_indices = order[
        np.searchsorted(hit_queries[order], np.arange(query_count))[:, None]
        + np.arange(k)
    ]
    return hit_scores[top_indices], hit_ids[top_indices]


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _deserialize_arrays(table: pa.Table) -> list[list[np.ndarray]]:
    return [
        list(np.load(io.BytesIO(payload)).values())
        for payload in table["arrays"].to_pylist()
    ]


def _search_tile(
    segments: pa.Table, batches: pa.Table, k: int, skip_own_id: bool, block_rows: int
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    for (ids, *matrices), (query_ids, variants, queries) in zip(
        _deserialize_arrays(segments), _deserialize_arrays(batches)
    ):
        dim = min(queries.shape[1], matrices[0].shape[1])
        index = BlockIndex(ids, *(matrix[:, :dim] for matrix in matrices))
        for start in range(0, len(queries), _QUERY_CHUNK_SIZE):
            chunk = slice(start, start + _QUERY_CHUNK_SIZE)
            exclude_ids = query_ids[chunk] if skip_own_id else None
            scores, hit_ids, _ = index.search(
                queries[chunk, :dim], k, block_rows, exclude_ids
            )
            is_hit = scores > _LOWEST
            hit_queries = start + np.nonzero(is_hit)[0]
            results.append(
                np.stack(
                    [
                        query_ids[hit_queries],
                        variants[hit_queries],
                        hit_ids[is_hit],
                        scores[is_hit],
                    ]
                )
            )
    return pa.table(
        list(np.hstack(results)), ["query_id", "variant", "vec_id", "score"]
    )
