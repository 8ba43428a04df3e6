"""Group near-duplicate documents: generate candidates with min-max LSH, then verify them by exact Jaccard similarity.

1. Exact duplicates are collapsed into one node.
2. Nodes that share an LSH bucket are candidates. All buckets with the same smallest node form one cell, so a text
   is shuffled once per cell rather than once per band or pair.
3. Each cell is compared within a task, which returns only enough edges to connect similar nodes. An oversized cell is
   split into overlapping blocks, with each node hashed to two, so that a large cluster is connected at linear cost.
4. Groups still separate in oversized cells are resolved exactly. A node is pruned if too few of its shingles occur in
   other groups, as when texts share only boilerplate. If many groups remain, all are compared with the cell's most
   central text, which merges the variants of one original. The rest are compared in tiles of two blocks, skipping
   candidates that shingle counts rule out. Only this last comparison can take more than linear time.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tradewind.llm import shards
from tradewind.llm.frames import (
    as_bytes,
    group_count,
    build_dimension,
    row_key,
    make_text_udf,
    find_duplicate_keys,
    with_struct_fields,
)
from tradewind.llm.minmax import Similarity
from tradewind.operators.components import connected_components
from tradewind.runtime import materialise_coalesced, union_all

BLOCK_DOCS = 200

# A text with more shingles than this counts as multiple documents towards the block size.
_SHINGLES_PER_DOC = 2_000
_SHINGLES_PER_CHUNK = 1_000_000


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row. Other columns are ignored.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is the row's own id.
    A null or wordless text matches nothing. Matching uses text, not ids: duplicate rows get the same result, and rows
    that share only an id are unrelated. A null id joins its group, but represents it only if the group has no other id.
    """
    rows = _assign_groups(docs, similarity, block_docs)
    component_id = col("leader.id")
    return rows.select(
        col("row_key.id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("row_key.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Keep exactly one row per group of `near_duplicate_groups`, even if the representative row is duplicated."""
    grouped = _assign_groups(docs, similarity, block_docs)
    rows = docs.select(struct("*").alias("row"), row_key())
    rows = _deduplicate_rows(rows, grouped, to_json(col("row").dropFields("text")))
    return rows.join(grouped.where("row_key = leader"), "row_key", "left_semi").select(
        "row.*"
    )


def _assign_groups(
    docs: DataFrame, similarity: Similarity, block_docs: int
) -> DataFrame:
    """Return each row's `row_key`, `n_shingles` and `leader`: the row key with the smallest id in its group."""
    sketch_udf = make_text_udf(
        similarity.sketches, "n_shingles bigint, buckets array<bigint>"
    )
    keyed = docs.select(row_key(), "text")
    sketches = (
        with_struct_fields(keyed, sketch_udf("text"))
        .withColumn("digest", unhex(md5("text")))
        .drop("text")
    )
    sketches = materialise_coalesced(
        sketches.withColumn("row_no", monotonically_increasing_id())
    )

    exact_duplicates = find_duplicate_keys(
        sketches.where("n_shingles > 0"), "digest", F.min("row_no").alias("node")
    )
    rows = exact_duplicates.attach(sketches, "left").withColumn(
        "node", coalesce("node", "row_no")
    )
    groups = _label_components(
        rows.where("node = row_no"),
        _deduplicate_rows(keyed, sketches, "text"),
        similarity,
        block_docs,
    )

    rows = build_dimension(groups, "node").attach(
        materialise_coalesced(rows.select("row_key", "n_shingles", "node")), "left"
    )
    rows = materialise_coalesced(
        rows.select("row_key", "n_shingles", coalesce("label", "node").alias("label"))
    )
    min_row_key = F.min(struct(col("row_key.id").isNull(), "row_key"))["row_key"]
    representatives = find_duplicate_keys(rows, "label", min_row_key.alias("leader"))
    return representatives.attach(rows, "left").withColumn(
        "leader", coalesce("leader", "row_key")
    )


def _deduplicate_rows(
    df: DataFrame, row_keys: DataFrame, order: Column | str
) -> DataFrame:
    """Keep the first row per `row_key`. Only rows with duplicate keys are shuffled, after map-side deduplication."""
    duplicate_keys = find_duplicate_keys(row_keys, "row_key")
    if duplicate_keys.is_empty:
        return df
    unique_rows, duplicate_rows = (
        duplicate_keys.attach(df, how, fact_keys=row_keys)
        for how in ("left_anti", "left_semi")
    )
    duplicate_rows = duplicate_rows.withColumn(
        "repeat", row_number().over(Window.partitionBy("row_key").orderBy(order))
    )
    return unique_rows.unionByName(duplicate_rows.where("repeat = 1").drop("repeat"))


def _label_components(
    nodes: DataFrame, docs: DataFrame, similarity: Similarity, block_docs: int
) -> DataFrame:
    """Return a component `label` for each `node` that has a near-duplicate. The label is a node id in that component."""
    block_fraction = (
        greatest(col("n_shingles") / _SHINGLES_PER_DOC, lit(1)) / block_docs
    ).alias("room")
    sketches = materialise_coalesced(
        nodes.select("node", "row_key", "n_shingles", "buckets")
    )
    node_buckets = sketches.select("node", explode("buckets").alias("bucket"))
    cells = find_duplicate_keys(node_buckets, "bucket", F.min("node").alias("cell"))
    members = materialise_coalesced(
        cells.attach(node_buckets).select("cell", "node").distinct()
    )
    candidates = sketches.join(members, "node", "left_semi").select(
        "node", "row_key", "n_shingles", block_fraction
    )
    texts = materialise_coalesced(docs.join(candidates, "row_key").drop("row_key"))
    members = materialise_coalesced(members.join(texts.select("node", "room"), "node"))

    oversized_cells = build_dimension(
        members.groupBy("cell")
        .agg(ceil(F.sum("room")).alias("blocks"))
        .where("blocks > 1"),
        "cell",
    )
    block_ids = array(*[_block(2 * col("blocks"), seed) for seed in range(2)])
    assignments = oversized_cells.attach(members, "left").select(
        "cell", "node", explode(array_distinct(block_ids)).alias("tile")
    )
    groups = _verify_candidates(
        assignments.withColumn("label", col("node")), texts, similarity
    )
    if oversized_cells.is_empty:
        return groups

    members = oversized_cells.attach(members, "left_semi").join(groups, "node", "left")
    members = materialise_coalesced(
        members.withColumn("label", coalesce("label", "node"))
    )
    unresolved = _filter_by_shared_shingles(
        members.select("node", "label").distinct(), texts, similarity
    )
    unresolved = materialise_coalesced(members.join(unresolved, "node"))
    if unresolved.isEmpty():
        return groups
    hubs = unresolved.groupBy("cell").agg(
        max_by("node", "slack").alias("hub"), count_distinct("label").alias("n")
    )
    hubs = build_dimension(hubs.where(col("n") > 2 * block_docs).drop("n"), "cell")
    if not hubs.is_empty:
        hub_candidates = hubs.attach(unresolved).withColumns(
            {"part": lit(1), "is_outer": expr("node = hub")}
        )
        merges = _verify_candidates(_tiles(hub_candidates), texts, similarity)
        groups = _apply_label_merges(groups, merges).union(merges)
        unresolved = materialise_coalesced(_apply_label_merges(unresolved, merges))
    merges = _verify_candidates(
        _tiles(_find_unresolved_candidates(unresolved)), texts, similarity
    )
    return _apply_label_merges(groups, merges).union(merges).distinct()


def _apply_label_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    merged = build_dimension(merges.toDF("label", "merged"), "label").attach(df, "left")
    return merged.withColumn("label", coalesce("merged", "label")).select(*df.columns)


def _block(n_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("cell", "node", lit(seed)), n_blocks)


def _find_unresolved_candidates(members: DataFrame) -> DataFrame:
    """Return the members of each cell that may still match, as two `part`s of outer and inner nodes for `_tiles`.

    A match requires each node's `private` shingle count to be at most the other's `slack`. So two peripheral nodes,
    those with `private` > `slack`, never match. Part 0 compares non-peripheral nodes outside the largest group with
    all nodes; part 1 compares peripheral nodes outside that group with their possible matches inside it.
    """
    is_peripheral = col("private") > col("slack")
    outside_largest = col("label") != col("largest")
    group_sizes = members.groupBy("cell", "label").agg(
        count_if(~is_peripheral).alias("size")
    )
    members = materialise_coalesced(
        find_duplicate_keys(
            group_sizes, "cell", max_by("label", "size").alias("largest")
        ).attach(members)
    )

    remaining = members.where(is_peripheral == outside_largest)
    bounds = remaining.groupBy("cell").agg(
        F.min(when(~is_peripheral, col("private"))).alias("least_private"),
        F.max(when(is_peripheral, col("slack"))).alias("most_slack"),
    )
    may_match = when(is_peripheral, expr("least_private <= slack")).otherwise(
        expr("private <= most_slack")
    )
    remaining = build_dimension(bounds, "cell").attach(remaining).where(may_match)
    return union_all(
        df.select(
            "cell",
            lit(part).alias("part"),
            "node",
            "label",
            "room",
            is_outer.alias("is_outer"),
        )
        for part, (df, is_outer) in enumerate(
            [(members, outside_largest & ~is_peripheral), (remaining, is_peripheral)]
        )
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign each part's nodes to tiles that cover every outer-inner pair and, in part 0, every outer-outer pair."""
    is_outer = col("is_outer")
    n_inner = col("inner")
    n_outer = col("outer")
    block_counts = members.groupBy("cell", "part").agg(
        ceil(F.sum(col("room") * is_outer.cast("int"))).alias("outer"),
        ceil(F.sum(col("room") * (~is_outer).cast("int"))).alias("inner"),
    )
    members = build_dimension(
        block_counts.where("outer > 0 AND (inner > 0 OR part = 0)"), "cell", "part"
    ).attach(members)
    block_id = (
        when(is_outer, _block(n_outer, 2))
        .otherwise(n_outer + _block(n_inner, 2))
        .alias("own")
    )
    other_block_ids = when(
        is_outer, sequence(col("part") * n_outer, n_outer + n_inner - 1)
    )
    block_pairs = members.select(
        "*",
        block_id,
        explode(other_block_ids.otherwise(sequence(lit(0), n_outer - 1))).alias(
            "other"
        ),
    )
    tile_id = xxhash64("part", least("own", "other"), greatest("own", "other"))
    return block_pairs.select("cell", "node", "label", tile_id.alias("tile"))


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare the texts in each tile exactly. Return each matched label as `node`, with its new component `label`."""

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = similarity.merged_labels(
            similarity.shingle_sets(as_bytes(tile["text"])), labels
        )
        return pa.table({"a": labels[labels != merged], "b": merged[labels != merged]})

    tiles = (
        assignments.join(texts, "node")
        .select("cell", "tile", "label", "text")
        .groupBy("cell", "tile")
    )
    return connected_components(
        tiles.applyInArrow(find_edges, "a bigint, b bigint")
    ).toDF("node", "label")


def _filter_by_shared_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the nodes that share enough shingles with other labels to potentially reach the similarity threshold.

    `private` is a node's count of unshared shingles, and `slack` is the most private shingles a match may have.
    """
    total_shingles = texts.agg(F.sum("n_shingles")).first()[0]
    n_chunks = group_count(texts.sparkSession, total_shingles, _SHINGLES_PER_CHUNK)
    chunk_id = pmod(xxhash64("node"), lit(n_chunks)).cast("int").alias("piece")
    chunks = (
        nodes.join(texts, "node")
        .select(chunk_id, "node", "label", "text")
        .repartition("piece")
        .groupBy("piece")
    )

    def get_shingles(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = similarity.shingle_sets(as_bytes(chunk["text"]))
        return np.concatenate(sets), np.array([len(shingles) for shingles in sets])

    def build_shingle_packets(chunk: pa.Table) -> pa.Table:
        keys, sizes = get_shingles(chunk)
        key_labels = pd.DataFrame(
            {"key": keys, "label": np.repeat(chunk["label"].to_numpy(), sizes)}
        ).drop_duplicates()
        key_labels = key_labels[
            shards.is_first_or_second_occurrence(key_labels["key"].to_numpy())
        ]
        keys = key_labels["key"].to_numpy()
        return shards.build_packets(
            chunk["piece"][0].as_py(),
            keys % np.uint64(n_chunks),
            keys,
            key_labels["label"].to_numpy(),
        )

    def has_multiple_labels(keys: np.ndarray, labels: np.ndarray) -> np.ndarray:
        by_key = pd.Series(labels).groupby(keys, sort=False)
        return (by_key.transform("min") != by_key.transform("max")).to_numpy()

    def filter_candidates(chunk: pa.Table, shared_keys: pa.Table) -> pa.Table:
        keys, sizes = get_shingles(chunk)
        is_shared = shards.is_in(keys, shards.unpack(shared_keys["keys"], np.uint64))
        private, slack = similarity.private_and_slack(is_shared, sizes)
        return pa.table(
            {"node": chunk["node"], "private": private, "slack": slack}
        ).filter(slack >= 0)

    shared_keys = shards.answers(
        chunks.applyInArrow(build_shingle_packets, shards.PACKET_SCHEMA),
        np.uint64,
        has_multiple_labels,
    )
    return chunks.cogroup(shared_keys.groupBy("piece")).applyInArrow(
        filter_candidates, "node bigint, private bigint, slack bigint"
    )
