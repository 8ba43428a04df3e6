"""Joins between a large, skewed fact table and a dimension table with one or a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tradewind.runtime import materialise, materialise_coalesced

BROADCAST_LIMIT_BYTES = 64 << 20
ROWS_PER_SALT = 2_000_000

_HASH_BUCKETS = 1 << 16

# Each hash sets one bit in each of a block's four words. Its low 24 bits select the bits; the rest select the block.
_BLOOM_MASK_EXPRS = {
    f"_word{word}": f"shiftleft(1L, int(shiftright(_hash, {6 * word}) & 63))"
    for word in range(4)
}
_KEYS_PER_BLOCK = 16
_MOST_BLOCKS = BROADCAST_LIMIT_BYTES // 64


class Dimension:
    """A dimension table with few rows per join key, materialised and sized once for reuse across joins.

    The table is broadcast if it fits the broadcast limit. Otherwise it uses a shuffle join, salting each hot key on
    the fact side in proportion to its row count.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
        rows_per_salt: int = ROWS_PER_SALT,
    ):
        self.rows = materialise_coalesced(df)
        self.keys = list(keys)
        self.rows_per_salt = rows_per_salt
        size_bytes = (
            self.rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= broadcast_limit_bytes

    def attach(
        self, facts: DataFrame, how: str = "inner", fact_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join `facts` to the dimension on its keys; `how` is inner, left, left_semi or left_anti.

        Hot key detection takes an extra pass. If `facts` is expensive, pass a cheaper source of keys as `fact_keys`.
        """
        if self.is_small:
            return facts.join(broadcast(self.rows), self.keys, how)
        hot = self._hot_buckets(facts if fact_keys is None else fact_keys)
        salted_facts, salted_dim = self._salted_sides(facts, hot, spark_partition_id())
        return salted_facts.join(
            salted_dim.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def attach_in_tasks(
        self, facts: DataFrame, tasks: int, distribute_by: Sequence[str]
    ) -> DataFrame:
        """Run an inner join in the given number of tasks, for joins with high fan-out.

        Spark sizes tasks by join input, not output. Only a few fact rows should share the same `distribute_by` values.
        """
        if self.is_small:
            return self.attach(facts.repartition(tasks, *distribute_by))
        join_keys = [*self.keys, "_salt"]
        sides = self._salted_sides(
            facts, self._hot_buckets(facts, tasks), F.hash(*distribute_by)
        )
        salted_facts, salted_dim = (
            side.repartition(tasks, *join_keys) for side in sides
        )
        return salted_facts.join(salted_dim.hint("merge"), join_keys).drop("_salt")

    def _salted_sides(
        self, facts: DataFrame, hot: DataFrame, salt_by: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the facts with a `_salt` derived from `salt_by`, and the dimension rows replicated once per salt."""

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            bucketed = df.withColumn("_bucket", self._bucket()).join(
                broadcast(hot), "_bucket", "left"
            )
            return bucketed.withColumn("_salt", salt).drop(*hot.columns)

        salts = coalesce("_salts", lit(1))
        return add_salt(facts, pmod(salt_by, salts)), add_salt(
            self.rows, explode(sequence(lit(0), salts - 1))
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(_HASH_BUCKETS))

    def _hot_buckets(self, facts: DataFrame, tasks: int = 1) -> DataFrame:
        """Return the salt count for each hash bucket that is too large for a single salt or a single task.

        Counting a fixed number of buckets instead of individual keys minimises the shuffle and bounds the result size.
        """
        counts = materialise_coalesced(
            facts.groupBy(self._bucket().alias("_bucket")).count()
        )
        total = counts.agg(F.sum("count")).first()[0] or 0
        target_rows = max(
            min(self.rows_per_salt, total // tasks + 1), 2 * total // _HASH_BUCKETS
        )
        salts = ceil(col("count") / target_rows).cast("int")
        return counts.select("_bucket", salts.alias("_salts")).filter("_salts > 1")


class _BloomFilter:
    """A Bloom filter over `count` values of `_hash`. Beyond its size cap, more values only add false positives."""

    def __init__(self, hashes: DataFrame, count: int):
        num_blocks = min(count // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
        self.block = shiftrightunsigned("_hash", 24) % num_blocks
        words = [
            expr(f"bit_or({mask})").alias(word)
            for word, mask in _BLOOM_MASK_EXPRS.items()
        ]
        self.words = materialise_coalesced(
            hashes.groupBy(self.block.alias("_block")).agg(*words)
        )

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `keys`, without a shuffle."""
        hashed = df.select("*", _hash(keys))
        words = broadcast(self.words)
        all_bits_set = expr(
            " AND ".join(
                f"({word} & {mask}) != 0" for word, mask in _BLOOM_MASK_EXPRS.items()
            )
        )
        might_contain = (self.block == col("_block")) & all_bits_set
        return tuple(
            hashed.join(words, might_contain, how).drop("_hash")
            for how in ("left_semi", "left_anti")
        )


def _hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_hash")


class SparseDimension:
    """A materialised dimension table of any size whose `keys` match only a small fraction of a stored fact table.

    Joins shuffle only the fact rows that pass a Bloom filter, relying on Spark to split hot keys. The remaining rows
    bypass the shuffle, at the cost of a second scan.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.rows = materialise(df)
        self.keys = list(keys)
        count = self.rows.count()
        self.is_empty = count == 0
        self._sieve = _BloomFilter(self.rows.select(_hash(keys)), count)

    def attach(
        self, facts: DataFrame, how: str = "inner", grouped_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join `facts` to the dimension on its keys; `how` is inner, left, left_semi or left_anti.

        If each partition of `facts` has few distinct `grouped_by` values, the result preserves that clustering.
        """
        if facts.select(*self.keys).dtypes != self.rows.select(*self.keys).dtypes:
            raise ValueError(
                "The keys must have the same types on both sides, since they are compared by hash first."
            )
        candidates, unmatched = self._sieve.split(facts, self.keys)
        joined = candidates.join(self.rows.hint("merge"), self.keys, how)
        if grouped_by:
            joined = joined.hint("rebalance", *grouped_by)
        return (
            joined
            if how in ("inner", "left_semi")
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, plus a few false positives. Only key hashes are shuffled."""
    duplicate_hashes = materialise(
        df.groupBy(_hash(keys)).count().filter("count > 1").select("_hash")
    )
    candidates, _ = _BloomFilter(duplicate_hashes, duplicate_hashes.count()).split(
        df, keys
    )
    return candidates


def anti_join_existing(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose keys are not in `existing`. Comparison is null-safe, and NaN equals NaN.

    If `incoming` is small, `existing` is scanned but not shuffled. `incoming` is read twice, so cache or materialise
    it if it is expensive to compute.
    """
    key = struct(*keys).alias("_key")
    incoming_keys = Dimension(incoming.select(key).distinct(), ["_key"])
    matched_keys = incoming_keys.attach(existing.select(key), "left_semi").distinct()
    return (
        incoming.select("*", key).join(matched_keys, "_key", "left_anti").drop("_key")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never moves a whole group into one task."""
    return Dimension(df.groupBy(*keys).agg(*aggregates), keys).attach(df)
