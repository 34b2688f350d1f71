"""Joins and aggregations that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.runtime import (
    Measured,
    get_broadcast_limit,
    coalesce_input_splits,
    checkpoint_with_metrics,
    get_shuffle_partitions,
    get_task_row_limit,
)
from blotter.schemas import quoted

# A frequent-items sketch that tracks n keys has an error of at most 3.5 / n of the row count.
_TRACKED_KEYS = 4096
_MAX_TRACKED_KEYS = 1_000_000
# A Bloom filter with 32 keys per eight-word block has a false positive rate below 1%.
_BLOOM_BLOCK_KEYS = 32
_BLOOM_BLOCK_WORDS = 8
_BLOOM_BLOCK_BYTES = 24 + 8 * _BLOOM_BLOCK_WORDS


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to a lookup of unknown size: a broadcast join if it is small, otherwise salted.

    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if isinstance(lookup, DataFrame):
        lookup = checkpoint_with_metrics(lookup)
    if lookup.is_small:
        return facts.join(lookup.join_side, list(keys), how)
    return salted_join(facts, lookup.rows, keys, how)


def semi_join(df: DataFrame, lookup: Measured, keys: Sequence[str]) -> DataFrame:
    """Semi join a wide DataFrame to a `lookup` that matches few of its rows.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled for the exact join.
    """
    key_types_match = all(
        df.schema[k].dataType == lookup.rows.schema[k].dataType for k in keys
    )
    if lookup.is_small or not key_types_match:
        return df.join(lookup.join_side, list(keys), "left_semi")

    max_blocks = get_broadcast_limit(df.sparkSession) // _BLOOM_BLOCK_BYTES
    n_blocks = max(1, min(lookup.count // _BLOOM_BLOCK_KEYS, max_blocks))
    block = F.pmod(F.hash(*keys), F.lit(n_blocks))
    digest = F.xxhash64(*keys)
    masks = {
        f"_word_{i}": F.expr(f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))")
        for i in range(_BLOOM_BLOCK_WORDS)
    }
    hashes = (block.alias("_block"), digest.alias("_digest"))
    blocks = lookup.rows.select(*hashes).repartition("_block").groupBy("_block")
    bloom = blocks.agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    might_contain = F.least(
        *(mask.bitwiseAND(F.col(word)) != 0 for word, mask in masks.items())
    )
    candidates = (
        df.select("*", *hashes).join(F.broadcast(bloom), "_block").filter(might_contain)
    )
    # Use an inner join because Spark would push a semi join below the Bloom filter.
    distinct_keys = lookup.rows.select(*keys).distinct().hint("merge")
    return candidates.drop("_block", "_digest", *masks).join(distinct_keys, list(keys))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread their rows across partitions.

    Only rows that match a hot key on the other side are replicated. Inner joins salt the hot keys
    of both sides; other join types salt only those of the left side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot keep unmatched right rows: {how!r}")
    if [left.schema[key].dataType for key in keys] != [
        right.schema[key].dataType for key in keys
    ]:
        raise TypeError(f"both sides must have the same types in {', '.join(keys)}")

    join_keys = list(keys)
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(right, keys) if how == "inner" else []
    salt_factor = get_shuffle_partitions(left.sparkSession)
    if left_hot_keys and right_hot_keys:
        salt_factor = round(salt_factor**0.5)
    if left_hot_keys:
        left, right = _salt_join_sides(
            left, right, keys, left_hot_keys, salt_factor, "_left_salt"
        )
        join_keys.append("_left_salt")
    if right_hot_keys:
        right, left = _salt_join_sides(
            right, left, keys, right_hot_keys, salt_factor, "_right_salt"
        )
        join_keys.append("_right_salt")
    return left.join(right.hint("merge"), join_keys, how).drop(
        "_left_salt", "_right_salt"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys whose row count exceeds half an average shuffle partition.

    There are at most two per shuffle partition, and a frequent-items sketch finds them in one pass.
    """
    max_hot_keys = min(2 * get_shuffle_partitions(df.sparkSession), _MAX_TRACKED_KEYS)
    max_tracked = min(max(8 * max_hot_keys, _TRACKED_KEYS), _MAX_TRACKED_KEYS)
    total, top_keys = (
        coalesce_input_splits(df.select(F.xxhash64(*keys).alias("key")))
        .selectExpr("count(1)", f"approx_top_k(key, {max_hot_keys}, {max_tracked})")
        .first()
    )
    return [
        key
        for key, count in top_keys or ()
        if count > 1 and count * max_hot_keys > total
    ]


def with_shard(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `shard` and `n_shards` to split each group of distinct rows into task-sized shards."""
    row_limit = get_task_row_limit(df.sparkSession)
    shard_counts = df.groupBy(*keys).agg(
        F.expr(f"int(ceil(count(1) / {row_limit})) AS _n_shards")
    )
    n_shards = F.coalesce("_n_shards", F.lit(1))
    shard = F.pmod(F.hash(*df.columns), n_shards)
    joined = lookup_join(df, shard_counts.filter("_n_shards > 1"), keys, "left")
    return joined.select(*df.columns, shard.alias("shard"), n_shards.alias("n_shards"))


def aggregate_few_groups(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Run `groupBy(key).agg(...)` on a low-cardinality key, with one buffer per group in each task.

    Spark sorts a task's entire input to aggregate strings. Adding `collect_set` on the key switches
    it to object hash aggregation, which sorts only the rows after a task's 128th group.
    """
    collected_key = F.get(F.collect_set(key), 0).alias(key)
    return (
        df.groupBy(F.col(key).alias("_group"))
        .agg(collected_key, *aggregates)
        .drop("_group")
    )


def group_size_upper_bound(keys: Sequence[str]) -> Column:
    """Return an aggregate that bounds the largest group size for `keys` without a shuffle."""
    top_k = (
        f"approx_top_k(xxhash64({', '.join(map(quoted, keys))}), 1, {_TRACKED_KEYS})"
    )
    return F.expr(
        f"coalesce(get({top_k}, 0).count, 0) + ceil(3.5d * count(1) / {_TRACKED_KEYS})"
    )


def _salt_join_sides(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: list[int],
    salt_factor: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    # Derive the salt from row content only, so a retried task sends each row to the same partition.
    hashable_cols = [
        quoted(name) for name, dtype in skewed.dtypes if "map<" not in dtype
    ]
    n_salts = F.when(F.xxhash64(*keys).isin(hot_keys), salt_factor).otherwise(1)
    return (
        skewed.withColumn(salt_col, F.pmod(F.hash(*hashable_cols), n_salts)),
        other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )
