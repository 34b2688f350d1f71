"""Stratified sharding: equal row counts per shard, each with the corpus's source distribution.

Rows are shuffled by a seeded hash and ranked within their source. Row `r` of a source with `n`
rows gets the fractional rank `(r + phase) / n`. Sorting by it interleaves the sources evenly, so
any contiguous range matches the source distribution. The sorted rows are then split into equal
ranges. Each source has its own seeded phase; without it, all tiny sources would land in the
middle shard.

Neither ranking sorts a whole source or the corpus in one task: rows are numbered within blocks,
then offset by a prefix sum of the block sizes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.frames import isolate_columns, checkpoint_and_free_shuffles
from blotter.runtime import get_shuffle_partitions, get_task_row_limit

# Caps the table of block sizes, because it is summed in a single task and broadcast.
_MAX_BLOCKS = 1 << 20


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's `shard` and `slot`, its consecutive zero-based position within the shard.

    Shard row counts differ by at most one. Assignments depend on `doc_id`, `source` and the seed,
    not on input partitioning. A null source is treated as a separate source. Rows with null or
    duplicate ids each get a slot, ordered by a hash of their other columns. There are no
    constraints on the text. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    df, restore = isolate_columns(docs, "doc_id", "source")
    spark, n_rows = df.sparkSession, df.count()
    n_blocks = min(
        _MAX_BLOCKS,
        max(8 * get_shuffle_partitions(spark), n_rows // get_task_row_limit(spark)),
    )

    shuffle_key = _hash_to_unit_interval(F.xxhash64(F.lit(seed), "doc_id"))
    keyed = df.withColumns(
        {
            "stratum": F.to_json(F.struct("source")),
            "draw": shuffle_key,
            "block": F.floor(shuffle_key * n_blocks),
            "content": F.xxhash64(
                *(name for name, dtype in df.dtypes if "map<" not in dtype)
            ),
        }
    )
    blocks = checkpoint_and_free_shuffles(_block_offsets(keyed))
    block_window = Window.partitionBy("stratum", "block").orderBy(
        "draw", "doc_id", "content"
    )
    ranked = keyed.join(blocks, ["stratum", "block"]).withColumn(
        "rank", F.col("first_rank") + F.row_number().over(block_window) - 1
    )

    bucket_window = Window.partitionBy("stretch").orderBy("fraction", "stratum", "rank")
    sharded = (
        _with_fraction(ranked, seed, n_blocks)
        .join(F.broadcast(_bucket_offsets(blocks, seed, n_blocks)), "stretch")
        .withColumn(
            "place", F.col("first_place") + F.row_number().over(bucket_window) - 1
        )
        .withColumn("shard", F.expr(f"int(place * {n_shards} div {max(n_rows, 1)}L)"))
        .withColumn(
            "slot",
            F.expr(f"place - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}"),
        )
    )
    return restore(sharded, "shard", "slot")


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write a new Parquet directory per shard. Reading its files by name gives slot order."""
    sharded = assign_shards(docs, n_shards, seed)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 12) / float(1 << 52)


def _block_offsets(keyed: DataFrame) -> DataFrame:
    source_window = Window.partitionBy("stratum")
    sizes = keyed.groupBy("stratum", "block").agg(F.count("*").alias("n_in_block"))
    return sizes.withColumns(
        {
            "first_rank": F.sum("n_in_block").over(source_window.orderBy("block"))
            - F.col("n_in_block"),
            "n_in_source": F.sum("n_in_block").over(source_window),
        }
    )


def _with_fraction(ranked: DataFrame, seed: int, n_buckets: int) -> DataFrame:
    fraction = (
        F.col("rank") + _hash_to_unit_interval(F.xxhash64(F.lit(seed), "stratum"))
    ) / F.col("n_in_source")
    return ranked.withColumns(
        {"fraction": fraction, "stretch": F.floor(fraction * n_buckets)}
    )


def _bucket_offsets(blocks: DataFrame, seed: int, n_buckets: int) -> DataFrame:
    """Compute each fractional-rank bucket's offset from block sizes, without reading documents."""
    ranks = blocks.withColumn(
        "rank", F.expr("explode(sequence(first_rank, first_rank + n_in_block - 1))")
    )
    sizes = _with_fraction(ranks, seed, n_buckets).groupBy("stretch").count()
    start_offset = F.sum("count").over(Window.orderBy("stretch")) - F.col("count")
    return sizes.select("stretch", start_offset.alias("first_place"))
