"""Build the shingle set of each distinct text, sorted by ascending document frequency.

A corpus has about as many shingles as words, so shuffling one row per shingle is too expensive.
Instead, texts are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its
shingle counts and emits one packed list per counting bucket, and each bucket returns the totals
for shingles that occur more than once. Even a shingle present in every text therefore produces
only one entry per block. Blocks and buckets depend only on content, so task retries are
deterministic.

Shingles are identified by a 64-bit hash, and their counters are keyed by bucket plus 32 more bits
of that hash. A counter collision only overestimates frequency, which affects the sort order but
not the results.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_words,
    rolling_hashes,
)
from blotter.llm.frames import digest, text_or_empty

# Target bytes of text per block and per counting bucket. These bound per-task memory.
_BLOCK_BYTES = 3 << 20
_BUCKET_BYTES = 6 << 20
_GROUPS_PER_CORE = 8

_COUNTS_SCHEMA = "block long, bucket long, counters array<int>, counts array<long>"
_SETS_SCHEMA = "node binary, size long, typicality long, shared array<long>"


def build_ordered_shingle_sets(
    docs: DataFrame, text_bytes: int, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text in `docs`, given the total text size `text_bytes`.

    `node` is the text's digest and `size` is its distinct shingle count. `shared` lists, in global
    frequency order, the shingles that may occur in another text. It is empty if there are too few
    to reach `threshold`. `typicality` is highest for the most representative text in a cluster of
    near-duplicates.
    """
    min_groups = _GROUPS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(min_groups, text_bytes // _BLOCK_BYTES)
    n_buckets = max(min_groups, text_bytes // _BUCKET_BYTES)

    def group_by_block():
        texts = docs.select(
            digest(text_or_empty()).alias("node"), text_or_empty().alias("text")
        )
        deduplicated = texts.mapInArrow(_deduplicate_partition, texts.schema)
        block_id = F.pmod(F.xxhash64("node"), F.lit(n_blocks))
        return deduplicated.withColumn("block", block_id).groupBy("block")

    partial_counts = group_by_block().applyInArrow(
        lambda block: _count_shingles(block, shingle_words, n_buckets), _COUNTS_SCHEMA
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _sum_repeated_counts, _COUNTS_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(
            lambda block, counts: _order(
                block, counts, shingle_words, n_buckets, threshold
            ),
            _SETS_SCHEMA,
        )
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a partition so that a heavily duplicated one cannot skew a block."""
    seen: set[bytes] = set()
    for batch in batches:
        indices = {node: index for index, node in enumerate(batch["node"].to_pylist())}
        yield batch.take(
            pa.array([indices[node] for node in indices.keys() - seen], pa.int64())
        )
        seen.update(indices)


def _shingles(
    block: pa.Table, shingle_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct digests, each text's distinct shingles, and each shingle's text index."""
    nodes = block["node"].unique()
    texts = block["text"].take(pc.index_in(nodes, block["node"])).combine_chunks()
    words = split_words(pc.ascii_lower(texts))

    # Zero-pad each text so that a non-empty one shorter than `shingle_words` yields one shingle.
    offsets = lengths_to_offsets(words.counts + shingle_words - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, np.sign(words.counts))
    shingles = rolling_hashes(padded, shingle_words)[
        concat_ranges(offsets[:-1], counts)
    ].view(np.int64)

    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    text_indices = np.repeat(np.arange(len(nodes)), counts)
    distinct_indices = find_run_starts(text_indices, shingles)
    return nodes, shingles[distinct_indices], text_indices[distinct_indices]


def _counter_key(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket id into the high 32 bits and its counter id into the low 32 bits."""
    return (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF


def _pack_counts(
    blocks: np.ndarray, counter_keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    starts = find_run_starts(blocks, counter_keys >> 32)
    lengths = np.diff(starts, append=len(counter_keys))
    return pa.table(
        {
            "block": blocks[starts],
            "bucket": counter_keys[starts] >> 32,
            "counters": to_list_array(counter_keys.astype(np.int32), lengths),
            "counts": to_list_array(counts, lengths),
        }
    )


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counter_ids, lengths = flatten_lists(packed["counters"])
    blocks, buckets = (
        np.repeat(packed[name].to_numpy(), lengths) for name in ("block", "bucket")
    )
    return (
        blocks,
        buckets << 32 | counter_ids.view(np.uint32),
        flatten_lists(packed["counts"])[0],
    )


def _count_shingles(block: pa.Table, shingle_words: int, n_buckets: int) -> pa.Table:
    _, shingles, _ = _shingles(block, shingle_words)
    counter_keys, counts = np.unique(
        _counter_key(shingles, n_buckets), return_counts=True
    )
    return _pack_counts(
        np.full(len(counter_keys), block["block"][0].as_py()), counter_keys, counts
    )


def _sum_repeated_counts(bucket: pa.Table) -> pa.Table:
    blocks, counter_keys, counts = _unpack_counts(bucket)
    codes, _ = pd.factorize(counter_keys)
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    is_repeated = totals > 1
    return _pack_counts(
        blocks[is_repeated], counter_keys[is_repeated], totals[is_repeated]
    )


def _order(
    block: pa.Table,
    global_counts: pa.Table,
    shingle_words: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    nodes, shingles, text_indices = _shingles(block, shingle_words)
    _, counter_keys, totals = _unpack_counts(global_counts)
    key_indices = pd.Index(counter_keys).get_indexer(_counter_key(shingles, n_buckets))

    sizes = np.bincount(text_indices, minlength=len(nodes))
    n_shared = np.bincount(text_indices[key_indices >= 0], minlength=len(nodes))
    n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0
    mask = (key_indices >= 0) & (n_shared[text_indices] > 0)
    shingles = shingles[mask]
    text_indices = text_indices[mask]
    counts = totals[key_indices[mask]]
    order = np.lexsort((shingles, counts, text_indices))

    # Shingles common to a near-duplicate cluster all have a frequency close to the cluster size.
    median = counts[order][
        (lengths_to_offsets(n_shared)[:-1] + n_shared // 2)[text_indices]
    ]
    is_typical = (2 * counts > median) & (counts < 2 * median)
    n_typical = np.bincount(text_indices[is_typical], minlength=len(nodes))
    return pa.table(
        {
            "node": nodes,
            "size": sizes,
            "typicality": n_typical - (sizes - n_typical),
            "shared": to_list_array(shingles[order], n_shared),
        }
    )
