"""Range partitioning into key ranges of roughly equal size in bytes.

`repartitionByRange` evaluates its whole input twice, the first time only to choose the bounds.
When the keys and their sizes are already available, the bounds can be computed from those instead.
"""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_RANGE = 300
_MAX_SAMPLES = 1_000_000


def compute_range_bounds(
    key_sizes: DataFrame, key: str, total: int, n_ranges: int
) -> list:
    """Return the inclusive upper bound of every range except the last.

    `key_sizes` holds the `key` column and a `size` in bytes, and the sizes sum to at most `total`.
    A key is never split across ranges, so there may be fewer than `n_ranges` ranges.
    """
    if n_ranges == 1:
        return []
    # Sample about one key per `bytes_per_sample` bytes, each representing that many bytes.
    bytes_per_sample = max(1, total // min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES))
    is_sampled = F.col(key).isNotNull() & (
        F.pmod(F.xxhash64(key), F.lit(bytes_per_sample)) < F.col("size")
    )
    samples = sorted(key_sizes.filter(is_sampled).select(key, "size").collect())
    if not samples:
        return []
    cumulative_bytes = list(
        accumulate(max(size, bytes_per_sample) for _, size in samples)
    )
    bound_indices = (
        bisect_left(cumulative_bytes, cumulative_bytes[-1] * i // n_ranges)
        for i in range(1, n_ranges)
    )
    return sorted({samples[index][0] for index in bound_indices})


def with_range_id(df: DataFrame, key: str, bounds: list) -> DataFrame:
    """Add `_range`: the number of ascending `bounds` less than `key`, or 0 for a null key."""
    bounds_array = F.lit(bounds)
    range_id = F.col("_range")
    df = df.withColumn("_range", F.lit(0))
    # Binary search with one projection per step, which Spark compiles together with the scan.
    for power in reversed(range(len(bounds).bit_length())):
        candidate_id = range_id + 2**power
        exceeds_bound = F.get(bounds_array, candidate_id - 1) < F.col(key)
        df = df.withColumn(
            "_range", F.when(exceeds_bound, candidate_id).otherwise(range_id)
        )
    return df
