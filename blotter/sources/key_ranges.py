"""Range-partitioned Parquet directories with per-file min/max statistics for data skipping."""

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.skew import aggregate_few_groups
from blotter.runtime import MIN_TASK_BYTES, PARQUET_CODEC, get_part_bytes
from blotter.schemas import quoted
from blotter.sources.files import Folder

_RANGES_FILE = "_ranges.json"


def estimate_range_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the number of range partitions, each sorted by one task, for `size_bytes` of data.

    Pass the in-memory size. On-disk size is unreliable, as Parquet may compress data 10x or 1000x.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return max(1, parallelism, math.ceil(size_bytes / get_part_bytes(spark)))


def write_ranges(rows: DataFrame, column: str, n_files: int, path: str) -> None:
    """Write `rows` sorted by a string or integer `column` and record each file's key range."""
    # Salt with a row hash so that a heavily skewed key can be split across partitions.
    row_hash = F.xxhash64(
        *(quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    sorted_df = rows.repartitionByRange(n_files, column, row_hash).sortWithinPartitions(
        column
    )
    sorted_df.write.parquet(path, compression=PARQUET_CODEC)
    note_ranges(rows.sparkSession, column, path)


def note_ranges(spark: SparkSession, column: str, path: str) -> None:
    """Record the min and max of `column` for each file at `path`, for `find_files_for_keys`."""
    values = spark.read.parquet(path).select(
        "_metadata.file_name", F.col(column).alias("value")
    )
    ranges = aggregate_few_groups(values, "file_name", F.min("value"), F.max("value"))
    Folder(spark, path).write_text(_RANGES_FILE, json.dumps(ranges.dropna().collect()))


def find_files_for_keys(keys: DataFrame, paths: Sequence[str]) -> dict[str, list[str]]:
    """Map each `write_ranges` directory to the files whose range covers any lookup key.

    The lookup keys are read from the first column of `keys`.
    """
    files_by_path: dict[str, list[str]] = {path: [] for path in paths}
    ranges = [
        (path, *file_stats)
        for path in paths
        for file_stats in json.loads(
            Folder(keys.sparkSession, path).read_text(_RANGES_FILE)
        )
    ]
    if not ranges:
        return files_by_path
    directories, file_names, min_keys, max_keys = np.array(ranges, object).T

    # Nested so that it is pickled by value and executors do not need the package installed.
    def find_matching_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        has_match = np.zeros(len(min_keys), bool)
        for batch in batches:
            sorted_keys = np.array(batch[0].drop_null().sort().to_pylist(), object)
            has_match |= sorted_keys.searchsorted(min_keys) < sorted_keys.searchsorted(
                max_keys, "right"
            )
        yield pa.record_batch({"file": np.flatnonzero(has_match)})

    for (index,) in (
        keys.mapInArrow(find_matching_files, "file long").distinct().collect()
    ):
        files_by_path[directories[index]].append(
            f"{directories[index]}/{file_names[index]}"
        )
    return files_by_path
