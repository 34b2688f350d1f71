"""Spark session setup, the shared working directory, and checkpointing with size metrics."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from blotter.schemas import quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.blotter.broadcastBytes"
TASK_ROWS_SETTING = "spark.blotter.taskRows"
PART_BYTES_SETTING = "spark.blotter.partBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_TASK_ROWS = 200_000
DEFAULT_PART_BYTES = 128 * 1024 * 1024
MIN_TASK_BYTES = 4 * 1024 * 1024
PARQUET_CODEC = "zstd"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same plans. These two settings let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with `SESSION_DEFAULTS`. The caller sets master, memory and parallelism."""
    builder = SparkSession.builder.appName("blotter")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The working folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="blotter-")
    shared_dir = shared_dir.rstrip("/")
    # Spark returns the checkpoint directory as a fully qualified URI, so compare only the paths.
    if checkpoint_dir is None or urlsplit(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for processing a group or graph in a single task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_part_bytes(spark: SparkSession) -> int:
    """Return the target size in bytes of a table's key-range partition.

    This is how much data one task sorts, and how much a lookup reads per version.
    """
    return int(spark.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_input_splits(rows: DataFrame) -> DataFrame:
    """Coalesce input splits to a few partitions per core, without a shuffle.

    Each task builds its own sketch, and a single task has to merge them all.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        max(get_shuffle_partitions(spark), 3 * spark.sparkContext.defaultParallelism)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its row count, size in bytes and any additional metrics."""

    rows: DataFrame
    count: int
    size: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is within the broadcast threshold."""
        return self.size <= get_broadcast_limit(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, or a sort-merge join hint if not."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def narrowed(
        self, transform: Callable[[DataFrame], DataFrame], size: int | None = None
    ) -> "Measured":
        """Apply a filter, projection or rename. `size` defaults to the old size, an upper bound."""
        return replace(
            self, rows=transform(self.rows), size=self.size if size is None else size
        )


def checkpoint_with_metrics(rows: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint `rows`, collecting the row count, size and `metrics` aggregates in the same pass.

    Small partitions are coalesced on read, but never to fewer tasks than there are cores.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.expr("count(1) AS _count"),
        total_bytes(rows.schema).alias("_size"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    checkpointed_df = checkpoint(observed_df)
    metric_values = dict(observation.get)
    count = metric_values.pop("_count")
    size = metric_values.pop("_size")
    n_partitions = max(
        2, rows.sparkSession.sparkContext.defaultParallelism, size // MIN_TASK_BYTES
    )
    return Measured(checkpointed_df.coalesce(n_partitions), count, size, metric_values)


def measure_size_bytes(rows: DataFrame) -> int:
    """Scan `rows` to estimate their in-memory size in bytes."""
    return rows.agg(total_bytes(rows.schema)).first()[0]


def total_bytes(fields: Iterable[StructField]) -> Column:
    """Return an aggregate that estimates the in-memory size of `fields` as a join input."""
    size_sql = " + ".join(
        _value_bytes_sql(quoted(field.name), field.dataType) for field in fields
    )
    return F.expr(f"coalesce(sum(16L + {size_sql}), 0)")


def row_bytes(fields: Iterable[StructField]) -> Column:
    """Return the per-row size estimate that `total_bytes` sums."""
    size_exprs = (
        _value_bytes_sql(quoted(field.name), field.dataType) for field in fields
    )
    return F.expr(" + ".join(["16L", *size_exprs]))


def _value_bytes_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        size_exprs = (
            _value_bytes_sql(f"{value}.{quoted(field.name)}", field.dataType, depth)
            for field in data_type
        )
        return " + ".join(["16", *size_exprs])
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_bytes_sql(f"map_entries({value})", ArrayType(entry_type), depth)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, IntegralType
    ):
        return f"24 + 8L * coalesce(array_size({value}), 0)"
    if isinstance(data_type, ArrayType):
        total, item = f"_total{depth}", f"_item{depth}"
        item_size_sql = _value_bytes_sql(item, data_type.elementType, depth + 1)
        return f"24 + coalesce(aggregate({value}, 0L, ({total}, {item}) -> {total} + {item_size_sql}), 0)"
    return "24" if isinstance(data_type, DecimalType) else "8"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    first_df, *other_dfs = dfs
    if other_dfs:
        # Spark 4.1 may plan a union as preserving its inputs' partitioning, then lose it at runtime
        # when shuffles are reused, which splits groups downstream. Adding an empty input with no
        # partitioning disables that optimization.
        other_dfs.append(first_df.sparkSession.range(0, 0, 1, 1).drop("id"))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        other_dfs,
        first_df,
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
