"""Load the input tables, each stored as a Parquet file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import TABLE_SCHEMAS, require_columns
from blotter.sources.files import Folder

# `_SPLIT_BYTES` is Spark's minimum split size. `_TASK_BYTES` is the smallest input that justifies
# the overhead of a task for CPU-intensive work.
_SPLIT_BYTES = 4 * 1024 * 1024
_TASK_BYTES = 128 * 1024


def load_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema.

    Declared columns missing from the files are read as null, or raise an error if `required`.
    """
    path = f"{data_dir}/{name}.parquet"
    if required:
        require_columns(spark.read.parquet(path), required, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with `load_table` for CPU-intensive work such as JSON parsing.

    The table is repartitioned if it has so few input splits that most cores would be idle.
    """
    df = load_table(spark, data_dir, name)
    size_bytes = Folder(spark, f"{data_dir}/{name}.parquet").size()
    n_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES)
    n_splits = size_bytes // _SPLIT_BYTES + 1
    return df.repartition(n_tasks) if n_tasks > 2 * n_splits else df


def load_with_merged_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that has no declared schema by merging the schemas of its files."""
    return spark.read.option("mergeSchema", True).parquet(f"{data_dir}/{name}.parquet")
