"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.runtime import checkpoint_with_metrics
from blotter.sources.files import Folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Spark's default batch sizes assume short rows. These limit long-text batches to a few megabytes.
LONG_TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 64 << 20
_TASK_BYTES = 256 << 10


def configure_for_long_texts(spark: SparkSession) -> None:
    """Apply `LONG_TEXT_SETTINGS` to the session without overriding values that are already set."""
    for key, value in LONG_TEXT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Configure the session for long texts and read a corpus table.

    A single small file would be processed by one task, so it is repartitioned across the cores.
    """
    configure_for_long_texts(spark)
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) != 1:
        return df
    size_bytes = Folder(spark, f"{data_dir}/{name}.parquet").size()
    n_partitions = min(spark.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else df
    )


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return checkpoint_with_metrics(df).rows
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def isolate_columns(
    df: DataFrame, *required: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Rename all but the `required` columns to avoid collisions with intermediate columns.

    Also returns `restore(result, *output_cols)`, which selects the original columns under their
    original names, followed by `output_cols`.
    """
    aliases = [
        name.lower() if name.lower() in required else f"_aside_{i}"
        for i, name in enumerate(df.columns)
    ]

    def restore(result: DataFrame, *output_cols: str) -> DataFrame:
        renames = zip(aliases, df.columns)
        restored = [
            F.col(new).alias(old)
            for new, old in renames
            if old.lower() not in output_cols
        ]
        return result.select(*restored, *output_cols)

    return df.toDF(*aliases), restore


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a non-null join key shared only by rows with the same id and text."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat_ws(":", doc_id, text_or_empty()))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of `text`."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def split_non_empty(text: Column, separator: str = WHITESPACE_PATTERN) -> Column:
    """Split `text` on the `separator` regex and drop empty tokens."""
    return F.array_remove(F.split(text, separator), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def strided_range(stop: Column, stride: int = 1) -> Column:
    """Return `range(0, stop, stride)` as an array column, which may be empty."""
    numbers = F.sequence(F.lit(0), stop - 1, F.lit(stride))
    return F.when(stop > 0, numbers).otherwise(F.array())
