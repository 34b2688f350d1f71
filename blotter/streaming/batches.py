"""Shared streaming utilities: a Parquet file source and exactly-once micro-batch processing.

Streams accept arbitrarily late records, so none uses a watermark. Spark may redeliver a batch
after a failure; each table version stores its batch label so that retries are idempotent.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.runtime import is_local, union_all
from blotter.sources.published import Table

MAX_BATCH_BYTES = 64 * 1024**3

# Without a watermark, state is never evicted, so store it on disk instead of the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
        .parquet(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, str], None],
    commit_table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each uncommitted micro-batch and its label.

    A batch is committed once `commit_table`, which must be written last, has its label.

    With an `interval` such as "1 minute", the query keeps running. Otherwise it processes the
    available data and stops; restarting with the same `checkpoint_path` resumes from there.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint produces distinct labels.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id[:8]}.{batch_id}"
        if commit_table.has_label(label):
            # Spark commits a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(handle_batch)
            .start()
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any config keys the session has not set."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each partition is a state store that is committed with every batch, even when empty.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would send all copies of a row to one task. An aggregation combines them
    before the shuffle, and a row is new while only one batch timestamp has been seen for it.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def merge_into_totals(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    label: str,
    agg_funcs: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Merge a batch's metrics into a table of running totals, dropping groups whose `n` is 0.

    Non-key columns are summed unless `agg_funcs` maps them to another aggregate function.
    """
    agg_exprs = (
        (agg_funcs or {}).get(name, F.sum)(name).alias(name)
        for name in batch_df.columns
        if name not in keys
    )
    dfs = [table.read(), batch_df] if table.exists() else [batch_df]
    table.replace(union_all(dfs).groupBy(*keys).agg(*agg_exprs).filter("n <> 0"), label)
