"""Backfill a stream from an archived table, using the same code path as live files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.runtime import PARQUET_CODEC, new_scratch_path
from blotter.sources.files import Folder
from blotter.streaming.batches import read_parquet_stream


def replay(
    archive_df: DataFrame,
    start: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay `archive_df` in up to `deliveries` batches of files, calling `start` after each.

    The query must stop once it has processed the available data. Each restart resumes from its
    checkpoint.
    """
    spark = archive_df.sparkSession
    scratch_dir = Folder(spark, new_scratch_path(spark, "replay"))
    input_path = f"{scratch_dir.path}/inbox"
    batched_df = archive_df.withColumn(
        "delivery", F.monotonically_increasing_id() % deliveries
    )
    writer = batched_df.write.partitionBy("delivery")
    writer.parquet(f"{scratch_dir.path}/waiting", compression=PARQUET_CODEC)
    staged_paths = scratch_dir.find("waiting/delivery=*")
    if not staged_paths:
        # Stage one empty batch so that the stream still publishes its tables.
        staged_paths = ["empty"]
        archive_df.write.parquet(f"{scratch_dir.path}/empty")

    scratch_dir.make_folder("inbox")
    stream_df = read_parquet_stream(spark, input_path, archive_df.schema)
    for i, staged_path in enumerate(staged_paths):
        scratch_dir.move(staged_path, f"inbox/{i}")
        start(stream_df).awaitTermination()
