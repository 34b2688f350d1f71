"""Streams that upsert records into the raw store and incrementally update downstream tables.

The store serves as the stream's state: it tracks when each field's value arrived, so a late record
fills missing values without overwriting newer ones. It is published last, making it the batch's
commit point. Each stream must be the store's only writer, so run only one per warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import day_of
from blotter.operators.cleaning import clean_reports
from blotter.operators.polygons import PolygonIndex
from blotter.plans.enrichment import patch_incidents
from blotter.plans.store import UpsertResult
from blotter.plans.warehouse import Warehouse
from blotter.runtime import union_all
from blotter.streaming.batches import merge_into_totals, start_foreach_batch

DAILY_COUNTS = "daily_category_counts"

UpsertHandler = Callable[[Warehouse, UpsertResult], None]


def start_upserts(
    records_df: DataFrame,
    warehouse: Warehouse,
    *handlers: UpsertHandler,
    interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the raw store, calling each handler before committing."""
    store = warehouse.store

    def process_batch(batch_df: DataFrame, label: str) -> None:
        upsert = store.stage_upsert(batch_df, out_of_order=True, label=label)
        for handler in handlers:
            handler(warehouse, upsert)
        store.publish(upsert)

    checkpoint_path = warehouse.stream_checkpoint("upserts")
    return start_foreach_batch(
        records_df, checkpoint_path, process_batch, store.table, interval
    )


def make_incident_handler(index: PolygonIndex) -> UpsertHandler:
    """Return an idempotent upsert handler that updates the clean and enriched tables."""
    return lambda warehouse, upsert: patch_incidents(warehouse, upsert, index)


def follow_daily_counts(warehouse: Warehouse, upsert: UpsertResult) -> None:
    """Update clean report counts per day and category, retracting the rows an upsert replaces."""
    counts_table = warehouse.table(DAILY_COUNTS)
    label = upsert.version.label
    if counts_table.has_label(label):
        return
    signed_reports = [(upsert.after, 1), (upsert.before, -1)]
    if not counts_table.exists():
        signed_reports.append((warehouse.store.read(), 1))
    deltas_df = union_all(
        clean_reports(reports_df).select(
            day_of("offense_date").alias("offense_day"),
            "crime_against_category",
            F.lit(sign).alias("n"),
        )
        for reports_df, sign in signed_reports
    )
    merge_into_totals(
        counts_table, deltas_df, ["offense_day", "crime_against_category"], label
    )
