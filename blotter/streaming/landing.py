"""Decode incoming JSON pages and quarantine invalid ones without failing the stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.pages import check_pages, decode_records, parse_pages
from blotter.plans.warehouse import Warehouse
from blotter.runtime import run_concurrently, union_all
from blotter.schemas import OTHER_FIELDS, REPORT_KEY, STORED_FIELDS
from blotter.sources.published import APPEND
from blotter.streaming.batches import start_foreach_batch

RECORDS = "landed_records"
QUARANTINE = "quarantined_pages"
PAGE_LOG = "page_log"


def start_decoding(
    pages_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append records from valid pages, quarantine invalid pages in full, and log every page."""
    tables = {name: warehouse.table(name) for name in (RECORDS, QUARANTINE, PAGE_LOG)}

    def process_batch(batch_df: DataFrame, label: str) -> None:
        outputs = {
            RECORDS: decode_records(
                parse_pages(batch_df), (*STORED_FIELDS, OTHER_FIELDS)
            ),
            QUARANTINE: check_pages(batch_df)
            .filter("fault IS NOT NULL")
            .drop("n_records"),
            PAGE_LOG: batch_df.drop("body"),
        }
        pending = [name for name in tables if not tables[name].has_label(label)]
        writes = (
            partial(tables[name].stage_rows, outputs[name], APPEND, label)
            for name in pending
        )
        for name, version in zip(
            pending, run_concurrently(warehouse.spark, *writes), strict=True
        ):
            tables[name].publish(tables[name].folded(version))

    checkpoint_path = warehouse.stream_checkpoint(RECORDS)
    return start_foreach_batch(
        pages_df, checkpoint_path, process_batch, tables[PAGE_LOG], interval
    )


def landing_summary(warehouse: Warehouse) -> DataFrame:
    """Return counts of ingested pages, records and reports per feed day."""
    report_counts_df = (
        warehouse.table(RECORDS)
        .read()
        .groupBy("feed_day", REPORT_KEY)
        .agg(F.count("*").alias("n"))
    )
    pages_df = warehouse.table(PAGE_LOG).read().select("feed_day", "page_id")
    quarantined_df = warehouse.table(QUARANTINE).read().select("feed_day", "fault")
    return (
        union_all([pages_df, quarantined_df, report_counts_df])
        .groupBy("feed_day")
        .agg(
            F.expr("count(page_id) - count(fault) AS good_pages"),
            F.expr("count(fault) AS bad_pages"),
            F.expr("coalesce(sum(n), 0) AS n_records"),
            F.expr(
                f"coalesce(sum(n) FILTER (WHERE {REPORT_KEY} IS NULL), 0) AS without_key"
            ),
            F.expr(f"count({REPORT_KEY}) AS n_reports"),
        )
    )
