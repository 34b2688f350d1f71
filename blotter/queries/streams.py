"""Streaming queries. Each replays a full input table and returns the final output table."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.zones import build_zone_index
from blotter.plans.warehouse import Warehouse
from blotter.schemas import INCIDENT_COLUMNS, STORED_FIELDS
from blotter.sources.inputs import (
    load_with_merged_schema,
    load_repartitioned,
    load_table,
)
from blotter.streaming import arrivals, bursts, landing, reports
from blotter.streaming.replay import replay


def stream_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the raw store, upserting late and out-of-order records as well."""
    warehouse = Warehouse.scratch(
        spark, load_with_merged_schema(spark, data_dir, "raw_store")
    )
    replay(
        _load_feed(spark, data_dir),
        lambda stream: reports.start_upserts(stream, warehouse),
    )
    return warehouse.store.read().select(*STORED_FIELDS, "last_seq")


def stream_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the enriched table as amendments complete, relocate or invalidate reports."""
    warehouse = Warehouse.scratch(spark)
    handler = reports.make_incident_handler(
        build_zone_index(load_table(spark, data_dir, "zones"))
    )
    replay(
        _load_feed(spark, data_dir),
        lambda stream: reports.start_upserts(stream, warehouse, handler),
    )
    return warehouse.enriched.read().selectExpr(
        *INCIDENT_COLUMNS, "index_right AS zone_id", "cra_nam", "neighbo"
    )


def stream_daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts per category, retracting a report's old count when it is amended."""
    warehouse = Warehouse.scratch(spark)
    replay(
        _load_feed(spark, data_dir),
        lambda stream: reports.start_upserts(
            stream, warehouse, reports.follow_daily_counts
        ),
    )
    return warehouse.table(reports.DAILY_COUNTS).read()


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, emitting each record once no matter how late its duplicates arrive."""
    warehouse = Warehouse.scratch(spark)
    replay(
        _load_feed(spark, data_dir),
        lambda stream: arrivals.start_distinct_records(stream, warehouse),
    )
    return warehouse.table(arrivals.DISTINCT_RECORDS).read()


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between each record's filing and arrival, by day."""
    warehouse = Warehouse.scratch(spark)
    feed_df = _load_feed(spark, data_dir).select(
        "arrival_seq", "received_at", "report_date_time"
    )
    replay(feed_df, lambda stream: arrivals.start_lateness(stream, warehouse))
    return warehouse.table(arrivals.LATENESS).read()


def stream_zone_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records per zone over a 24-hour window that slides every six hours."""
    warehouse = Warehouse.scratch(spark)
    zone_index = build_zone_index(load_table(spark, data_dir, "zones"))
    feed_df = _load_feed(spark, data_dir).select(
        "arrival_seq", "received_at", "offense_category", "longitude", "latitude"
    )
    replay(
        feed_df, lambda stream: arrivals.start_zone_flow(stream, warehouse, zone_index)
    )
    return warehouse.table(arrivals.ZONE_FLOW).read()


def stream_address_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of offenses on the same street block as records arrive."""
    warehouse = Warehouse.scratch(spark)
    feed_df = _load_feed(spark, data_dir).select(
        "report_number", "offense_date", "block_address"
    )
    replay(feed_df, lambda stream: bursts.start_bursts(stream, warehouse))
    return bursts.burst_table(warehouse).read().drop("slot")


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded pages, quarantined pages and records per feed day as pages land."""
    warehouse = Warehouse.scratch(spark)
    pages_df = load_repartitioned(spark, data_dir, "feed_pages")
    replay(pages_df, lambda stream: landing.start_decoding(stream, warehouse))
    return landing.landing_summary(warehouse)


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "feed_records")
