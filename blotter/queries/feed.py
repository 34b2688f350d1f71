"""Queries on the source feed: its pages, its records and how they merge into the raw store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, feed, merge, pages
from blotter.plans.reports import describe_table, log_metrics
from blotter.queries.defaults import AS_OF
from blotter.schemas import REPORT_FIELDS, STORED_FIELDS
from blotter.sources.inputs import (
    load_with_merged_schema,
    load_repartitioned,
    load_table,
)
from blotter.sources.paged_feed import PAGE_SIZE


def feed_page_decode(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Decode landed pages into one row per record, up to each fetch's first gap or empty page."""
    pages_df = load_repartitioned(spark, data_dir, "feed_pages")
    fetches = pages.Fetches(pages.filter_by_feed_day(pages_df, first_day, last_day))
    fault_counts_df = fetches.bad_pages().groupBy("fault").count()
    counts_by_fault = F.expr(
        "map_from_entries(collect_list(struct(fault, count))) AS by_fault"
    )
    log_metrics("pages that are not good", fault_counts_df.agg(counts_by_fault))
    return fetches.records(REPORT_FIELDS)


def feed_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated fetch is complete and where it must resume."""
    return pages.Fetches(
        load_repartitioned(spark, data_dir, "feed_pages"), decode=False
    ).audit()


def bad_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed responses that cannot be decoded, with the failure reason for each."""
    return pages.bad_pages(
        pages.check_pages(load_repartitioned(spark, data_dir, "feed_pages"))
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each source field appeared and how often it was null or not a string."""
    return pages.detect_schema_drift(load_repartitioned(spark, data_dir, "feed_pages"))


def feed_day_paging(
    spark: SparkSession,
    data_dir: str,
    first_day: date = feed.HISTORY_START,
    last_day: date = AS_OF,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate the feed by offense day in a stable order, so no record is repeated or skipped."""
    feed_df = load_table(spark, data_dir, "feed_records")
    return feed.paginate(feed_df, first_day, last_day, page_size)


def ingest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest offense day in the store and the start day of the next ingestion run."""
    return feed.resume_point(load_table(spark, data_dir, "raw_store"))


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ingestion fetches, inserts and updates for three as-of days and three lookbacks."""
    store_df, feed_df = _load_store_and_feed(spark, data_dir)
    as_of_days = (date(2025, 6, 30), date(2025, 12, 31), AS_OF)
    return feed.preview_runs(feed_df, store_df, as_of_days, lookbacks=(0, 7, 90))


def store_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw store as an incident table with normalized column names and parsed times."""
    typed_df = cleaning.load_typed(
        load_with_merged_schema(spark, data_dir, "raw_store")
    )
    describe_table("the raw store", typed_df)
    return typed_df


def missed_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving reports the daily run misses each month, with and without a lookback."""
    return feed.count_missed_reports(load_table(spark, data_dir, "feed_records"))


def merge_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overwritten or mixed values per field when a report's records merge into one row."""
    return merge.build_conflict_report(
        *_load_store_and_feed(spark, data_dir), STORED_FIELDS[1:]
    )


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's offense code, offense time and beat history, which upserts overwrite."""
    tracked_fields = ("nibrs_offense_code", "offense_date", "beat")
    return merge.build_version_history(
        *_load_store_and_feed(spark, data_dir), tracked_fields
    )


def _load_store_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "raw_store"), load_table(
        spark, data_dir, "feed_records"
    )
