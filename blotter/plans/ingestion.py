"""Jobs that ingest source records into the raw store and rebuild the clean table."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation

from blotter.operators import cleaning
from blotter.operators.feed import filter_by_offense_date
from blotter.operators.pages import Fetches
from blotter.plans.reports import TableReport, log, replace_with_report
from blotter.plans.store import RawStore, UpsertResult
from blotter.plans.warehouse import Warehouse
from blotter.runtime import checkpoint, run_concurrently
from blotter.schemas import REPORT_FIELDS, require_columns
from blotter.sources.paged_feed import download_pages

_PAGE_ORDER = ("page_id", "record_no")


class IncompleteFetchError(RuntimeError):
    """Raised when the source does not return all pages for a day."""


@dataclass(frozen=True)
class IngestRun:
    """Date range and result of an ingestion run. `upsert` is None if there was nothing to write."""

    start_day: date
    end_day: date
    upsert: UpsertResult | None

    @property
    def inserted(self) -> int:
        return self.upsert.inserted if self.upsert else 0

    def __str__(self) -> str:
        if self.start_day > self.end_day:
            return f"no new days: the next is {self.start_day}, as of {self.end_day}"
        return (
            f"ingested {self.start_day} to {self.end_day}: {self.inserted} new reports"
        )


@dataclass(frozen=True)
class PagesRun:
    """Result of upserting landed pages, with a table of fetches that never reached an empty page."""

    upsert: UpsertResult
    failed_fetches: TableReport


@dataclass(frozen=True)
class CleaningRun:
    """Result of a cleaning run: the clean table's report and the row count after each rule."""

    table: TableReport
    funnel: dict[str, Any]

    @property
    def unreadable_coordinates(self) -> int:
        return self.funnel["after_hidden"] - self.funnel["after_bad_numbers"]

    def __str__(self) -> str:
        return f"cleaning: {self.funnel}, {self.unreadable_coordinates} with unreadable coordinates"


def run_daily_ingestion(
    warehouse: Warehouse,
    feed: DataFrame,
    as_of: date | None = None,
    lookback_days: int = 0,
) -> tuple[IngestRun, CleaningRun]:
    """Fetch and upsert the days after the latest stored offense, then rebuild the clean table.

    `as_of` is the last day to fetch and defaults to today in UTC.
    """
    require_columns(feed, REPORT_FIELDS, "the feed")
    require_columns(warehouse.store.read(), REPORT_FIELDS, "the raw store")
    ingest_run = ingest(warehouse.store, feed, as_of, lookback_days)
    cleaning_run = rebuild_clean(warehouse)
    publish_category_shift(warehouse)
    return ingest_run, cleaning_run


def ingest(
    store: RawStore, feed: DataFrame, as_of: date | None = None, lookback_days: int = 0
) -> IngestRun:
    """Upsert the feed's records from the store's resume date through `as_of`."""
    run = stage_ingest(store, feed, as_of, lookback_days)
    if run.upsert:
        store.publish(run.upsert)
    log.info("%s", run)
    return run


def stage_ingest(
    store: RawStore, feed: DataFrame, as_of: date | None = None, lookback_days: int = 0
) -> IngestRun:
    """Stage the upsert for `ingest`. No changes are visible until it is published."""
    start_day = store.next_day(lookback_days)
    end_day = as_of or _today_utc()
    # The first run writes the store even if the date range is empty.
    if start_day > end_day and store.table.exists():
        return IngestRun(start_day, end_day, None)
    return IngestRun(
        start_day,
        end_day,
        store.stage_upsert(filter_by_offense_date(feed, start_day, end_day)),
    )


def ingest_pages(warehouse: Warehouse, pages_df: DataFrame) -> PagesRun:
    """Upsert all fields of the landed records, including partial results from failed fetches."""
    fetches = Fetches(pages_df)
    upsert, failure_report = run_concurrently(
        warehouse.spark,
        lambda: _upsert_records(warehouse, fetches),
        lambda: _report_failed(warehouse, fetches),
    )
    return PagesRun(upsert, failure_report)


def ingest_from_source(
    warehouse: Warehouse,
    url: str,
    as_of: date | None = None,
    lookback_days: int = 0,
    **options,
) -> IngestRun:
    """Like `ingest`, but download the records from `url`, passing `options` to `download_pages`.

    If any day is incomplete, nothing is merged, because later runs would skip that day permanently.
    """
    start_day = warehouse.store.next_day(lookback_days)
    end_day = as_of or _today_utc()
    upsert = None
    if start_day <= end_day:
        landing_table = warehouse.table("landed_pages")
        landing_table.replace(
            download_pages(warehouse.spark, url, start_day, end_day, **options)
        )
        fetches = Fetches(landing_table.read())
        failure_report = _report_failed(warehouse, fetches)
        if failure_report.n_rows:
            raise IncompleteFetchError(
                f"{failure_report.n_rows} days are incomplete, see {failure_report.target}"
            )
        upsert = _upsert_records(warehouse, fetches)
    run = IngestRun(start_day, end_day, upsert)
    log.info("%s", run)
    return run


def rebuild_clean(warehouse: Warehouse) -> CleaningRun:
    """Rebuild the clean table from the entire raw store."""
    observation = Observation()
    return _replace_clean(
        warehouse,
        cleaning.clean_reports(warehouse.store.read(), observation),
        observation,
    )


def publish_category_shift(warehouse: Warehouse) -> None:
    """Overwrite the table comparing the crime-against distribution before and after cleaning."""
    comparison_df = cleaning.compare_categories(
        warehouse.store.read(), warehouse.clean.read()
    )
    warehouse.table("category_before_after").replace(comparison_df)


def clean_unmerged(warehouse: Warehouse, records_df: DataFrame) -> CleaningRun:
    """Rebuild the clean table from unmerged records, preserving every offense in a report."""
    observation = Observation()
    return _replace_clean(
        warehouse, cleaning.clean_records(records_df, observation), observation
    )


def quarantine_rejected(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the records that fail a cleaning rule and return them."""
    quarantine_table = warehouse.table("rejected_records")
    replace_with_report(
        quarantine_table, cleaning.find_rejected_records(feed).distinct()
    )
    return quarantine_table.read()


def _replace_clean(
    warehouse: Warehouse, incidents_df: DataFrame, observation: Observation
) -> CleaningRun:
    run = CleaningRun(
        replace_with_report(warehouse.clean, incidents_df, preview=True),
        observation.get,
    )
    log.info("%s", run)
    return run


def _upsert_records(warehouse: Warehouse, fetches: Fetches) -> UpsertResult:
    # Checkpoint the records: the upsert reads them several times, and decoding is expensive.
    return warehouse.store.upsert(checkpoint(fetches.records()), _PAGE_ORDER)


def _report_failed(warehouse: Warehouse, fetches: Fetches) -> TableReport:
    failed_df = fetches.audit().filter("NOT is_complete")
    return replace_with_report(warehouse.table("failed_fetches"), failed_df)


def _today_utc() -> date:
    return datetime.now(UTC).date()
