"""The raw store: one uncleaned row per report, maintained by field-level upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from blotter.operators import feed
from blotter.operators.merge import (
    ARRIVAL_ORDER,
    MergeBatch,
    is_arrival_column,
    pack_arrivals,
    unpack_arrivals,
)
from blotter.operators.skew import semi_join
from blotter.plans.reports import log
from blotter.runtime import (
    Measured,
    checkpoint_with_metrics,
    create_empty_df,
    measure_size_bytes,
)
from blotter.schemas import (
    OTHER_FIELDS,
    OTHER_FIELDS_TYPE,
    REPORT_FIELDS,
    REPORT_KEY,
    TABLE_SCHEMAS,
    quoted,
    require_columns,
)
from blotter.sources.key_ranges import estimate_range_count
from blotter.sources.published import Table, Version

# Ingestion metadata columns, which are not part of the report itself.
_DELIVERY_COLUMNS = ("arrival_seq", "received_at", "page_id", "record_no", "feed_day")


@dataclass(frozen=True)
class UpsertResult:
    """Result of upserting one batch: its `keys` and their rows before and after the merge."""

    version: Version
    inserted: int
    matched: int
    before: DataFrame
    after: DataFrame
    keys: Measured


class RawStore:
    """Table of raw reports, with all fields stored as strings.

    Each upsert is a run, numbered from 1. `inserted_by` and `touched_by` hold the first and last
    run whose batch contained the report. The store can be seeded with `initial_df`, whose rows
    count as run 0 and are written together with the first upsert.
    """

    def __init__(self, table: Table, initial_df: DataFrame | None = None):
        self.table = table
        if initial_df is None:
            initial_df = create_empty_df(table.spark, TABLE_SCHEMAS["raw_store"])
        require_columns(initial_df, [REPORT_KEY], "the raw store")
        self._initial = _lowercase_column_names(initial_df).selectExpr(
            "*", "0 AS inserted_by", "0 AS touched_by"
        )

    def read(self) -> DataFrame:
        """Return the published reports, or the initial rows if nothing is published yet."""
        return self.table.read() if self.table.exists() else self._initial

    def read_with_outcome(self, upsert: UpsertResult) -> DataFrame:
        """Return the published reports marked as `inserted`, `matched` or `untouched` by `upsert`."""
        run_number = upsert.version.number
        outcome = (
            F.when(F.col("inserted_by") == run_number, "inserted")
            .when(F.col("touched_by") == run_number, "matched")
            .otherwise("untouched")
        )
        return self.read().withColumn("outcome", outcome)

    def read_other_fields(self) -> DataFrame:
        """Unpivot the non-null fields outside `REPORT_FIELDS` into one row per report and field.

        Values from a page carry their JSON `value_type` and source `page_id`. Others are strings.
        """
        reports_df = self.read()
        known_columns = (*REPORT_FIELDS, OTHER_FIELDS, "inserted_by", "touched_by")
        extra_columns = [
            name
            for name in reports_df.columns
            if name not in known_columns and not is_arrival_column(name)
        ]
        values = (
            F.expr(f"struct(string({quoted(name)}), 'string', NULL)")
            for name in extra_columns
        )
        entries = (
            F.create_map(F.lit(name), value)
            for name, value in zip(extra_columns, values)
        )
        empty_map = F.create_map().cast(OTHER_FIELDS_TYPE)
        column_fields = F.map_concat(
            empty_map, *(entry.cast(OTHER_FIELDS_TYPE) for entry in entries)
        )
        page_fields = (
            F.coalesce(OTHER_FIELDS, empty_map)
            if OTHER_FIELDS in reports_df.columns
            else empty_map
        )
        merged_fields = F.map_zip_with(
            page_fields, column_fields, lambda _, a, b: F.coalesce(a, b)
        )
        exploded_df = reports_df.select(
            REPORT_KEY, F.explode(merged_fields).alias("field_name", "field")
        )
        return exploded_df.select(REPORT_KEY, "field_name", "field.*").filter(
            "field_value IS NOT NULL"
        )

    def next_day(self, lookback_days: int = 0) -> date:
        """Return the date to resume ingestion from, derived only from the published reports."""
        latest_day = feed.resume_point(self.read()).first().latest_day
        return feed.start_day(latest_day, lookback_days)

    def upsert(
        self, records_df: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
    ) -> UpsertResult:
        """Merge `records_df` into the store and publish the result."""
        return self.publish(self.stage_upsert(records_df, order_by))

    def publish(self, upsert: UpsertResult) -> UpsertResult:
        """Make a staged upsert visible to readers."""
        self.table.publish(upsert.version)
        log.info(
            "%s: %d inserted, %d matched",
            self.table.path,
            upsert.inserted,
            upsert.matched,
        )
        return upsert

    def stage_upsert(
        self,
        records_df: DataFrame,
        order_by: Sequence[str] = ARRIVAL_ORDER,
        out_of_order: bool = False,
        label: str = "",
    ) -> UpsertResult:
        """Stage an upsert of `records_df` without publishing it.

        Incoming values overwrite stored ones, unless `out_of_order` is set and the stored value
        arrived later. After the first run, only the batch's reports are written, and only files
        whose report number range contains one of them are read. `records_df` is read several
        times, so checkpoint it if its source may change.
        """
        require_columns(records_df, [REPORT_KEY, *order_by], "the records")
        records_df = _lowercase_column_names(records_df)
        fields = [
            name
            for name in records_df.columns
            if name not in (*_DELIVERY_COLUMNS, *order_by)
        ]
        batch = MergeBatch(records_df, fields, order_by)

        if self.table.exists():
            matched = checkpoint_with_metrics(self.table.read_keys(batch.keys))
            stored_df = matched.rows
            before_df = matched.rows
            stored_size = matched.size
        else:
            stored_df = self._initial
            stored_size = measure_size_bytes(self._initial)
            out_of_order = False
            before_df = semi_join(stored_df, batch.keys, [REPORT_KEY])
        n_ranges = estimate_range_count(self.table.spark, stored_size + batch.size)
        merged_df = batch.over(
            unpack_arrivals(stored_df), n_ranges, out_of_order, stored_size=stored_size
        )
        return self._stage(pack_arrivals(merged_df), before_df, batch.keys, label)

    def _stage(
        self, merged_df: DataFrame, before_df: DataFrame, keys: Measured, label: str
    ) -> UpsertResult:
        run_number = self.table.next_number()
        observation = Observation()
        observed_df = merged_df.observe(
            observation,
            F.expr("count_if(outcome = 'inserted') AS inserted"),
            F.expr("count_if(outcome = 'matched') AS matched"),
        )
        audit_columns = {
            "inserted_by": F.expr(f"coalesce(inserted_by, {run_number})"),
            "touched_by": F.expr(
                f"if(outcome = 'untouched', touched_by, {run_number})"
            ),
        }
        version = self.table.stage_patch(
            observed_df.withColumns(audit_columns).drop("outcome"), label=label
        )
        counts = observation.get
        after_df = (
            self.table.read_version(version)
            .filter(F.col("touched_by") == run_number)
            .drop("_deleted")
        )
        version = self.table.folded(version, is_in_ranges=True)
        return UpsertResult(
            version, counts["inserted"], counts["matched"], before_df, after_df, keys
        )


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))
