"""Tests for streaming queries with late records, restarts and mid-batch failures."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from blotter.operators.zones import build_zone_index
from blotter.plans import ingestion
from blotter.plans.warehouse import Warehouse
from blotter.sources.published import Output, Table
from blotter.streaming import arrivals, bursts, landing, reports
from blotter.streaming.batches import read_parquet_stream
from blotter.streaming.replay import replay
from tests import build
from tests.build import amendment, page_response, record
from tests.compare import collect_sorted


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends any given rows to the source and runs a query to completion."""
    source_dir, schemas = str(tmp_path / "inbox"), []

    def run(start_query, input_df=None):
        if input_df is not None:
            schemas.append(input_df.schema)
            input_df.write.mode("append").parquet(source_dir)
        start_query(
            read_parquet_stream(spark, source_dir, schemas[0])
        ).awaitTermination()

    return run


@pytest.fixture
def deliver_with_crash(deliver, monkeypatch):
    """Like `deliver`, but fail the query right after it publishes `table_name`, then restart it."""
    original_publish = Output.publish

    def run(start_query, input_df, table_name):
        def publish_then_fail(output, version):
            original_publish(output, version)
            if Path(output.path).name == table_name:
                raise OSError("power cut")
            return version

        with monkeypatch.context() as patcher:
            patcher.setattr(Output, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                deliver(start_query, input_df)
        deliver(start_query)

    return run


def test_late_record_updates_fields_without_overwriting_newer_values(
    spark, tmp_path, deliver
):
    warehouse = Warehouse(
        spark, tmp_path / "tables", build.store(spark, record("A"), record("B"))
    )

    def start_query(records_df):
        return reports.start_upserts(records_df, warehouse)

    deliver(
        start_query, build.feed(spark, amendment("A", beat="newest", arrival_seq=30))
    )
    deliver(
        start_query,
        build.feed(spark, amendment("A", beat="old", sector="old", arrival_seq=10)),
    )
    deliver(
        start_query,
        build.feed(spark, amendment("A", beat="newer", sector="newer", arrival_seq=20)),
    )
    stored_df = warehouse.store.read().select(
        "report_number", "beat", "sector", "precinct", "last_seq"
    )
    assert collect_sorted(stored_df) == [
        ("A", "newest", "newer", "P1", 30),
        ("B", "B1", "S1", "P1", None),
    ]


def test_stream_does_not_overwrite_newer_batch_data(spark, warehouse, deliver):
    def start_query(records_df):
        return reports.start_upserts(records_df, warehouse)

    old_record = record("A", beat="OLD", arrival_seq=10)
    new_record = record("A", beat="NEW", arrival_seq=30)
    ingestion.run_daily_ingestion(
        warehouse, build.feed(spark, old_record, new_record), date(2025, 3, 5)
    )
    deliver(start_query, build.feed(spark, old_record))
    assert collect_sorted(warehouse.store.read().select("beat", "last_seq")) == [
        ("NEW", 30)
    ]
    warehouse.store.upsert(
        build.feed(spark, record("A", beat="FORCED", arrival_seq=20))
    )
    assert collect_sorted(warehouse.store.read().select("beat", "last_seq")) == [
        ("FORCED", 30)
    ]


@pytest.mark.parametrize("crashes_after", [reports.DAILY_COUNTS, "raw_store"])
def test_amendments_are_applied_exactly_once_after_crash(
    spark, tmp_path, deliver, deliver_with_crash, crashes_after
):
    warehouse = Warehouse(spark, tmp_path / "tables", build.store(spark, record("old")))
    handlers = (
        reports.make_incident_handler(build_zone_index(build.zones(spark))),
        reports.follow_daily_counts,
    )

    def start_query(records_df):
        return reports.start_upserts(records_df, warehouse, *handlers)

    deliver(
        start_query,
        build.feed(spark, record("moved"), record("hidden", offense_date="2025-03-09")),
    )
    amendments_df = build.feed(
        spark,
        amendment("moved", longitude="5", offense_date="2025-03-02", arrival_seq=3),
        amendment("hidden", latitude="REDACTED", arrival_seq=4),
    )
    deliver_with_crash(start_query, amendments_df, crashes_after)

    counts_df = warehouse.table(reports.DAILY_COUNTS).read().select("offense_day", "n")
    assert collect_sorted(counts_df) == [(date(2025, 3, 1), 1), (date(2025, 3, 2), 1)]
    assert collect_sorted(warehouse.clean.read().select("report_number")) == [
        ("moved",),
        ("old",),
    ]
    enriched_df = warehouse.enriched.read().select("report_number", "neighbo")
    assert collect_sorted(enriched_df) == [("moved", "B"), ("old", "A")]


def test_records_are_deduplicated_across_batches_and_restarts(
    spark, warehouse, deliver, deliver_with_crash
):
    def start_query(records_df):
        return arrivals.start_distinct_records(records_df, warehouse)

    deliver(start_query, build.feed(spark, record("A"), record("A"), amendment(None)))
    redelivered_df = build.feed(
        spark, record("A", remarks="again"), amendment(None), record("B")
    )
    deliver_with_crash(start_query, redelivered_df, arrivals.DISTINCT_RECORDS)
    deliver(start_query, build.feed(spark, record("B"), record("B", beat="B2")))
    deduplicated_df = (
        warehouse.table(arrivals.DISTINCT_RECORDS)
        .read()
        .select("report_number", "beat")
    )
    assert collect_sorted(deduplicated_df) == [
        ("A", "B1"),
        ("B", "B1"),
        ("B", "B2"),
        (None, None),
    ]


def test_lateness_counts_each_arrival_once(
    spark, warehouse, deliver, deliver_with_crash
):
    def start_query(records_df):
        return arrivals.start_lateness(records_df, warehouse)

    one_hour_late = record("A")
    undated = record("B", report_date_time="unknown")
    just_over_one_hour_late = record("C", report_date_time="2025-03-02T11:59:59.5")
    deliver(start_query, build.feed(spark, one_hour_late))
    deliver_with_crash(
        start_query,
        build.feed(spark, one_hour_late, undated, just_over_one_hour_late),
        arrivals.LATENESS,
    )
    totals_df = warehouse.table(arrivals.LATENESS).read()
    assert collect_sorted(totals_df) == [(date(2025, 3, 2), 3, 1, 1, 0, 0, 3600)]


def test_late_record_merges_adjacent_bursts(
    spark, warehouse, deliver, deliver_with_crash
):
    def start_query(records_df):
        return bursts.start_bursts(records_df, warehouse)

    def make_feed(*events):
        rows = (
            record(report_number, offense_date=f"2025-03-01 {hour}:0:0")
            for report_number, hour in events
        )
        return build.feed(spark, *rows)

    def collect_bursts():
        rows = bursts.burst_table(warehouse).read().collect()
        return sorted(
            (row.burst_start.hour, row.burst_end.hour, row.n_reports) for row in rows
        )

    deliver(
        start_query,
        make_feed(("A", 0), ("B", 1), ("C", 13), ("A", 14), ("D", 21), ("D", 22)),
    )
    assert collect_bursts() == [(0, 1, 2), (13, 14, 2)]
    deliver_with_crash(start_query, make_feed(("E", 7)), "address_bursts")
    assert collect_bursts() == [(0, 14, 4)]


def test_burst_batch_prunes_files_by_event_time(
    spark, warehouse, deliver, small_parts, monkeypatch
):
    def start_query(records_df):
        return bursts.start_bursts(records_df, warehouse)

    def generate_daily_records(first_day, n_days, hour):
        return spark.range(first_day, first_day + n_days).selectExpr(
            f"sha2(id || ' {hour}', 256) AS report_number",
            f"date_add(DATE '1990-01-01', int(id)) || 'T{hour}:0:0' AS offense_date",
            "'1XX MAIN ST' AS block_address",
        )

    deliver(start_query, generate_daily_records(0, 12_000, 10))
    files_read = []
    original_read_near = Table.read_near

    def read_near_spy(table, values):
        pruned_df = original_read_near(table, values)
        files_read.extend(pruned_df.inputFiles())
        return pruned_df

    monkeypatch.setattr(Table, "read_near", read_near_spy)
    deliver(start_query, generate_daily_records(5000, 1, 13))
    assert len(files_read) == 1
    assert len(warehouse.table("address_sightings").read().inputFiles()) > 20
    assert collect_sorted(bursts.burst_table(warehouse).read().select("n_reports")) == [
        (2,)
    ]


def test_windows_are_start_inclusive_and_end_exclusive(spark, warehouse, deliver):
    index = build_zone_index(build.zones(spark))
    boundary_record = record(
        "A", received_at=datetime(2025, 3, 9, 18), offense_category="VIOLENT CRIME"
    )
    input_df = build.feed(spark, boundary_record, record("B", latitude="REDACTED"))
    deliver(
        lambda records_df: arrivals.start_zone_flow(records_df, warehouse, index),
        input_df,
    )
    flow_df = warehouse.table(arrivals.ZONE_FLOW).read()
    assert sorted(flow_df.collect()) == [
        (0, datetime(2025, 3, 9, hour), 1, 1) for hour in (0, 6, 12, 18)
    ]


def test_zone_flow_is_empty_without_zones(spark, warehouse, deliver):
    index = build_zone_index(build.zones(spark, []))
    input_df = build.feed(spark, record("A"))
    deliver(
        lambda records_df: arrivals.start_zone_flow(records_df, warehouse, index),
        input_df,
    )
    assert warehouse.table(arrivals.ZONE_FLOW).read().isEmpty()


def test_replaying_empty_table_publishes_empty_result(spark, warehouse):
    replay(
        build.feed(spark),
        lambda records_df: arrivals.start_lateness(records_df, warehouse),
    )
    assert warehouse.table(arrivals.LATENESS).read().isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_malformed_pages_are_quarantined_without_failing_query(
    spark, warehouse, deliver_with_crash
):
    valid_page = page_response(
        0, [{"REPORT_NUMBER": "A"}, {"report_number": "A"}, {"report_number": None}]
    )
    # The truncated response body is synthetic test data.
    input_df = build.pages(
        spark, valid_page, page_response(2, []), page_response(4, '[{"report_')
    )
    deliver_with_crash(
        lambda pages_df: landing.start_decoding(pages_df, warehouse),
        input_df,
        landing.RECORDS,
    )
    assert collect_sorted(landing.landing_summary(warehouse)) == [
        (date(2025, 3, 1), 2, 1, 3, 1, 1)
    ]
    quarantine_df = warehouse.table(landing.QUARANTINE).read()
    assert collect_sorted(quarantine_df.select("body", "fault")) == [
        ('[{"report_', "bad_body")
    ]
