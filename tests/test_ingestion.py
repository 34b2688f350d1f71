"""Tests for upserting records into the store and for the daily ingestion jobs."""

import json
from datetime import date, datetime
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from blotter.operators import feed, merge
from blotter.plans import ingestion
from blotter.plans.warehouse import Warehouse
from blotter.schemas import STORED_FIELDS, MissingColumnsError
from blotter.sources import published
from blotter.sources.paged_feed import open_data_url
from tests import build
from tests.build import amendment, record
from tests.compare import sort_rows, collect_sorted

MARCH_5 = date(2025, 3, 5)


def read_stored_rows(warehouse, *columns):
    return collect_sorted(warehouse.store.read().select("report_number", *columns))


def test_upsert_keeps_latest_value_per_field(spark, tmp_path):
    store = Warehouse(
        spark, tmp_path, build.store(spark, record("A"), record("C"))
    ).store
    records = build.feed(
        spark,
        amendment("A", beat="late", arrival_seq=9),
        amendment("A", beat="early", sector=""),
        amendment("B", beat="B3"),
        amendment(None, beat="lost"),
    )
    upsert = store.upsert(records)
    result = store.read_with_outcome(upsert).select(
        "outcome", "beat", "sector", "precinct"
    )
    assert (upsert.inserted, upsert.matched) == (1, 1)
    assert collect_sorted(result) == [
        ("inserted", "B3", None, None),
        ("matched", "late", "", "P1"),
        ("untouched", "B1", "S1", "P1"),
    ]


def test_upsert_is_idempotent(spark, warehouse, any_size):
    records = build.feed(spark, record("A"), amendment("A", beat="B2"), record("B"))
    warehouse.store.upsert(records)
    expected = read_stored_rows(warehouse, *STORED_FIELDS)
    assert warehouse.store.upsert(records).inserted == 0
    assert read_stored_rows(warehouse, *STORED_FIELDS) == expected


def test_incremental_upsert_writes_only_affected_reports_and_evolves_schema(
    spark, warehouse
):
    warehouse.store.upsert(build.feed(spark, record("A"), record("B")))
    updates = build.feed(spark, amendment("A")).withColumn("Units.Sent", F.lit("2"))
    version = warehouse.store.upsert(updates).version
    assert spark.read.parquet(version.path).count() == 1
    assert read_stored_rows(warehouse, "beat", "`units.sent`") == [
        ("A", "B1", "2"),
        ("B", "B1", None),
    ]


def test_small_upsert_prunes_files_and_writes_a_patch(
    spark, warehouse, small_parts, monkeypatch
):
    def make_records(start, end, beat):
        return spark.range(start, end).selectExpr(
            "printf('2025-%09d', id) AS report_number",
            "id AS arrival_seq",
            "md5(string(id)) AS remarks",
            f"'{beat}' AS beat",
        )

    store, files_read = warehouse.store, []
    read_keys = store.table.read_keys

    def spy_read_keys(keys):
        df = read_keys(keys)
        files_read.append([file for file in df.inputFiles() if "-full-" in file])
        return df

    monkeypatch.setattr(published, "MAX_PATCHES", 2)
    monkeypatch.setattr(store.table, "read_keys", spy_read_keys)
    base_version = store.upsert(make_records(0, 30_000, "old")).version
    assert len(store.read().inputFiles()) > 20
    for start in (100, 15_000, 105, 29_995):
        version = store.upsert(make_records(start, start + 10, "new")).version
        assert len(files_read[-1]) in (1, 2)
        assert spark.read.parquet(version.path).count() <= 35
    assert [version.since for version in store.table.live_versions()] == [1, 2, 5]
    assert store.table.live_versions()[0] == base_version
    assert collect_sorted(store.read().groupBy("beat").count()) == [
        ("new", 35),
        ("old", 29_970),
    ]


def test_short_date_range_filter_matches_padded_and_unpadded_months(spark):
    days = ["2024-12-31", "2025-1-2", "2025-01-02T23:59:59.5", "2025-1-3", "2025-11-1"]
    records = build.feed(spark, *(record(day, offense_date=day) for day in days))
    fetched = feed.filter_by_offense_date(records, date(2024, 12, 31), date(2025, 1, 2))
    assert {row.report_number for row in fetched.collect()} == set(days[:3])


def test_history_has_one_version_per_state_change(spark, any_size):
    beats = ["B1", "B2", None, "B2", "B1", *[None] * 20, "B3"]
    records = build.feed(
        spark, *(amendment("A", beat=beat) for beat in beats), amendment("N")
    )
    history = merge.build_version_history(
        build.store(spark, record("A")), records.union(records), ["beat"]
    )
    assert collect_sorted(history) == [
        ("A", 1, None, 2, "B1"),
        ("A", 2, 2, 5, "B2"),
        ("A", 3, 5, 26, "B1"),
        ("A", 4, 26, None, "B3"),
        ("N", 1, 27, None, None),
    ]


def test_conflict_report_handles_short_and_long_amendment_histories(spark):
    long_history = [amendment("long", beat=f"B{i % 70}") for i in range(100)]
    short_history = [
        amendment("short", beat="B2"),
        amendment("new", sector="S1"),
        amendment("new"),
    ]
    stored = build.store(spark, record("short"), record("long"), record("alone"))
    fields = ["beat", "sector", "remarks"]
    report = merge.build_conflict_report(
        stored, build.feed(spark, *long_history, *short_history), fields
    )
    assert collect_sorted(report) == [
        ("beat", 3, 2, 0, 70),
        ("remarks", 0, 0, 0, 0),
        ("sector", 4, 0, 3, 1),
    ]


def test_daily_ingestion_resumes_after_latest_valid_offense_date(spark, tmp_path):
    initial = build.store(
        spark, record("old"), record("undated", offense_date="unknown")
    )
    warehouse = Warehouse(spark, tmp_path, initial)
    records = build.feed(
        spark,
        record("late", offense_date="2025-03-01T23:00:00"),
        record("last moment", offense_date="2025-03-05T23:59:59.5"),
        record("future", offense_date="2025-03-06"),
    )
    run, cleaned = ingestion.run_daily_ingestion(warehouse, records, MARCH_5)
    assert (run.start_day, run.end_day, run.inserted) == (date(2025, 3, 2), MARCH_5, 1)
    assert (cleaned.funnel["rows_loaded"], cleaned.table.n_rows) == (3, 2)
    assert {row.report_number for row in cleaned.table.preview} == {
        "old",
        "last moment",
    }
    assert collect_sorted(warehouse.table("category_before_after").read()) == [
        ("PROPERTY", 3, 2)
    ]

    assert ingestion.ingest(warehouse.store, records, MARCH_5).upsert is None
    assert (
        ingestion.ingest(warehouse.store, records, MARCH_5, lookback_days=5).inserted
        == 1
    )


def test_empty_store_and_feed_produce_empty_table_with_schema(spark, warehouse):
    run, _ = ingestion.run_daily_ingestion(warehouse, build.feed(spark), MARCH_5)
    assert run.start_day == feed.HISTORY_START
    assert warehouse.clean.read().dtypes == build.incidents(spark).dtypes
    assert warehouse.clean.read().isEmpty()


def test_missing_feed_column_fails_before_any_write(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="the feed: beat"):
        ingestion.run_daily_ingestion(
            warehouse, build.feed(spark, record("A")).drop("beat")
        )
    assert not warehouse.store.table.exists()


def test_restart_ignores_data_staged_by_interrupted_run(spark, warehouse):
    first_feed = build.feed(
        spark, record("A"), record("unfinished", offense_date="2025-03-04")
    )
    ingestion.ingest(warehouse.store, first_feed, date(2025, 3, 1))
    ingestion.stage_ingest(warehouse.store, first_feed, MARCH_5)

    restarted = Warehouse(spark, warehouse.root)
    second_feed = build.feed(spark, record("B", offense_date="2025-03-02"))
    assert ingestion.ingest(restarted.store, second_feed, MARCH_5).start_day == date(
        2025, 3, 2
    )
    assert read_stored_rows(restarted, "inserted_by") == [("A", 1), ("B", 2)]


def test_paginate_orders_each_day_by_time_then_key_with_nulls_last(spark, any_size):
    report_numbers = [None, "C", "B", "B", "A", "D", "E"]
    records = build.feed(
        spark, *map(record, report_numbers), record("Z", offense_date="2025-03-01")
    )
    paged = feed.paginate(
        records.union(records), date(2025, 3, 1), MARCH_5, page_size=3
    )
    expected_order = [8, 5, 3, 4, 2, 6, 7, 1]
    expected = [
        (seq, index // 3 * 3, index % 3) for index, seq in enumerate(expected_order)
    ]
    assert collect_sorted(
        paged.select("arrival_seq", "page_offset", "record_no")
    ) == sort_rows(expected)


def test_report_arriving_after_evening_run_counts_as_missed(spark):
    records = build.feed(
        spark,
        record("in time", received_at=datetime(2025, 3, 1, 19)),
        record("in time", received_at=datetime(2025, 9, 1)),
        record("just late", received_at=datetime(2025, 3, 1, 19, 0, 0, 1)),
        record("very late", received_at=datetime(2025, 3, 9, 3)),
    )
    assert collect_sorted(feed.count_missed_reports(records)) == [
        (date(2025, 3, 1), 3, 2, 1, 0, 0)
    ]


def serve_as_files(directory, responses: dict[str, list]) -> str:
    for name, records in responses.items():
        (directory / f"{name}.json").write_text(json.dumps(records))
    return f"{directory.as_uri()}/{{day}}-{{offset}}.json"


def test_source_ingestion_paginates_each_day_and_merges_only_complete_runs(
    warehouse, tmp_path
):
    day_one = [record(number, offense_date="2025-01-01") for number in "ABA"]
    responses = {
        "2025-01-01-0": day_one[:2],
        "2025-01-01-2": day_one[2:],
        "2025-01-01-4": [],
    }
    url = serve_as_files(tmp_path, responses)
    options = {"as_of": date(2025, 1, 2), "page_size": 2, "pause_seconds": 0}

    with pytest.raises(ingestion.IncompleteFetchError):
        ingestion.ingest_from_source(warehouse, url, **options)
    failed_fetches = (
        warehouse.table("failed_fetches").read().select("feed_day", "bad_responses")
    )
    assert collect_sorted(failed_fetches) == [(date(2025, 1, 2), 3)]
    assert not warehouse.store.table.exists()

    serve_as_files(tmp_path, {"2025-01-02-0": []})
    assert ingestion.ingest_from_source(warehouse, url, **options).inserted == 2


def test_open_data_url_uses_half_open_day_interval():
    template = open_data_url("https://example.org/reports.json")
    url = template.format(day="2025-01-01", next_day="2025-01-02", limit=10, offset=20)
    assert parse_qs(urlsplit(url).query) == {
        "$where": [
            "offense_date >= '2025-01-01T00:00:00' AND offense_date < '2025-01-02T00:00:00'"
        ],
        "$order": ["offense_date, report_number, :id"],
        "$limit": ["10"],
        "$offset": ["20"],
    }
