"""Tests for shuffle volume, write volume and per-task load of the store and its downstream tables.

All reports in this module are synthetic test data.
"""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from blotter.operators import merge, zones
from blotter.plans import enrichment, ingestion
from blotter.runtime import BROADCAST_SETTING, get_part_bytes, measure_size_bytes
from blotter.schemas import STORED_FIELDS
from blotter.sources import key_ranges
from blotter.streaming import reports
from blotter.streaming.replay import replay
from tests import build
from tests.compare import collect_sorted
from tests.cost import measure_task_metrics


def generate_records(spark, start: int, end: int, step: int = 1):
    """Generate valid records, each with a unique report number."""
    return spark.range(start, end, step).select(
        F.expr("md5(string(id)) AS report_number"),
        F.expr("abs(xxhash64(id)) AS arrival_seq"),
        *(F.lit(value).alias(name) for name, value in build.VALID_RECORD.items()),
    )


def rows_per_file(table) -> list[int]:
    written_df = table.spark.read.parquet(table.live_versions()[-1].path)
    return [n for _, n in written_df.groupBy("_metadata.file_name").count().collect()]


def test_undeclared_fields_count_towards_range_partition_size(
    spark, warehouse, small_parts
):
    records = [
        {"report_number": f"R{i:04}", "note": f"{i:04}" * 500} for i in range(500)
    ]
    ingestion.ingest_pages(
        warehouse, build.pages(spark, build.page_response(0, records))
    )
    assert (
        warehouse.store.read_other_fields().filter("length(field_value) = 2000").count()
        == 500
    )
    assert max(rows_per_file(warehouse.store.table)) * 2000 < 2 * get_part_bytes(spark)


def test_large_upsert_writes_each_report_once(spark, warehouse, small_parts):
    for start in (0, 1_000):
        records_df = generate_records(spark, start, start + 2_000)
        assert (
            measure_task_metrics(
                spark, partial(warehouse.store.upsert, records_df)
            ).written_rows
            == 2_000
        )
        assert warehouse.store.table.live_versions()[-1].has_ranges
    assert warehouse.store.read().count() == 3_000


def test_range_partitioned_merge_matches_reference_merge(spark, any_size):
    stored_df = build.store(
        spark, *map(build.record, ["long", "twice", "twice", "alone", None, None])
    )
    long_history = (
        build.amendment("long", **{("beat", "sector")[i % 2]: str(i)})
        for i in range(100)
    )
    short_histories = (
        build.amendment(key, beat="B2") for key in ("twice", "new", None)
    )
    records_df = build.feed(
        spark, *long_history, *short_histories, build.amendment("new", sector="")
    )
    merged_df = merge.MergeBatch(records_df, STORED_FIELDS).over(stored_df, n_ranges=3)
    expected_df = merge.merge_changes(
        stored_df, merge.get_latest_fields(records_df, STORED_FIELDS)
    )
    assert (merged_df.dtypes, collect_sorted(merged_df)) == (
        expected_df.dtypes,
        collect_sorted(expected_df),
    )


def test_short_histories_are_merged_without_per_field_aggregates(spark, capsys):
    def count_aggregates(fields):
        records_df = build.feed(spark, build.record("A"))
        merge.MergeBatch(records_df, fields).over(
            build.store(spark), n_ranges=1
        ).explain("formatted")
        return capsys.readouterr().out.count("partial_")

    assert count_aggregates(STORED_FIELDS) == count_aggregates(["beat"])


@pytest.mark.parametrize("order", [["arrival_seq"], ["page_id", "record_no"]])
def test_merge_handles_out_of_order_duplicate_and_null_sequence_records(spark, order):
    records_df = spark.range(400).selectExpr(
        "nullif(string(id % 150), '7') AS report_number",
        "if(id % 7 = 0 OR id % 150 = 3, NULL, id * 37 % 401) AS arrival_seq",
        "if(id % 11 = 0, NULL, id % 4) AS page_id",
        "int(-id) AS record_no",
        "if(id % 4 = 0, NULL, string(id)) AS beat",
        "if(id % 9 = 0, '', NULL) AS sector",
        "string(NULL) AS remarks",
        "map('n', id) AS `units.sent`",
    )
    records_df = records_df.union(records_df)
    fields = ["beat", "sector", "remarks", "units.sent"]
    stored_df = build.store(
        spark, *map(build.record, ["1", "2", "2", "3", "alone", None])
    )
    merged_df = merge.MergeBatch(records_df, fields, order).over(stored_df, n_ranges=3)
    expected_df = merge.merge_changes(
        stored_df, merge.get_latest_fields(records_df, fields, order)
    )
    assert merged_df.dtypes == expected_df.dtypes
    assert sorted(map(str, merged_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


def test_batch_above_broadcast_threshold_does_not_shuffle_store(
    spark, warehouse, as_if_large
):
    spark.conf.set(BROADCAST_SETTING, "20000")
    warehouse.store.upsert(generate_records(spark, 0, 20_000))
    records_df = generate_records(spark, 0, 40_000, 40).withColumn("beat", F.lit("B2"))
    assert (
        measure_task_metrics(
            spark, partial(warehouse.store.upsert, records_df)
        ).shuffled_rows
        < 10_000
    )
    assert collect_sorted(
        warehouse.store.read().groupBy("inserted_by", "beat").count()
    ) == [(1, "B1", 19_500), (1, "B2", 500), (2, "B2", 500)]


def test_large_refresh_writes_clean_rows_once(spark, warehouse, small_parts):
    index = zones.build_zone_index(build.zones(spark))
    enrichment.refresh(warehouse, generate_records(spark, 0, 10), index)
    enrichment.refresh(warehouse, generate_records(spark, 5, 1_500), index)
    assert warehouse.clean.read().count() == 1_500
    assert warehouse.clean.obsolete() == []


def test_patch_scans_and_cleans_raw_reports_once(spark, warehouse):
    index = zones.build_zone_index(build.zones(spark))
    enrichment.refresh(warehouse, generate_records(spark, 0, 10), index)
    redacted_df = generate_records(spark, 100, 1_000).withColumn(
        "latitude", F.lit("REDACTED")
    )
    upsert = warehouse.store.stage_upsert(
        generate_records(spark, 0, 100).union(redacted_df)
    )
    metrics = measure_task_metrics(
        spark, partial(enrichment.patch_incidents, warehouse, upsert, index)
    )
    assert warehouse.enriched.read().count() == 100
    # The raw reports and the clean patch are each scanned once for rows and once for delete keys.
    assert metrics.scanned_rows < 2 * 1_000 + 300


def test_published_table_is_smaller_than_default_parquet_write(
    spark, warehouse, tmp_path
):
    points_df = spark.range(20_000).selectExpr(
        "printf('POINT (%f %f)', rand(1), rand(2)) AS geometry"
    )
    baseline_metrics = measure_task_metrics(
        spark, partial(points_df.write.parquet, str(tmp_path / "plain"))
    )
    table_metrics = measure_task_metrics(
        spark, partial(warehouse.table("points").replace, points_df)
    )
    assert table_metrics.written_bytes < 0.75 * baseline_metrics.written_bytes


def test_daily_ingestion_limits_merge_partition_size(spark, warehouse, small_parts):
    records_df = generate_records(spark, 0, 2_000)
    ingestion.run_daily_ingestion(warehouse, records_df, date(2025, 3, 5))
    row_counts = rows_per_file(warehouse.store.table)
    assert sum(row_counts) == warehouse.clean.read().count() == 2_000
    assert max(row_counts) * measure_size_bytes(
        records_df
    ) / 2_000 < 2 * get_part_bytes(spark)


def test_recording_file_key_ranges_does_not_sort(spark, tmp_path):
    path = str(tmp_path / "ranges")
    spark.range(0, 6_000, 1, 3).selectExpr("printf('R%04d', id) AS key").write.parquet(
        path
    )
    metrics = measure_task_metrics(
        spark, partial(key_ranges.note_ranges, spark, "key", path)
    )
    assert metrics.rows_read_by_sorting_tasks == 0
    lookup_keys_df = build.make_dataframe(
        spark, "key string", [("R2000",), ("R3999",), ("R6000",)]
    )
    pruned_df = spark.read.parquet(
        *key_ranges.find_files_for_keys(lookup_keys_df, [path])[path]
    )
    assert collect_sorted(pruned_df.agg(F.min("key"), F.max("key"))) == [
        ("R2000", "R3999")
    ]


def test_hot_key_is_merged_without_sorting(spark, warehouse):
    records_df = generate_records(spark, 0, 5_000).withColumns(
        {"beat": F.col("report_number"), "report_number": F.lit("crowded")}
    )
    assert (
        measure_task_metrics(
            spark, partial(warehouse.store.upsert, records_df)
        ).rows_read_by_sorting_tasks
        == 0
    )
    latest_record = records_df.orderBy(F.desc("arrival_seq")).first()
    assert collect_sorted(
        warehouse.store.read().select("report_number", "beat", "last_seq")
    ) == [("crowded", latest_record.beat, latest_record.arrival_seq)]


def test_merge_keeps_latest_fields_for_many_hot_keys(spark):
    records_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "string(id % 300) AS report_number",
        "id AS arrival_seq",
        "if(id < 15000, string(id), NULL) AS beat",
    )
    merged_df = merge.MergeBatch(records_df, ["beat"]).over(
        build.store(spark), n_ranges=2
    )
    assert set(
        collect_sorted(merged_df.select("report_number", "beat", "last_seq"))
    ) == {(str(i), str(14_700 + i), 29_700 + i) for i in range(300)}
    assert merged_df.count() == 300


def test_stream_writes_each_new_report_once_per_table(spark, warehouse, small_parts):
    handler = reports.make_incident_handler(zones.build_zone_index(build.zones(spark)))

    def start_query(records_df):
        return reports.start_upserts(records_df, warehouse, handler)

    metrics = measure_task_metrics(
        spark,
        partial(replay, generate_records(spark, 0, 2_000), start_query, deliveries=2),
    )
    assert warehouse.enriched.read().count() == 2_000
    # One write per layer: landing, raw, clean and enriched.
    assert metrics.written_rows == 4 * 2_000


def test_arrival_metadata_has_low_storage_overhead(spark, warehouse):
    records_df = generate_records(spark, 0, 5_000)
    baseline_bytes = measure_task_metrics(
        spark, partial(warehouse.table("plain").replace, records_df)
    ).written_bytes
    assert (
        measure_task_metrics(
            spark, partial(warehouse.store.upsert, records_df)
        ).written_bytes
        < 1.5 * baseline_bytes
    )


def test_store_with_unpacked_arrival_metadata_orders_late_records(spark, warehouse):
    store = warehouse.store
    initial_df = build.feed(spark, *(build.record(key, arrival_seq=6) for key in "AB"))
    reports_df = merge.get_latest_fields(initial_df, STORED_FIELDS)
    store.table.replace(
        reports_df.selectExpr("*", "1 AS inserted_by", "1 AS touched_by")
    )
    store.upsert(build.feed(spark, build.amendment("A", beat="newest", arrival_seq=9)))
    late_records = (
        build.amendment(key, beat="late", sector="late", arrival_seq=seq)
        for key, seq in (("A", 7), ("B", 5))
    )
    store.publish(
        store.stage_upsert(build.feed(spark, *late_records), out_of_order=True)
    )
    assert collect_sorted(
        store.read().select("report_number", "beat", "sector", "last_seq")
    ) == [("A", "newest", "late", 9), ("B", "B1", "S1", 6)]
