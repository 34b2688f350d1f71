"""Tests for partitioning keys into ranges of roughly equal size. All reports are synthetic."""

from bisect import bisect_left
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from blotter.operators import merge
from blotter.operators.ranges import compute_range_bounds, with_range_id
from blotter.plans import ingestion
from blotter.schemas import STORED_FIELDS
from tests import build
from tests.compare import collect_sorted
from tests.cost import measure_task_metrics
from tests.test_store_cost import generate_records, rows_per_file


@pytest.mark.parametrize("bounds", ["", "c", "bd", "bcdé", "Aabcd"])
def test_range_id_uses_inclusive_upper_bounds(spark, bounds):
    key_values = ["", "A", "a", "b", "bb", "c", "d", "z", "é", "😀"]
    keys = build.make_dataframe(spark, "key string", [(None,), *zip(key_values)])
    range_ids = dict(with_range_id(keys, "key", list(bounds)).collect())
    assert range_ids == {None: 0} | {
        key: bisect_left(bounds, key) for key in key_values
    }


def test_ranges_are_balanced_by_bytes_not_row_count(spark):
    sizes = spark.range(10_000).selectExpr(
        "printf('R%05d', id) key", "if(id < 1000, 90, 10) size"
    )
    bounds = compute_range_bounds(sizes, "key", total=180_000, n_ranges=6)
    totals = with_range_id(sizes, "key", bounds).groupBy("_range").sum("size").collect()
    assert [total for _, total in totals] == pytest.approx([30_000] * 6, rel=0.25)


def test_ingest_does_not_rescan_feed_for_range_bounds(
    spark, warehouse, small_parts, tmp_path
):
    generate_records(spark, 0, 2_000).write.parquet(str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    metrics = measure_task_metrics(
        spark, partial(ingestion.ingest, warehouse.store, feed, date(2025, 3, 5))
    )
    assert len(rows_per_file(warehouse.store.table)) > 20
    # Three scans: count the feed, merge it, and record the key ranges of the written files.
    assert metrics.scanned_rows == 3 * 2_000


def test_ranges_stay_balanced_and_disjoint_with_hot_key(spark):
    hot_key_records = generate_records(spark, 0, 3_000).withColumn(
        "report_number", F.lit("8")
    )
    records = generate_records(spark, 3_000, 7_000).union(hot_key_records)
    stored = generate_records(spark, 5_000, 9_000).drop("arrival_seq")
    merged = merge.MergeBatch(records, ["beat"]).over(stored, n_ranges=4)
    ranges = merged.groupBy(F.spark_partition_id()).agg(
        F.min("report_number"), F.max("report_number"), F.count("*")
    )
    _, min_keys, max_keys, counts = zip(*sorted(ranges.collect()), strict=True)
    assert all(
        max_key < next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )
    assert sum(counts) == 6_001
    assert counts == pytest.approx([1_500] * 4, rel=0.25)


@pytest.mark.parametrize("stored_keys", [[], [None, None], ["", "A", "A", "Z", None]])
@pytest.mark.parametrize("sent_keys", [[], [None], ["", "A", "A", "B", None]])
def test_range_merge_handles_null_empty_and_duplicate_keys(
    spark, stored_keys, sent_keys
):
    stored = build.store(spark, *map(build.record, stored_keys))
    amendments = (build.amendment(key, beat=str(i)) for i, key in enumerate(sent_keys))
    records = build.feed(spark, *amendments)
    merged = merge.MergeBatch(records, STORED_FIELDS).over(stored, n_ranges=5)
    expected = merge.merge_changes(
        stored, merge.get_latest_fields(records, STORED_FIELDS)
    )
    assert collect_sorted(merged) == collect_sorted(expected)
