"""Tests for versioned tables: readers see only complete versions, even when a write fails."""

import pytest
from pyspark.errors import PySparkException

from blotter.runtime import get_part_bytes
from blotter.sources import published
from blotter.sources.published import NothingPublishedError, Table
from tests.build import make_dataframe
from tests.compare import collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", ["key"])


def pairs(spark, *rows):
    return make_dataframe(spark, "key string, value int", rows)


def test_staged_rows_are_not_readable_until_published(spark, table):
    staged = table.stage_rows(pairs(spark, ("a", 1)))
    with pytest.raises(NothingPublishedError):
        table.read()
    table.publish(staged)
    assert collect_sorted(Table(spark, table.path).read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, 'b', raise_error('disk full')) key")
        )
    assert collect_sorted(table.read()) == [("a", 1)]
    assert table.next_number() == 2


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    first_version = table.replace(pairs(spark, ("a", 1)))
    snapshot = table.read()
    table.replace(snapshot.selectExpr("key", "value + 1 AS value"))
    table.stage_rows(snapshot)
    assert (collect_sorted(snapshot), collect_sorted(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert table.obsolete() == [first_version.path]


def test_publish_fails_after_concurrent_write(spark, table):
    stale_version = table.stage_rows(pairs(spark, ("a", 1)))
    table.replace(pairs(spark, ("b", 2)))
    with pytest.raises(RuntimeError, match="changed while"):
        table.publish(stale_version)


def test_patch_replaces_all_rows_with_matching_keys(spark, table, any_size):
    table.patch(pairs(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)))
    table.patch(
        pairs(spark, ("a", 3), ("e", 1)), deleted=pairs(spark, ("a",), ("b",), ("c",))
    )
    table.patch(pairs(spark, ("b", 4), ("b", 5)), deleted=pairs(spark, ("e",)))
    assert collect_sorted(table.read()) == [("a", 3), ("b", 4), ("b", 5), ("d", 1)]
    lookup_keys = pairs(spark, ("a",), ("c",), ("d",)).select("key")
    assert collect_sorted(table.read_keys(lookup_keys)) == [("a", 3), ("d", 1)]


def test_patches_over_limit_are_compacted_into_full_version(spark, table, monkeypatch):
    monkeypatch.setattr(published, "MAX_PATCHES", 1)
    table.patch(pairs(spark, ("a", 1), ("b", 1)))
    table.patch(pairs(spark, ("c", 1)))
    table.patch(pairs(spark, ("a", 2)), deleted=pairs(spark, ("b",)))
    assert [version.kind for version in table.live_versions()] == ["full"]
    assert collect_sorted(table.read()) == [("a", 2), ("c", 1)]


def test_appends_accumulate_rows_and_preserve_labels(spark, tmp_path):
    log = Table(spark, tmp_path / "log")
    log.append(pairs(spark, ("a", 1)), "run.1")
    log.append(pairs(spark, ("a", 1)), "run.12")
    assert collect_sorted(log.read()) == [("a", 1), ("a", 1)]
    assert [log.has_label(label) for label in ("run.1", "run.12", "run.2")] == [
        True,
        True,
        False,
    ]


def test_small_appends_are_compacted_to_bound_live_versions(spark, tmp_path):
    log = Table(spark, tmp_path / "log")
    for number in range(50):
        log.append(spark.range(number, number + 1, 1, 1), f"run.{number}")
        assert len(log.live_versions()) <= published.MAX_PATCHES + 1
    reopened = Table(spark, log.path)
    assert sorted(row.id for row in reopened.read().collect()) == [*range(50)]
    assert reopened.has_label("run.49") and reopened.next_number() == 51


def test_compaction_preserves_deletes_without_rewriting_large_base(
    spark, table, monkeypatch
):
    monkeypatch.setattr(published, "MAX_PATCHES", 1)
    base_version = table.patch(
        spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    table.patch(pairs(spark, ("1", -1)), deleted=pairs(spark, ("2",)))
    table.patch(pairs(spark, ("3", -3)))
    assert [version.kind for version in table.live_versions()] == ["full", "patch"]
    assert table.live_versions()[0] == base_version
    assert collect_sorted(table.read().filter("value < 4")) == [
        ("0", 0),
        ("1", -1),
        ("3", -3),
    ]


def test_read_near_prunes_appended_files_by_sort_key(spark, tmp_path, small_parts):
    log = Table(spark, tmp_path / "log", order="slot")
    log.append(
        spark.range(40_000).selectExpr(
            "id * 7919 % 40000 AS slot", "md5(string(id)) note"
        )
    )
    pruned = log.read_near(spark.range(500, 503).toDF("slot"))
    assert pruned.filter("slot BETWEEN 500 AND 502").count() == 3
    assert len(pruned.inputFiles()) <= 2 and len(log.read().inputFiles()) > 20
    assert log.read_near(spark.range(-1, 0).toDF("slot")).isEmpty()


def test_range_partitions_are_sized_by_uncompressed_bytes(spark, table, small_parts):
    table.patch(
        spark.range(2_000).selectExpr(
            "md5(string(id)) AS key", "repeat('x', 400) AS note"
        )
    )
    files = (
        spark.read.parquet(table.live_versions()[0].path)
        .groupBy("_metadata.file_name")
        .count()
    )
    row_counts = [n for _, n in files.collect()]
    assert sum(row_counts) == 2_000 and max(row_counts) * 400 < 2 * get_part_bytes(
        spark
    )
