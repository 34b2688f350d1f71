"""End-to-end CLI tests, from raw feed ingestion to dashboard outputs."""

import pytest
from pyspark.sql import DataFrameWriter

from blotter.cli import main
from blotter.sources.enriched_csv import read_csv
from tests import build
from tests.build import amendment, record
from tests.compare import collect_sorted


def run(*args):
    main([str(arg) for arg in args])


def test_jobs_run_end_to_end_on_shared_warehouse(
    spark, warehouse, tmp_path, monkeypatch
):
    feed_path, changes_path, inbox_path, boundaries_path = (
        tmp_path / name for name in ("feed", "changes", "inbox", "zones.json")
    )
    build.feed(spark, record("A"), record("B", precinct="P2")).write.parquet(
        str(feed_path)
    )
    build.feed(spark, amendment("A", longitude="5", arrival_seq=3)).write.parquet(
        str(changes_path)
    )
    build.feed(spark, record("C", arrival_seq=4)).write.parquet(str(inbox_path))
    boundaries_path.write_text(build.BOUNDARIES)

    run("ingest", warehouse.root, "--feed", feed_path, "--as-of", "2025-12-31")
    run("enrich", warehouse.root, boundaries_path)
    run("refresh", warehouse.root, changes_path)
    run("stream", warehouse.root, "reports", inbox_path)
    run("sidebar", warehouse.root, "--months", "3")
    run("analytics", warehouse.root, "--precincts", "P1")
    run("map", warehouse.root, "--years")
    run("export", warehouse.root, "--csv", warehouse.enriched_csv.path)

    assert collect_sorted(warehouse.table("analytics/zone").read()) == [
        ("A", 1),
        ("B", 1),
    ]
    assert warehouse.table("map/points").read().isEmpty()
    assert (
        warehouse.table("sidebar/options").read().filter("facet = 'precinct'").count()
        == 2
    )
    assert read_csv(spark, warehouse.output("filtered_export").path).count() == 3

    # No database is needed: the URL is a dummy and the JDBC writer is stubbed to record its calls.
    jdbc_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, *args: jdbc_calls.append(args)
    )
    run("copy", warehouse.root, "enriched", "jdbc:example:reports", "incidents")
    options = {"numPartitions": "16", "batchsize": "10000"}
    assert jdbc_calls == [("jdbc:example:reports", "incidents", "overwrite", options)]


def test_query_writes_result_to_output_path(spark, data_dir, tmp_path):
    run("query", "top_neighborhoods", data_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 15


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("query", "nonsense", "anywhere")
    assert "invalid choice" in capsys.readouterr().err
