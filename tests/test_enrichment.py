"""Tests for boundary file loading and for full and incremental builds of the enriched table."""

import json

import pytest

from blotter.operators.cleaning import clean_reports
from blotter.operators.selection import Selection
from blotter.operators.zones import enrich, build_zone_index
from blotter.plans import enrichment, ingestion
from blotter.plans.warehouse import Warehouse
from blotter.schemas import ENRICHED_COLUMNS
from blotter.sources import geojson
from blotter.sources.enriched_csv import read_csv
from tests import build
from tests.build import (
    amendment,
    located_at,
    rectangle_ring,
    feature_collection,
    record,
)
from tests.compare import collect_sorted

SQUARE = {"type": "Polygon", "coordinates": [rectangle_ring(0, 0, 4, 4)]}
# Synthetic invalid files, keyed by expected rejection reason.
UNUSABLE_FILES = {
    "not_a_feature_collection": build.BOUNDARIES[:200],
    "no_features": feature_collection({}),
    "unknown_crs": feature_collection({"A": SQUARE}, crs="EPSG:1"),
}


def test_load_zones_reprojects_to_wgs84_and_reports_rejected_files(spark, warehouse):
    mercator_square = {
        "type": "Polygon",
        "coordinates": [rectangle_ring(0, 0, 111_319.49079327357, 111_325.1428663851)],
    }
    geometries = {
        "A": mercator_square,
        "B": {"type": "Point", "coordinates": [1, 2]},
        "C": None,
    }
    files = {**UNUSABLE_FILES, "good": feature_collection(geometries, crs="EPSG:3857")}
    load_result = enrichment.load_zones(
        warehouse, build.make_dataframe(spark, "zone_files", files.items())
    )

    rejected = warehouse.table("rejected_zone_files").read().collect()
    assert dict(rejected) == {reason: reason for reason in UNUSABLE_FILES}
    assert load_result.rejected_files.n_rows == len(UNUSABLE_FILES)
    square_zone, point_zone, null_geometry_zone = (
        warehouse.zones.read().orderBy("zone_id").collect()
    )
    assert (
        square_zone.neighbo,
        square_zone.geoid,
        square_zone.srid,
        square_zone.aland,
    ) == ("A", "007", 4326, None)
    assert square_zone.properties == {"NEIGHBO": "A", "GEOID": "007"}
    assert square_zone.geometry.coordinates[0][0][2] == pytest.approx([1, 1], abs=1e-12)
    assert (point_zone.geometry, null_geometry_zone.geometry) == (None, None)


def test_geo_enrichment_publishes_table_and_matching_csv(spark, warehouse, tmp_path):
    zones_path = tmp_path / "zones.geojson"
    zones_path.write_text(build.BOUNDARIES)
    incidents_df = build.incidents(
        spark, located_at(7.5, 3.5), located_at(-1, 38.25), located_at(None, 1)
    )
    report = enrichment.run_geo_enrichment(warehouse, str(zones_path), incidents_df)

    enriched_df = warehouse.enriched.read()
    assert collect_sorted(
        enriched_df.select("report_number", "geometry", "index_right", "neighbo")
    ) == [
        ("R0000", "POINT (7.5 3.5)", 1, "B"),
        ("R0000", "POINT (7.5 3.5)", 2, "C"),
        ("R0001", "POINT (-1 38.25)", None, None),
        ("R0002", None, None, None),
    ]
    assert collect_sorted(
        read_csv(spark, warehouse.enriched_csv.path)
    ) == collect_sorted(enriched_df)
    assert (report.target, report.n_rows) == (warehouse.enriched.path, 4)
    assert report.metrics == {"with_zone_name": 2, "crs": "EPSG:4326"}

    for reason, body in UNUSABLE_FILES.items():
        zones_path.write_text(body)
        with pytest.raises(enrichment.NoZonesError, match=reason):
            enrichment.run_geo_enrichment(warehouse, str(zones_path), incidents_df)
    outputs = (warehouse.zones, warehouse.enriched, warehouse.enriched_csv)
    assert [output.live_versions()[-1].number for output in outputs] == [1, 1, 1]


def test_first_load_requires_zones(spark, warehouse):
    with pytest.raises(enrichment.NoZonesError):
        enrichment.run_first_load(warehouse, build.feed(spark), build.zones(spark, []))


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, tmp_path, any_size):
    report_numbers = ("moved", "hidden", "resent", "untouched")
    initial_df = build.store(
        spark, *map(record, report_numbers), record("completed", beat=None)
    )
    warehouse = Warehouse(spark, tmp_path, initial_df)
    zone_index = build_zone_index(build.zones(spark))
    batch_df = build.feed(
        spark,
        amendment("moved", longitude="7.5", latitude="3.5"),
        amendment("hidden", latitude="REDACTED"),
        amendment("completed", beat="B1"),
        record("resent", latitude="3.00"),
        record("new", longitude="15"),
    )

    def rebuild_tables():
        ingestion.rebuild_clean(warehouse)
        enrichment.rebuild_enriched(warehouse, zone_index)

    def collect_tables():
        return collect_sorted(warehouse.clean.read()), collect_sorted(
            warehouse.enriched.read()
        )

    rebuild_tables()
    assert collect_sorted(enrichment.refresh(warehouse, batch_df, zone_index)) == [
        ("completed", "added", None, "0"),
        ("hidden", "removed", "0", None),
        ("moved", "changed", "0", "1,2"),
        ("new", "added", None, ""),
    ]
    assert enrichment.refresh(warehouse, batch_df, zone_index).isEmpty()
    refreshed_tables = collect_tables()
    rebuild_tables()
    assert collect_tables() == refreshed_tables


@pytest.mark.parametrize(
    "existing", [("clean", "enriched"), ("clean",), ("enriched",), ()]
)
def test_refresh_handles_edge_cases_with_or_without_existing_tables(
    spark, tmp_path, existing
):
    initial_df = build.store(
        spark, *map(record, ["twice", "twice", "hidden", "kept", "", None])
    )
    warehouse = Warehouse(spark, tmp_path, initial_df)
    zone_index = build_zone_index(build.zones(spark))
    if "clean" in existing:
        warehouse.clean.replace(clean_reports(initial_df))
    if "enriched" in existing:
        warehouse.enriched.replace(enrich(clean_reports(initial_df), zone_index))
    edge_case_records = [
        amendment("twice", longitude="7.5", latitude="3.5"),
        amendment("hidden", latitude="REDACTED"),
        amendment("", beat=""),
        amendment("incomplete"),
        record(None),
    ]
    for batch in (edge_case_records, []):
        enrichment.refresh(warehouse, build.feed(spark, *batch), zone_index)
    clean_df = clean_reports(warehouse.store.read())
    assert sorted(row.report_number for row in clean_df.collect()) == [
        "",
        "kept",
        "twice",
        "twice",
    ]
    assert collect_sorted(warehouse.clean.read()) == collect_sorted(clean_df)
    assert collect_sorted(warehouse.enriched.read()) == collect_sorted(
        enrich(clean_df, zone_index)
    )


@pytest.fixture
def built(spark, tmp_path):
    """Return a warehouse with an enriched table and CSV of reports from March and April."""
    initial_df = build.store(
        spark, record("March"), record("April", offense_date="2025-04-01")
    )
    warehouse = Warehouse(spark, tmp_path, initial_df)
    ingestion.rebuild_clean(warehouse)
    enrichment.rebuild_enriched(
        warehouse, build_zone_index(build.zones(spark)), csv=True
    )
    return warehouse


def test_month_filter_prunes_partitions_and_redated_report_changes_partition(
    spark, built, capsys
):
    def read_report_numbers(month):
        df = Warehouse(spark, built.root).enriched.read(
            Selection(months=[month]).partitions()
        )
        df.explain("formatted")
        partition_filters = [
            line
            for line in capsys.readouterr().out.splitlines()
            if "PartitionFilters" in line
        ]
        assert any(
            "offense_month" in line and f"= {month})" in line
            for line in partition_filters
        )
        assert df.columns == list(ENRICHED_COLUMNS)
        return sorted(row.report_number for row in df.collect())

    assert read_report_numbers(3) == ["March"]
    date_update_df = build.feed(spark, amendment("March", offense_date="2025-04-02"))
    enrichment.refresh(built, date_update_df, build_zone_index(build.zones(spark)))
    assert (read_report_numbers(3), read_report_numbers(4)) == ([], ["April", "March"])


def test_table_and_csv_stay_in_sync_on_success_and_failure(spark, built, monkeypatch):
    def read_zone_names():
        enriched_df = built.enriched.read()
        assert collect_sorted(
            read_csv(spark, built.enriched_csv.path)
        ) == collect_sorted(enriched_df)
        return [
            name
            for _, name in collect_sorted(
                enriched_df.select("report_number", "neighbo")
            )
        ]

    def raise_disk_full(*_):
        raise OSError("disk full")

    zone_index = build_zone_index(build.zones(spark))
    location_update_df = build.feed(spark, amendment("March", longitude="5"))
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="disk full"):
        patcher.setattr(enrichment, "stage_csv", raise_disk_full)
        enrichment.refresh(built, location_update_df, zone_index)
    assert read_zone_names() == ["A", "A"]
    enrichment.refresh(built, location_update_df, zone_index)
    assert read_zone_names() == ["A", "B"]

    body = feature_collection({"New": SQUARE}, crs="urn:ogc:def:crs:OGC:1.3:CRS84")
    zone_files_df = build.make_dataframe(spark, "zone_files", [("new.geojson", body)])
    with pytest.raises(enrichment.NoZonesError, match="unknown_crs"):
        enrichment.rezone(built, zone_files_df)
    enrichment.rezone(built, zone_files_df, csv=False, crs_aliases=True)
    assert read_zone_names() == ["New", None]


def test_crs_aliases_are_resolved_when_enabled(spark):
    expected_srids = {
        "urn:ogc:def:crs:EPSG::4326": 4326,
        "http://www.opengis.net/def/crs/OGC/1.3/CRS84": 4326,
        "crs84": 4326,
        "urn:ogc:def:crs:EPSG:6.18:3857": 3857,
        "EPSG:43260": None,
    }
    files = [
        (name, feature_collection({"A": SQUARE}, crs=name)) for name in expected_srids
    ]
    parsed_df = geojson.parse_files(
        build.make_dataframe(spark, "zone_files", files), crs_aliases=True
    )
    assert dict(parsed_df.select("file_name", "srid").collect()) == expected_srids


def test_empty_enriched_table_preserves_columns(spark, warehouse):
    ingestion.rebuild_clean(warehouse)
    enrichment.rebuild_enriched(warehouse, build_zone_index(build.zones(spark)))
    reloaded_df = Warehouse(spark, warehouse.root).enriched.read(
        Selection().partitions()
    )
    assert (reloaded_df.columns, reloaded_df.count()) == (list(ENRICHED_COLUMNS), 0)


def test_features_from_single_file_are_decoded_across_partitions(spark, as_if_large):
    geometry = build.multipolygon(build.SHAPES["A"])
    features = [
        {"properties": {"NEIGHBO": f"Z{n}"}, "geometry": geometry} for n in range(40)
    ]
    body = json.dumps({"type": "FeatureCollection", "features": features})
    parsed_df = geojson.parse_files(
        build.make_dataframe(spark, "zone_files", [("many.geojson", body)])
    )
    zone_rows = (
        geojson.extract_zones(parsed_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.zone_id, row.neighbo) for row in zone_rows) == [
        (n, f"Z{n}") for n in range(40)
    ]
    assert all(row.geometry.asDict() == geometry for row in zone_rows)
    assert len({row.task for row in zone_rows}) == 4
