"""Tests for catalog queries on small inputs with hand-computed expected results."""

import json
import logging
from datetime import date, datetime

import pytest

from blotter.plans import ingestion
from blotter.plans.warehouse import Warehouse
from blotter.queries.catalog import QUERIES
from tests import build
from tests.build import located_at, rectangle_ring, record
from tests.compare import assert_same_rows, collect_sorted

# The center of grid cell (0, 0), and Web Mercator coordinates (metres) at 1 degree east and north.
PIXEL_CENTER = 0.5 / 512
EAST = 111_319.49079327357
NORTH = 111_325.14286638486


@pytest.fixture
def ask(spark, tables):
    return lambda name, **frames: QUERIES[name](spark, tables(**frames)).collect()


def test_ingest_run_report(spark, ask):
    stored = build.store(spark, record("old", offense_date="2025-06-30T18:00:00"))
    records = build.feed(
        spark,
        record("old", offense_date="2025-06-24"),
        record("new", offense_date="2025-07-01"),
        record("new", offense_date="2025-12-31T23:59:59.5"),
        record(None, offense_date="2026-01-01"),
        record("undated", offense_date="unknown"),
    )
    rows = ask(
        "ingest_run_report", raw_store=stored, feed_records=records.union(records)
    )
    runs = {
        (str(row.as_of), row.lookback_days): (str(row.start_day), *row[3:])
        for row in rows
    }
    assert len(runs) == 9
    assert runs["2025-06-30", 0] == ("2025-07-01", True, 0, 0, 0, 0)
    assert runs["2025-06-30", 7] == ("2025-06-24", False, 1, 0, 0, 1)
    assert runs["2025-12-31", 0] == ("2025-07-01", False, 2, 0, 1, 0)
    assert runs["2026-06-30", 90] == ("2025-04-02", False, 4, 1, 1, 1)


def test_heat_density_surface(spark, ask):
    rows = ask(
        "heat_density_surface",
        incidents=build.incidents(spark, *[located_at(PIXEL_CENTER, PIXEL_CENTER)] * 2),
    )
    heat = {(row.cell_x, row.cell_y): row.heat for row in rows}
    assert len(heat) == 25 and {row.n for row in rows} == {2}
    assert [heat[0, 0], heat[-1, 0], heat[2, -2]] == pytest.approx(
        [2, 128 / 81, 2 / 81]
    )


def test_hot_cell_scores(spark, ask):
    rows = ask(
        "hot_cell_scores",
        incidents=build.incidents(spark, *[located_at(PIXEL_CENTER, PIXEL_CENTER)] * 9),
    )
    # Nine cells with mean 1 and variance 8. A 3x3 window covers 4 at a corner and 6 at a side.
    corners = [(x, y, 0, 9, 5 / 20**0.5) for x in (-1, 1) for y in (-1, 1)]
    sides = [(x, y, 0, 9, 3 / 18**0.5) for x, y in ((0, 1), (0, -1), (1, 0), (-1, 0))]
    assert_same_rows(rows, [(0, 0, 9, 9, None), *corners, *sides])


def test_patrol_area_rollup(spark, ask):
    late = {"beat": None, "report_date_time": datetime(2025, 3, 5, 9)}
    too_late = {
        "offense_category": "VIOLENT CRIME",
        "report_date_time": datetime(2025, 9, 1),
    }
    rows = ask(
        "patrol_area_rollup", incidents=build.incidents(spark, {}, late, too_late)
    )
    expected = [
        ("city", None, None, None, 3, 1, 2.0),
        ("precinct", "P1", None, None, 3, 1, 2.0),
        ("sector", "P1", "S1", None, 3, 1, 2.0),
        ("beat", "P1", "S1", "B1", 2, 1, 1.0),
        ("beat", "P1", "S1", "-", 1, 0, 3.0),
    ]
    assert_same_rows(rows, [(date(2025, 3, 1), *row) for row in expected])


def test_period_comparison(spark, ask):
    days = (
        "2026-07-01 2026-06-30 2026-06-03 2026-06-03 2026-06-02 2026-05-06 2026-05-05"
    )
    days += " 2025-07-01 2025-06-30 2025-01-01"
    dated_incidents = (
        {"offense_date": datetime.fromisoformat(f"{day} 23:59")} for day in days.split()
    )
    old_incident = {"precinct": "P2", "offense_date": datetime(2020, 1, 1)}
    rows = ask(
        "period_comparison",
        incidents=build.incidents(spark, *dated_incidents, old_incident),
    )
    assert_same_rows(
        rows,
        [
            ("P1", "PROPERTY CRIME", 3, 2, 6, 2, 0.5, 2.0),
            ("P2", "PROPERTY CRIME", 0, 0, 0, 0, None, None),
        ],
    )


def test_label_zone_crosswalk(spark, ask):
    locations = [
        located_at(3, 3),
        located_at(3, 3),
        located_at(7.5, 3.5),
        located_at(1.5, 1.5),
        located_at(7.5, 3.5, neighborhood="-"),
    ]
    incidents = build.incidents(spark, *locations, located_at(3, 3, neighborhood=None))
    assert_same_rows(
        ask("label_zone_crosswalk", incidents=incidents, zones=build.zones(spark)),
        [
            ("HILL", "A", 2, 0.5, True),
            ("HILL", "B", 1, 0.25, False),
            ("HILL", "C", 1, 0.25, False),
            ("-", "B", 1, 0.5, True),
            ("-", "C", 1, 0.5, False),
        ],
    )


def test_top_offenses_per_zone(spark, ask):
    zone_a_incidents = [
        located_at(3, 3, offense_sub_category=category) for category in "FFFEDCBA"
    ]
    incidents = build.incidents(
        spark, *zone_a_incidents, *[located_at(5, 1, offense_sub_category="F")] * 2
    )
    rare_offenses = [
        (0, category, 1, rank, 1 / 8, 1.25) for rank, category in enumerate("ABCD", 2)
    ]
    assert_same_rows(
        ask("top_offenses_per_zone", incidents=incidents, zones=build.zones(spark)),
        [(0, "F", 3, 1, 3 / 8, 0.75), *rare_offenses, (1, "F", 2, 1, 1.0, 2.0)],
    )


def test_zone_density_vs_neighbors(spark, ask):
    zones = build.zones(spark)
    zones = zones.withColumn("aland", (zones.zone_id + 1) % 5 * 500_000)
    incidents = build.incidents(
        spark,
        located_at(3, 3),
        located_at(3, 3),
        located_at(7.5, 3.5),
        located_at(4, 2),
    )
    assert_same_rows(
        ask("zone_density_vs_neighbors", incidents=incidents, zones=zones),
        [
            (0, 2, 4.0, 1, 1.0),
            (1, 1, 1.0, 1, 4.0),
            (2, 1, 1 / 1.5, 0, None),
            (3, 0, 0.0, 0, None),
            (4, 0, None, 0, None),
        ],
    )


def test_rezone_rebuild(spark, ask, warehouse, monkeypatch):
    monkeypatch.setattr(Warehouse, "scratch", lambda *_: warehouse)
    geojson = build.feature_collection(
        {"North": build.multipolygon([[rectangle_ring(0, 2.5, 20, 9)]])}
    )
    rows = ask(
        "rezone_rebuild",
        incidents=build.incidents(
            spark,
            located_at(3, 3),
            located_at(3, 1),
            located_at(7.5, 3.5),
            located_at(15, 5),
            located_at(None, 1),
        ),
        zones=build.zones(spark),
        zone_files=build.make_dataframe(
            spark, "zone_files", [("districts.geojson", geojson)]
        ),
    )
    reassignments = [(old_zone, "North", 1) for old_zone in ("A", "B", "C", None)]
    assert_same_rows(rows, [*reassignments, ("A", None, 1), (None, None, 1)])
    assert [version.number for version in warehouse.enriched.live_versions()] == [2]
    zone_counts = warehouse.enriched.read().groupBy("neighbo").count()
    assert collect_sorted(zone_counts) == [("North", 3), (None, 2)]


def test_offense_label_counts(spark, ask):
    included = [
        {},
        {"offense_sub_category": "arson", "offense_code_description": None},
        {},
    ]
    excluded = [{"precinct": None}, {"offense_date": datetime(2024, 12, 31)}]
    assert_same_rows(
        ask(
            "offense_label_counts",
            incidents=build.incidents(spark, *included, *excluded),
        ),
        [
            ("offense_sub_category", "THEFT", 2, 1),
            ("offense_sub_category", "arson", 1, 2),
            ("offense_code_description", "Goods taken", 2, 1),
        ],
    )


def test_parcel_reproject(spark, ask, warehouse, monkeypatch, caplog):
    def make_square(east, north):
        return json.dumps(
            {"type": "Polygon", "coordinates": [rectangle_ring(0, 0, east, north)]}
        )

    monkeypatch.setattr(Warehouse, "scratch", lambda *_: warehouse)
    caplog.set_level(logging.INFO, "blotter")
    parcel_rows = [
        (1, "park", None, make_square(1, 1)),
        (2, "shop", 3857, make_square(EAST, NORTH)),
    ]
    # The unknown SRID and the trailing text are made up for the test.
    parcel_rows += [
        (3, "park", 1, make_square(1, 1)),
        (4, "park", 4326, make_square(1, 1) + '],"x":[1'),
    ]
    rows = ask(
        "parcel_reproject", parcels=build.make_dataframe(spark, "parcels", parcel_rows)
    )
    assert len(rows) == 10
    northeast_corners = [row for row in rows if row.position_no == 2]
    assert_same_rows(
        northeast_corners, [(n, 0, 0, 2, 1.0, 1.0, EAST, NORTH) for n in (1, 2)]
    )

    stored = warehouse.table("parcels").read().orderBy("parcel_id").collect()
    assert [(row.parcel_id, row.srid) for row in stored] == [(1, 4326), (2, 4326)]
    assert json.loads(stored[1].geometry_json)["coordinates"][0][0][2] == pytest.approx(
        [1, 1]
    )
    unusable_df = (
        warehouse.table("unusable_parcels").read().select("parcel_id", "status")
    )
    assert collect_sorted(unusable_df) == [(3, "unknown_srid"), (4, "unreadable")]
    assert "4 parcels: {'unusable': 2, 'unknown_srid': 1}" in caplog.text


def test_quarantine_preserves_raw_field_values(spark, warehouse):
    redacted = record(
        "B", latitude="REDACTED", offense_date="2025-3-1 1:2:3", remarks=" as sent "
    )
    records = build.feed(spark, record("A"), redacted)
    (row,) = ingestion.quarantine_rejected(warehouse, records).collect()
    assert {name: row[name] for name in redacted} == redacted
    assert (row.arrival_seq, row.reason) == (2, "hidden_position")


def test_empty_store_logs_warning(spark, ask, caplog):
    assert ask("store_load_typed", raw_store=build.store(spark)) == []
    assert "the raw store is empty" in caplog.text
