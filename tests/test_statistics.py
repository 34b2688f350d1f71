"""Tests for restatements, redacted-location allocation, land-use overlay and sidebar filters."""

import json
import logging
import math
from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pytest

from blotter.operators import overlay
from blotter.operators.selection import Selection
from blotter.plans import dashboard, statistics
from blotter.plans.enrichment import NoZonesError
from blotter.plans.warehouse import Warehouse
from blotter.queries.catalog import QUERIES
from blotter.schemas import SHAPE_TYPE
from tests import build
from tests.build import amendment, located_at, rectangle_ring, record
from tests.compare import assert_same_rows, collect_sorted


def to_hectares(square_degrees, latitude):
    return square_degrees * 1_236_431 * math.cos(math.radians(latitude))


def test_restatements_account_for_every_change(spark, warehouse):
    july = {"received_at": datetime(2025, 7, 31, 23)}
    august = {"received_at": datetime(2025, 8, 1)}
    records_df = build.feed(
        spark,
        amendment("A", offense_date="2025-04-01", arrival_seq=20, **july),
        amendment("A", offense_date="2025-05-01", arrival_seq=10, **august),
        amendment("B", latitude="REDACTED", **august),
        record("C", received_at=datetime(2025, 10, 1)),
    )
    stored_df = build.store(spark, record("A"), record("B"))
    restatements = statistics.publish_restatements(
        warehouse,
        stored_df,
        records_df.union(records_df),
        date(2025, 6, 1),
        date(2025, 9, 1),
    ).collect()
    assert sorted(
        (row.as_of.month, row.offense_month.month, *row[3:]) for row in restatements
    ) == [
        (6, 3, 2, 2, 0, 0, 0),
        (7, 3, 1, 0, 0, 1, 0),
        (7, 4, 1, 0, 1, 0, 0),
        (8, 3, 0, 0, 0, 0, 1),
        (8, 4, 1, 0, 0, 0, 0),
        (9, 4, 1, 0, 0, 0, 0),
    ]


def test_redacted_reports_are_allocated_proportionally_by_beat(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "blotter")
    located = [
        located_at("3", "3"),
        located_at("3", "3"),
        located_at("7.5", "3.5"),
        located_at("50", "50"),
    ]
    redacted = [
        located_at("REDACTED", "REDACTED"),
        located_at("0", "0", offense_category="OTHER"),
    ]
    edge_cases = [
        located_at("3", "-1.0", beat="B2"),
        located_at("3", "3", precinct="-"),
    ]
    reports = (
        record(str(n), **row) for n, row in enumerate(located + redacted + edge_cases)
    )
    warehouse = Warehouse(spark, tmp_path, build.store(spark, *reports))
    totals_df = statistics.publish_corrected_totals(warehouse, build.zones(spark))
    expected = [
        (zone_id, category, weight * n, n / 4, weight * n + n / 4)
        for zone_id, n in enumerate([2, 1, 1, 0, 0])
        for category, weight in (("PROPERTY CRIME", 1), ("OTHER", 0))
    ]
    assert_same_rows(totals_df.collect(), expected)
    assert "{'hidden': 3, 'in_no_zone': 1}" in caplog.text
    with pytest.raises(NoZonesError):
        statistics.publish_corrected_totals(warehouse, build.zones(spark, []))


def test_parcels_are_clipped_by_zone_boundaries_and_holes(spark, warehouse, any_size):
    def make_parcel(parcel_id, land_use, *rings):
        return (
            parcel_id,
            land_use,
            None,
            json.dumps({"type": "Polygon", "coordinates": rings}),
        )

    parcel_rows = [
        make_parcel(
            1, "park", rectangle_ring(0, 0, 5, 3), rectangle_ring(3, 1, 4.5, 2)[::-1]
        ),
        make_parcel(2, None, rectangle_ring(6, 2, 10, 4)[::-1]),
        make_parcel(3, "open ring", rectangle_ring(0, 0, 1, 1)[:-1]),
    ]
    incidents_df = build.incidents(
        spark,
        located_at(0.5, 0.5),
        located_at(1.5, 1.5),
        located_at(3.5, 1.5),
        located_at(7.5, 3.5),
    )
    rates_df = statistics.publish_land_use_rates(
        warehouse,
        incidents_df,
        build.make_dataframe(spark, "parcels", parcel_rows),
        build.zones(spark),
    )
    areas = {(0, "park"): to_hectares(10, 1.5), (1, "park"): to_hectares(2.5, 1.5)}
    areas |= {(1, None): to_hectares(4, 3), (2, None): to_hectares(2, 3)}
    counts = {(0, "park"): 1, (1, None): 1, (2, None): 1}
    group_keys = [
        (zone_id, land_use) for zone_id in range(5) for land_use in ("park", None)
    ]
    totals = [(*key, areas.get(key, 0.0), counts.get(key, 0)) for key in group_keys]
    expected = [(*row, row[3] / row[2] if row[2] else None) for row in totals]
    assert_same_rows(rates_df.collect(), expected)
    assert warehouse.table("statistics/parcel_pieces").read().count() == 4


def test_intersection_areas_with_slanted_edges_match_convex_clipping(spark):
    def cross_product(a, b, p):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])

    def clipped_area(ring):
        for a, b in pairwise(convex_ring):
            clipped_ring = []
            for p, q in pairwise([*ring, *ring[:1]]):
                p_side = cross_product(a, b, p)
                q_side = cross_product(a, b, q)
                clipped_ring += [p] * int(p_side >= 0)
                clipped_ring += (
                    [p + (q - p) * p_side / (p_side - q_side)]
                    if p_side * q_side < 0
                    else []
                )
            ring = clipped_ring
        return sum(cross_product(ring[0], p, q) for p, q in pairwise(ring)) / 2

    rng = np.random.default_rng(0)
    convex_ring = [[0, 1], [5, 0], [7, 4], [2, 6], [0, 1]]
    star_polygons = []
    for n_vertices in [*rng.integers(3, 12, 40), 600]:
        angles = np.linspace(0, 2 * np.pi, n_vertices, endpoint=False) + rng.random()
        offsets = np.c_[np.cos(angles), np.sin(angles)] * rng.uniform(
            0.5, 3, (n_vertices, 1)
        )
        star_polygons.append(rng.uniform(0, 6, 2) + offsets)
    shapes = [
        (n, [[[*polygon.tolist(), polygon[0].tolist()]]])
        for n, polygon in enumerate(star_polygons)
    ]
    parcels_df = build.make_dataframe(
        spark, f"parcel_id long, shape {SHAPE_TYPE}", shapes
    )
    actual = overlay.intersect_parcels_with_zones(
        parcels_df, build.zones(spark, [("A", [[convex_ring]])])
    ).collect()
    expected = [
        (
            n,
            0,
            to_hectares(
                clipped_area(list(polygon)),
                (polygon[:, 1].min() + polygon[:, 1].max()) / 2,
            ),
        )
        for n, polygon in enumerate(star_polygons)
    ]
    assert_same_rows(actual, [row for row in expected if row[2]])


def test_overlay_counts_match_combined_zone_and_parcel_joins(spark, data_dir):
    zone_join_df, parcel_join_df = (
        QUERIES[f"{layer}_spatial_join"](spark, data_dir)
        for layer in ("zone", "parcel")
    )
    matched_df = zone_join_df.join(parcel_join_df, "report_number").dropna(
        subset=["zone_id", "parcel_id"]
    )
    rates_df = QUERIES["land_use_overlay_job"](spark, data_dir).filter(
        "n > 0 AND hectares > 0"
    )
    counts = collect_sorted(matched_df.groupBy("zone_id", "land_use").count())
    assert (
        counts and collect_sorted(rates_df.select("zone_id", "land_use", "n")) == counts
    )


def test_sidebar_options_are_published_when_no_incidents_match(
    spark, warehouse, caplog
):
    monthly_rows = [{"offense_date": datetime(2025, month, 1)} for month in (10, 2, 2)]
    incidents_df = build.incidents(
        spark, *monthly_rows, {"offense_date": datetime(2024, 5, 1)}
    )
    selection = Selection(years=[2025, 1999], months=[2], neighborhoods=[])
    assert collect_sorted(
        dashboard.publish_options(warehouse, incidents_df, selection)
    ) == [
        ("day", "1", 1, 2, True),
        ("month", "10", 2, 1, False),
        ("month", "2", 1, 2, True),
        ("neighborhood", "HILL", 1, 2, False),
        ("year", "2024", 1, 1, False),
        ("year", "2025", 2, 3, True),
    ]
    assert "no incidents pass" in caplog.text
