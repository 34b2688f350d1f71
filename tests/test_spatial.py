"""Tests for spatial operators against hand-computed results and exact brute-force references."""

import json
import math
import random
from fractions import Fraction
from itertools import pairwise, product

import pytest

from blotter.operators import parcels, zones
from blotter.operators.nearest import with_nearest_zone
from blotter.operators.polygons import PolygonIndex
from blotter.queries.spatial import zone_choropleth_export, zone_spatial_join
from blotter.schemas import SHAPE_TYPE
from blotter.sources.inputs import load_table
from tests import build
from tests.build import located_at, rectangle_ring, make_dataframe
from tests.compare import assert_same_rows, sort_rows, collect_sorted

EXPECTED_ZONES_BY_POINT = {
    (3, 3): "A",
    (0.5, 1): "A",
    (1.5, 1.5): "",
    (1, 1.5): "",
    (4, 2): "",
    (0, 0): "",
    (7.5, 3.5): "BC",
    (20.5, 20.5): "C",
    (15, 15): "",
    (None, 3): "",
    (math.nan, 3): "",
    (math.inf, 1e300): "",
}


@pytest.fixture(scope="module")
def hand_points(spark):
    return build.incidents(
        spark, *(located_at(*point) for point in EXPECTED_ZONES_BY_POINT)
    )


def polygon_edges(shape):
    return [edge for polygon in shape for ring in polygon for edge in pairwise(ring)]


def classify_point(shape, x, y) -> str:
    crossings = 0
    for (x1, y1), (x2, y2) in polygon_edges(shape):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return "border"
        if (x1 > x) != (x2 > x):
            crossings += y1 + Fraction((y2 - y1) * (x - x1), x2 - x1) > y
    return "inside" if crossings % 2 else "outside"


def random_ring(rng, max_offset, n_vertices):
    x, y = rng.randint(-12, 12), rng.randint(-12, 12)
    ring = [
        [
            x + rng.randint(-max_offset, max_offset),
            y + rng.randint(-max_offset, max_offset),
        ]
        for _ in range(n_vertices)
    ]
    return [*ring, ring[0]]


def test_zone_join_matches_only_interior_points(spark, hand_points, any_size):
    index = zones.build_zone_index(build.zones(spark))
    assert index.is_broadcast == (any_size == "small")
    expected = [
        (f"R{i:04}", name)
        for i, names in enumerate(EXPECTED_ZONES_BY_POINT.values())
        for name in names or [None]
    ]
    assert (
        collect_sorted(index.join(hand_points).select("report_number", "neighbo"))
        == expected
    )
    assert collect_sorted(zones.summarize_coverage(hand_points, index)) == [
        (13, 5, 12, 3, 1, 2, 3, 3)
    ]


def test_polygon_index_matches_brute_force(spark, any_size):
    # Integer coordinates put many points on edges, vertices and cell borders. Rings may intersect.
    rng = random.Random(7)
    shapes = [
        [[random_ring(rng, max_offset, n_vertices) for _ in range(n_rings)]]
        for max_offset, n_vertices, n_rings in product(
            (1, 4, 15, 3000), (3, 8, 40), (1, 2)
        )
    ]
    shapes += [[[ring[::-1] for ring in shape[0]]] for shape in shapes[::5]]
    points = list(product(range(-16, 17), repeat=2))
    index = PolygonIndex(
        make_dataframe(spark, f"id int, shape {SHAPE_TYPE}", enumerate(shapes))
    )
    joined_df = index.join(
        make_dataframe(spark, "longitude double, latitude double", points),
        "inner",
        borders=True,
    )

    relations = (
        (x, y, i, classify_point(shape, x, y))
        for x, y in points
        for i, shape in enumerate(shapes)
    )
    expected = [
        (float(x), float(y), i, r == "border")
        for x, y, i, r in relations
        if r != "outside"
    ]
    assert collect_sorted(joined_df) == sort_rows(expected)


def test_index_with_skewed_polygon_sizes_is_not_broadcast(spark):
    tiny_shapes = [[[rectangle_ring(i, 0, i + 1e-4, 1e-4)]] for i in range(50)]
    polygons_df = make_dataframe(
        spark,
        f"id int, shape {SHAPE_TYPE}",
        enumerate([[[rectangle_ring(-170, -80, 170, 80)]], *tiny_shapes]),
    )
    index = PolygonIndex(polygons_df)
    assert not index.is_broadcast
    assert collect_sorted(
        index.join(build.incidents(spark, located_at(5e-5, 5e-5))).select("id")
    ) == [(0,), (1,)]


def test_zones_without_geometry_match_nothing(spark, hand_points):
    null_geometry_df = build.zones(spark, [("E", None)])
    assert zones.build_zone_index(null_geometry_df).join(hand_points).count() == len(
        EXPECTED_ZONES_BY_POINT
    )
    assert with_nearest_zone(hand_points, null_geometry_df).isEmpty()


def test_zone_totals_are_grouped_by_name_and_default_to_zero(spark, hand_points):
    zones_df = build.zones(spark, zip(["X", "X", None, "D"], build.SHAPES.values()))
    totals_df = zones.with_name_totals(
        zones_df, zones.build_zone_index(zones_df).join(hand_points)
    )
    assert collect_sorted(totals_df.select("zone_id", "n")) == [
        (0, 3),
        (1, 3),
        (2, 0),
        (3, 0),
    ]


def test_nearest_zone_matches_brute_force(spark, any_size):
    def distance_to_edge(point, edge):
        p, a, b = (complex(*position) for position in (point, *edge))
        return abs(p - a - min(max(((p - a) / (b - a)).real, 0), 1) * (b - a))

    rng = random.Random(3)
    points = [(4.0, 2.0), (4.0, -3.0), (1.5, 1.5), (-180.0, 85.0)]
    points += [(rng.uniform(-5, 35), rng.uniform(-5, 35)) for _ in range(200)]
    expected = []
    for point in points:
        min_distance, name = min(
            (min(distance_to_edge(point, edge) for edge in polygon_edges(shape)), name)
            for name, shape in build.SHAPES.items()
            if shape
        )
        expected.append((*point, name, min_distance))
    points_df = make_dataframe(
        spark, "longitude double, latitude double", [*points, (0.0, 86.0), (None, 1.0)]
    )
    assert_same_rows(
        with_nearest_zone(points_df, build.zones(spark)).drop("zone_id").collect(),
        expected,
    )


def test_parcel_status_reports_first_validation_error(spark):
    def to_geojson(coordinates, geometry_type="Polygon"):
        return json.dumps({"type": geometry_type, "coordinates": coordinates})

    ring = rectangle_ring(0, 0, 1, 1)
    # The malformed geometries are synthetic test data.
    cases = [
        (4326, None, "missing"),
        (4326, to_geojson([ring])[:-1], "unreadable"),
        (4326, f"[{to_geojson([ring])}]", "unreadable"),
        (1, to_geojson([1, 2], "Point"), "not_polygon"),
        (4326, to_geojson([[ring]]), "not_polygon"),
        (4326, to_geojson([ring], "MultiPolygon"), "not_polygon"),
        (4326, to_geojson([]), "not_polygon"),
        (4326, to_geojson([[["0", "0"], *ring]]), "not_polygon"),
        (4326, to_geojson([[[0, None], *ring]]), "not_polygon"),
        (4326, to_geojson([ring, None]), "not_polygon"),
        (1, to_geojson([ring[:3]]), "unknown_srid"),
        (3857, to_geojson([ring[:3], ring[:4]]), "short_ring"),
        (4326, to_geojson([[]]), "short_ring"),
        (None, to_geojson([ring[:4]]), "open_ring"),
        (None, to_geojson([[ring, ring], [ring]], "MultiPolygon"), "ok"),
    ]
    parcels_df = make_dataframe(
        spark, "parcels", ((i, None, *case[:2]) for i, case in enumerate(cases))
    )
    actual = sorted(parcels.describe_parcels(parcels.decode(parcels_df)).collect())
    assert [row.status for row in actual] == [status for _, _, status in cases]
    assert {row[2:] for row in actual} == {(None, None, None), (2, 1, 15)}


def test_choropleth_export_preserves_zone_geometry_and_totals(spark, data_dir):
    geometry_by_zone = {
        zone.zone_id: zone.geometry
        for zone in load_table(spark, data_dir, "zones").collect()
    }
    matched_df = zone_spatial_join(spark, data_dir).dropna(subset="neighbo")
    totals_by_name = dict(matched_df.groupBy("neighbo").count().collect())
    exported_zones = zone_choropleth_export(spark, data_dir).collect()
    assert sorted(zone.zone_id for zone in exported_zones) == sorted(geometry_by_zone)
    for zone_id, name, n, geojson in exported_zones:
        assert n == totals_by_name.get(name, 0)
        assert (geojson and json.loads(geojson)) == (
            geometry_by_zone[zone_id] and geometry_by_zone[zone_id].asDict()
        )
