"""Tests for repeats, clusters and trends, using brute-force references and handwritten cases."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from blotter.operators import clusters, cooccurrence, grids, proximity, repeats, trends
from blotter.schemas import DRAFT_REPORT_NUMBER
from tests import build
from tests.build import amendment, located_at, make_dataframe
from tests.compare import assert_same_rows, sort_rows, collect_sorted
from tests.cost import measure_task_metrics

START = datetime(2025, 3, 1)


class IncidentSample:
    """Synthetic incidents: co-located, densely clustered, scattered and across the antimeridian."""

    def __init__(self, spark):
        rng = random.Random(5)

        def sample_points(x, y, stddev, n):
            samples = ((rng.gauss(x, stddev), rng.gauss(y, stddev)) for _ in range(n))
            return [((x + 180) % 360 - 180, y) for x, y in samples]

        points = (
            [(10.0, 50.0)] * 40
            + sample_points(10, 50, 6e-4, 350)
            + sample_points(10, 50, 6e-3, 250)
        )
        points += sample_points(180, -70, 1e-3, 60)
        self.hours = np.array([12 * rng.randrange(120) for _ in points])
        self.kinds = np.array([rng.choice("aab") for _ in points])
        rows = (
            located_at(
                *point,
                offense_date=self.time(i),
                offense_code=code,
                offense_sub_category=code,
            )
            for i, (point, code) in enumerate(zip(points, self.kinds, strict=True))
        )
        self.incidents = build.incidents(
            spark,
            *rows,
            located_at(None, 50),
            located_at(math.nan, 50),
            located_at(10, 86),
        )
        x, y = np.radians(points).T
        haversine = np.sin((y - y[:, None]) / 2) ** 2
        haversine += np.cos(y) * np.cos(y[:, None]) * np.sin((x - x[:, None]) / 2) ** 2
        self.metres = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))
        self.hours_after = self.hours[:, None] - self.hours
        self.alike = self.kinds[:, None] == self.kinds

    def time(self, i) -> datetime:
        return START + timedelta(hours=int(self.hours[i]))


@pytest.fixture(scope="module")
def crowd(spark):
    return IncidentSample(spark)


@pytest.fixture(params=["flat", "deep", "deep and shuffled"])
def any_tree(request, monkeypatch):
    """Run with a flat and a subdivided spatial index, covering broadcast and shuffle joins."""
    monkeypatch.setattr(
        proximity, "MAX_LEAF_MEMBERS", 1000 if request.param == "flat" else 12
    )
    if "shuffled" in request.param:
        request.getfixturevalue("as_if_large")


def connected_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest node index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels


def test_near_repeats_match_brute_force(crowd, any_tree):
    is_near_repeat = (
        crowd.alike
        & (crowd.metres <= 150)
        & (crowd.hours_after > 0)
        & (crowd.hours_after <= 168)
    )
    expected = []
    for i, matches in enumerate(map(np.flatnonzero, is_near_repeat)):
        if len(matches):
            n_colocated = int((crowd.metres[i, matches] == 0).sum())
            expected.append(
                (f"R{i:04}", len(matches), n_colocated, max(map(crowd.time, matches)))
            )
    assert collect_sorted(repeats.find_near_repeats(crowd.incidents)) == expected


def test_incident_series_match_brute_force(crowd, any_tree):
    labels = connected_component_labels(
        crowd.alike & (crowd.metres <= 150) & (abs(crowd.hours_after) <= 72)
    )
    expected = []
    for i, label in enumerate(labels):
        times = [crowd.time(member) for member in np.flatnonzero(labels == label)]
        if len(times) > 1:
            expected.append(
                (f"R{i:04}", f"R{label:04}", len(times), min(times), max(times))
            )
    assert collect_sorted(clusters.incident_series(crowd.incidents)) == expected


def test_density_clusters_match_reference_dbscan(crowd, any_tree):
    is_neighbor = crowd.metres <= 100
    is_core = is_neighbor.sum(axis=1) >= len(is_neighbor) / 40
    labels = connected_component_labels(is_neighbor & is_core & is_core[:, None])
    expected = []
    for i, core_neighbors in enumerate(is_neighbor & is_core):
        role = "core" if is_core[i] else "border" if core_neighbors.any() else "noise"
        expected.append(
            (
                f"R{i:04}",
                role,
                f"R{labels[core_neighbors].min():04}" if core_neighbors.any() else None,
            )
        )
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert (
        collect_sorted(clusters.density_clusters(crowd.incidents, one_in=40))
        == expected
    )


def make_dense_incidents(spark, n: int):
    """Generate incidents of one offense type at distinct points in 1 square km over 3 days."""
    return spark.range(n).selectExpr(
        "printf('R%06d', id) AS report_number",
        "'a' AS offense_code",
        "'a' AS offense_sub_category",
        f"TIMESTAMP_NTZ '{START}' + id * INTERVAL 72 HOURS / {n} AS offense_date",
        "10 + 0.014d * pmod(xxhash64(id, 1), 1000000) / 1000000 AS longitude",
        "50 + 0.009d * pmod(xxhash64(id, 2), 1000000) / 1000000 AS latitude",
    )


def test_incident_series_shuffle_is_bounded_in_dense_area(spark):
    def compute_series():
        incidents = make_dense_incidents(spark, 10_000).drop("offense_code")
        code_expr = "string(int(substr(report_number, 2)) % 20) AS offense_code"
        series = clusters.incident_series(incidents.selectExpr("*", code_expr))
        sizes = series.groupBy("series_label", "series_size").count()
        assert collect_sorted(sizes) == [(f"R{i:06}", 500, 500) for i in range(20)]

    assert measure_task_metrics(spark, compute_series).shuffled_rows < 8 * 10_000


def test_incident_series_spans_multiple_spatiotemporal_blocks(spark):
    rows = (
        located_at(10 + 0.002 * i, 50) | after(hours=72 * i, microseconds=i // 70)
        for i in range(99)
    )
    series = clusters.incident_series(build.incidents(spark, *rows))
    sizes = series.groupBy("series_label", "series_size").count()
    assert collect_sorted(sizes) == [("R0000", 70, 70), ("R0070", 29, 29)]


def test_near_repeats_shuffle_is_bounded_in_dense_area(spark):
    def count_near_repeats():
        assert (
            repeats.find_near_repeats(make_dense_incidents(spark, 10_000)).count()
            > 9_900
        )

    assert measure_task_metrics(spark, count_near_repeats).shuffled_rows < 8 * 10_000


def test_clustering_shuffle_is_bounded_at_density_threshold(spark):
    def compute_clusters():
        result = clusters.density_clusters(
            make_dense_incidents(spark, 10_000), least_count=330
        )
        assert {row.point_role for row in result.collect()} == {
            "core",
            "border",
            "noise",
        }

    assert measure_task_metrics(spark, compute_clusters).shuffled_rows < 10 * 10_000


def test_empty_or_single_row_input_has_no_series_repeats_or_clusters(spark):
    for rows, expected in (([], []), ([located_at(1, 1)], [("R0000", "noise", None)])):
        incidents = build.incidents(spark, *rows)
        assert collect_sorted(clusters.density_clusters(incidents)) == expected
        assert clusters.incident_series(incidents).isEmpty()
        assert repeats.find_near_repeats(incidents).isEmpty()


def after(**offset) -> dict:
    return {"offense_date": START + timedelta(**offset)}


def test_duplicate_reports_are_sessionized_with_30_minute_max_gap(spark, any_size):
    minutes = [60, 30, 0, 0, 90.001, 200, 201]
    incidents = build.incidents(
        spark, *(after(minutes=m) for m in minutes), after() | located_at(1, 1)
    )
    assert collect_sorted(repeats.find_duplicate_reports(incidents)) == [
        *((f"R{i:04}", "R0002", 4) for i in range(4)),
        *((f"R{i:04}", "R0005", 2) for i in (5, 6)),
    ]


def test_repeat_locations_include_zero_length_gaps(spark, any_size):
    hours = [0, 0, 0, 1, 4, 724, 1445, 1446, 1448]
    incidents = build.incidents(
        spark, *(after(hours=h) for h in hours), located_at(1, 1), located_at(1, 1)
    )
    last_time = START + timedelta(hours=hours[-1])
    assert collect_sorted(repeats.find_repeat_locations(incidents)) == [
        (3.0, 3.0, 9, 1, START, last_time, 7, 1.5)
    ]


def test_hotspot_regions_merge_dense_cells_sharing_an_edge_or_corner(spark):
    dense_cells = [(0, 0), (1, -1), (0, -2), (5, 5)]
    counts = [*((*cell, 4) for cell in dense_cells), *((2, y, 1) for y in range(8))]
    regions = grids.find_hotspot_regions(
        make_dataframe(spark, "cell_x bigint, cell_y bigint, n bigint", counts)
    )
    expected = [
        *((*cell, 4, 0, -2, 3, 12) for cell in dense_cells[:3]),
        (5, 5, 4, 5, 5, 1, 4),
    ]
    assert collect_sorted(regions) == sort_rows(expected)


def test_antimeridian_maps_to_last_tile(spark):
    tiles = grids.count_by_tile(
        build.incidents(spark, located_at(180, 0), located_at(0, 86)),
        min_zoom=1,
        max_zoom=2,
    )
    assert collect_sorted(tiles) == [(1, 1, 1, 1, 0, 1, 0), (2, 3, 2, 1, 0, 1, 0)]


def test_spike_must_strictly_exceed_threshold(spark):
    # Two offenses on 14 of 28 days give mean 1 and stddev 1, so the threshold is exactly 4.
    def make_history(beat, last_day_count):
        days = [*range(14), *range(14), *[28] * last_day_count]
        return [after(days=day) | {"beat": beat} for day in days]

    incidents = build.incidents(
        spark, *make_history("calm", 4), *make_history("busy", 5), *make_history("-", 9)
    )
    assert collect_sorted(trends.detect_spike_days(incidents)) == [
        ("busy", date(2025, 3, 29), 5, 1.0, 1.0)
    ]


def test_trends_count_empty_weeks_as_zero(spark):
    rising = [after(weeks=week) | {"beat": "rising"} for week in (1, 2, 2, 3, -1)]
    flat = [after(weeks=week) | {"beat": "flat"} for week in range(3)]
    fitted = trends.fit_weekly_trend(
        build.incidents(spark, *rising, *flat), START.date(), n_weeks=3
    )
    expected = [("flat", 3, 0.0, 1.0, None), ("rising", 3, 1.0, 0.0, 1.0)]
    assert_same_rows(fitted.drop("offense_category").collect(), expected)


def test_nowcast_scales_by_historical_reporting_completeness(spark):
    def make_report(age_days, lag_days):
        return after(days=-age_days) | {
            "report_date_time": START + timedelta(days=lag_days - age_days)
        }

    incidents = build.incidents(
        spark,
        make_report(60, 1),
        make_report(90, 5),
        make_report(1, 0),
        make_report(0, 0),
    )
    assert collect_sorted(
        trends.nowcast(incidents, START.date()).drop("offense_sub_category")
    ) == [
        (date(2025, 2, 28), 1, 0.5, 2.0),
        (date(2025, 3, 1), 1, 0.0, None),
    ]


def test_code_cooccurrence_ignores_drafts_and_duplicates(spark):
    codes_by_report = {
        "A": "xyy",
        "B": "xy",
        "C": "x",
        "D": "z",
        DRAFT_REPORT_NUMBER: "xz",
        None: "yz",
    }
    rows = (
        amendment(number, nibrs_offense_code=c)
        for number, codes in codes_by_report.items()
        for c in codes
    )
    assert collect_sorted(cooccurrence.code_pairs(build.feed(spark, *rows))) == [
        ("x", "y", 2, 3, 2, 4 / 3)
    ]
