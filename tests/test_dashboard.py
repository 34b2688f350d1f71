"""Tests for dashboard filters, panels and jobs."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from blotter.operators import panels, zones
from blotter.operators.selection import Selection, get_view_options, compute_view_totals
from blotter.plans import dashboard
from blotter.schemas import MissingColumnsError
from blotter.sources.enriched_csv import read_csv, stage_csv
from blotter.sources.geojson import stage_feature_collection
from tests import build
from tests.build import located_at, make_dataframe
from tests.compare import collect_sorted

OFFENSE_DATE = build.VALID_INCIDENT["offense_date"]


@pytest.fixture(scope="module")
def incidents(spark):
    return build.incidents(
        spark,
        {"offense_category": "VIOLENT CRIME"},
        {
            "offense_date": datetime(2024, 10, 2),
            "neighborhood": "BAY",
            "precinct": "P2",
        },
        {"neighborhood": None},
        {"report_date_time": None, "precinct": "-"},
        located_at(
            15,
            15,
            report_date_time=OFFENSE_DATE - timedelta(hours=1),
            offense_category=None,
        ),
    )


@pytest.fixture(scope="module")
def enriched(spark, incidents):
    return zones.enrich(
        incidents, zones.build_zone_index(build.zones(spark))
    ).checkpoint()


def collect_report_numbers(df):
    return sorted(int(row.report_number[1:]) for row in df.collect())


def compute_delay_counts(spark, delay_days):
    overrides = (
        {"report_date_time": OFFENSE_DATE + timedelta(days=d, hours=23)}
        for d in delay_days
    )
    return panels.count_by_delay(build.incidents(spark, *overrides))


def read_feature_collections(output):
    version_dir = Path(output.live_versions()[-1].path)
    return [json.loads(path.read_text()) for path in version_dir.glob("*.geojson")]


def test_select_all_excludes_nulls_and_empty_filter_matches_no_rows(incidents):
    assert collect_report_numbers(Selection().selected(incidents)) == [0, 1, 3, 4]
    assert collect_report_numbers(Selection().recent(incidents)) == [0, 4]
    assert collect_report_numbers(Selection(first_year=2024).recent(incidents)) == [
        0,
        1,
        4,
    ]
    assert collect_report_numbers(
        Selection(years=[2024, 2025], months=[10, None]).selected(incidents)
    ) == [1]
    assert collect_report_numbers(Selection(precincts=[]).selected(incidents)) == []


def test_selection_rejects_string_in_place_of_list():
    with pytest.raises(TypeError, match="precincts"):
        Selection(precincts="P1")


def test_facet_options_depend_only_on_preceding_filters(spark, incidents, any_size):
    views_df = make_dataframe(
        spark,
        "saved_views",
        [
            {"view_id": 1, "sel_days": [2, 2, None], "sel_precincts": ["P2"]},
            {"view_id": 2, "sel_years": []},
        ],
    )
    options_df = get_view_options(incidents, views_df).orderBy(
        "view_id", "facet", "option_no"
    )
    assert [
        f"{view_id} {facet} {value}"
        for view_id, facet, value, _ in options_df.collect()
    ] == [
        *("1 day 1", "1 day 2", "1 month 3", "1 month 10", "1 neighborhood BAY"),
        *(
            "1 offense_sub_category THEFT",
            "1 precinct P2",
            "1 year 2024",
            "1 year 2025",
        ),
        *("2 year 2024", "2 year 2025"),
    ]
    assert collect_sorted(compute_view_totals(incidents, views_df)) == [
        (1, 1, 0, 0, None, None),
        (2, 0, 0, 0, None, None),
    ]


def test_rolling_mean_skips_days_without_data(spark):
    days = [*range(1, 8), 20]
    counts = [("offense", date(2025, 1, day), n) for n, day in enumerate(days, 1)]
    trend_df = panels.with_rolling_mean(
        make_dataframe(spark, "series string, trend_day date, n bigint", counts)
    )
    assert [row.rolling_avg for row in sorted(trend_df.collect())] == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
    ]


@pytest.mark.parametrize("days", [(0, 1, 2, 60), (3, 3), (5, 6, 7, 7, 25)])
def test_delay_statistics_match_numpy(spark, days):
    delays_df = compute_delay_counts(spark, [*days, -1, 61])
    counts, edges = np.histogram(days, bins=40)
    bins = sorted(panels.delay_histogram(delays_df).collect())
    assert [row.n for row in bins] == counts.tolist()
    assert [row.center_days for row in bins] == pytest.approx(
        (edges[:-1] + edges[1:]) / 2
    )
    assert collect_sorted(panels.delay_summary(delays_df)) == [
        (len(days), np.mean(days), np.median(days))
    ]


def test_delay_panels_are_empty_when_no_delays_are_in_range(spark):
    delays_df = compute_delay_counts(spark, [61])
    assert panels.delay_histogram(delays_df).isEmpty()
    assert collect_sorted(panels.delay_summary(delays_df)) == [(0, None, None)]


def test_bucket_delays_supports_custom_width(spark):
    assert collect_sorted(
        panels.bucket_delays(compute_delay_counts(spark, [0, 6, 7, 60]), 7)
    ) == [(0, 2), (56, 1), (7, 1)]


def test_top_labels_break_ties_by_label_order(spark):
    counts_df = make_dataframe(
        spark, "label string, n bigint", [("z", 2), ("é", 1), ("a", 1), ("B", 1)]
    )
    assert panels.get_top_labels(counts_df, "label", 3).collect() == [
        ("z", 2, 1),
        ("B", 1, 2),
        ("a", 1, 3),
    ]


def test_analytics_publishes_every_panel_from_csv(warehouse, enriched):
    warehouse.enriched_csv.publish(stage_csv(enriched, warehouse.enriched_csv))
    dashboard.run_analytics(warehouse, warehouse.enriched_csv.path)

    def read_panel(name):
        return collect_sorted(warehouse.table(f"analytics/{name}").read())

    assert read_panel("total") == [(4,)]
    assert read_panel("hour_sub") == [(10, "THEFT", 2)]
    assert read_panel("zone") == [("A", 1)]
    assert read_panel("top") == [("HILL", 2, 1)]
    assert read_panel("date_range") == [(date(2025, 3, 1), date(2025, 3, 2))]
    assert read_panel("delay_summary") == [(1, 1.0, 1.0)]
    assert ("offense_category", "VIOLENT CRIME", 1, 1 / 3, 2) in read_panel(
        "category_shares"
    )
    assert (len(read_panel("delay_histogram")), len(read_panel("daily_trend"))) == (
        40,
        3,
    )


def test_empty_selection_publishes_empty_panels_and_logs_message(
    warehouse, enriched, caplog
):
    result_df = dashboard.publish_analytics(warehouse, enriched, Selection(days=[]))
    assert collect_sorted(result_df) == [("total", "", "", 0)]
    assert warehouse.table("analytics/zone").read().isEmpty()
    assert "no incidents pass" in caplog.text


def test_analytics_requires_neighborhood_column(warehouse, enriched):
    with pytest.raises(MissingColumnsError, match="neighborhood"):
        dashboard.publish_analytics(warehouse, enriched.drop("neighborhood"))


def test_map_filters_apply_to_points_but_not_zone_totals(spark, warehouse, enriched):
    dashboard.publish_map(warehouse, enriched, build.zones(spark))
    (layer,) = read_feature_collections(warehouse.output("map/zones"))
    features = {
        feature["properties"]["neighbo"]: feature for feature in layer["features"]
    }
    assert features["A"]["properties"] == {
        "zone_id": 0,
        "neighbo": "A",
        "n": 4,
        "n_points": 1,
    }
    assert features["A"]["geometry"] == build.multipolygon(build.SHAPES["A"])
    assert (features["E"]["properties"]["n"], features["E"]["geometry"]) == (0, None)
    assert collect_sorted(
        warehouse.table("map/points").read().select("color", "popup")
    ) == [
        ("gray", "Description: Goods taken\nNeighborhood: HILL"),
        (
            "green",
            "Zone: A\nCategory: VIOLENT CRIME\nDescription: Goods taken\nNeighborhood: HILL",
        ),
    ]


@pytest.mark.parametrize("n_zones", [0, 1, 500])
def test_layer_is_written_as_single_feature_collection(spark, warehouse, n_zones):
    output = warehouse.output("layer")
    layer_df = build.zones(spark, [("A", build.SHAPES["A"])] * n_zones).repartition(7)
    output.publish(stage_feature_collection(layer_df, output))
    (collection,) = read_feature_collections(output)
    zone_ids = sorted(
        feature["properties"]["zone_id"] for feature in collection["features"]
    )
    assert (collection["type"], zone_ids) == ("FeatureCollection", [*range(n_zones)])


@pytest.mark.parametrize("n_zones", [0, 1, 500])
def test_each_part_file_is_valid_feature_collection(spark, warehouse, n_zones):
    layer_df = build.zones(spark, [("Ä", build.SHAPES["A"])] * n_zones).repartition(7)
    config_keys = (
        "spark.sql.execution.arrow.maxRecordsPerBatch",
        "spark.sql.files.maxRecordsPerFile",
    )
    for key in config_keys:
        spark.conf.set(key, "10")
    try:
        staging_dir = Path(
            stage_feature_collection(layer_df, warehouse.output("layer")).path
        )
    finally:
        for key in config_keys:
            spark.conf.unset(key)
    parts = [
        json.loads(path.read_bytes()) for path in sorted(staging_dir.glob("*/part-*"))
    ]
    assert {part["type"] for part in parts} == {"FeatureCollection"}
    features = [feature for part in parts for feature in part["features"]]
    assert sorted(feature["properties"]["zone_id"] for feature in features) == [
        *range(n_zones)
    ]
    assert (
        json.loads((staging_dir / "layer.geojson").read_bytes())["features"] == features
    )


def test_publish_map_can_skip_merging_part_files(spark, warehouse, enriched):
    totals_df = dashboard.publish_map(
        warehouse, enriched, build.zones(spark), single_file=False
    )
    output = warehouse.output("map/zones")
    part_paths = Path(output.live_versions()[-1].path).glob("parts/part-*")
    assert (
        sum(len(json.loads(path.read_bytes())["features"]) for path in part_paths)
        == totals_df.count()
    )
    assert read_feature_collections(output) == []


def test_export_keeps_negative_delays_and_overwrites_previous_export(
    spark, warehouse, enriched
):
    dashboard.export_filtered(warehouse, enriched, Selection(first_year=2024))
    export = dashboard.export_filtered(warehouse, enriched)
    assert collect_sorted(read_csv(spark, export.path).select("report_delay_days")) == [
        (-1,),
        (1,),
    ]
    export = dashboard.export_filtered(warehouse, enriched, Selection(years=[]))
    assert read_csv(spark, export.path).isEmpty()
