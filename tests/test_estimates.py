"""Validate sketches against exact counts and models against held-out data, using pandas."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from blotter.models import contagion, forecasts, kmeans, neighborhoods
from blotter.models.late_reports import LateReportModel
from blotter.operators import sketches
from blotter.queries import estimates
from blotter.sources.inputs import load_table
from tests import build
from tests.build import located_at
from tests.compare import collect_sorted


@pytest.fixture(scope="module")
def history(data_dir):
    return pd.read_parquet(f"{data_dir}/incidents.parquet")


@pytest.fixture(scope="module")
def located(history):
    valid_pdf = history[
        (history.longitude.abs() <= 180) & (history.latitude.abs() <= 85)
    ]
    return valid_pdf.assign(
        cell_x=np.floor(valid_pdf.longitude * 512),
        cell_y=np.floor(valid_pdf.latitude * 512),
    )


@pytest.fixture(scope="module")
def records(data_dir):
    return pd.read_parquet(f"{data_dir}/feed_records.parquet")


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda query: query(spark, data_dir).toPandas()


def squared_distances(points, centers):
    return ((np.asarray(points)[:, None] - np.asarray(centers)) ** 2).sum(axis=2)


def test_approx_distinct_reports_are_within_five_percent(run, records):
    valid_pdf = records.dropna(subset=["report_number", "precinct"])
    period_pdfs = [
        valid_pdf.assign(period=valid_pdf.received_at.dt.strftime("%Y-%m")),
        valid_pdf.assign(period="all"),
    ]
    exact_pdf = (
        pd.concat(period_pdfs)
        .groupby(["precinct", "period"])
        .report_number.agg(["size", "nunique"])
    )
    result_pdf = (
        run(estimates.approx_distinct_reports)
        .set_index(["precinct", "period"])
        .sort_index()
    )
    assert result_pdf.n_rows.to_dict() == exact_pdf["size"].to_dict()
    assert result_pdf.reports_estimate.tolist() == pytest.approx(
        exact_pdf["nunique"].tolist(), rel=0.05, abs=2
    )


def test_delay_quantiles_are_observed_values_within_rank_error(run, history):
    delay_seconds = (history.report_date_time - history.offense_date) // pd.Timedelta(
        seconds=1
    )
    groups = delay_seconds[delay_seconds >= 0].groupby(history.offense_sub_category)
    result_pdf = run(estimates.approx_delay_quantiles).set_index("offense_sub_category")
    assert result_pdf.n.to_dict() == groups.size().to_dict()
    for sub_category, delays in groups:
        for percentile in (50, 90, 99):
            value = result_pdf.loc[sub_category, f"p{percentile}_seconds"]
            rank_tolerance = 0.002 * len(delays) + 1
            min_rank = (delays < value).sum() + 1
            max_rank = (delays <= value).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * len(delays)
                <= max_rank + rank_tolerance
            )


def test_heavy_hitter_addresses_are_within_error_bound(run, records):
    exact_counts = records.block_address[
        records.block_address != "REDACTED"
    ].value_counts()
    estimated_counts = (
        run(estimates.approx_heavy_addresses).set_index("block_address").n_estimate
    )
    shares = exact_counts / exact_counts.sum()
    assert (
        set(shares.index[shares >= 0.002])
        <= set(estimated_counts.index)
        <= set(shares.index[shares >= 0.001])
    )
    assert (
        estimated_counts - exact_counts[estimated_counts.index]
    ).abs().max() <= 0.001 * exact_counts.sum()


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(100_000).selectExpr(
        "if(id < 2000, -1, if(id < 2999, -2, id)) AS value"
    )
    ((value, estimate),) = sketches.find_heavy_hitters(
        df, "value", share=0.02, error=0.01
    ).collect()
    assert (value, estimate) == (-1, pytest.approx(2000, abs=1000))


def test_sample_is_representative_of_each_stratum(run, located):
    strata_columns = ["precinct", "offense_category"]
    weights = run(estimates.point_layer_sample).set_index("report_number").weight
    population_pdf = located.assign(
        weight=located.report_number.map(weights), early=located.offense_date < "2025"
    )
    for _, stratum_pdf in population_pdf.groupby(strata_columns, dropna=False):
        sample_pdf = stratum_pdf.dropna(subset="weight")
        assert len(sample_pdf) == min(len(stratum_pdf), 200)
        assert sample_pdf.weight.sum() == pytest.approx(len(stratum_pdf))
        assert sample_pdf.early.mean() == pytest.approx(
            stratum_pdf.early.mean(), abs=0.2
        )


def test_stratified_sample_is_independent_of_row_order(spark):
    input_df = spark.range(3000).selectExpr("id", "nullif(id % 2, 0) AS stratum")
    sample_df, repartitioned_sample_df = (
        sketches.stratified_sample(df, ["stratum"], 5, "id")
        for df in (input_df, input_df.repartition(7))
    )
    assert collect_sorted(sample_df) == collect_sorted(repartitioned_sample_df)


def test_patrol_centers_are_centroids_of_nearest_incidents(run, located, data_dir):
    geometries = pd.read_parquet(f"{data_dir}/zones.parquet").geometry.dropna()
    vertices = np.array(
        [
            vertex
            for geom in geometries
            for polygon in geom["coordinates"]
            for ring in polygon
            for vertex in ring
        ]
    )
    bbox_min = vertices.min(axis=0)
    bbox_max = vertices.max(axis=0)
    points = located[["longitude", "latitude"]].to_numpy()
    points = points[((points >= bbox_min) & (points <= bbox_max)).all(axis=1)]

    result_pdf = run(estimates.patrol_centers).sort_values("center_no")
    centers = result_pdf[["longitude", "latitude"]].to_numpy()
    distances = squared_distances(points, centers)
    assignments = distances.argmin(axis=1)
    grid_centers = [
        bbox_min + (bbox_max - bbox_min) * ((i + 0.5) / 4, (j + 0.5) / 3)
        for i in range(4)
        for j in range(3)
    ]
    assert result_pdf.center_no.tolist() == list(range(1, 13))
    assert centers.tolist() == sorted(centers.tolist())
    assert result_pdf.n.tolist() == np.bincount(assignments).tolist()
    assert (
        max(
            np.linalg.norm(points[assignments == i].mean(axis=0) - centers[i])
            for i in range(12)
        )
        < 5e-4
    )
    assert result_pdf.sum_squares.sum() == pytest.approx(distances.min(axis=1).sum())
    assert (
        result_pdf.sum_squares.sum()
        < squared_distances(points, grid_centers).min(axis=1).sum()
    )


def test_each_distinct_point_is_a_center_when_fewer_than_k(spark):
    incidents_df = build.incidents(
        spark,
        located_at(5, 1),
        located_at(0, 0),
        located_at(5, 1),
        located_at(99, 1),
        located_at(None, 1),
    )
    expected = [(1, 0.0, 0.0, 1, 0.0), (2, 5.0, 1.0, 2, 0.0)]
    assert (
        collect_sorted(kmeans.patrol_centers(incidents_df, build.zones(spark)))
        == expected
    )
    assert kmeans.patrol_centers(
        incidents_df, build.zones(spark, [("E", None)])
    ).isEmpty()


def test_kmeans_converges_on_full_dataset_regardless_of_partitioning(spark):
    points_df = spark.range(900).selectExpr(
        "array(id % 3 * 10 + id / 900) AS features", "1L AS weight"
    )
    centers, repartitioned_centers = (
        kmeans.fit(df, 3, tolerance=1e-9)
        for df in (points_df, points_df.repartition(7))
    )
    assert centers.tolist() == repartitioned_centers.tolist()
    assert centers.ravel() == pytest.approx([0.5, 10.5, 20.5], abs=0.002)


def test_beats_are_assigned_to_nearest_cluster(run, history):
    valid_pdf = history[history.beat != "-"]
    profiles_pdf = pd.crosstab(
        valid_pdf.beat, valid_pdf.offense_sub_category, normalize="index"
    )
    result_pdf = (
        run(estimates.beat_profile_clusters).set_index("beat").loc[profiles_pdf.index]
    )
    distances = (
        squared_distances(
            profiles_pdf, profiles_pdf.groupby(result_pdf.cluster_no).mean()
        )
        ** 0.5
    )
    assert result_pdf.cluster_no.drop_duplicates().tolist() == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1).tolist() == result_pdf.cluster_no.tolist()
    assert result_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (result_pdf.distance**2).sum() <= 0.6 * squared_distances(
        profiles_pdf, [profiles_pdf.mean()]
    ).sum()


def test_daily_forecast_outperforms_seasonal_naive_baseline(run, history):
    daily_counts = history.groupby(["precinct", history.offense_date.dt.date]).size()
    result_pdf = run(estimates.daily_count_forecast).set_index(
        ["precinct", "forecast_day"]
    )
    actuals = daily_counts.reindex(result_pdf.index, fill_value=0)
    assert len(result_pdf) == 28 * history.precinct.nunique()
    for precinct in history.precinct.dropna().unique():
        assert result_pdf.baseline[precinct, date(2026, 5, 30)] == daily_counts.get(
            (precinct, date(2026, 5, 2)), 0
        )
    assert ((result_pdf.forecast - actuals) ** 2).sum() < 0.8 * (
        (result_pdf.baseline - actuals) ** 2
    ).sum()


def test_cell_forecast_predicts_total_count_and_hotspots(run, located):
    holdout_pdf = located[
        (located.offense_date >= "2026") & (located.offense_date < "2026-04")
    ]
    result_pdf = (
        run(estimates.cell_risk_forecast).set_index(["cell_x", "cell_y"]).sort_index()
    )
    result_pdf["real"] = (
        holdout_pdf.groupby(["cell_x", "cell_y"])
        .size()
        .reindex(result_pdf.index, fill_value=0)
    )
    decile_size = -(-len(result_pdf) // 10)
    assert result_pdf.n_past.sum() == (located.offense_date < "2026").sum()
    assert result_pdf.expected.sum() == pytest.approx(result_pdf.real.sum(), rel=0.2)
    assert (
        result_pdf.nlargest(decile_size, "expected").real.sum()
        >= 0.9 * result_pdf.nlargest(decile_size, "n_past").real.sum()
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.precinct_forecast, forecasts.cell_forecast]
)
def test_forecasts_do_not_leak_future_data(spark, data_dir, forecast):
    incidents_df = load_table(spark, data_dir, "incidents")
    last_day = date(2025, 12, 31)
    train_df = incidents_df.where("year(offense_date) < 2026").repartition(5)
    assert collect_sorted(forecast(incidents_df, last_day, 7)) == collect_sorted(
        forecast(train_df, last_day, 7)
    )


@pytest.mark.parametrize(
    "last_day", [date(2025, 3, 1), date(2025, 9, 1), date(2035, 1, 1)]
)
def test_forecast_from_single_incident_is_small_and_finite(spark, last_day):
    forecast_rows = forecasts.precinct_forecast(
        build.incidents(spark, {}), last_day
    ).collect()
    assert len(forecast_rows) == 28
    assert all(0 <= row.forecast < 1 for row in forecast_rows)


@pytest.mark.parametrize(
    "forecast", [forecasts.precinct_forecast, forecasts.cell_forecast]
)
@pytest.mark.parametrize(
    "left_out", ["< '2024-01-01'", "BETWEEN '2024-01-01' AND '2024-01-31'"]
)
def test_oldest_incidents_contribute_to_forecasts(spark, data_dir, forecast, left_out):
    incidents_df = load_table(spark, data_dir, "incidents")
    last_day = date(2026, 5, 3)
    totals = [
        sum(row[-1] for row in forecast(df, last_day, 28).collect())
        for df in (incidents_df, incidents_df.where(f"NOT (offense_date {left_out})"))
    ]
    assert totals[0] != pytest.approx(totals[1], rel=1e-5)
    assert totals[0] == pytest.approx(totals[1], rel=0.1)


def test_forecast_from_stale_history_is_small_and_positive(spark):
    overrides = (
        {"offense_date": datetime(2024, 1, 1) + timedelta(n)} for n in range(120)
    )
    forecast_rows = forecasts.precinct_forecast(
        build.incidents(spark, *overrides), date(2026, 5, 3)
    ).collect()
    assert all(0 < row.forecast < 0.2 for row in forecast_rows)


def test_holdout_metrics_match_hand_computed_values(spark):
    day = date(2025, 3, 1)
    incidents_df = build.incidents(
        spark, located_at(0, 0), located_at(0, 0), located_at(0, 0), located_at(1, 0)
    )
    schema = "precinct string, forecast_day date, baseline long, forecast double"
    daily_forecast_df = build.make_dataframe(
        spark, schema, [("P1", day, 1, 3.5), ("P2", day, 2, 1.0)]
    )
    assert collect_sorted(
        forecasts.precinct_forecast_errors(daily_forecast_df, incidents_df)
    ) == [(1.25, 13.0)]

    schema = "cell_x long, cell_y long, expected double"
    cell_forecast_df = build.make_dataframe(
        spark, schema, [(0, 0, 2.0), (512, 0, 1.5), (9, 9, 1.0)]
    )
    hit_rate_df = forecasts.cell_forecast_hit_rate(
        cell_forecast_df, incidents_df, date(2025, 2, 28), 1
    )
    assert collect_sorted(hit_rate_df) == [(4.5, 4, 0.75)]

    label_pairs = [("A", "A"), ("A", "B"), ("B", "B"), ("C", "C"), (None, "A")]
    predictions_df = build.make_dataframe(
        spark, "known_label string, predicted_label string", label_pairs
    )
    assert collect_sorted(neighborhoods.compute_accuracy(predictions_df)) == [(4, 0.75)]


def test_late_report_classifier_meets_holdout_auc_threshold(
    spark, run, history, data_dir
):
    scored_pdf = run(estimates.late_report_classifier)
    labeled_pdf = scored_pdf.dropna(subset="is_late").astype({"is_late": bool})
    n_late = labeled_pdf.is_late.sum()
    n_on_time = (~labeled_pdf.is_late).sum()
    auc = (
        labeled_pdf.p_late.rank()[labeled_pdf.is_late].sum() - n_late * (n_late + 1) / 2
    ) / (n_late * n_on_time)
    assert len(scored_pdf) == (history.offense_date >= "2026").sum()
    assert scored_pdf.p_late.between(0, 1).all()
    assert auc >= 0.75

    model = LateReportModel.fit(
        load_table(spark, data_dir, "incidents").where("year(offense_date) < 2026")
    )
    metrics = model.quality(spark.createDataFrame(labeled_pdf)).first()
    assert metrics.roc_area == pytest.approx(auc)
    assert metrics.squared_error == pytest.approx(
        ((labeled_pdf.p_late - labeled_pdf.is_late) ** 2).mean()
    )
    assert metrics.squared_error < metrics.baseline_error


def test_unseen_categories_fall_back_to_overall_late_rate(spark):
    train_df = build.incidents(
        spark, {}, {}, {}, {"report_date_time": datetime(2025, 3, 8, 10)}
    )
    unseen_df = build.incidents(
        spark, {"offense_sub_category": None}, {"offense_sub_category": "NEW"}
    )
    assert [
        row.p_late for row in LateReportModel.fit(train_df).score(unseen_df).collect()
    ] == [0.25] * 2


def test_neighborhood_imputation_meets_holdout_accuracy_threshold(run, located):
    result_pdf = run(estimates.neighborhood_label_imputation)
    is_labeled = located.neighborhood.notna() & ~located.neighborhood.isin(
        ["", "-", "NA"]
    )
    is_train = is_labeled & (located.offense_date < "2026")
    holdout_pdf = result_pdf.dropna(subset="known_label")
    assert sorted(result_pdf.report_number) == sorted(located.report_number[~is_train])
    assert set(result_pdf.predicted_label) <= set(located.neighborhood[is_train])
    assert (holdout_pdf.known_label == holdout_pdf.predicted_label).mean() >= 0.85


def test_distant_points_fall_back_to_most_frequent_label_or_null(spark):
    train_df = build.incidents(spark, {}, {}, located_at(9, 9, neighborhood="BAY"))
    unlabeled_df = build.incidents(spark, located_at(9.001, 9), located_at(-50, -50))
    for df, expected_labels in (
        (train_df, ["BAY", "HILL"]),
        (train_df.limit(0), [None, None]),
    ):
        predictions = sorted(neighborhoods.predict_labels(df, unlabeled_df).collect())
        assert [row.predicted_label for row in predictions] == expected_labels


@pytest.mark.parametrize("offspring", [0.0, 0.3])
def test_contagion_fit_recovers_simulated_parameters(spark, offspring):
    rng = np.random.default_rng(2)
    cells = rng.choice(60, 4000, p=np.arange(1, 61) / 1830)
    events = list(
        zip(cells.tolist(), rng.integers(0, 1000, len(cells)).tolist(), strict=True)
    )
    for cell, day in events:
        events.extend([(cell, day + 1)] * rng.poisson(offspring))
    rows = (
        located_at(cell / 8, 1, offense_date=datetime(2022, 1, 1) + timedelta(day))
        for cell, day in events
    )
    model = contagion.fit(build.incidents(spark, *rows, located_at(None, None)))

    n, background, triggered = (
        model.cells.groupBy().sum("n", "background", "triggered").first()
    )
    assert model.offspring["same_cell", 1, 1] == pytest.approx(offspring, abs=0.04)
    assert model.branching_ratio == pytest.approx(offspring, abs=0.06)
    assert n == len(events) == pytest.approx(background + triggered)
    assert triggered / n == pytest.approx(offspring, abs=0.06)


def test_contagion_query_splits_cell_counts_into_background_and_triggered(run, located):
    result_pdf = (
        run(estimates.near_repeat_contagion_model)
        .set_index(["cell_x", "cell_y"])
        .sort_index()
    )
    assert (
        result_pdf.n.tolist() == located.groupby(["cell_x", "cell_y"]).size().tolist()
    )
    assert (result_pdf.background + result_pdf.triggered).to_numpy() == pytest.approx(
        result_pdf.n, abs=1e-5
    )
    assert (
        result_pdf.background_per_day > 0
    ).all() and 0 < result_pdf.triggered.sum() < result_pdf.n.sum() / 2


def test_contagion_fit_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr(contagion, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        estimates.near_repeat_contagion_model(spark, data_dir)
