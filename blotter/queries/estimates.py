"""Queries that use sketches, sampling and ML models. Results are approximate, with bounded error."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import has_mappable_position
from blotter.functions.times import start_of_day
from blotter.models import contagion, forecasts, kmeans, neighborhoods
from blotter.models.late_reports import LateReportModel, is_late
from blotter.operators import sketches
from blotter.plans.reports import log, log_metrics
from blotter.plans.warehouse import Warehouse
from blotter.schemas import POSITION_COLUMNS, REDACTED, REPORT_KEY
from blotter.sources.inputs import load_table

HOLDOUT_START_DATE = date(2026, 1, 1)


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reports per precinct and month from stored, mergeable monthly sketches."""
    sketch_table = Warehouse.scratch(spark).table("monthly_report_sketches")
    sketch_table.replace(
        sketches.build_monthly_report_sketches(
            load_table(spark, data_dir, "feed_records")
        )
    )
    return sketches.estimate_distinct_reports(sketch_table.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the uncapped reporting delay per offense type."""
    return sketches.estimate_delay_quantiles(load_table(spark, data_dir, "incidents"))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter block addresses in the feed, such as hot spots and default addresses."""
    records_df = load_table(spark, data_dir, "feed_records").filter(
        F.col("block_address") != REDACTED
    )
    return sketches.find_heavy_hitters(
        records_df, "block_address", share=0.002, error=0.001
    )


def point_layer_sample(
    spark: SparkSession, data_dir: str, size: int = 200
) -> DataFrame:
    """Take a weighted stratified sample of map points for the browser, keeping rare categories."""
    strata = ("precinct", "offense_category")
    mappable_df = load_table(spark, data_dir, "incidents").filter(
        has_mappable_position()
    )
    return sketches.stratified_sample(
        mappable_df.select(REPORT_KEY, *strata, *POSITION_COLUMNS), strata, size
    )


def patrol_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find twelve k-means centers of incident locations, as staging points or cluster markers."""
    incidents_df, zones_df = (
        load_table(spark, data_dir, name) for name in ("incidents", "zones")
    )
    return kmeans.patrol_centers(incidents_df, zones_df)


def beat_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster beats by offense distribution so that each can be compared with its peers."""
    return kmeans.beat_clusters(load_table(spark, data_dir, "incidents"))


def daily_count_forecast(
    spark: SparkSession, data_dir: str, last_day: date = date(2026, 5, 3)
) -> DataFrame:
    """Forecast daily offense counts per precinct for the four weeks after `last_day`."""
    incidents_df = load_table(spark, data_dir, "incidents")
    forecast_df = forecasts.precinct_forecast(incidents_df, last_day)
    log_metrics(
        "held-out days", forecasts.precinct_forecast_errors(forecast_df, incidents_df)
    )
    return forecast_df


def cell_risk_forecast(
    spark: SparkSession,
    data_dir: str,
    last_day: date = date(2025, 12, 31),
    horizon_days: int = 90,
) -> DataFrame:
    """Forecast next quarter's incident count per grid cell for a risk heat map."""
    incidents_df = load_table(spark, data_dir, "incidents")
    forecast_df = forecasts.cell_forecast(incidents_df, last_day, horizon_days)
    hit_rate_df = forecasts.cell_forecast_hit_rate(
        forecast_df, incidents_df, last_day, horizon_days
    )
    log_metrics("held-out quarter", hit_rate_df)
    return forecast_df


def late_report_classifier(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each holdout offense's true label and probability of a report a week or more late."""
    incidents_df = load_table(spark, data_dir, "incidents")
    is_train = F.col("offense_date") < start_of_day(holdout_start)
    model = LateReportModel.fit(incidents_df.filter(is_train))
    predictions_df = model.score(incidents_df.filter(~is_train)).select(
        REPORT_KEY, is_late().alias("is_late"), "p_late"
    )
    log_metrics("held-out reports", model.quality(predictions_df))
    return predictions_df


def neighborhood_label_imputation(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict neighborhood labels for unlabeled incidents and for all holdout incidents."""
    mappable_df = load_table(spark, data_dir, "incidents").filter(
        has_mappable_position()
    )
    label = neighborhoods.known_label()
    is_train = label.isNotNull() & (F.col("offense_date") < start_of_day(holdout_start))
    train_df = mappable_df.filter(is_train)
    inference_df = mappable_df.filter(~is_train)
    predictions_df = neighborhoods.predict_labels(train_df, inference_df).select(
        REPORT_KEY, label.alias("known_label"), "predicted_label"
    )
    log_metrics("held-out labels", neighborhoods.compute_accuracy(predictions_df))
    return predictions_df


def near_repeat_contagion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each grid cell's incidents into background and triggered (near-repeat) events."""
    model = contagion.fit(load_table(spark, data_dir, "incidents"))
    log.info(
        "one incident sets off %.4f others: %s", model.branching_ratio, model.offspring
    )
    return model.cells
