"""Dashboard filter and chart queries. Each chart takes a selection, defaulting to `SELECT_ALL`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import day_of
from blotter.operators import panels
from blotter.operators.selection import (
    SELECT_ALL,
    Selection,
    get_view_options,
    compute_view_totals,
)
from blotter.operators.zones import build_zone_index
from blotter.schemas import POSITION_COLUMNS, REPORT_KEY
from blotter.sources.inputs import load_table

PROPERTY_SEASON_SELECTION = Selection(
    years=(2024, 2025),
    months=range(3, 11),
    days=range(1, 29),
    sub_categories=(
        "PETTY TAKING",
        "VEHICLE BREAK-IN",
        "FORCED ENTRY",
        "DAMAGE, DEFACEMENT",
    ),
)


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options of the six cascading filters for every saved view."""
    return get_view_options(
        _load_incidents(spark, data_dir), load_table(spark, data_dir, "saved_views")
    )


def saved_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline totals and trend date range of all saved views in a single scan."""
    return compute_view_totals(
        _load_incidents(spark, data_dir), load_table(spark, data_dir, "saved_views")
    )


def facet_filter(
    spark: SparkSession, data_dir: str, selection: Selection = PROPERTY_SEASON_SELECTION
) -> DataFrame:
    """Return the incidents that match all six filters of a selection."""
    return selection.selected(_load_incidents(spark, data_dir))


def selection_summary(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the dashboard's headline total and the date range of its trend chart."""
    return selection.summary(_load_incidents(spark, data_dir))


def category_shares(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute pie chart counts and shares by crime-against category and by offense category."""
    selected_df = selection.selected(_load_incidents(spark, data_dir))
    return panels.with_shares(panels.count_by_category(selected_df))


def daily_trend(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count incidents by offense date and by report date, each with a trailing mean."""
    return panels.with_rolling_mean(
        panels.count_by_day(_load_recent_incidents(spark, data_dir, selection))
    )


def delay_frequencies(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    bin_width_days: int = 2,
) -> DataFrame:
    """Count incidents by reporting delay in fixed-width bins."""
    return panels.bucket_delays(
        panels.count_by_delay(_load_recent_incidents(spark, data_dir, selection)),
        bin_width_days,
    )


def delay_histogram(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count reporting delays in equal-width bins over the observed range, with bin centers."""
    return panels.delay_histogram(
        panels.count_by_delay(_load_recent_incidents(spark, data_dir, selection))
    )


def delay_summary(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the mean and exact median of the reporting delay."""
    return panels.delay_summary(
        panels.count_by_delay(_load_recent_incidents(spark, data_dir, selection))
    )


def daily_by_category(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count incidents by day and crime-against category for the stacked trend chart."""
    day = day_of("offense_date").alias("offense_day")
    return panels.count_by(
        _load_recent_incidents(spark, data_dir, selection),
        day,
        "crime_against_category",
    )


def hourly_by_subcategory(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count incidents by hour of day and sub-category."""
    hour = F.hour("offense_date").alias("offense_hour")
    return panels.count_by(
        _load_recent_incidents(spark, data_dir, selection), hour, "offense_sub_category"
    )


def offense_label_counts(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count incidents by sub-category and by description, sorted by label, for the bar charts."""
    return panels.count_by_label(_load_recent_incidents(spark, data_dir, selection))


def top_neighborhoods(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the neighborhood labels with the most incidents."""
    counts_df = panels.count_by(
        _load_recent_incidents(spark, data_dir, selection), "neighborhood"
    )
    return panels.get_top_labels(counts_df, "neighborhood")


def zone_by_category(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count incidents by zone name and crime-against category for the bubble chart."""
    zoned_incidents_df = _load_zoned_incidents(spark, data_dir, selection, "inner")
    return panels.count_by(zoned_incidents_df, "neighbo", "crime_against_category")


def zone_and_area_counts(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count incidents by zone name and by community reporting area."""
    zoned_incidents_df = _load_zoned_incidents(spark, data_dir, selection, "inner")
    return panels.count_by_dimension(
        zoned_incidents_df, {"zone": "neighbo", "area": "cra_nam"}, "dimension", "label"
    )


def point_layer(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Build a map marker (position, color and pop-up text) for each selected incident."""
    markers_df = panels.build_markers(
        _load_zoned_incidents(spark, data_dir, selection, "left")
    )
    return markers_df.select(
        REPORT_KEY, "zone_id", "neighbo", *POSITION_COLUMNS, "color", "popup"
    )


def _load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "incidents")


def _load_recent_incidents(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    return selection.recent(_load_incidents(spark, data_dir))


def _load_zoned_incidents(
    spark: SparkSession, data_dir: str, selection: Selection, how: str
) -> DataFrame:
    index = build_zone_index(load_table(spark, data_dir, "zones"))
    return index.join(_load_recent_incidents(spark, data_dir, selection), how)
