"""Queries on spatial and temporal incident patterns: hotspots, repeats and trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import clusters, cooccurrence, grids, repeats, trends
from blotter.plans.reports import replace_with_report
from blotter.plans.warehouse import Warehouse
from blotter.queries.defaults import AS_OF
from blotter.sources.inputs import load_table


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per map tile at zoom levels 10 to 16, for data too large for markers."""
    return grids.count_by_tile(load_table(spark, data_dir, "incidents"))


def heat_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident kernel density on a regular grid for the heatmap layer."""
    return grids.compute_kernel_density(load_table(spark, data_dir, "incidents"))


def hot_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's Getis-Ord Gi* score to distinguish hotspots from noise."""
    return grids.hot_cell_scores(
        grids.count_by_cell(load_table(spark, data_dir, "incidents"))
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent dense grid cells into regions, regardless of administrative boundaries."""
    return grids.find_hotspot_regions(
        grids.count_by_cell(load_table(spark, data_dir, "incidents"))
    )


def location_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents by density into hotspots of any shape, marking outliers as noise."""
    return clusters.density_clusters(load_table(spark, data_dir, "incidents"))


def incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of same-offense incidents that are close together in space and time."""
    return clusters.incident_series(load_table(spark, data_dir, "incidents"))


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with repeated offenses and measure how quickly they recur."""
    return repeats.find_repeat_locations(load_table(spark, data_dir, "incidents"))


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that occur shortly after a nearby incident of the same type."""
    return repeats.find_near_repeats(load_table(spark, data_dir, "incidents"))


def twice_filed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates with different report numbers, missed by key-based deduplication."""
    return repeats.find_duplicate_reports(load_table(spark, data_dir, "incidents"))


def offense_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offense codes that co-occur in a report, which the one-row-per-report store loses."""
    return cooccurrence.code_pairs(load_table(spark, data_dir, "feed_records"))


def patrol_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the monthly rollup by city, precinct, sector and beat for drill-down."""
    rollup_table = Warehouse.scratch(spark).table("patrol_area_rollup")
    replace_with_report(
        rollup_table,
        trends.rollup_by_patrol_area(load_table(spark, data_dir, "incidents")),
    )
    return rollup_table.read()


def period_comparison(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the last 28 days and year to date with prior periods, per precinct and category."""
    return trends.period_comparison(load_table(spark, data_dir, "incidents"), as_of)


def beat_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a beat's offense count spikes above its trailing four-week baseline."""
    return trends.detect_spike_days(load_table(spark, data_dir, "incidents"))


def beat_trend_fit(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    n_weeks: int = 130,
) -> DataFrame:
    """Fit a linear trend to each beat's weekly counts to show where offenses rise or fall."""
    return trends.fit_weekly_trend(
        load_table(spark, data_dir, "incidents"), first_day, n_weeks
    )


def late_report_nowcast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Nowcast recent daily counts by adjusting for reports that have not arrived yet."""
    return trends.nowcast(load_table(spark, data_dir, "incidents"), as_of)
