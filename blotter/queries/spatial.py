"""Spatial queries on zone boundaries, parcels and the incidents they contain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import parcels, zones
from blotter.operators.nearest import with_nearest_zone
from blotter.operators.polygons import PolygonIndex
from blotter.plans import dashboard, enrichment
from blotter.plans.warehouse import Warehouse
from blotter.schemas import POSITION_COLUMNS, REPORT_KEY
from blotter.sources.inputs import load_repartitioned, load_table


def zone_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the features of all valid boundary files in degrees, and return sizes and bounds."""
    warehouse = Warehouse.scratch(spark)
    load_result = enrichment.load_zones(
        warehouse, load_table(spark, data_dir, "zone_files")
    )
    features_df = warehouse.zones.read_version(load_result.version).selectExpr(
        "file_name",
        "zone_id AS feature_index",
        "neighbo",
        "cra_nam",
        "geoid",
        "aland",
        "geometry",
    )
    return zones.describe_zones(features_df).drop("geometry")


def zone_spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each incident to every zone that contains it."""
    return _load_zoned_incidents(spark, data_dir, "left").select(
        REPORT_KEY, "zone_id", "neighbo", "cra_nam"
    )


def spatial_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how well the zones cover the incidents and why some incidents are unmatched."""
    zone_index = zones.build_zone_index(load_table(spark, data_dir, "zones"))
    return zones.summarize_coverage(
        load_table(spark, data_dir, "incidents"), zone_index
    )


def nearest_zone_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest zone for unmatched incidents, e.g. those on border streets or offshore."""
    unmatched_df = _load_zoned_incidents(spark, data_dir, "left").filter(
        "zone_id IS NULL"
    )
    zones_df = load_table(spark, data_dir, "zones")
    return with_nearest_zone(
        unmatched_df.select(REPORT_KEY, *POSITION_COLUMNS), zones_df
    ).drop(*POSITION_COLUMNS)


def label_zone_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from source neighborhood labels to the zones containing their incidents."""
    return zones.build_label_crosswalk(_load_zoned_incidents(spark, data_dir))


def top_offenses_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top five offense types and how over-represented they are in that zone."""
    return zones.get_top_offenses(_load_zoned_incidents(spark, data_dir))


def zone_density_vs_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incidents per square kilometre of land between each zone and its adjacent zones."""
    zones_df = load_table(spark, data_dir, "zones")
    return zones.compare_neighbor_density(
        _load_zoned_incidents(spark, data_dir), zones_df
    )


def zone_choropleth_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the choropleth layer and return each zone's GeoJSON geometry and all-time total."""
    layer_df = dashboard.publish_choropleth(
        Warehouse.scratch(spark),
        _load_zoned_incidents(spark, data_dir),
        load_table(spark, data_dir, "zones"),
    )
    return layer_df.select(
        "zone_id", "neighbo", "n", F.to_json("geometry").alias("geometry_json")
    )


def parcel_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's first validation error, or its polygon, hole and vertex counts."""
    return parcels.describe_parcels(
        parcels.decode(load_repartitioned(spark, data_dir, "parcels"))
    )


def parcel_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parcels in degrees and return each vertex in both degrees and Web Mercator."""
    parcels_df = enrichment.validate_parcels(
        load_repartitioned(spark, data_dir, "parcels")
    )
    enrichment.publish_parcels(Warehouse.scratch(spark), parcels_df)
    return parcels.explode_positions(parcels_df)


def parcel_spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each incident to every valid parcel that contains it."""
    parcels_df = enrichment.validate_parcels(
        load_repartitioned(spark, data_dir, "parcels")
    )
    parcel_index = PolygonIndex(
        parcels.reproject_to_degrees(parcels_df).select(
            "parcel_id", "land_use", "shape"
        )
    )
    points_df = load_table(spark, data_dir, "incidents").select(
        REPORT_KEY, *POSITION_COLUMNS
    )
    return parcel_index.join(points_df).drop(*POSITION_COLUMNS)


def _load_zoned_incidents(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    zone_index = zones.build_zone_index(load_table(spark, data_dir, "zones"))
    return zone_index.join(load_table(spark, data_dir, "incidents"), how)
