"""Jobs that publish corrected and comparable statistics."""

from datetime import date

from pyspark.sql import DataFrame

from blotter.operators import overlay, parcels
from blotter.operators.allocation import Allocation
from blotter.operators.restatement import compute_restatements
from blotter.plans.enrichment import NoZonesError, validate_parcels
from blotter.plans.reports import log_metrics, replace_with_report
from blotter.plans.warehouse import Warehouse


def publish_restatements(
    warehouse: Warehouse,
    stored_df: DataFrame,
    records_df: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Publish and return the counts as of each month end, with the revisions between them."""
    restatements_df = compute_restatements(
        stored_df, records_df, first_month, last_month
    )
    return _publish_and_read(warehouse, "monthly_restatements", restatements_df)


def publish_corrected_totals(warehouse: Warehouse, zones_df: DataFrame) -> DataFrame:
    """Publish and return the raw store's zone totals, allocating redacted locations by beat."""
    if zones_df.isEmpty():
        raise NoZonesError("there are no zones")
    allocation = Allocation(warehouse.store.read(), zones_df)
    log_metrics("reports without a usable position", allocation.hidden_summary())
    return _publish_and_read(warehouse, "corrected_zone_totals", allocation.totals())


def publish_land_use_rates(
    warehouse: Warehouse,
    incidents_df: DataFrame,
    parcels_df: DataFrame,
    zones_df: DataFrame,
) -> DataFrame:
    """Publish the parcel-zone intersections and incident rates per hectare, and return the rates."""
    valid_parcels_df = parcels.reproject_to_degrees(
        validate_parcels(parcels_df)
    ).select("parcel_id", "land_use", "shape")
    intersections_df = _publish_and_read(
        warehouse,
        "parcel_pieces",
        overlay.intersect_parcels_with_zones(valid_parcels_df, zones_df),
    )
    rates_df = overlay.compute_land_use_rates(
        incidents_df, valid_parcels_df, zones_df, intersections_df
    )
    return _publish_and_read(warehouse, "land_use_rates", rates_df)


def _publish_and_read(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    table = warehouse.table(f"statistics/{name}")
    replace_with_report(table, df)
    return table.read()
