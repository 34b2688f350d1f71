"""End-to-end jobs. Each runs in a new scratch warehouse and returns its published output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import zones
from blotter.operators.selection import Selection
from blotter.plans import dashboard, enrichment, ingestion, statistics
from blotter.plans.warehouse import Warehouse
from blotter.queries.defaults import AS_OF, BOUNDARY_FILE
from blotter.runtime import checkpoint, run_concurrently, union_all
from blotter.schemas import INCIDENT_COLUMNS, REPORT_FIELDS, STORED_FIELDS
from blotter.sources import enriched_csv, geojson
from blotter.sources.inputs import (
    load_with_merged_schema,
    load_repartitioned,
    load_table,
)

ANALYTICS_SELECTION = Selection(years=(2024, 2025, 2026))
EXPORT_SELECTION = Selection(
    years=(2025, 2026), precincts=("Saltgate", "Midwharf", "Kilnside", "Overmoor")
)
SIDEBAR_SELECTION = Selection(
    years=(2025, 2026),
    months=(2, 4, 6, 9, 11),
    days=range(10, 32),
    sub_categories=("PETTY TAKING", "HOLD-UP", "DAMAGE, DEFACEMENT"),
    precincts=(),
)


def daily_ingestion_job(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, lookback_days: int = 0
) -> DataFrame:
    """Fetch and upsert the days missing from the store, and return the rebuilt clean table."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    feed_df = load_table(spark, data_dir, "feed_records", required=REPORT_FIELDS)
    ingestion.run_daily_ingestion(warehouse, feed_df, as_of, lookback_days)
    return warehouse.clean.read()


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from the full feed, including late records, and label row outcomes."""
    store = _create_seeded_warehouse(spark, data_dir).store
    upsert_result = store.upsert(load_table(spark, data_dir, "feed_records"))
    return store.read_with_outcome(upsert_result).select(*STORED_FIELDS, "outcome")


def landed_pages_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from the landed JSON pages and return the store with each row's outcome."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    run = ingestion.ingest_pages(
        warehouse, load_repartitioned(spark, data_dir, "feed_pages")
    )
    return warehouse.store.read_with_outcome(run.upsert).select(
        *STORED_FIELDS, "outcome"
    )


def schemaless_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed pages and return the stored fields that are not in the declared schema."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    ingestion.ingest_pages(warehouse, load_repartitioned(spark, data_dir, "feed_pages"))
    return warehouse.store.read_other_fields()


def ingest_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    stopped_after: date = date(2025, 12, 31),
    as_of: date = AS_OF,
) -> DataFrame:
    """Interrupt and restart ingestion, and return the store with the run that added each report.

    The first run publishes the days through `stopped_after` and leaves later days staged but
    unpublished. The second run recovers its state from the warehouse directory alone.
    """
    feed_df = load_table(spark, data_dir, "feed_records")
    stopped_warehouse = _create_seeded_warehouse(spark, data_dir)
    ingestion.ingest(stopped_warehouse.store, feed_df, stopped_after)
    ingestion.stage_ingest(stopped_warehouse.store, feed_df, as_of)

    restarted_warehouse = Warehouse(spark, stopped_warehouse.root)
    ingestion.ingest(restarted_warehouse.store, feed_df, as_of)
    return restarted_warehouse.store.read().select(*STORED_FIELDS, "inserted_by")


def geo_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the zones from the uploaded boundary file and return the enriched table."""
    warehouse = Warehouse.scratch(spark)
    boundary_path = f"{warehouse.root}/uploads/{BOUNDARY_FILE}"
    _load_boundary_file(spark, data_dir).select("body").write.text(boundary_path)
    incidents_df = load_table(spark, data_dir, "incidents", required=INCIDENT_COLUMNS)
    enrichment.run_geo_enrichment(warehouse, boundary_path, incidents_df)
    return warehouse.enriched.read()


def enriched_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched CSV and read it back the way the dashboard does."""
    output = Warehouse.scratch(spark).enriched_csv
    zone_index = zones.build_zone_index(load_table(spark, data_dir, "zones"))
    enriched_df = zones.enrich(load_table(spark, data_dir, "incidents"), zone_index)
    output.publish(enriched_csv.stage_csv(enriched_df, output))
    return enriched_csv.read_csv(spark, output.path)


def first_load_to_zone_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the raw feed into an empty store and return the number of valid incidents per zone."""
    feed_df, zones_df = (
        load_table(spark, data_dir, name) for name in ("feed_records", "zones")
    )
    return enrichment.run_first_load(Warehouse.scratch(spark), feed_df, zones_df, as_of)


def incremental_enrichment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the clean and enriched tables and return the changed reports."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    _, zone_index = run_concurrently(
        spark,
        lambda: ingestion.rebuild_clean(warehouse),
        lambda: zones.build_zone_index(load_table(spark, data_dir, "zones")),
    )
    enrichment.rebuild_enriched(warehouse, zone_index)
    return enrichment.refresh(
        warehouse, load_table(spark, data_dir, "feed_records"), zone_index
    )


def enriched_csv_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enriched CSV rows after the initial build, a feed refresh and a boundary update."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    warehouse.zones.replace(load_table(spark, data_dir, "zones"))
    zone_index = zones.build_zone_index(warehouse.zones.read())

    def count_csv_rows(stage: int) -> DataFrame:
        csv_df = enriched_csv.read_csv(spark, warehouse.enriched_csv.path)
        month = F.expr("trunc(date(offense_date), 'month') AS offense_month")
        grouped = csv_df.groupBy(
            F.lit(stage).alias("stage"), month, "offense_code", "neighbo"
        )
        return grouped.agg(F.count("*").alias("n"))

    ingestion.rebuild_clean(warehouse)
    enrichment.rebuild_enriched(warehouse, zone_index, csv=True)
    initial_counts_df = count_csv_rows(1)
    enrichment.refresh(
        warehouse, load_table(spark, data_dir, "feed_records"), zone_index
    )
    refreshed_counts_df = count_csv_rows(2)
    enrichment.rezone(warehouse, _load_boundary_file(spark, data_dir), crs_aliases=True)
    return union_all([initial_counts_df, refreshed_counts_df, count_csv_rows(3)])


def rezone_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the enriched table for new boundaries and count transitions between zone names."""
    warehouse = Warehouse.scratch(spark)
    warehouse.zones.replace(load_table(spark, data_dir, "zones"))
    old_index = zones.build_zone_index(warehouse.zones.read())
    incidents_df = load_table(spark, data_dir, "incidents")
    warehouse.enriched.replace(zones.enrich(incidents_df, old_index))
    enrichment.rezone(
        warehouse, _load_boundary_file(spark, data_dir), incidents_df, csv=False
    )
    return zones.count_zone_name_transitions(
        incidents_df, old_index, zones.build_zone_index(warehouse.zones.read())
    )


def dashboard_sidebar_job(
    spark: SparkSession, data_dir: str, selection: Selection = SIDEBAR_SELECTION
) -> DataFrame:
    """Publish and return the filter options available for `selection` in the archived CSV."""
    warehouse = Warehouse.scratch(spark)
    return dashboard.run_sidebar(
        warehouse, _restore_archive(warehouse, data_dir), selection
    )


def dashboard_analytics_job(
    spark: SparkSession, data_dir: str, selection: Selection = ANALYTICS_SELECTION
) -> DataFrame:
    """Publish every panel of the analytics tab from the archived CSV, and return their counts."""
    warehouse = Warehouse.scratch(spark)
    return dashboard.run_analytics(
        warehouse, _restore_archive(warehouse, data_dir), selection
    )


def dashboard_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the map tab's zone and point layers, and return each zone's totals."""
    zones_df = geojson.extract_zones(
        geojson.parse_files(_load_boundary_file(spark, data_dir))
    )
    enriched_df = checkpoint(
        _load_dashboard_rows(spark, data_dir).select(*dashboard.MAP_COLUMNS)
    )
    layer_df = dashboard.publish_map(Warehouse.scratch(spark), enriched_df, zones_df)
    return layer_df.selectExpr("zone_id AS feature_index", "neighbo", "n", "n_points")


def filtered_export_job(
    spark: SparkSession, data_dir: str, selection: Selection = EXPORT_SELECTION
) -> DataFrame:
    """Export the selected rows and their reporting delay as CSV, and return the exported rows."""
    enriched_df = _load_dashboard_rows(spark, data_dir)
    export = dashboard.export_filtered(Warehouse.scratch(spark), enriched_df, selection)
    return enriched_csv.read_csv(spark, export.path)


def monthly_restatement_job(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 6, 1),
    last_month: date = AS_OF,
) -> DataFrame:
    """Publish monthly counts as of each month end, with a breakdown of their revisions."""
    input_dfs = (
        load_table(spark, data_dir, name) for name in ("raw_store", "feed_records")
    )
    warehouse = Warehouse.scratch(spark)
    return statistics.publish_restatements(
        warehouse, *input_dfs, first_month, last_month
    )


def hidden_position_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish zone totals per category, corrected for reports with redacted coordinates."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    warehouse.store.upsert(load_table(spark, data_dir, "feed_records"))
    return statistics.publish_corrected_totals(
        warehouse, load_table(spark, data_dir, "zones")
    )


def land_use_overlay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incidents per hectare by land use and zone, clipping parcels to zone boundaries."""
    return statistics.publish_land_use_rates(
        Warehouse.scratch(spark),
        load_table(spark, data_dir, "incidents"),
        load_repartitioned(spark, data_dir, "parcels"),
        load_table(spark, data_dir, "zones"),
    )


def _restore_archive(warehouse: Warehouse, data_dir: str) -> str:
    archive = warehouse.output("archived_csv")
    lines_df = load_repartitioned(warehouse.spark, data_dir, "dashboard_lines")
    archive.publish(enriched_csv.stage_lines(lines_df, archive))
    return archive.path


def _create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.scratch(
        spark, load_with_merged_schema(spark, data_dir, "raw_store")
    )


def _load_boundary_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "zone_files").filter(
        F.col("file_name") == BOUNDARY_FILE
    )


def _load_dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = load_repartitioned(spark, data_dir, "dashboard_lines")
    return enriched_csv.filter_valid_lines(enriched_csv.parse_lines(lines_df))
