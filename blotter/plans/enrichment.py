"""Jobs that load zone boundaries and enrich incidents with the zones that contain them."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import WGS84, to_geojson_geometry, crs_name
from blotter.operators import cleaning, parcels, zones
from blotter.operators.polygons import PolygonIndex
from blotter.plans.ingestion import ingest, rebuild_clean
from blotter.plans.reports import (
    TableReport,
    log,
    replace_with_report,
    stage_with_report,
)
from blotter.plans.store import UpsertResult
from blotter.plans.warehouse import Warehouse
from blotter.runtime import checkpoint_with_metrics, run_concurrently, union_all
from blotter.schemas import INCIDENT_COLUMNS, REPORT_KEY, require_columns
from blotter.sources import geojson
from blotter.sources.enriched_csv import stage_csv
from blotter.sources.published import Output, Table, Version


class NoZonesError(ValueError):
    """Raised when there are no valid zone boundaries to join incidents to."""


@dataclass(frozen=True)
class ZoneLoad:
    """Result of a zone load: the stored zones and the rejected files (`file_name`, `rejection`)."""

    version: Version
    table: TableReport
    rejected_files: TableReport


def load_zones(
    warehouse: Warehouse, files: DataFrame, crs_aliases: bool = False
) -> ZoneLoad:
    """Overwrite the zones table with the features of the valid `files` (`file_name`, `body`).

    If no file is valid, the existing zones are left unchanged.
    """
    zone_load = _stage_zones(warehouse, files, crs_aliases)
    if zone_load.table.n_rows:
        warehouse.zones.publish(zone_load.version)
        log.info("%s", zone_load.table)
    return zone_load


def run_geo_enrichment(
    warehouse: Warehouse,
    boundary_path: str,
    incidents: DataFrame | None = None,
    crs_aliases: bool = False,
) -> TableReport:
    """Reload zones from a GeoJSON file and rebuild the enriched table and CSV from `incidents`.

    `incidents` defaults to the clean table. `crs_aliases` is passed to `geojson.parse_files`.
    """
    boundary_df = geojson.read_files(warehouse.spark, boundary_path)
    return rezone(warehouse, boundary_df, incidents, crs_aliases=crs_aliases)


def rezone(
    warehouse: Warehouse,
    file: DataFrame,
    incidents: DataFrame | None = None,
    csv: bool = True,
    crs_aliases: bool = False,
) -> TableReport:
    """Like `run_geo_enrichment`, but take the boundary file as a (`file_name`, `body`) row.

    All outputs are staged before any is published, so an invalid file leaves them unchanged.
    If `csv` is false, no CSV is created, but an existing one is still kept in sync.
    """
    incidents = warehouse.clean.read() if incidents is None else incidents
    require_columns(incidents, INCIDENT_COLUMNS, "the incidents")
    zone_load = _stage_zones(warehouse, file, crs_aliases)
    if zone_load.table.n_rows == 0:
        raise NoZonesError(
            f"no usable boundary file; rejected: {zone_load.rejected_files.preview}"
        )
    if zone_load.table.metrics["files"] > 1:
        raise ValueError(
            "zones are numbered by their place in a file, so give only one"
        )

    index = zones.build_zone_index(warehouse.zones.read_version(zone_load.version))
    enriched_version, report = stage_with_report(
        warehouse.enriched,
        zones.enrich(incidents, index),
        preview=True,
        **_enrichment_metrics(),
    )
    _publish_enriched(
        warehouse, enriched_version, csv, (warehouse.zones, zone_load.version)
    )
    log.info("%s\n%s", zone_load.table, report)
    return report


def run_first_load(
    warehouse: Warehouse,
    feed: DataFrame,
    zones_df: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Ingest, clean and enrich `feed` into an empty warehouse, and return the total per zone."""
    if zones_df.isEmpty():
        raise NoZonesError("there are no zones")
    store = warehouse.store
    ingest_result, index = run_concurrently(
        warehouse.spark,
        lambda: ingest(store, feed, as_of),
        lambda: zones.build_zone_index(zones_df),
    )
    log.info(
        "%s",
        TableReport(store.table.path, ingest_result.inserted, store.read().columns),
    )
    rebuild_clean(warehouse)
    rebuild_enriched(warehouse, index)
    return zones.with_name_totals(
        zones_df.select("zone_id", "neighbo"), warehouse.enriched.read()
    )


def rebuild_enriched(
    warehouse: Warehouse, index: PolygonIndex, csv: bool = False
) -> TableReport:
    """Rebuild the enriched table from the clean table, plus the CSV if present or requested."""
    enriched_df = zones.enrich(warehouse.clean.read(), index)
    version, report = stage_with_report(
        warehouse.enriched, enriched_df, **_enrichment_metrics()
    )
    _publish_enriched(warehouse, version, csv)
    log.info("%s", report)
    return report


def refresh(warehouse: Warehouse, records: DataFrame, index: PolygonIndex) -> DataFrame:
    """Upsert a batch into the raw, clean and enriched tables, rewriting only affected reports.

    Returns `zones.diff_reports` for those reports. The raw store is published last, so a failed
    batch can safely be retried.
    """
    upsert = warehouse.store.stage_upsert(records)
    patch_incidents(warehouse, upsert, index)
    warehouse.store.publish(upsert)
    return zones.diff_reports(
        _clean_and_enrich(upsert.before, index), _clean_and_enrich(upsert.after, index)
    )


def patch_incidents(
    warehouse: Warehouse, upsert: UpsertResult, index: PolygonIndex
) -> None:
    """Replace the clean and enriched rows for the reports in a staged upsert.

    Reports that no longer pass cleaning are deleted. A table that does not exist yet is backfilled
    from the full store. The enriched CSV is rewritten if it exists.
    """

    def stage_table(
        table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> Version:
        if table.exists():
            updated_df = upsert.after.filter("inserted_by < touched_by")
            return table.stage_patch(transform(upsert.after), deleted=updated_df)
        unchanged_df = warehouse.store.read().join(
            upsert.keys.join_side, REPORT_KEY, "left_anti"
        )
        return table.stage_rows(transform(union_all([upsert.after, unchanged_df])))

    def stage_enriched(staged_clean: Version) -> Version:
        if not (warehouse.clean.exists() and warehouse.enriched.exists()):
            return stage_table(
                warehouse.enriched, lambda reports: _clean_and_enrich(reports, index)
            )
        # Reuse the clean table's patch: it has the same reports and deletions, already cleaned.
        patch_df = warehouse.clean.read_version(staged_clean)
        enriched_df = zones.enrich(patch_df.filter("NOT _deleted"), index)
        return warehouse.enriched.stage_patch(
            enriched_df, deleted=patch_df.filter("_deleted")
        )

    staged_clean = stage_table(warehouse.clean, cleaning.clean_reports)
    clean_version, enriched_version = run_concurrently(
        warehouse.spark,
        lambda: warehouse.clean.folded(staged_clean),
        lambda: warehouse.enriched.folded(stage_enriched(staged_clean)),
    )
    _publish_enriched(
        warehouse, enriched_version, False, (warehouse.clean, clean_version)
    )


def validate_parcels(layer_df: DataFrame) -> DataFrame:
    """Decode a parcel layer, checkpoint it for reuse, and log the number of invalid parcels."""
    decoded = checkpoint_with_metrics(
        parcels.decode(layer_df),
        unusable=F.expr("count_if(status <> 'ok')"),
        unknown_srid=F.expr("count_if(status = 'unknown_srid')"),
    )
    log.info("%d parcels: %s", decoded.count, decoded.metrics)
    return decoded.rows


def publish_parcels(warehouse: Warehouse, decoded_df: DataFrame) -> None:
    """Write valid parcels as GeoJSON in degrees, and quarantine the rest with their status."""
    geometry_json = F.to_json(to_geojson_geometry(F.col("shape")))
    valid_df = (
        parcels.reproject_to_degrees(decoded_df)
        .withColumn("geometry_json", geometry_json)
        .drop("shape")
    )
    invalid_df = decoded_df.filter("status <> 'ok'").drop("shape")
    run_concurrently(
        warehouse.spark,
        lambda: replace_with_report(warehouse.table("parcels"), valid_df),
        lambda: replace_with_report(warehouse.table("unusable_parcels"), invalid_df),
    )


def _clean_and_enrich(reports: DataFrame, index: PolygonIndex) -> DataFrame:
    return zones.enrich(cleaning.clean_reports(reports), index)


def _publish_enriched(
    warehouse: Warehouse,
    enriched_version: Version,
    csv: bool,
    *other_outputs: tuple[Output, Version],
) -> None:
    """Publish the enriched table, its CSV and `other_outputs` once all of them are staged."""
    staged_outputs = [*other_outputs, (warehouse.enriched, enriched_version)]
    if csv or warehouse.enriched_csv.exists():
        enriched_df = warehouse.enriched.read(staged=enriched_version)
        staged_outputs.append(
            (warehouse.enriched_csv, stage_csv(enriched_df, warehouse.enriched_csv))
        )
    for output, version in staged_outputs:
        output.publish(version)


def _stage_zones(warehouse: Warehouse, files: DataFrame, crs_aliases: bool) -> ZoneLoad:
    parsed = checkpoint_with_metrics(
        geojson.parse_files(files, crs_aliases), rejected=F.count("rejection")
    )
    version, report = stage_with_report(
        warehouse.zones,
        geojson.extract_zones(parsed.rows),
        files=F.expr("count_if(zone_id = 0)"),
        crs=F.lit(crs_name(WGS84)),
    )
    rejected_df = parsed.rows.select("file_name", "rejection").dropna(
        subset="rejection"
    )
    n_rejected = parsed.metrics["rejected"]
    rejected_table = warehouse.table("rejected_zone_files")
    if n_rejected:
        log.warning(
            "%d boundary files were rejected, see %s", n_rejected, rejected_table.path
        )
    return ZoneLoad(
        version,
        report,
        replace_with_report(rejected_table, rejected_df, n_rejected > 0),
    )


def _enrichment_metrics() -> dict[str, Column]:
    return {"with_zone_name": F.count("neighbo"), "crs": F.lit(crs_name(WGS84))}
