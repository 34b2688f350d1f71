"""Column names and table schemas shared across jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

REPORT_KEY = "report_number"

# Report fields as named by the source, in table column order.
REPORT_FIELDS = (
    "report_number",
    "report_date_time",
    "offense_date",
    "nibrs_crime_against_category",
    "offense_sub_category",
    "offense_category",
    "nibrs_offense_code",
    "nibrs_offense_code_description",
    "precinct",
    "sector",
    "beat",
    "neighborhood",
    "longitude",
    "latitude",
)
STORED_FIELDS = (*REPORT_FIELDS, "block_address", "remarks")
# Map column for fields outside the declared schema: field name to value, type and source page.
OTHER_FIELDS = "other_fields"
OTHER_FIELDS_TYPE = (
    "map<string, struct<field_value: string, value_type: string, page_id: bigint>>"
)
INCIDENT_COLUMNS = tuple(name.removeprefix("nibrs_") for name in REPORT_FIELDS)
ENRICHED_COLUMNS = (*INCIDENT_COLUMNS, "geometry", "index_right", "cra_nam", "neighbo")
TIME_COLUMNS = ("report_date_time", "offense_date")
POSITION_COLUMNS = ("longitude", "latitude")

# Sentinel values and category labels used by the source.
DRAFT_REPORT_NUMBER = "0000-000000000"
REDACTED = "REDACTED"
NO_LABEL = "-"
NO_LATITUDE = "-1.0"
NOT_A_CRIME = "NOT_A_CRIME"
VIOLENT_CRIME = "VIOLENT CRIME"
PROPERTY_CRIME = "PROPERTY CRIME"
OTHER_CRIME = "ALL OTHER"

# MultiPolygon coordinates, nested as polygons > rings > vertices > [x, y].
SHAPE_TYPE = "array<array<array<array<double>>>>"


def build_string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema with a string column for each of `names`."""
    return ", ".join(f"{name} string" for name in names)


_INCIDENT_TYPES = dict.fromkeys(TIME_COLUMNS, "timestamp_ntz") | dict.fromkeys(
    POSITION_COLUMNS, "double"
)

TABLE_SCHEMAS = {
    "feed_records": f"arrival_seq bigint, received_at timestamp_ntz, {build_string_schema(STORED_FIELDS)}",
    "raw_store": build_string_schema(STORED_FIELDS),
    "feed_pages": (
        "page_id bigint, fetch_id bigint, feed_day date, page_offset int, page_limit int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "incidents": ", ".join(
        f"{name} {_INCIDENT_TYPES.get(name, 'string')}" for name in INCIDENT_COLUMNS
    ),
    "dashboard_lines": "line_id bigint, csv_text string",
    "parcels": "parcel_id bigint, land_use string, srid int, geometry_json string",
    "zones": (
        "zone_id bigint, neighbo string, cra_nam string, statefp string, countyf string, "
        "tractce string, affgeoi string, geoid string, tract_name string, lsad string, "
        "aland bigint, awater bigint, row_no bigint, puma5ce bigint, "
        f"geometry struct<type: string, coordinates: {SHAPE_TYPE}>"
    ),
    "zone_files": "file_name string, body string",
    "saved_views": (
        "view_id bigint, sel_years array<int>, sel_months array<int>, sel_days array<int>, "
        "sel_neighborhoods array<string>, sel_sub_categories array<string>, "
        "sel_precincts array<string>"
    ),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    source: DataFrame | Sequence[str], names: Iterable[str], source_name: str
) -> None:
    """Fail fast if a DataFrame or column list is missing any of `names` (case-insensitive)."""
    present = {name.lower() for name in getattr(source, "columns", source)}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"required columns missing from {source_name}: {', '.join(missing)}"
        )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so names with dots or spaces are safe to use."""
    return "`" + name.replace("`", "``") + "`"
