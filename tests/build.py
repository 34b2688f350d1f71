"""Builders for small test input tables. All reports, locations and labels are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.schemas import INCIDENT_COLUMNS, REPORT_FIELDS, TABLE_SCHEMAS

VALID_RECORD = {
    "report_date_time": "2025-03-02T12:00:00.000",
    "offense_date": "2025-03-01T10:00:00.000",
    "nibrs_crime_against_category": "PROPERTY",
    "offense_sub_category": "THEFT",
    "offense_category": "PROPERTY CRIME",
    "nibrs_offense_code": "030",
    "nibrs_offense_code_description": "Goods taken",
    "precinct": "P1",
    "sector": "S1",
    "beat": "B1",
    "neighborhood": "HILL",
    "longitude": "3.0",
    "latitude": "3.0",
    "block_address": "1XX MAIN ST",
}
VALID_INCIDENT = {
    name: VALID_RECORD.get(field)
    for name, field in zip(INCIDENT_COLUMNS, REPORT_FIELDS, strict=True)
} | {
    "report_date_time": datetime(2025, 3, 2, 12),
    "offense_date": datetime(2025, 3, 1, 10),
    "longitude": 3.0,
    "latitude": 3.0,
}


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def record(report_number: str | None, **overrides) -> dict:
    """Build a complete raw record from valid defaults and `overrides`."""
    return {**VALID_RECORD, "report_number": report_number, **overrides}


def amendment(report_number: str | None, **fields) -> dict:
    """Build a partial raw record with only the given fields."""
    return {"report_number": report_number, **fields}


def feed(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a feed DataFrame, assigning `arrival_seq` in argument order unless already set."""
    defaults = {"received_at": datetime(2025, 3, 2, 13)}
    rows = (
        {"arrival_seq": seq, **defaults, **row} for seq, row in enumerate(records, 1)
    )
    return make_dataframe(spark, "feed_records", rows)


def store(spark: SparkSession, *records: dict) -> DataFrame:
    return make_dataframe(spark, "raw_store", records)


def incidents(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one incident from valid defaults per dict of overrides, numbered R0000, R0001, etc."""
    rows = (
        VALID_INCIDENT | {"report_number": f"R{i:04}"} | row
        for i, row in enumerate(overrides)
    )
    return make_dataframe(spark, "incidents", rows)


def located_at(longitude: float | None, latitude: float | None, **fields) -> dict:
    return {"longitude": longitude, "latitude": latitude, **fields}


def page_response(offset: int, body: list | str | None, **overrides) -> dict:
    """Build a response with a page limit of 2. Only list bodies are serialized to JSON."""
    return {
        "fetch_id": 1,
        "feed_day": date(2025, 3, 1),
        "page_offset": offset,
        "page_limit": 2,
        "fetched_at": datetime(2025, 3, 2),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **overrides,
    }


def pages(spark: SparkSession, *responses: dict) -> DataFrame:
    """Build a DataFrame of responses, using each one's index as its `page_id`."""
    return make_dataframe(
        spark, "feed_pages", ({"page_id": i, **row} for i, row in enumerate(responses))
    )


def rectangle_ring(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    """Return the closed linear ring of a rectangle."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


# A has a hole and shares an edge with B. C has two parts, one overlapping B. E has no geometry.
SHAPES = {
    "A": [[rectangle_ring(0, 0, 4, 4), rectangle_ring(1, 1, 2, 2)]],
    "B": [[rectangle_ring(4, 0, 8, 4)]],
    "C": [[rectangle_ring(7, 3, 9, 5)], [rectangle_ring(20, 20, 21, 21)]],
    "D": [[rectangle_ring(30, 30, 31, 31)]],
    "E": None,
}


def multipolygon(coordinates: list | None) -> dict | None:
    return coordinates and {"type": "MultiPolygon", "coordinates": coordinates}


def zones(
    spark: SparkSession, named_shapes: Iterable[tuple] = tuple(SHAPES.items())
) -> DataFrame:
    """Build zones with a land area of one square kilometre each and their index as `zone_id`."""
    defaults = {"cra_nam": "Ward", "aland": 10**6}
    rows = (
        {"zone_id": i, "neighbo": name, "geometry": multipolygon(shape), **defaults}
        for i, (name, shape) in enumerate(named_shapes)
    )
    return make_dataframe(spark, "zones", rows)


def feature_collection(
    geometries: dict[str, dict | None], crs: str | None = None
) -> str:
    """Return a GeoJSON FeatureCollection string with one feature per zone name."""
    features = [
        {
            "type": "Feature",
            "properties": {"NEIGHBO": name, "GEOID": "007"},
            "geometry": geometry,
        }
        for name, geometry in geometries.items()
    ]
    named_crs = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"type": "FeatureCollection", **named_crs, "features": features}, indent=1
    )


BOUNDARIES = feature_collection(
    {name: multipolygon(shape) for name, shape in SHAPES.items()}
)
