"""Parse, validate and reproject a large layer of GeoJSON polygons in mixed coordinate systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import geometry
from blotter.functions.geometry import WGS84, WEB_MERCATOR
from blotter.functions.once import with_columns_evaluated_once


def decode(parcels: DataFrame, geojson_col: str = "geometry_json") -> DataFrame:
    """Replace the GeoJSON column with a validation `status` and the parsed `shape`.

    The status is the first failed check, or `ok`. The shape keeps its source coordinates and is
    null unless the status is `ok`. A null `srid` defaults to WGS84.
    """
    geojson = F.col(geojson_col)
    headers = with_columns_evaluated_once(
        parcels, {"_header": geometry.parse_geojson_header(geojson)}
    )
    shape = geometry.parse_geojson_shape(geojson, F.col("_header.type"))
    status = (
        F.when(geojson.isNull(), "missing")
        .when(F.col("_header").isNull(), "unreadable")
        .when(~geometry.has_valid_nesting("shape"), "not_polygon")
        .when(~F.col("srid").isin(WGS84, WEB_MERCATOR), "unknown_srid")
        .when(F.expr("exists(flatten(shape), r -> size(r) < 4)"), "short_ring")
        .when(
            F.expr("exists(flatten(shape), r -> r[0] <> element_at(r, -1))"),
            "open_ring",
        )
        .otherwise("ok")
    )
    return (
        with_columns_evaluated_once(headers, {"shape": shape})
        .withColumns({"status": status, "srid": F.coalesce("srid", F.lit(WGS84))})
        .withColumn("shape", F.expr("if(status = 'ok', shape, NULL)"))
        .drop(geojson_col, "_header")
    )


def describe_parcels(decoded: DataFrame) -> DataFrame:
    """Return each parcel's status and, for valid parcels, its polygon, hole and position counts."""
    return decoded.selectExpr(
        "parcel_id",
        "status",
        "array_size(shape) AS n_polygons",
        "aggregate(shape, 0, (n, rings) -> n + greatest(size(rings) - 1, 0)) AS n_holes",
        "array_size(flatten(flatten(shape))) AS n_positions",
    )


def reproject_to_degrees(decoded: DataFrame) -> DataFrame:
    """Return the valid parcels with `shape` reprojected to WGS84 degrees and `srid` updated."""
    reprojected_cols = {
        "shape": geometry.shape_to_degrees("shape", F.col("srid")),
        "srid": F.lit(WGS84),
    }
    return decoded.filter("status = 'ok'").withColumns(reprojected_cols).drop("status")


def explode_positions(decoded: DataFrame) -> DataFrame:
    """Explode valid parcels into one row per position, in both degrees and Web Mercator metres."""
    positions = (
        decoded.selectExpr(
            "parcel_id", "srid", "posexplode(shape) AS (polygon_no, polygon)"
        )
        .selectExpr("*", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr("*", "posexplode(ring) AS (position_no, at)")
    )
    x, y = F.expr("at[0]"), F.expr("at[1]")
    longitude, latitude = geometry.mercator_to_degrees(x, y)
    x_m, y_m = geometry.degrees_to_mercator(x, y)
    is_wgs84 = F.col("srid") == WGS84
    return positions.select(
        "parcel_id",
        "polygon_no",
        "ring_no",
        "position_no",
        F.when(is_wgs84, x).otherwise(longitude).alias("longitude"),
        F.when(is_wgs84, y).otherwise(latitude).alias("latitude"),
        F.when(is_wgs84, x_m).otherwise(x).alias("x_m"),
        F.when(is_wgs84, y_m).otherwise(y).alias("y_m"),
    )
