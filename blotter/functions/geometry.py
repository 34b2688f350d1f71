"""Column expressions for points and shapes.

A shape is a multipolygon stored as nested arrays (`schemas.SHAPE_TYPE`). Parameters ending in
`_col` take a column name rather than a `Column`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_json
from blotter.schemas import SHAPE_TYPE

WGS84 = 4326
WEB_MERCATOR = 3857
MERCATOR_RADIUS_M = 6_378_137
MAX_MAP_LATITUDE = 85
CELLS_PER_DEGREE = 512


def crs_name(srid: int) -> str:
    """Return the GeoJSON CRS name for an SRID."""
    return f"EPSG:{srid}"


def has_mappable_position() -> Column:
    """Check that the coordinates are within web map bounds. Null and NaN do not pass."""
    return F.expr(
        "longitude BETWEEN -180 AND 180 "
        f"AND latitude BETWEEN -{MAX_MAP_LATITUDE} AND {MAX_MAP_LATITUDE}"
    )


def has_coordinates() -> Column:
    """Check that neither coordinate is null or NaN."""
    return F.expr(
        "nanvl(longitude, NULL) IS NOT NULL AND nanvl(latitude, NULL) IS NOT NULL"
    )


def grid_cell(cells_per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    """Return each row's `cell_x` and `cell_y` on a regular longitude/latitude grid."""
    return [
        F.expr(f"floor(longitude * {cells_per_degree})").alias("cell_x"),
        F.expr(f"floor(latitude * {cells_per_degree})").alias("cell_y"),
    ]


def mercator_to_degrees(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert Web Mercator metres to longitude and latitude."""
    return F.degrees(x / MERCATOR_RADIUS_M), F.degrees(
        F.atan(F.sinh(y / MERCATOR_RADIUS_M))
    )


def degrees_to_mercator(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Project longitude and latitude to Web Mercator metres. At the poles, y is null."""
    isometric_latitude = F.ln(F.tan(F.pi() / 4 + F.radians(latitude) / 2))
    return (
        F.radians(longitude) * MERCATOR_RADIUS_M,
        F.when(F.abs(latitude) < 90, isometric_latitude * MERCATOR_RADIUS_M),
    )


def shape_to_degrees(shape_col: str, srid: Column) -> Column:
    """Reproject a shape to WGS84, or return null if its SRID is unsupported."""

    def reproject_ring(ring: Column) -> Column:
        return F.transform(
            ring, lambda point: F.array(*mercator_to_degrees(point[0], point[1]))
        )

    reprojected = F.transform(
        shape_col, lambda polygon: F.transform(polygon, reproject_ring)
    )
    return F.when(srid == WGS84, F.col(shape_col)).when(
        srid == WEB_MERCATOR, reprojected
    )


def parse_geojson_header(text: Column) -> Column:
    """Parse a GeoJSON geometry's `type` into a struct; null unless `text` is one JSON object."""
    return parse_json(text, "struct<type: string>")


def parse_geojson_shape(text: Column, geom_type: Column) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into a shape. Other geometry types return null."""
    rings = parse_json(text, "struct<coordinates: array<array<array<double>>>>")[
        "coordinates"
    ]
    polygons = parse_json(text, f"struct<coordinates: {SHAPE_TYPE}>")["coordinates"]
    return F.when(geom_type == "Polygon", F.array(rings)).when(
        geom_type == "MultiPolygon", polygons
    )


def has_valid_nesting(shape_col: str) -> Column:
    """Check that a shape has a ring and every vertex has two or more coordinates, all non-null."""
    return F.expr(f"""
        coalesce(
            size(flatten({shape_col})) > 0 AND forall(
                flatten(flatten({shape_col})),
                at -> size(at) >= 2 AND size(array_compact(at)) = size(at)),
            false)""")


def to_geojson_geometry(shape: Column) -> Column:
    """Convert a shape to a GeoJSON MultiPolygon struct for `to_json`, preserving nulls."""
    geometry = F.struct(F.lit("MultiPolygon").alias("type"), shape.alias("coordinates"))
    return F.when(shape.isNotNull(), geometry)


def shape_positions(shape_col: str) -> Column:
    """Flatten a shape into an array of vertices, in ring order."""
    return F.expr(f"flatten(flatten({shape_col}))")


def shape_bounds(shape_col: str) -> dict[str, Column]:
    """Return a shape's bounding box as min/max expressions keyed by column name."""
    return {
        f"{bound}_{axis}": F.expr(
            f"array_{bound}(transform(flatten(flatten({shape_col})), at -> get(at, {axis_index})))"
        )
        for bound in ("min", "max")
        for axis_index, axis in enumerate(("longitude", "latitude"))
    }


def shape_edges(shape_col: str) -> Column:
    """Return the edges of every ring in a shape as structs of `x1`, `y1`, `x2` and `y2`.

    Each ring's last vertex connects to its first, so the edges always form closed loops.
    """
    next_vertex = "ring[(i + 1) % size(ring)]"
    return F.expr(f"""
        flatten(transform(flatten({shape_col}), ring -> transform(ring, (at, i) -> named_struct(
            'x1', get(at, 0), 'y1', get(at, 1),
            'x2', get({next_vertex}, 0), 'y2', get({next_vertex}, 1)))))""")


def point_wkt(x_col: str = "longitude", y_col: str = "latitude") -> Column:
    """A point as well-known text, like `POINT (-1 38.25)`; null unless both numbers are finite."""
    return F.concat(
        F.lit("POINT ("),
        format_plain_decimal(x_col),
        F.lit(" "),
        format_plain_decimal(y_col),
        F.lit(")"),
    )


def format_plain_decimal(value_col: str) -> Column:
    """Format a finite double as the shortest round-trip decimal without scientific notation."""
    magnitude = f"abs({value_col})"
    # Spark already uses plain notation for mid-range magnitudes. Format other values as d.ddde+n
    # with the fewest digits that round-trip, then shift the decimal point.
    candidates = f"transform(sequence(0, 16), places -> printf('%.' || places || 'e', {magnitude}))"
    digits = "replace(substring_index(text, 'e', 1), '.')"
    exponent = "int(substring_index(text, 'e', -1))"
    expanded = f"""CASE
        WHEN {exponent} < 0 THEN '0.' || repeat('0', -{exponent} - 1) || {digits}
        WHEN {exponent} + 1 >= length({digits}) THEN rpad({digits}, {exponent} + 1, '0')
        ELSE overlay({digits} PLACING '.' FROM {exponent} + 2 FOR 0)
    END"""
    lossless = f"transform(filter({candidates}, text -> double(text) = {magnitude}), text -> {expanded})"
    return F.expr(f"""
        CASE
            WHEN {magnitude} < 1e15 AND {value_col} = rint({value_col}) THEN string(bigint({value_col}))
            WHEN {magnitude} >= 1e-3 AND {magnitude} < 1e7 THEN string({value_col})
            WHEN {magnitude} < double('inf') THEN if({value_col} < 0, '-', '') || {lossless}[0]
        END""")
