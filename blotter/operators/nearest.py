"""Nearest-zone search with no distance limit, without comparing every point with every edge.

Zone boundaries are split into small chunks of edges. On successively finer grids, each occupied
cell inherits its parent's candidate chunks and prunes those too far from its centre to be nearest
to any point in the cell. Exact distances are then computed only for the remaining chunks' edges.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import has_mappable_position, shape_edges
from blotter.operators.skew import lookup_join
from blotter.runtime import checkpoint, checkpoint_with_metrics
from blotter.schemas import POSITION_COLUMNS

TIE_TOLERANCE_DEGREES = 1e-9

# Cells per degree at each grid level. The coarsest covers the globe in about a thousand cells.
_GRID_SCALES = (1 / 8, 8, 128)
_EDGES_PER_CHUNK = 16
_CELL_COLUMNS = ["_column", "_row"]
_CHUNK_KEYS = ["zone_id", "first_edge"]


def with_nearest_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the `zone_id` and `neighbo` of the zone whose boundary is nearest to each mappable point.

    `distance_deg` is the planar distance in degrees. Distances within `TIE_TOLERANCE_DEGREES` are
    ties, broken by the lowest zone id. The result is empty if no zone has geometry.
    """
    points = checkpoint(points.filter(has_mappable_position()))
    chunks = checkpoint_with_metrics(_build_edge_chunks(zones))
    positions = (
        points.select(*POSITION_COLUMNS)
        .distinct()
        .withColumns(_cell_coordinates(_GRID_SCALES[-1]))
    )
    candidates = lookup_join(
        positions, _find_candidate_chunks(points, chunks.rows), _CELL_COLUMNS
    )
    nearest = (
        lookup_join(candidates, chunks, _CHUNK_KEYS)
        .select(*POSITION_COLUMNS, "zone_id", "neighbo", F.inline("edges"))
        .groupBy(*POSITION_COLUMNS, "zone_id", "neighbo")
        .agg(F.min(_distance_to_edge()).alias("distance"))
        .withColumn(
            "least", F.min("distance").over(Window.partitionBy(*POSITION_COLUMNS))
        )
        .filter(F.col("distance") <= F.col("least") + TIE_TOLERANCE_DEGREES)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.expr("min(zone_id) AS zone_id"),
            F.expr("min_by(neighbo, zone_id) AS neighbo"),
            F.expr(
                f"if(min(least) < {TIE_TOLERANCE_DEGREES}, 0d, min(least)) AS distance_deg"
            ),
        )
    )
    return lookup_join(points, nearest, POSITION_COLUMNS)


def _build_edge_chunks(zones: DataFrame) -> DataFrame:
    """Split zone boundaries into chunks of consecutive `edges`.

    Each chunk has a bounding circle of radius `reach`, centred on one of its vertices (`x`, `y`).
    """
    chunk_starts = f"sequence(1, greatest(size(edges), 1), {_EDGES_PER_CHUNK})"
    middle_edge = "get(edges, int(size(edges) / 2))"
    max_endpoint_distance = (
        "greatest(hypot(e.x1 - x, e.y1 - y), hypot(e.x2 - x, e.y2 - y))"
    )
    return (
        zones.select(
            "zone_id", "neighbo", shape_edges("geometry.coordinates").alias("edges")
        )
        .selectExpr("*", f"explode_outer({chunk_starts}) AS first_edge")
        .withColumn("edges", F.slice("edges", "first_edge", _EDGES_PER_CHUNK))
        .selectExpr("*", f"{middle_edge}.x1 AS x", f"{middle_edge}.y1 AS y")
        .selectExpr(
            "*", f"array_max(transform(edges, e -> {max_endpoint_distance})) AS reach"
        )
    )


def _find_candidate_chunks(points: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the chunks that may be nearest to a point in each occupied cell of the finest grid."""
    occupied_cells = (
        points.withColumns(_cell_coordinates(_GRID_SCALES[0]))
        .agg(F.collect_set(F.struct(*_CELL_COLUMNS)))
        .scalar()
    )
    candidates = _prune_candidates(
        chunks.select(*_CHUNK_KEYS, "x", "y", "reach", F.inline(occupied_cells)),
        _GRID_SCALES[0],
    )
    for coarse, fine in pairwise(_GRID_SCALES):
        child = F.struct(
            *(index.alias(name) for name, index in _cell_coordinates(fine).items())
        )
        children = (
            points.withColumns(_cell_coordinates(coarse))
            .select(*_CELL_COLUMNS, child.alias("child"))
            .distinct()
        )
        inherited = candidates.join(children.hint("merge"), _CELL_COLUMNS).drop(
            *_CELL_COLUMNS
        )
        candidates = _prune_candidates(
            inherited.select("*", "child.*").drop("child"), fine
        )
    return candidates.select(*_CELL_COLUMNS, *_CHUNK_KEYS)


def _prune_candidates(candidates: DataFrame, scale: float) -> DataFrame:
    vertex_distance = F.hypot(
        (F.col("_column") + 0.5) / scale - F.col("x"),
        (F.col("_row") + 0.5) / scale - F.col("y"),
    )
    # A point is within half a diagonal of its cell's centre, so each of the two distances being
    # compared can be off by at most that much.
    margin = 2**0.5 / scale + 2 * TIE_TOLERANCE_DEGREES
    return (
        candidates.withColumn(
            "least", F.min(vertex_distance).over(Window.partitionBy(_CELL_COLUMNS))
        )
        .filter(vertex_distance - F.col("reach") <= F.col("least") + margin)
        .drop("least")
    )


def _cell_coordinates(scale: float) -> dict[str, Column]:
    return {
        name: F.floor(F.col(axis) * scale)
        for name, axis in zip(_CELL_COLUMNS, POSITION_COLUMNS, strict=True)
    }


def _distance_to_edge() -> Column:
    """Return the distance from a row's position to the segment (`x1`, `y1`)-(`x2`, `y2`)."""
    dx = "(x2 - x1)"
    dy = "(y2 - y1)"
    px = "(longitude - x1)"
    py = "(latitude - y1)"
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped = f"least(greatest({projection}, 0d), 1d)"
    return F.expr(f"hypot({px} - {clamped} * {dx}, {py} - {clamped} * {dy})")
