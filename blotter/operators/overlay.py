"""Spatial overlay of parcels and zones: intersection areas and their incident counts.

Parcels and zones are equi-joined on grid cells, and each pair keeps only the zone edges that pass
through or south of the parcel's bounding box. The intersection area is then summed over vertical
slabs, split at every edge endpoint and edge crossing. Edges keep their order within a slab, so the
even-odd rule yields exact trapezoids regardless of holes and ring orientation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import shape_edges
from blotter.functions.once import with_columns_evaluated_once
from blotter.operators.polygons import PolygonIndex
from blotter.operators.skew import lookup_join
from blotter.operators.zones import sum_by_zone_and_label, build_zone_index
from blotter.runtime import checkpoint_with_metrics
from blotter.schemas import POSITION_COLUMNS

HECTARES_PER_SQUARE_DEGREE = 1_236_431
MIN_HECTARES = 0.0001

_BBOX_SIDES = {
    "west": ("min", "x"),
    "east": ("max", "x"),
    "south": ("min", "y"),
    "north": ("max", "y"),
}
_EDGE_BATCH_SIZE = 256


def intersect_parcels_with_zones(parcels: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the `hectares` of each parcel-zone intersection. A parcel's `shape` is in degrees."""
    zone_boxes = checkpoint_with_metrics(
        _with_bounding_box(
            zones.selectExpr("zone_id", "geometry.coordinates AS shape")
        ),
        cell=F.expr(
            "greatest(sqrt(avg(pow(east - west + north - south, 2))) / 4, 1e-6)"
        ),
        **{
            side: F.expr(f"coalesce({agg}({side}), 0d)")
            for side, (agg, _) in _BBOX_SIDES.items()
        },
    )
    extent = zone_boxes.metrics
    cell_size = zone_boxes.metrics["cell"]

    def explode_to_cells(boxes: DataFrame) -> DataFrame:
        for name, low, high in (("column", "west", "east"), ("row", "south", "north")):
            clamped_bounds = (
                f"least(greatest({s}, {extent[low]}d), {extent[high]}d)"
                for s in (low, high)
            )
            first, last = (f"floor({bound} / {cell_size}d)" for bound in clamped_bounds)
            boxes = boxes.withColumn(
                name, F.expr(f"explode(sequence({first}, {last}))")
            )
        return boxes

    zone_cells = explode_to_cells(zone_boxes.rows).withColumnsRenamed(
        {name: f"zone_{name}" for name in ("edges", *_BBOX_SIDES)}
    )
    # Bounding boxes may share several cells. Deduplicate pairs by keeping only the cell that
    # contains the south-west corner of their overlap.
    pairs = lookup_join(
        explode_to_cells(_with_bounding_box(parcels)), zone_cells, ["column", "row"]
    ).filter(
        f"""
        west < zone_east AND zone_west < east AND south < zone_north AND zone_south < north
        AND column = floor(greatest(west, zone_west) / {cell_size}d)
        AND row = floor(greatest(south, zone_south) / {cell_size}d)"""
    )
    candidate_edges = F.expr(
        """filter(zone_edges, e ->
        least(e.x1, e.x2) < east AND greatest(e.x1, e.x2) > west AND least(e.y1, e.y2) < north)"""
    )
    hectare_factor = F.expr(
        f"{HECTARES_PER_SQUARE_DEGREE} * cos(radians((south + north) / 2))"
    )
    with_area = with_columns_evaluated_once(
        pairs, {"near": candidate_edges}
    ).withColumn("area", _intersection_area())
    attributes = [name for name in parcels.columns if name != "shape"]
    return (
        with_columns_evaluated_once(
            with_area, {"hectares": F.col("area") * hectare_factor}
        )
        .filter("hectares <> 0")
        .select(*attributes, "zone_id", "hectares")
    )


def compute_land_use_rates(
    incidents: DataFrame, parcels: DataFrame, zones: DataFrame, intersections: DataFrame
) -> DataFrame:
    """Return the area of `intersections`, incident count and rate per zone and land use."""
    positions = incidents.groupBy(*POSITION_COLUMNS).agg(F.count("*").alias("n"))
    parcel_matches = PolygonIndex(parcels.select("land_use", "shape")).join(
        positions, "inner"
    )
    counts = (
        build_zone_index(zones)
        .join(parcel_matches, "inner")
        .select("zone_id", "land_use", "n")
    )
    areas = intersections.select("zone_id", "land_use", "hectares")
    return sum_by_zone_and_label(
        zones, parcels.select("land_use"), areas, counts
    ).withColumn(
        "per_hectare", F.expr(f"if(hectares < {MIN_HECTARES}d, NULL, n / hectares)")
    )


def _with_bounding_box(layer: DataFrame) -> DataFrame:
    bounds = {
        side: F.expr(f"array_{agg}(edges.{axis}1)")
        for side, (agg, axis) in _BBOX_SIDES.items()
    }
    with_edges = layer.withColumn("edges", shape_edges("shape")).drop("shape")
    return with_columns_evaluated_once(with_edges, bounds).filter(
        "east - west + north - south < double('inf')"
    )


def _intersection_area() -> Column:
    """Return the intersection area of the rings in `edges` and `near`, in square degrees."""

    # Nested so that they are pickled by value and executors don't need the package installed.
    def compute_area(parcel_edges: np.ndarray, zone_edges: np.ndarray) -> float:
        edges = np.vstack([parcel_edges, zone_edges]) - np.tile(parcel_edges[0, :2], 2)
        is_non_vertical = edges[:, 0] != edges[:, 2]
        polygon_bits = np.repeat([1, 2], [len(parcel_edges), len(zone_edges)])[
            is_non_vertical
        ]
        x1, y1, x2, y2 = edges[is_non_vertical].T
        left = np.minimum(x1, x2)
        right = np.maximum(x1, x2)
        slope = (y2 - y1) / (x2 - x1)

        breakpoints = [left, right]
        for start in range(0, len(x1), _EDGE_BATCH_SIZE):
            batch = np.s_[start : start + _EDGE_BATCH_SIZE, None]
            with np.errstate(divide="ignore", invalid="ignore"):
                x = x1[batch] + (y1 + slope * (x1[batch] - x1) - y1[batch]) / (
                    slope[batch] - slope
                )
            breakpoints.append(
                x[(left < x) & (x < right) & (left[batch] < x) & (x < right[batch])]
            )
        breakpoints = np.unique(np.concatenate(breakpoints))

        total = 0.0
        for start in range(0, len(breakpoints) - 1, _EDGE_BATCH_SIZE):
            slab_bounds = breakpoints[start : start + _EDGE_BATCH_SIZE + 1, None]
            spans_slab = (left <= slab_bounds[:-1]) & (right >= slab_bounds[1:])
            midpoint_y = np.where(
                spans_slab,
                y1 + slope * ((slab_bounds[:-1] + slab_bounds[1:]) / 2 - x1),
                np.nan,
            )
            y_order = midpoint_y.argsort(axis=1)
            inside_both = (
                np.bitwise_xor.accumulate(polygon_bits[y_order], axis=1)[:, :-1] == 3
            )
            heights = np.diff(np.take_along_axis(midpoint_y, y_order, axis=1))
            total += np.nansum(heights * inside_both * np.diff(slab_bounds, axis=0))
        return total

    @F.arrow_udf("double")
    def intersection_area_udf(parcels: pa.Array, zones: pa.Array) -> pa.Array:
        def to_matrices(edge_lists: pa.Array) -> list[np.ndarray]:
            offsets = np.cumsum(edge_lists.value_lengths())[:-1]
            return np.split(np.column_stack(edge_lists.flatten().flatten()), offsets)

        return pa.array(
            map(compute_area, to_matrices(parcels), to_matrices(zones)), pa.float64()
        )

    return intersection_area_udf("edges", "near")
