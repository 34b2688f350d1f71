"""Map layers and hot spots on regular grids.

Incidents are first aggregated to counts per position or cell. Neighbourhood sums are then computed
by exploding each count to a fixed set of surrounding cells, which avoids a join.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import (
    CELLS_PER_DEGREE,
    grid_cell,
    has_mappable_position,
)
from blotter.operators.components import with_component
from blotter.operators.skew import lookup_join
from blotter.runtime import checkpoint, checkpoint_with_metrics
from blotter.schemas import OTHER_CRIME, POSITION_COLUMNS, PROPERTY_CRIME, VIOLENT_CRIME

CELL_COLUMNS = ["cell_x", "cell_y"]
NEIGHBORHOOD_OFFSETS = tuple(product((-1, 0, 1), repeat=2))
TILE_COUNT_CATEGORIES = {
    "n_violent": VIOLENT_CRIME,
    "n_property": PROPERTY_CRIME,
    "n_all_other": OTHER_CRIME,
}


def count_by_cell(
    incidents: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return the count `n` of located incidents in each non-empty cell."""
    located = incidents.filter(has_mappable_position())
    return located.groupBy(grid_cell(cells_per_degree)).agg(F.count("*").alias("n"))


def explode_cell_offsets(cells: DataFrame, offsets=NEIGHBORHOOD_OFFSETS) -> DataFrame:
    """Replicate each row once per offset, shifting its cell by `dx` and `dy`."""
    offsets_sql = ", ".join(
        f"named_struct('dx', {dx}, 'dy', {dy})" for dx, dy in offsets
    )
    return cells.selectExpr("*", f"inline(array({offsets_sql}))").withColumns(
        {"cell_x": F.expr("cell_x + dx"), "cell_y": F.expr("cell_y + dy")}
    )


def count_by_tile(
    incidents: DataFrame, min_zoom: int = 10, max_zoom: int = 16
) -> DataFrame:
    """Count incidents per Web Mercator tile and category. Lower zooms roll up from `max_zoom`."""
    tiles_per_axis = 2**max_zoom
    mercator_y = "ln(tan(radians(latitude)) + 1 / cos(radians(latitude)))"
    max_zoom_counts = (
        incidents.filter(has_mappable_position())
        .groupBy(
            F.expr(
                f"least(floor({tiles_per_axis} * (longitude + 180) / 360), {tiles_per_axis - 1}) AS x"
            ),
            F.expr(f"floor({tiles_per_axis} * (1 - {mercator_y} / pi()) / 2) AS y"),
        )
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(F.col("offense_category") == c).alias(n)
                for n, c in TILE_COUNT_CATEGORIES.items()
            ),
        )
    )
    return (
        max_zoom_counts.selectExpr(
            "*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"
        )
        .groupBy(
            "zoom",
            F.expr(f"shiftright(x, {max_zoom} - zoom) AS tile_x"),
            F.expr(f"shiftright(y, {max_zoom} - zoom) AS tile_y"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("n", *TILE_COUNT_CATEGORIES)))
    )


def compute_kernel_density(
    incidents: DataFrame,
    radius_cells: int = 3,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Compute the quartic kernel density (`heat`) at each cell centre.

    `n` counts the incidents within `radius_cells` of the centre.
    """
    positions = (
        incidents.filter(has_mappable_position())
        .groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("n"))
        .select(
            "n",
            (F.col("longitude") * cells_per_degree).alias("x"),
            (F.col("latitude") * cells_per_degree).alias("y"),
            *grid_cell(cells_per_degree),
        )
    )
    offset_range = range(-radius_cells, radius_cells + 1)
    squared_distance = F.expr(
        "pow(x - (cell_x + 0.5d), 2) + pow(y - (cell_y + 0.5d), 2)"
    )
    return (
        explode_cell_offsets(positions, product(offset_range, repeat=2))
        .filter(squared_distance < radius_cells**2)
        .groupBy(CELL_COLUMNS)
        .agg(
            F.sum("n").alias("n"),
            F.sum(
                F.col("n") * F.pow(1 - squared_distance / radius_cells**2, 2)
            ).alias("heat"),
        )
    )


def hot_cell_scores(cells: DataFrame) -> DataFrame:
    """Compute Getis-Ord Gi* scores for the cells of `count_by_cell` and their empty neighbours."""
    study_area = checkpoint_with_metrics(
        explode_cell_offsets(cells)
        .groupBy(CELL_COLUMNS)
        .agg(
            F.expr("sum(if(dx = 0 AND dy = 0, n, 0)) AS n"), F.expr("sum(n) AS block_n")
        ),
        total=F.expr("coalesce(sum(n), 0)"),
        squares=F.expr("coalesce(sum(cast(n AS decimal(19)) * n), 0)"),
    )
    n_cells = max(study_area.count, 1)
    total = study_area.metrics["total"]
    mean = total / n_cells
    stddev = (n_cells * int(study_area.metrics["squares"]) - total**2) ** 0.5 / n_cells

    blocks = (
        explode_cell_offsets(study_area.rows)
        .groupBy(CELL_COLUMNS)
        .agg(
            F.expr("max(if(dx = 0 AND dy = 0, n, NULL)) AS n"),
            F.expr("sum(n) AS block_n"),
            F.expr("count(1) AS members"),
        )
        .filter("n IS NOT NULL")
    )
    block_size = F.col("members")
    std_error = stddev * F.sqrt(
        F.try_divide(block_size * (n_cells - block_size), F.lit(n_cells - 1))
    )
    z_score = F.try_divide(F.col("block_n") - mean * block_size, std_error)
    return blocks.withColumn("z_score", z_score).drop("members")


def find_hotspot_regions(cells: DataFrame, mean_multiplier: int = 2) -> DataFrame:
    """Group adjacent cells with at least `mean_multiplier` times the mean count into regions.

    Each region is identified by its first cell, ordered by `cell_x` and then `cell_y`.
    """
    occupied = checkpoint_with_metrics(cells, total=F.expr("coalesce(sum(n), 0)"))
    min_count = -(
        -mean_multiplier * occupied.metrics["total"] // max(occupied.count, 1)
    )
    dense = occupied.rows.filter(F.col("n") >= min_count).withColumn("node", _cell_id())

    forward_offsets = [offset for offset in NEIGHBORHOOD_OFFSETS if offset > (0, 0)]
    edges = explode_cell_offsets(
        dense.selectExpr(*CELL_COLUMNS, "node AS a"), forward_offsets
    ).join(dense.selectExpr(*CELL_COLUMNS, "node AS b").hint("merge"), CELL_COLUMNS)
    members = checkpoint(with_component(dense, edges))
    regions = members.groupBy("component").agg(
        F.expr("min_by(cell_x, node) AS region_x"),
        F.expr("min_by(cell_y, node) AS region_y"),
        F.expr("count(1) AS region_cells"),
        F.expr("sum(n) AS region_n"),
    )
    return lookup_join(members, regions, ["component"]).drop("node", "component")


def _cell_id() -> Column:
    """Return a unique integer cell ID that sorts in (`cell_x`, `cell_y`) order."""
    return F.expr("shiftleft(cell_x, 32) + cell_y")
