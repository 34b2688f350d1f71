"""Point-in-polygon join, implemented as an equi-join on grid cells.

Each polygon is split into the cells it covers, and each cell keeps only the nearby edges. A point
is then tested only against the polygons in its own cell. Most points fall in cells without edges,
which need no geometry computation.

Containment uses ray casting with the even-odd rule and an eastward ray. An edge entirely east of
a cell crosses the ray whenever its endpoints lie on opposite sides of it, so for a chain of such
edges only the chain's two endpoints matter. Those endpoints belong either to the cell's own edges
or to edges that leave its grid row. The latter affect the whole cell equally and are precomputed
as one parity flag. The result is identical to testing every edge.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.functions.geometry import shape_edges
from blotter.functions.once import with_columns_evaluated_once
from blotter.operators.skew import lookup_join, salted_join
from blotter.runtime import get_broadcast_limit, checkpoint, total_bytes
from blotter.schemas import POSITION_COLUMNS

_CELL_COLUMNS = ["_level", "_column", "_row"]
_CELL_BYTES = 96
_EDGE_BYTES = 48
_MIN_EXTENT = 1e-7
# A small layer can use a finer grid, which leaves more cells without edges.
_EXTRA_LEVELS = 2
_SMALL_INDEX_BYTES = 8 * 1024 * 1024

# Whether a position is inside the polygon of its cell; null if it lies on an edge.
_CROSS_PRODUCT_SQL = (
    "((e.x2 - e.x1) * (latitude - e.y1) - (e.y2 - e.y1) * (longitude - e.x1))"
)
_IS_INSIDE_SQL = f"""if(size(_edges) = 0, _odd, aggregate(_edges, _odd, (odd, e) ->
    (odd <> (e.exit_y > latitude)) <> CASE
        WHEN latitude < e.y1 OR latitude > e.y2 THEN false
        WHEN {_CROSS_PRODUCT_SQL} > 0 THEN latitude < e.y2
        WHEN {_CROSS_PRODUCT_SQL} < 0 OR longitude < least(e.x1, e.x2) OR longitude > greatest(e.x1, e.x2)
            THEN false
    END))"""


class PolygonIndex:
    """A grid index for point-in-polygon joins against a polygon layer in degrees.

    One pass over the layer gives an upper bound on the index size. A small index is broadcast, so
    points are not shuffled. A large one uses a shuffle join with a grid level per polygon, so that
    a few huge polygons cannot blow up an index of many tiny ones.
    """

    def __init__(self, layer: DataFrame, shape: str = "shape"):
        """Index `layer`. All columns except `shape` are attributes to add to matching points."""
        self.attributes = [name for name in layer.columns if name != shape]
        self._outlines = _outlines(layer, shape)
        self._shared_level, self._own_levels = self._choose_levels()

    @property
    def is_broadcast(self) -> bool:
        return self._shared_level is not None

    def join(
        self, points: DataFrame, how: str = "left", borders: bool = False
    ) -> DataFrame:
        """Join each point to the attributes of every polygon that strictly contains it.

        `how` is `left` or `inner`. With `borders`, points on an edge or vertex also match, and
        the `on_border` column flags those matches.
        """
        is_inside_sql = f"coalesce({_IS_INSIDE_SQL}, {borders})"
        border_cols = [
            F.expr(f"{_IS_INSIDE_SQL} IS NULL AND _odd IS NOT NULL AS on_border")
        ]
        match_cols = [*self.attributes, *(border_cols if borders else [])]
        join_fn = self._match_in_place if self.is_broadcast else self._match_by_position
        return join_fn(points, F.expr(is_inside_sql), match_cols, how)

    def _match_in_place(
        self,
        points: DataFrame,
        is_inside: Column,
        match_cols: list[str | Column],
        how: str,
    ) -> DataFrame:
        grid_column, grid_row = _point_to_cell(F.lit(self._shared_level))
        is_same_cell = (grid_column == F.col("_column")) & (grid_row == F.col("_row"))
        joined = points.join(F.broadcast(self._cells), is_same_cell & is_inside, how)
        return joined.select(*points.columns, *match_cols)

    def _match_by_position(
        self,
        points: DataFrame,
        is_inside: Column,
        match_cols: list[str | Column],
        how: str,
    ) -> DataFrame:
        """Test each distinct position once per grid level in use, then join the matches back."""
        positions = checkpoint(points.select(*POSITION_COLUMNS).distinct())
        grid_column, grid_row = _point_to_cell(F.col("_level"))
        probes = positions.withColumn(
            "_level", F.explode(F.lit(self._own_levels))
        ).select("*", grid_column.alias("_column"), grid_row.alias("_row"))
        matches = (
            salted_join(probes, self._cells, _CELL_COLUMNS)
            .filter(is_inside)
            .select(*POSITION_COLUMNS, *match_cols)
        )
        joined = lookup_join(points, matches, POSITION_COLUMNS, how)
        return joined.select(*points.columns, *matches.drop(*POSITION_COLUMNS).columns)

    @cached_property
    def _cells(self) -> DataFrame:
        level = F.lit(self._shared_level) if self.is_broadcast else F.col("_own_level")
        cells = _split_into_cells(self._outlines.withColumn("_level", level))
        cells = cells.select(*_CELL_COLUMNS, "_odd", "_edges", *self.attributes)
        return cells if self.is_broadcast else checkpoint(cells)

    def _choose_levels(self) -> tuple[int | None, list[int]]:
        """Choose one shared grid level if its index can be broadcast, else per-polygon levels."""

        def sum_over_edges(term_sql: str) -> str:
            return f"sum(aggregate(_edges, 0d, (total, e) -> total + {term_sql}))"

        outlines = self._outlines
        stats = outlines.agg(
            F.expr("count(1) AS polygons"),
            F.expr("sum(_width * _height) AS polygon_area"),
            F.expr("sum(_width + _height) AS polygon_sides"),
            F.expr("sum(size(_edges)) AS edges"),
            F.expr(sum_over_edges("abs((e.x2 - e.x1) * (e.y2 - e.y1))")).alias(
                "edge_area"
            ),
            F.expr(sum_over_edges("abs(e.x2 - e.x1) + abs(e.y2 - e.y1)")).alias(
                "edge_sides"
            ),
            F.expr("int(round(avg(_best_level))) AS level"),
            F.expr("collect_set(_own_level) AS own_levels"),
            total_bytes(outlines.schema[name] for name in self.attributes).alias(
                "attribute_bytes"
            ),
        ).first()
        if stats.polygons == 0:
            return 0, []
        broadcast_limit = get_broadcast_limit(outlines.sparkSession)
        for level in range(stats.level + _EXTRA_LEVELS, stats.level - 1, -1):
            max_bytes = (
                broadcast_limit
                if level == stats.level
                else min(broadcast_limit, _SMALL_INDEX_BYTES)
            )
            if _estimate_index_bytes(stats, level) <= max_bytes:
                return level, []
        return None, sorted(stats.own_levels)


def _estimate_index_bytes(stats: Row, level: int) -> float:
    """Return an upper bound: a box of w by h cell widths overlaps at most (w + 2) * (h + 2) cells."""
    scale = 2.0**level
    n_cells = (
        stats.polygon_area * scale + 2 * stats.polygon_sides
    ) * scale + 4 * stats.polygons
    n_edges = (stats.edge_area * scale + 2 * stats.edge_sides) * scale + 4 * stats.edges
    return (
        n_cells * (_CELL_BYTES + stats.attribute_bytes / stats.polygons)
        + n_edges * _EDGE_BYTES
    )


def _outlines(layer: DataFrame, shape: str) -> DataFrame:
    """Compute each polygon's edges, extent and grid level (2 ** level cells per degree)."""
    edges = layer.filter(F.col(shape).isNotNull()).withColumn(
        "_edges", shape_edges(shape)
    )
    bbox_cols = {
        "_width": F.expr("array_max(_edges.x1) - array_min(_edges.x1)"),
        "_height": F.expr("array_max(_edges.y1) - array_min(_edges.y1)"),
    }
    # Scaling cell count with edge count keeps the index linear in layer size, with few edges per cell.
    cells_per_side_sql = "greatest(2 * sqrt(size(_edges)) - 4, 1)"
    best_level_sql = (
        f"log2({cells_per_side_sql} / greatest(_width, _height, {_MIN_EXTENT}))"
    )
    return (
        with_columns_evaluated_once(edges.drop(shape), bbox_cols)
        .filter("_width + _height < double('inf')")
        .selectExpr(
            "*",
            f"{best_level_sql} AS _best_level",
            f"int(2 * floor({best_level_sql} / 2)) AS _own_level",
        )
    )


def _split_into_cells(outlines: DataFrame) -> DataFrame:
    """Return one row per polygon and cell, with its parity flag and edges oriented northward.

    An edge's `exit_y` is the latitude of its endpoint east of the cell, if it has one.
    """

    def explode_cell_indices(axis: str) -> Column:
        endpoints_sql = f"concat(_edges.{axis}1, _edges.{axis}2)"
        first, last = (
            f"floor(array_{bound}({endpoints_sql}) * _scale)"
            for bound in ("min", "max")
        )
        return F.expr(f"explode_outer(sequence({first}, {last}))")

    northward_edges_sql = """transform(_edges, e ->
        if(e.y1 <= e.y2, e, named_struct('x1', e.x2, 'y1', e.y2, 'x2', e.x1, 'y2', e.y1)))"""
    row_edges_sql = "filter(_edges, e -> e.y1 < _north AND e.y2 >= _south)"
    parity_sql = """aggregate(_edges, false, (odd, e) ->
        odd <> ((e.x1 >= _east AND e.y1 > _south) <> (e.x2 >= _east AND e.y2 > _south)))"""
    cell_edges_sql = """transform(
        filter(_edges, e -> least(e.x1, e.x2) < _east AND greatest(e.x1, e.x2) >= _west),
        e -> struct(e.x1, e.y1, e.x2, e.y2, CASE
            WHEN e.x1 >= _east THEN e.y1 WHEN e.x2 >= _east THEN e.y2 ELSE double('-inf')
        END AS exit_y))"""
    return (
        outlines.withColumns(
            {"_scale": F.expr("pow(2, _level)"), "_edges": F.expr(northward_edges_sql)}
        )
        .withColumn("_row", explode_cell_indices("y"))
        .selectExpr("*", "_row / _scale AS _south", "(_row + 1d) / _scale AS _north")
        .withColumn("_edges", F.expr(row_edges_sql))
        .withColumn("_column", explode_cell_indices("x"))
        .selectExpr(
            "*", "_column / _scale AS _west", "(_column + 1d) / _scale AS _east"
        )
        .withColumns({"_odd": F.expr(parity_sql), "_edges": F.expr(cell_edges_sql)})
    )


def _point_to_cell(level: Column) -> list[Column]:
    scale = F.pow(F.lit(2), level)
    return [
        F.floor(F.expr(f"nanvl({name}, NULL)") * scale) for name in POSITION_COLUMNS
    ]
