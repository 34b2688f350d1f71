"""Exact fixed-radius neighbour search that avoids materializing all pairs in dense areas.

Positions are converted to 3D Cartesian coordinates, where Euclidean distance gives the same
ordering as great-circle distance, including across the date line. Space and time are partitioned
into blocks, and points near a boundary are replicated to adjacent blocks so that each block can be
searched independently. A block is one tile unless it has too many points for a task, in which case
it is split into shards and each pair of shards is a tile. Only points are shuffled; pairs are
processed locally in `tile_search`.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.times import to_micros, time_bucket
from blotter.operators import tile_search
from blotter.operators.components import with_component
from blotter.operators.skew import with_shard
from blotter.operators.tile_search import SearchResult, Tiles
from blotter.runtime import Measured, checkpoint_with_metrics
from blotter.schemas import POSITION_COLUMNS

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")
MAX_LEAF_MEMBERS = 16

# The search radius, in the units of `with_cartesian_coordinates`.
_SCALED_RADIUS = 1.75
_HALO_WIDTH = 1.01 * _SCALED_RADIUS
# Blocks are much larger than the search radius and time span, so few points are replicated.
_BLOCK_SIDE = 24
_BLOCK_SPANS = 8
_POINTS_PER_BUCKET = 25_000
_BUCKETS_PER_TASK = 4


def with_cartesian_coordinates(rows: DataFrame, radius_m: float) -> DataFrame:
    """Add Cartesian `x`, `y` and `z` columns, scaled so that `radius_m` maps to `_SCALED_RADIUS`."""
    scale = _SCALED_RADIUS / (2 * math.sin(radius_m / EARTH_RADIUS_M / 2))
    return rows.selectExpr(
        "*",
        f"{scale}d * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{scale}d * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{scale}d * sin(radians(latitude)) AS z",
    )


def search_nearby(
    points: Measured,
    search_fn: Callable[[Tiles], SearchResult],
    result_schema: str,
    radius_m: float,
    keys: Sequence[str] = (),
    time_span: timedelta | None = None,
    sources: str = "true",
    targets: str = "true",
) -> DataFrame:
    """Run a `tile_search` function and return its points with the `result_schema` columns added.

    `sources` and `targets` are SQL predicates. Each target searches for sources with the same
    `keys`, looking back at most `time_span` from its `time` if a span is given. Each such pair is
    evaluated in exactly one tile. A target in a sharded block appears in several tiles, so the
    caller must aggregate its rows.
    """
    replicated, block_keys = _replicate_to_blocks(
        points.rows, radius_m, time_span, sources, targets
    )
    sharded = with_shard(replicated, [*keys, *block_keys])
    tiled = sharded.selectExpr(
        "*", "explode(sequence(0, n_shards - 1)) AS _partner"
    ).selectExpr(
        *replicated.columns,
        "least(shard, _partner) AS _low_shard",
        "greatest(shard, _partner) AS _high_shard",
        "shard - _partner AS _side",
        "n_shards > 1 AS _is_split",
    )
    tile_keys = [*keys, *block_keys, "_low_shard", "_high_shard"]
    point_cols = points.rows.columns
    search_limits = (
        _SCALED_RADIUS,
        to_micros(time_span) if time_span else 0,
        MAX_LEAF_MEMBERS,
    )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        tiles = Tiles(bucket, tile_keys, *search_limits)
        row_indices, result_cols = search_fn(tiles)
        return pa.table(
            {name: tiles.rows[name] for name in point_cols} | result_cols
        ).take(row_indices)

    n_cores = tiled.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(n_cores, points.count // _POINTS_PER_BUCKET)
    bucketed = tiled.withColumn(
        "_bucket", F.pmod(F.hash(*tile_keys), F.lit(n_buckets))
    ).repartitionById(max(n_cores, n_buckets // _BUCKETS_PER_TASK), "_bucket")
    # Add zero to normalize -0.0 to 0.0; Arrow would otherwise treat them as different positions.
    normalized = bucketed.withColumns(
        {name: F.col(name) + 0 for name in POSITION_COLUMNS}
    )
    output_schema = StructType(
        [*normalized.select(point_cols).schema, *StructType.fromDDL(result_schema)]
    )
    return (
        with_cartesian_coordinates(normalized, radius_m)
        .groupBy("_bucket")
        .applyInArrow(search_bucket, output_schema)
    )


def with_proximity_component(
    points: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    time_span: timedelta | None = None,
) -> DataFrame:
    """Add a connected `component` ID, linking points within `radius_m` and `time_span`.

    Components are first computed per tile. Only those that share a point with another tile are
    merged in the global graph.
    """
    points_with_id = checkpoint_with_metrics(
        points.withColumn("id", F.monotonically_increasing_id())
    )
    result_schema = "head bigint, is_home boolean"
    local_components = checkpoint_with_metrics(
        search_nearby(
            points_with_id, tile_search.chains, result_schema, radius_m, keys, time_span
        )
    ).rows
    primaries = local_components.filter("is_home").withColumnRenamed("head", "node")
    replicas = local_components.filter("NOT is_home").selectExpr("id", "head AS b")
    edges = replicas.join(
        primaries.selectExpr("id", "node AS a").hint("merge"), "id"
    ).drop("id")
    return with_component(primaries.select(*points.columns, "node"), edges).drop("node")


def _replicate_to_blocks(
    points: DataFrame,
    radius_m: float,
    time_span: timedelta | None,
    sources: str,
    targets: str,
) -> tuple[DataFrame, list[str]]:
    """Assign each point to its block and add source-only replicas to adjacent blocks in range."""
    block_specs = {
        f"_block_{axis}": (F.col(axis), _HALO_WIDTH, _HALO_WIDTH, _BLOCK_SIDE)
        for axis in AXES
    }
    df = with_cartesian_coordinates(points, radius_m).withColumns(
        {"_is_source": F.expr(sources), "_is_target": F.expr(targets)}
    )
    if time_span is not None:
        df = df.withColumn("_slot", time_bucket(F.col("time"), time_span))
        block_specs["_block_time"] = (F.col("_slot"), 0, 1, _BLOCK_SPANS)
    for name, (coordinate, halo_before, halo_after, block_size) in block_specs.items():
        first_block, primary_block, last_block = (
            F.floor((coordinate + offset) / block_size)
            for offset in (-halo_before, 0, halo_after)
        )
        halo_blocks = F.when(
            F.col("_is_source") & (first_block != last_block),
            F.array(first_block, last_block),
        )
        df = df.withColumn(
            name, F.explode(halo_blocks.otherwise(F.array(primary_block)))
        )
        df = df.withColumn(
            "_is_target", F.col("_is_target") & (F.col(name) == primary_block)
        )
    return df.drop(*AXES, "_slot"), list(block_specs)
