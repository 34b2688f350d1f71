"""Group incidents by proximity into density clusters and series.

`proximity` computes connected components per tile, so no step materializes all nearby pairs.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import has_mappable_position
from blotter.operators import tile_search
from blotter.operators.proximity import search_nearby, with_proximity_component
from blotter.operators.skew import lookup_join
from blotter.runtime import Measured, checkpoint, checkpoint_with_metrics, union_all
from blotter.schemas import POSITION_COLUMNS, REPORT_KEY


def density_clusters(
    incidents: DataFrame,
    radius_m: float = 100,
    least_count: int = 5,
    one_in: int = 2000,
) -> DataFrame:
    """Assign each located incident a cluster and `point_role` (core, border or noise).

    Uses exact DBSCAN. A core point has at least `least_count` incidents within `radius_m`, and at
    least 1 / `one_in` of all located incidents, so the threshold scales as the history grows.
    Each cluster is labelled with its minimum core report number, and a border point takes the
    minimum label within the radius.
    """
    located = incidents.filter(has_mappable_position()).select(
        REPORT_KEY, *POSITION_COLUMNS
    )
    position_counts = located.groupBy(*POSITION_COLUMNS).agg(
        F.count("*").alias("weight"), F.min(REPORT_KEY).alias("first_report")
    )
    positions = checkpoint_with_metrics(
        position_counts, total=F.expr("coalesce(sum(weight), 0)")
    )
    min_points = max(least_count, -(-positions.metrics["total"] // one_in))
    flagged = _flag_core_points(positions, min_points, radius_m)

    core = checkpoint(with_proximity_component(flagged.filter("is_core"), radius_m))
    clusters = core.groupBy("component").agg(F.min("first_report").alias("label"))
    all_points = union_all(
        [lookup_join(core, clusters, ["component"]), flagged.filter("NOT is_core")]
    )
    labelled = checkpoint_with_metrics(
        all_points.select(*POSITION_COLUMNS, "is_core", "label")
    )
    clustered = union_all(
        [labelled.rows.filter("is_core"), _assign_border_points(labelled, radius_m)]
    )
    roles = clustered.selectExpr(
        *POSITION_COLUMNS,
        "if(is_core, 'core', 'border') AS point_role",
        "label AS cluster_label",
    )
    return lookup_join(located, roles, POSITION_COLUMNS, "left").selectExpr(
        REPORT_KEY, "coalesce(point_role, 'noise') AS point_role", "cluster_label"
    )


def _flag_core_points(
    positions: Measured, min_points: int, radius_m: float
) -> DataFrame:
    """Return each position with its `first_report` and an `is_core` flag."""
    count_neighbors = partial(tile_search.weight_in_reach, min_points)
    counts = search_nearby(positions, count_neighbors, "n_near bigint", radius_m)
    is_core = (F.sum("n_near") >= min_points).alias("is_core")
    return checkpoint(counts.groupBy(*POSITION_COLUMNS, "first_report").agg(is_core))


def _assign_border_points(positions: Measured, radius_m: float) -> DataFrame:
    """Return border points, each with the minimum `label` of the core points within `radius_m`."""
    schema = f"first_label {dict(positions.rows.dtypes)['label']}"
    filters = {"sources": "is_core", "targets": "NOT is_core"}
    matches = search_nearby(
        positions, tile_search.first_label_in_reach, schema, radius_m, **filters
    )
    return matches.groupBy(*POSITION_COLUMNS, "is_core").agg(
        F.min("first_label").alias("label")
    )


def incident_series(
    incidents: DataFrame,
    radius_m: float = 150,
    max_gap: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Find series of incidents with the same offense code, linked within `radius_m` and `max_gap`.

    Returns each member with its series' label (the minimum report number), size, start and end.
    """
    eligible = incidents.filter(
        has_mappable_position() & F.col("offense_code").isNotNull()
    )
    events = eligible.selectExpr(
        REPORT_KEY, "offense_code", "offense_date AS time", *POSITION_COLUMNS
    )
    join_keys = ["offense_code", "time", *POSITION_COLUMNS]
    points = events.select(join_keys).filter("time IS NOT NULL").distinct()
    labelled = lookup_join(
        events,
        with_proximity_component(points, radius_m, ["offense_code"], max_gap),
        join_keys,
    )
    members = checkpoint(labelled.select(REPORT_KEY, "time", "component"))
    series = members.groupBy("component").agg(
        F.min(REPORT_KEY).alias("series_label"),
        F.count("*").alias("series_size"),
        F.min("time").alias("series_start"),
        F.max("time").alias("series_end"),
    )
    reports = members.select(REPORT_KEY, "component")
    return lookup_join(reports, series.filter("series_size > 1"), ["component"]).drop(
        "component"
    )
