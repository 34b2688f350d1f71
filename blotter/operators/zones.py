"""Spatial joins of incidents to zones, and zone-level aggregations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import geometry
from blotter.operators.polygons import PolygonIndex
from blotter.runtime import checkpoint_with_metrics, union_all
from blotter.schemas import (
    ENRICHED_COLUMNS,
    INCIDENT_COLUMNS,
    POSITION_COLUMNS,
    REPORT_KEY,
)


def build_zone_index(zones: DataFrame) -> PolygonIndex:
    """Build a spatial index that maps points to their zones' `zone_id`, `neighbo` and `cra_nam`."""
    layer = zones.selectExpr(
        "zone_id", "neighbo", "cra_nam", "geometry.coordinates AS shape"
    )
    return PolygonIndex(layer)


def enrich(incidents: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return one row per incident and containing zone, with null zone columns if none matches.

    `geometry` is the incident's point as WKT, and `index_right` is the zone ID.
    """
    derived_cols = {"geometry": geometry.point_wkt(), "index_right": F.col("zone_id")}
    return index.join(incidents).withColumns(derived_cols).select(*ENRICHED_COLUMNS)


def describe_zones(zones: DataFrame) -> DataFrame:
    """Add each zone's polygon, ring and vertex counts, and its bounding box."""
    shape_col = "geometry.coordinates"
    arrays = {
        "n_polygons": shape_col,
        "n_rings": f"flatten({shape_col})",
        "n_positions": f"flatten(flatten({shape_col}))",
    }
    counts = {
        name: F.expr(f"coalesce(array_size({expr}), 0)")
        for name, expr in arrays.items()
    }
    return zones.withColumns(counts | geometry.shape_bounds(shape_col))


def with_name_totals(
    zones: DataFrame, zoned_incidents: DataFrame, **conditions: Column
) -> DataFrame:
    """Add `n`, the `zoned_incidents` row count for each zone name, and one count per condition.

    Zones that share a name get the same totals, and a zone without a name or incidents gets 0.
    """
    counts = {"n": F.count("*")} | {
        name: F.count_if(cond) for name, cond in conditions.items()
    }
    totals = zoned_incidents.groupBy("neighbo").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return zones.join(totals, "neighbo", "left").select(
        *zones.columns, *(F.coalesce(name, F.lit(0)).alias(name) for name in counts)
    )


def sum_by_zone_and_label(
    zones: DataFrame, labels: DataFrame, *metric_dfs: DataFrame
) -> DataFrame:
    """Sum the metrics for every zone and distinct `labels` row, zero-filling missing pairs."""
    keys = ["zone_id", *labels.columns]
    grid = zones.select("zone_id").crossJoin(
        checkpoint_with_metrics(labels.distinct()).join_side
    )
    unioned = union_all([grid, *metric_dfs])
    metric_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(keys).agg(
        *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in metric_cols)
    )


def summarize_coverage(incidents: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return one row counting incidents in one zone, in several, and in none (split by reason)."""
    positions = (
        index.join(_count_by_position(incidents), borders=True)
        .groupBy(*POSITION_COLUMNS, "n")
        .agg(
            F.expr("count_if(NOT on_border AND zone_id IS NOT NULL) AS n_zones"),
            F.expr("count_if(NOT on_border AND neighbo IS NOT NULL) AS n_named"),
            F.expr("count_if(on_border) > 0 AS touches"),
        )
        .withColumn("is_placed", geometry.has_coordinates())
    )
    weights = {
        "joined_rows": "greatest(n_zones, 1)",
        "named_rows": "n_named",
        "n_incidents": "1",
        "in_one": "int(n_zones = 1)",
        "in_several": "int(n_zones > 1)",
        "no_coordinates": "int(NOT is_placed)",
        "on_border": "int(n_zones = 0 AND touches)",
        "outside": "int(n_zones = 0 AND NOT touches AND is_placed)",
    }
    return positions.selectExpr(
        *(
            f"coalesce(sum(n * {weight}), 0) AS {name}"
            for name, weight in weights.items()
        )
    )


def count_zone_name_transitions(
    incidents: DataFrame, old_index: PolygonIndex, new_index: PolygonIndex
) -> DataFrame:
    """Count incidents per pair of old and new zone names, using null where there is no name."""

    def with_zone_names(
        df: DataFrame, index: PolygonIndex, output_col: str
    ) -> DataFrame:
        return (
            index.join(df)
            .groupBy(df.columns)
            .agg(F.collect_set("neighbo").alias(output_col))
        )

    return (
        with_zone_names(
            with_zone_names(_count_by_position(incidents), old_index, "old_names"),
            new_index,
            "new_names",
        )
        .withColumn("old_neighbo", F.explode_outer("old_names"))
        .withColumn("new_neighbo", F.explode_outer("new_names"))
        .groupBy("old_neighbo", "new_neighbo")
        .agg(F.sum("n").alias("n"))
    )


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return reports that differ between two enriched table snapshots, with their zones in each.

    Zones are listed as comma-separated IDs in ascending order, or null where the report is absent.
    """

    def project_snapshot(enriched: DataFrame, suffix: str) -> DataFrame:
        fields = F.struct(*INCIDENT_COLUMNS).alias(f"fields_{suffix}")
        return enriched.select(
            REPORT_KEY, fields, F.col("index_right").alias(f"zone_{suffix}")
        )

    def concat_zone_ids(suffix: str) -> Column:
        ids = f"array_join(sort_array(collect_list(zone_{suffix})), ',')"
        return F.expr(f"if(count(fields_{suffix}) > 0, {ids}, NULL) AS zones_{suffix}")

    return (
        union_all(
            [project_snapshot(before, "before"), project_snapshot(after, "after")]
        )
        .groupBy(REPORT_KEY)
        .agg(
            F.expr("""
                CASE
                    WHEN count(fields_before) = 0 THEN 'added'
                    WHEN count(fields_after) = 0 THEN 'removed'
                    WHEN first(fields_before, true) <> first(fields_after, true) THEN 'changed'
                END AS change_type"""),
            concat_zone_ids("before"),
            concat_zone_ids("after"),
        )
        .filter("change_type IS NOT NULL")
    )


def build_label_crosswalk(zoned_incidents: DataFrame) -> DataFrame:
    """Compute each neighborhood label's incident share by zone name, and flag the most common."""
    window = Window.partitionBy("neighborhood")
    return (
        zoned_incidents.filter("neighborhood IS NOT NULL AND neighbo IS NOT NULL")
        .groupBy("neighborhood", "neighbo")
        .agg(F.count("*").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(window))
        .withColumn(
            "is_main", F.row_number().over(window.orderBy(F.desc("n"), "neighbo")) == 1
        )
    )


def get_top_offenses(zoned_incidents: DataFrame, k: int = 5) -> DataFrame:
    """Return each zone's top `k` sub-categories, with their share and its ratio to the city's."""
    window = Window.partitionBy("zone_id")
    counts = (
        zoned_incidents.filter(
            "zone_id IS NOT NULL AND offense_sub_category IS NOT NULL"
        )
        .groupBy("zone_id", "offense_sub_category")
        .agg(F.count("*").alias("n"))
    )
    total = counts.agg(F.sum("n")).scalar()
    city_share = F.sum("n").over(Window.partitionBy("offense_sub_category")) / total
    return (
        counts.withColumn("city_share", city_share)
        .withColumn(
            "place",
            F.row_number().over(window.orderBy(F.desc("n"), "offense_sub_category")),
        )
        .withColumn("share", F.col("n") / F.sum("n").over(window))
        .withColumn("concentration", F.expr("share / city_share"))
        .filter(F.col("place") <= k)
        .drop("city_share")
    )


def find_adjacent_zones(zones: DataFrame) -> DataFrame:
    """Return (`zone_id`, `neighbor_id`) pairs for zones that share at least one vertex."""
    vertices = (
        zones.select(
            "zone_id", F.explode(geometry.shape_positions("geometry.coordinates"))
        )
        .selectExpr("zone_id", "get(col, 0) AS x", "get(col, 1) AS y")
        .distinct()
    )
    return (
        vertices.join(
            vertices.withColumnRenamed("zone_id", "neighbor_id").hint("merge"),
            ["x", "y"],
        )
        .filter("zone_id <> neighbor_id")
        .select("zone_id", "neighbor_id")
        .distinct()
    )


def compare_neighbor_density(zoned_incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute incidents per square kilometer of land for each zone and its neighbors combined."""
    counts = zoned_incidents.groupBy("zone_id").agg(F.count("*").alias("n"))
    zone_stats = zones.join(counts, "zone_id", "left").selectExpr(
        "zone_id", "coalesce(n, 0) AS n", "if(aland > 0, aland, NULL) AS land"
    )
    neighbor_stats = (
        find_adjacent_zones(zones)
        .join(zone_stats.withColumnRenamed("zone_id", "neighbor_id"), "neighbor_id")
        .groupBy("zone_id")
        .agg(
            F.expr("count(1) AS n_neighbors"),
            F.expr(
                "sum(if(land IS NULL, 0, n)) / (sum(land) / 1e6) AS neighbor_per_km2"
            ),
        )
    )
    return zone_stats.join(neighbor_stats, "zone_id", "left").selectExpr(
        "zone_id",
        "n",
        "n / (land / 1e6) AS per_km2",
        "coalesce(n_neighbors, 0) AS n_neighbors",
        "neighbor_per_km2",
    )


def _count_by_position(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy(*POSITION_COLUMNS).agg(F.count("*").alias("n"))
