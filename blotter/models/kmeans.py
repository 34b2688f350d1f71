"""Deterministic weighted k-means for placing patrol centers and clustering beats.

Candidate centers are sampled from all points with k-means|| (Bahmani et al., "Scalable k-means++",
2012). Several initializations are drawn from the candidates, and each Lloyd iteration updates all
of them in a single pass over the points. The run with the lowest total cost is selected. Sums use
fixed-point arithmetic, so the result does not depend on partitioning or row order.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import shape_positions
from blotter.operators.ordered import OrderedGroups
from blotter.operators.panels import count_by
from blotter.operators.skew import lookup_join
from blotter.runtime import get_broadcast_limit, checkpoint, checkpoint_with_metrics
from blotter.schemas import NO_LABEL, POSITION_COLUMNS

MAX_PASSES = 200
_N_INIT = 8
_SEEDING_ROUNDS = 3
_OVERSAMPLING_FACTOR = 2
_FIXED_POINT_SCALE = 2.0**44


def fit(
    points: DataFrame,
    k: int,
    tolerance: float,
    initial_centers: np.ndarray | None = None,
) -> np.ndarray:
    """Return up to `k` centers for distinct `points` (`features`, `weight`), in ascending order.

    Every cluster is non-empty, with its center within `tolerance` of the weighted mean of its
    points. If given, `initial_centers` is tried in addition to the random initializations. Only
    centers and candidates are collected to the driver.
    """
    candidates = _sample_candidate_centers(points, k)
    if len(candidates) <= k:
        return _sort_centers(candidates)
    rng = np.random.default_rng(0)
    weights = _cluster_sums(points, [candidates])[0, :, 0]
    active_runs = [
        _init_kmeans_plus_plus(candidates, weights, k, rng) for _ in range(_N_INIT)
    ]
    if initial_centers is not None:
        active_runs.append(initial_centers)

    converged_runs: list[tuple[float, list]] = []
    for _ in range(MAX_PASSES):
        center_sets, active_runs = [
            _sort_centers(centers) for centers in active_runs
        ], []
        for centers, sums in zip(
            center_sets, _cluster_sums(points, center_sets), strict=True
        ):
            non_empty_sums = sums[sums[:, 0] > 0]
            means = non_empty_sums[:, 2:] / non_empty_sums[:, :1]
            if len(means) < k:
                farthest_points = assign(points, means).orderBy(
                    F.desc("squared_distance"), "features"
                )
                active_runs.append(
                    np.vstack([means, *_take_features(farthest_points, k - len(means))])
                )
            elif np.linalg.norm(means - centers, axis=1).max() > tolerance:
                active_runs.append(means)
            else:
                converged_runs.append((non_empty_sums[:, 1].sum(), centers.tolist()))
        if not active_runs:
            return np.array(min(converged_runs)[1])
    raise RuntimeError(f"k-means did not settle in {MAX_PASSES} passes")


def assign(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add each point's nearest `cluster` (zero-based) and its `squared_distance`.

    Ties resolve to the lowest cluster index.
    """
    distances = F.transform(
        F.from_json(F.lit(str(centers.tolist())), "array<array<double>>"),
        lambda center: F.aggregate(
            F.zip_with("features", center, lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    return (
        points.withColumn("_distances", distances)
        .withColumn("squared_distance", F.array_min("_distances"))
        .withColumn(
            "cluster", F.expr("int(array_position(_distances, squared_distance)) - 1")
        )
        .drop("_distances")
    )


def patrol_centers(
    incidents: DataFrame,
    zones: DataFrame,
    grid_shape: tuple[int, int] = (4, 3),
    tolerance: float = 4e-4,
) -> DataFrame:
    """Compute patrol centers by clustering incidents within the zones' bounding box.

    Distances are in degrees. `grid_shape` (columns, rows) sets the number of centers and the
    uniform grid used as an additional initialization.
    """
    bbox = (
        zones.select(F.explode(shape_positions("geometry.coordinates")).alias("at"))
        .selectExpr(
            "min(at[0]) west", "max(at[0]) east", "min(at[1]) south", "max(at[1]) north"
        )
        .first()
    )
    incidents_in_bbox = incidents.filter(
        F.col("longitude").between(bbox.west, bbox.east)
        & F.col("latitude").between(bbox.south, bbox.north)
    )
    points = checkpoint(
        count_by(incidents_in_bbox, *POSITION_COLUMNS).selectExpr(
            "array(longitude, latitude) features", "n AS weight"
        )
    )
    n_columns, n_rows = grid_shape
    grid_centers = None
    if bbox.west is not None:
        grid_axes = (
            _midpoints(bbox.west, bbox.east, n_columns),
            _midpoints(bbox.south, bbox.north, n_rows),
        )
        grid_centers = np.array(list(product(*grid_axes)))
    centers = fit(points, n_columns * n_rows, tolerance, grid_centers)
    center = F.get(
        F.from_json(F.lit(str(centers.tolist())), "array<array<double>>"), "cluster"
    )
    return (
        assign(points, centers)
        .groupBy("cluster")
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr(f"{_exact_sum('weight * squared_distance')} total"),
        )
        .select(
            F.expr("cluster + 1 AS center_no"),
            center[0].alias("longitude"),
            center[1].alias("latitude"),
            "n",
            F.col("total").alias("sum_squares"),
        )
    )


def beat_clusters(incidents: DataFrame, k: int = 4) -> DataFrame:
    """Assign beats to `k` clusters by sub-category distribution, with the distance to the center.

    Clusters are numbered in order of their lowest beat. As in any k-means model, each center
    stores one value per feature (here, per sub-category), regardless of the number of incidents.
    """
    category_col = "offense_sub_category"
    counts = checkpoint(
        count_by(incidents.filter(F.col("beat") != NO_LABEL), "beat", category_col)
    )
    categories = OrderedGroups.of(
        counts.select(category_col).distinct(), [], [category_col]
    )
    category_indices = checkpoint_with_metrics(
        categories.scan(sum_before={"axis": F.lit(1)}).rows
    )
    if 8 * category_indices.count * k * _N_INIT > max(
        get_broadcast_limit(counts.sparkSession), 1 << 20
    ):
        raise ValueError(
            f"centres over {category_indices.count} sub-categories are too large to send to tasks"
        )
    shares = F.expr(
        f"transform(sequence(0L, {category_indices.count - 1}), axis -> nvl(mix[axis], 0) / n)"
    )
    profiles = checkpoint(
        lookup_join(counts, category_indices, [category_col])
        .groupBy("beat")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("map_from_entries(collect_list((axis, n))) AS mix"),
        )
        .select("beat", "n", shares.alias("features"))
    )
    points = checkpoint(profiles.groupBy("features").agg(F.count("*").alias("weight")))
    beats = assign(profiles, fit(points, k, tolerance=1e-13))
    first_beats = beats.groupBy("cluster").agg(F.min("beat").alias("beat"))
    cluster_order = first_beats.agg(
        F.expr("sort_array(collect_list(struct(beat, cluster))).cluster")
    )
    return beats.select(
        "beat",
        "n",
        F.array_position(cluster_order.scalar(), F.col("cluster"))
        .cast("int")
        .alias("cluster_no"),
        F.sqrt("squared_distance").alias("distance"),
    )


def _midpoints(low: float, high: float, n_bins: int) -> Sequence[float]:
    return [low + (i + 0.5) * (high - low) / n_bins for i in range(n_bins)]


def _exact_sum(expression: str) -> str:
    return f"double(sum(cast({expression} AS decimal(38, 20))))"


def _sort_centers(centers: np.ndarray) -> np.ndarray:
    return np.array(sorted(centers.tolist()))


def _take_features(points: DataFrame, count: int) -> list[list[float]]:
    return [row.features for row in points.select("features").take(count)]


def _sample_candidate_centers(points: DataFrame, k: int) -> np.ndarray:
    """Sample points in rounds, by weight times squared distance to the nearest candidate."""
    candidates: list[list[float]] = []
    for round_index in range(_SEEDING_ROUNDS):
        scored = points.withColumn("squared_distance", F.lit(1.0))
        if candidates:
            scored = assign(points, np.array(candidates)).filter("squared_distance > 0")
        random_key = f"(shiftrightunsigned(xxhash64({round_index}, features), 11) + 1)"
        ranked = scored.orderBy(
            F.expr(f"{random_key} / (weight * squared_distance)"), "features"
        )
        candidates += _take_features(ranked, _OVERSAMPLING_FACTOR * k)
    return np.array(candidates)


def _init_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select `k` initial centers from `candidates` using weighted k-means++."""
    chosen = []
    min_distances = np.ones(len(candidates))
    for _ in range(k):
        sampling_weights = weights * min_distances
        chosen.append(
            rng.choice(len(candidates), p=sampling_weights / sampling_weights.sum())
        )
        distances = ((candidates - candidates[chosen[-1]]) ** 2).sum(axis=1)
        min_distances = (
            np.minimum(min_distances, distances) if len(chosen) > 1 else distances
        )
    return candidates[chosen]


def _cluster_sums(points: DataFrame, center_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the weights, costs and weighted features per cluster for each set of centers."""
    shape = (len(center_sets), len(center_sets[0]), 2 + center_sets[0].shape[1])

    # Nested so it is pickled by value and executors do not need the package installed.
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = batch["weight"].to_numpy()[:, None]
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            whole, fraction = np.zeros((2, *shape), np.int64)
            for set_index, centers in enumerate(center_sets):
                distances = np.zeros((len(batch), len(centers)))
                for point_coords, center_coords in zip(
                    features.T, centers.T, strict=True
                ):
                    distances += (point_coords[:, None] - center_coords) ** 2
                terms = (
                    weights
                    * np.c_[np.ones(len(batch)), distances.min(axis=1), features]
                )
                nearest = distances.argmin(axis=1)
                rounded = np.rint(terms)
                remainder = np.rint((terms - rounded) * _FIXED_POINT_SCALE)
                np.add.at(whole[set_index], nearest, rounded.astype(np.int64))
                np.add.at(fraction[set_index], nearest, remainder.astype(np.int64))
            sums = {"whole": whole.ravel(), "fraction": fraction.ravel()}
            yield pa.record_batch({"place": np.arange(whole.size), **sums})

    partial_sums = points.mapInArrow(
        compute_partial_sums, "place long, whole long, fraction long"
    ).groupBy("place")
    total = f"sum(whole) + double(sum(cast(fraction AS decimal(28)))) / {_FIXED_POINT_SCALE}d"
    return np.array(sorted(partial_sums.agg(F.expr(total)).collect()))[:, 1].reshape(
        shape
    )
