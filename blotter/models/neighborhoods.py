"""Predict the source's neighbourhood label for a position from labelled incidents.

This is a nearest-neighbour vote on nested grids. At each resolution, the labelled incidents in the
3 by 3 cells around a position vote, with finer grids weighted higher. The finest grid dominates
where labelled incidents are dense, and coarser grids dominate where they are sparse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import grid_cell
from blotter.operators.grids import CELL_COLUMNS, explode_cell_offsets
from blotter.operators.panels import count_by
from blotter.operators.skew import lookup_join
from blotter.runtime import checkpoint
from blotter.schemas import NO_LABEL

UNKNOWN_LABELS = ("", NO_LABEL, "NA")

_CELLS_PER_DEGREE = 1024
# Cells at each grid level are 2 ** shift times as wide as the finest cells.
_SHIFTS = (0, 1, 2, 3, 5)


def known_label() -> Column:
    """Return an incident's neighbourhood label, or null if it is missing or a placeholder."""
    label = F.col("neighborhood")
    return F.when(~label.isin(*UNKNOWN_LABELS), label)


def predict_labels(training: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add a `predicted_label` to located `incidents`, learned from the known labels of `training`.

    Falls back to the most frequent label overall when no labelled incident is nearby.
    """
    label = known_label().alias("label")
    counts = checkpoint(count_by(training, *grid_cell(_CELLS_PER_DEGREE), label))
    grid_keys = ["shift", *CELL_COLUMNS]
    votes = (
        explode_cell_offsets(
            _explode_grid_levels(counts)
            .groupBy(*grid_keys, "label")
            .agg(F.sum("n").alias("n"))
        )
        .groupBy(*grid_keys, "label")
        .agg(F.expr("sum(n * (2 - abs(dx)) * (2 - abs(dy))) AS n"))
    )
    # Vote shares are integers so that their sums do not depend on row order.
    top_labels = votes.groupBy(grid_keys).agg(
        _most_frequent_label(), F.expr("1000 * max(n) div (sum(n) + 8) share")
    )

    with_cell = incidents.select(
        "*", F.struct(grid_cell(_CELLS_PER_DEGREE)).alias("_place")
    )
    cells = with_cell.select("_place").distinct().select("_place", "_place.*")
    predictions = (
        lookup_join(_explode_grid_levels(cells), top_labels, grid_keys)
        .groupBy("_place", "label")
        .agg(F.expr(f"sum(share * ({max(_SHIFTS) + 1} - shift)) AS n"))
        .groupBy("_place")
        .agg(_most_frequent_label().alias("_nearby"))
    )
    fallback_label = (
        counts.groupBy("label")
        .agg(F.sum("n").alias("n"))
        .agg(_most_frequent_label())
        .scalar()
    )
    return lookup_join(with_cell, predictions, ["_place"], "left").select(
        *incidents.columns,
        F.coalesce("_nearby", fallback_label).alias("predicted_label"),
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count of rows that have a `known_label` and the accuracy on them."""
    return predictions.selectExpr(
        "count(known_label) AS held_out",
        "avg(int(known_label = predicted_label)) AS accuracy",
    )


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    return cells.withColumn("shift", F.explode(F.lit(list(_SHIFTS)))).withColumns(
        {name: F.expr(f"shiftright({name}, shift)") for name in CELL_COLUMNS}
    )


def _most_frequent_label() -> Column:
    return F.expr("min_by(label, struct(-n, label)) AS label")
