"""A self-exciting (Hawkes) model of incidents on a grid of cells and days.

A cell's expected daily count is its background level times that day's share of citywide
incidents, plus excitation from earlier incidents in the cell and its eight neighbors. The daily
share controls for seasonality, weekday effects and citywide spikes, which would otherwise be
mistaken for contagion. See Mohler et al., "Self-exciting point process modeling of crime" (2011).

No incident self-join is needed. Rolling sums give each non-empty cell-day's exposure to earlier
incidents, and Newton's method maximizes the likelihood with one pass over the cells per step.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import (
    CELLS_PER_DEGREE,
    grid_cell,
    has_mappable_position,
)
from blotter.operators.grids import CELL_COLUMNS, explode_cell_offsets
from blotter.operators.panels import count_by
from blotter.operators.skew import lookup_join
from blotter.runtime import checkpoint_with_metrics

LAG_BANDS = ((1, 1), (2, 3), (4, 7), (8, 14))
# Number of cells in each distance band around an incident.
CELLS_PER_SPATIAL_BAND = {"same_cell": 1, "next_cells": 8}
MAX_PASSES = 200
# Stop fitting when a step's estimated log-likelihood gain falls below this threshold.
_MIN_GAIN = 0.05
# Relative convergence tolerance for each cell's background level.
_BACKGROUND_TOLERANCE = 1e-11
_RATE_DAYS = 364
# Prior weight, in incidents, for shrinking each cell's level towards the mean. This keeps sparse
# cells away from a level of 0, where the likelihood is not smooth.
_PRIOR_INCIDENTS = 0.5


@dataclass(frozen=True)
class ContagionModel:
    """A fitted Hawkes model.

    `offspring` holds the expected number of incidents triggered by one incident, per spatial band
    and lag band. `cells` splits each cell's `n` incidents into `background` and `triggered`
    counts, and includes its `background_per_day` over the last year of the data.
    """

    offspring: dict[tuple[str, int, int], float]
    cells: DataFrame

    @property
    def branching_ratio(self) -> float:
        """Expected number of incidents directly triggered by one incident, across all bands."""
        return sum(self.offspring.values())


def fit(
    incidents: DataFrame,
    lag_bands: Sequence[tuple[int, int]] = LAG_BANDS,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> ContagionModel:
    """Fit the model by maximum likelihood to incidents with mappable coordinates."""
    terms = [
        (band, min_lag, max_lag)
        for band in CELLS_PER_SPATIAL_BAND
        for min_lag, max_lag in lag_bands
    ]
    day = F.expr("unix_date(date(offense_date)) AS day")
    counts = checkpoint_with_metrics(
        count_by(
            incidents.filter(has_mappable_position()), *grid_cell(cells_per_degree), day
        ),
        total=F.expr("coalesce(sum(n), 1)"),
        first_day=F.expr("coalesce(min(day), 0)"),
        last_day=F.expr("coalesce(max(day), 0)"),
    )
    total, first_day, last_day = itemgetter("total", "first_day", "last_day")(
        counts.metrics
    )
    daily_totals = checkpoint_with_metrics(
        counts.rows.groupBy("day").agg(F.sum("n").alias("n")),
        chances=F.array(*(_total_exposure(term, last_day) for term in terms)),
        last_year=F.expr(f"coalesce(sum(if(day > {last_day - _RATE_DAYS}, n, 0)), 0)"),
    )
    daily_shares = daily_totals.narrowed(
        lambda df: df.selectExpr("day", f"n / {total} AS share")
    )
    # A cell's history has at most one entry per calendar day.
    histories = checkpoint_with_metrics(
        lookup_join(_exposures(counts.rows, terms), daily_shares, ["day"])
        .groupBy(CELL_COLUMNS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(day, n, share, exposure))) AS history"
            )
        )
    )

    mean_level = total / max(histories.count, 1)
    effects = _fit_effects(
        histories.rows, np.array(daily_totals.metrics["chances"]), mean_level
    )
    mean_daily_share = (
        daily_totals.metrics["last_year"]
        / total
        / min(_RATE_DAYS, last_day - first_day + 1)
    )
    cells = histories.rows.mapInArrow(
        _make_background_fitter(effects, mean_level, per_cell=True),
        "cell_x bigint, cell_y bigint, n double, background double, level double",
    ).selectExpr(
        *CELL_COLUMNS,
        "bigint(n) AS n",
        "round(background, 6) AS background",
        "round(n - background, 6) AS triggered",
        f"round(level * {mean_daily_share}d, 9) AS background_per_day",
    )
    offspring = {
        (band, min_lag, max_lag): float(effect)
        * CELLS_PER_SPATIAL_BAND[band]
        * (max_lag - min_lag + 1)
        for (band, min_lag, max_lag), effect in zip(terms, effects, strict=True)
    }
    return ContagionModel(offspring, cells)


def _total_exposure(term: tuple[str, int, int], last_day: int) -> Column:
    """Sum the cell-days exposed by each incident for `term`, truncated at `last_day`."""
    band, min_lag, max_lag = term
    exposed_days = f"greatest(least({max_lag}, {last_day} - day) - {min_lag} + 1, 0)"
    return F.expr(
        f"coalesce(sum(n * {CELLS_PER_SPATIAL_BAND[band]} * {exposed_days}), 0)"
    )


def _exposures(counts: DataFrame, terms: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Return each non-empty cell-day with its exposure (count of earlier incidents) per term."""
    band_counts = (
        explode_cell_offsets(counts)
        .groupBy(*CELL_COLUMNS, "day")
        .agg(
            F.expr("sum(if(dx = 0 AND dy = 0, n, 0)) AS same_cell"),
            F.expr("sum(if(dx = 0 AND dy = 0, 0, n)) AS next_cells"),
        )
    )
    cell_window = Window.partitionBy(CELL_COLUMNS).orderBy("day")
    lagged_sums = (
        F.coalesce(
            F.sum(band).over(cell_window.rangeBetween(-max_lag, -min_lag)), F.lit(0)
        )
        for band, min_lag, max_lag in terms
    )
    with_exposure = band_counts.withColumn("exposure", F.array(*lagged_sums))
    return with_exposure.filter("same_cell > 0").selectExpr(
        *CELL_COLUMNS, "day", "same_cell AS n", "exposure"
    )


def _fit_effects(
    histories: DataFrame, chances: np.ndarray, mean_level: float
) -> np.ndarray:
    """Estimate the non-negative effect of one earlier incident on a cell-day, for each term.

    `chances` holds the total exposure for each term.
    """
    n_terms = len(chances)
    effects = np.zeros(n_terms)
    for _ in range(MAX_PASSES):
        partial_sums = histories.mapInArrow(
            _make_background_fitter(effects, mean_level), "place bigint, value double"
        )
        sums = np.zeros(n_terms + n_terms * n_terms)
        for index, value in partial_sums.groupBy("place").sum("value").collect():
            sums[index] = value
        gradient = sums[:n_terms] - chances
        curvature = sums[n_terms:].reshape(n_terms, n_terms)

        # Solve for the Newton step by coordinate descent, keeping all effects non-negative.
        step = np.zeros(n_terms)
        for term in np.tile(np.flatnonzero(curvature.diagonal() > 0), 200):
            delta = (gradient[term] - curvature[term] @ step) / curvature[term, term]
            step[term] = max(step[term] + delta, -effects[term])
        effects = np.round(effects + step, 10)
        if gradient @ step / 2 < _MIN_GAIN:
            return effects
    raise RuntimeError(f"the contagion model did not converge in {MAX_PASSES} passes")


def _make_background_fitter(
    effects: np.ndarray, mean_level: float, per_cell: bool = False
) -> Callable:
    """Return a `mapInArrow` function that fits each cell's background level for fixed `effects`.

    It yields the levels if `per_cell` is true. Otherwise it yields partial sums for the gradient
    and curvature with respect to the effects.
    """

    # Nested so it is pickled by value and executors do not need the package installed.
    def fit_background(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_index = batch["history"].value_parent_indices().to_numpy()
            days = batch["history"].flatten()
            n, share = days.field("n").to_numpy(), days.field("share").to_numpy()
            exposure = (
                days.field("exposure").flatten().to_numpy().reshape(-1, len(effects))
            )
            excitation = exposure @ effects

            level = totals = np.bincount(cell_index, n)
            previous_level = np.zeros(len(level))
            while (
                np.abs(level - previous_level) > _BACKGROUND_TOLERANCE * level
            ).any():
                previous_level = level
                background_rate = level[cell_index] * share
                background = np.bincount(
                    cell_index, n * background_rate / (background_rate + excitation)
                )
                level = (background + _PRIOR_INCIDENTS) / (
                    1 + _PRIOR_INCIDENTS / mean_level
                )
            if per_cell:
                cell_stats = {"n": totals, "background": background, "level": level}
                yield pa.record_batch(
                    {name: batch[name] for name in CELL_COLUMNS} | cell_stats
                )
                continue

            rate = level[cell_index] * share + excitation
            weighted = exposure.T * (n / rate**2)
            # Profiling out the levels reduces the curvature to its Schur complement.
            cross_curvature = np.array(
                [np.bincount(cell_index, row * share) for row in weighted]
            )
            level_curvature = (
                np.bincount(cell_index, n * (share / rate) ** 2)
                + _PRIOR_INCIDENTS / level**2
            )
            curvature = (
                weighted @ exposure
                - (cross_curvature / level_curvature) @ cross_curvature.T
            )
            sums = np.concatenate([exposure.T @ (n / rate), curvature.ravel()])
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    return fit_background
