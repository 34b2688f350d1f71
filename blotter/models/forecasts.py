"""Offense count forecasts per precinct and day, or per grid cell and period.

Both forecasts use a citywide curve with weekday, seasonal and trend components, fitted to daily
totals since the first offense. That curve is then allocated to precincts or cells using aggregates
that Spark computes in a single pass.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import grid_cell, has_mappable_position
from blotter.functions.times import DAY, day_of, start_of_day, in_date_range
from blotter.operators.grids import (
    NEIGHBORHOOD_OFFSETS,
    CELL_COLUMNS,
    count_by_cell,
    explode_cell_offsets,
)
from blotter.operators.ordered import OrderedGroups
from blotter.operators.panels import count_by
from blotter.runtime import checkpoint, checkpoint_with_metrics

_YEAR_DAYS = 365.25
# Prior strength: incidents needed for a precinct's own weekday effect and trend to get 50% weight.
_PRIOR_INCIDENTS = 400
_CELL_HALF_LIFE_DAYS = 730
_NEIGHBOR_WEIGHT = 0.1
_TOLERANCE = 1e-9
_MAX_STEPS = 200


@dataclass(frozen=True)
class CityCurve:
    """Expected citywide daily counts. Days are offsets from the last day of history (day 0).

    Offenses that predate record keeping appear only in the few cases that were reported late.
    Days before `covered_from` therefore get a separate coverage coefficient. They share the
    weekday and seasonal effects of later days, but not the trend.
    """

    past_days: np.ndarray
    covered_from: int
    past: np.ndarray
    future: np.ndarray

    @classmethod
    def fit(cls, counts: DataFrame, horizon: int) -> "CityCurve":
        """Fit a Poisson regression to `counts` (`day`, `n`), aggregated per calendar day."""
        totals_by_day = dict(counts.groupBy("day").sum("n").collect())
        days = np.arange(min([-6, *totals_by_day]), 1)
        totals = np.array([totals_by_day.get(day, 0) for day in days.tolist()], float)
        start = _detect_coverage_start(totals)
        covered_from = int(days[start])
        base_rate = totals[start:].mean()

        features = _calendar_features(days, covered_from)
        # Regularize more with under a year of data, where seasonality and trend resemble noise.
        l2_strength = 25 + totals.sum() * max(0, 1 - (1 - covered_from) / _YEAR_DAYS)
        penalty = np.diag([1.0] * 8 + [l2_strength] * (features.shape[1] - 8))
        weights = np.zeros(features.shape[1])
        for _ in range(_MAX_STEPS):
            expected = base_rate * np.exp(features @ weights)
            gradient = features.T @ (totals - expected) - penalty @ weights
            step = np.linalg.solve(features.T * expected @ features + penalty, gradient)
            if np.abs(step).max() < _TOLERANCE:
                future_features = _calendar_features(
                    np.arange(1, horizon + 1), covered_from
                )
                return cls(
                    days,
                    covered_from,
                    expected,
                    base_rate * np.exp(future_features @ weights),
                )
            weights += step / max(1, np.abs(step).max())
        raise RuntimeError(f"the city's curve did not converge in {_MAX_STEPS} steps")


def _detect_coverage_start(totals: np.ndarray) -> int:
    """Return the index of the most likely change point at which the daily rate more than doubles.

    Only points at least a week from the end are considered. Returns 0 if there is none.
    """
    n_early = np.arange(1, len(totals) - 6)
    early = totals.cumsum()[: len(n_early)]
    late = totals.sum() - early
    early_rate = early / n_early
    late_rate = late / (len(totals) - n_early)
    is_jump = late_rate > 2 * early_rate
    log_likelihood = early[is_jump] * np.log(early_rate[is_jump]) + late[
        is_jump
    ] * np.log(late_rate[is_jump])
    return int(n_early[is_jump][log_likelihood.argmax()]) if is_jump.any() else 0


def _calendar_features(days: np.ndarray, covered_from: int) -> np.ndarray:
    years = days / _YEAR_DAYS
    fourier_terms = [
        func(2 * np.pi * cycles * years)
        for cycles in (1, 2)
        for func in (np.sin, np.cos)
    ]
    trend = np.maximum(days, covered_from) / _YEAR_DAYS
    return np.column_stack(
        [np.eye(7)[days % 7], days < covered_from, trend, *fourier_terms]
    )


def precinct_forecast(
    incidents: DataFrame, last_day: date, horizon: int = 28
) -> DataFrame:
    """Forecast daily offense counts per precinct for the `horizon` days after `last_day`.

    `baseline` is the precinct's count on the same weekday in the last week of history.
    """
    counts = checkpoint(
        count_by(
            _filter_through_day(incidents, last_day), "precinct", _day_offset(last_day)
        )
    )
    city = CityCurve.fit(counts, horizon)
    total = city.past.sum() or 1.0
    weekday_shares = np.bincount(city.past_days % 7, city.past, 7) / total
    trend_days = np.maximum(city.past_days, city.covered_from)
    day_mean = float(trend_days @ city.past / total)
    day_variance = float((trend_days - day_mean) ** 2 @ city.past / total)

    def sum_by_weekday(condition: str) -> Column:
        sums = (
            f"sum(if({condition} AND pmod(day, 7) = {weekday}, n, 0))"
            for weekday in range(7)
        )
        return F.expr(f"array({', '.join(sums)})")

    precincts = counts.groupBy("precinct").agg(
        F.expr("sum(n) AS n"),
        F.expr(f"sum(n * greatest(day, {city.covered_from})) AS day_sum"),
        sum_by_weekday("true").alias("weekdays"),
        sum_by_weekday("day > -7").alias("last_week"),
    )
    day = F.col("day")
    weekday = F.col("day") % 7
    n = F.col("n")
    level = n * F.lit((city.future / total).tolist())[day - 1]
    weekday_factor = (F.col("weekdays")[weekday] + _PRIOR_INCIDENTS) / (
        n * F.lit(weekday_shares.tolist())[weekday] + _PRIOR_INCIDENTS
    )
    slope = (F.col("day_sum") - n * day_mean) / (
        n * day_variance + _PRIOR_INCIDENTS * _YEAR_DAYS**2
    )
    trend = F.exp(slope * (day - day_mean) - slope * slope * day_variance / 2)
    return precincts.withColumn(
        "day", F.expr(f"explode(sequence(1, {horizon}))")
    ).select(
        "precinct",
        F.date_add(F.lit(last_day), day).alias("forecast_day"),
        F.col("last_week")[weekday].alias("baseline"),
        F.round(level * weekday_factor * trend, 6).alias("forecast"),
    )


def precinct_forecast_errors(forecast: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the forecast and the baseline."""
    actuals = count_by(
        incidents, "precinct", day_of("offense_date").alias("forecast_day")
    )
    return forecast.join(actuals, ["precinct", "forecast_day"], "left").selectExpr(
        "sum(pow(forecast - coalesce(n, 0), 2)) AS forecast_error",
        "sum(pow(baseline - coalesce(n, 0), 2)) AS baseline_error",
    )


def cell_forecast(incidents: DataFrame, last_day: date, horizon: int) -> DataFrame:
    """Forecast `expected` incidents over the next `horizon` days for each cell with history."""
    located = _filter_through_day(incidents, last_day).filter(has_mappable_position())
    history = located.select(*grid_cell(), _day_offset(last_day))
    city = CityCurve.fit(history.withColumn("n", F.lit(1)), horizon)
    # Use integer weights so that sums do not depend on row order.
    recency = F.expr(f"ceil(1e4 * pow(2, day / {_CELL_HALF_LIFE_DAYS}))")
    cell_totals = history.groupBy(CELL_COLUMNS).agg(
        F.count("*").alias("n"), F.sum(recency).alias("weight")
    )
    is_same_cell = "dx = 0 AND dy = 0"
    kernel_weight = f"{_NEIGHBOR_WEIGHT / len(NEIGHBORHOOD_OFFSETS)}d + if({is_same_cell}, {1 - _NEIGHBOR_WEIGHT}d, 0)"
    cells = checkpoint_with_metrics(
        explode_cell_offsets(cell_totals)
        .groupBy(CELL_COLUMNS)
        .agg(
            F.expr(f"sum(if({is_same_cell}, n, 0)) AS n_past"),
            F.expr(f"sum(ceil(weight * ({kernel_weight}))) AS weight"),
        )
        .filter("n_past > 0"),
        weight=F.sum("weight"),
        # Good-Turing: use single-incident cells to estimate the share falling in unseen cells.
        coverage=F.expr("1 - count_if(n_past = 1) / (sum(n_past) + 1)"),
    )
    scale = (
        cells.count
        and city.future.sum() * cells.metrics["coverage"] / cells.metrics["weight"]
    )
    expected = F.round(F.col("weight") * float(scale), 9)
    return cells.rows.select(*CELL_COLUMNS, "n_past", expected.alias("expected"))


def cell_forecast_hit_rate(
    forecast: DataFrame, incidents: DataFrame, last_day: date, horizon: int
) -> DataFrame:
    """Return one row with expected and actual totals, and the hit rate of the top 10% of cells."""
    in_period = in_date_range(
        F.col("offense_date"), last_day + DAY, last_day + timedelta(days=horizon)
    )
    scored = forecast.join(
        count_by_cell(incidents.filter(in_period)), CELL_COLUMNS, "left"
    ).selectExpr(
        *CELL_COLUMNS, "expected", "coalesce(n, 0) AS n", "-expected AS rank_by"
    )
    ranked = OrderedGroups.of(scored, [], ["rank_by", *CELL_COLUMNS])
    n_cells = forecast.agg(F.count("*")).scalar()
    return (
        ranked.scan(sum_before={"n_above": F.lit(1)})
        .rows.withColumn("is_top", F.col("n_above") * 10 < n_cells)
        .selectExpr(
            "sum(expected) AS expected",
            "sum(n) AS real",
            "try_divide(sum(if(is_top, n, 0)), sum(n)) AS top_tenth_share",
        )
    )


def _filter_through_day(incidents: DataFrame, last_day: date) -> DataFrame:
    return incidents.filter(F.col("offense_date") < start_of_day(last_day + DAY))


def _day_offset(last_day: date) -> Column:
    return F.datediff(day_of("offense_date"), F.lit(last_day)).alias("day")
