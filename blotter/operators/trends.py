"""Incident count time series by patrol area and offense category.

Incidents are pre-aggregated by day or week, so window sizes are bounded by the date range.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import DAY, day_of, in_date_range
from blotter.operators.panels import charted_delay, count_by
from blotter.schemas import NO_LABEL, VIOLENT_CRIME

PATROL_AREAS = ("precinct", "sector", "beat")


def rollup_by_patrol_area(incidents: DataFrame) -> DataFrame:
    """Roll up monthly counts and mean reporting delay by beat, sector, precinct and city."""
    beat_totals = (
        incidents.fillna(NO_LABEL, PATROL_AREAS)
        .withColumn("delay", charted_delay())
        .groupBy(
            F.trunc(day_of("offense_date"), "month").alias("offense_month"),
            *PATROL_AREAS,
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("offense_category") == VIOLENT_CRIME).alias("n_violent"),
            F.sum("delay").alias("delay_days"),
            F.count("delay").alias("n_delays"),
        )
    )
    keys = ["offense_month", *PATROL_AREAS]
    level = F.coalesce(
        *(F.when(F.col(area).isNotNull(), area) for area in reversed(PATROL_AREAS)),
        F.lit("city"),
    )
    totals = beat_totals.groupingSets(
        [keys[: n + 1] for n in range(len(keys))], *keys
    ).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n_violent) AS n_violent"),
        F.expr("try_divide(sum(delay_days), sum(n_delays)) AS mean_delay_days"),
    )
    return totals.select(
        "offense_month", level.alias("area_level"), *totals.columns[1:]
    )


def period_comparison(incidents: DataFrame, as_of: date) -> DataFrame:
    """Compare 28-day and year-to-date counts with prior periods, per precinct and category."""
    end = f"DATE '{as_of}'"
    year_ago = f"add_months({end}, -12)"
    periods = {
        "last_28": f"{end} - 27 AND {end}",
        "prior_28": f"{end} - 55 AND {end} - 28",
        "year_to_date": f"trunc({end}, 'year') AND {end}",
        "prior_year_to_date": f"trunc({year_ago}, 'year') AND {year_ago}",
    }
    return (
        incidents.filter("precinct IS NOT NULL AND offense_category IS NOT NULL")
        .withColumn("day", day_of("offense_date"))
        .groupBy("precinct", "offense_category")
        .agg(
            *(
                F.expr(f"count_if(day BETWEEN {bounds}) AS {name}")
                for name, bounds in periods.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(last_28 - prior_28, prior_28) AS change_28",
            "try_divide(year_to_date - prior_year_to_date, prior_year_to_date) AS change_year",
        )
    )


def detect_spike_days(
    incidents: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Find days when a beat's count has a z-score above `z_threshold` against a trailing window."""
    daily = count_by(
        _filter_known_beats(incidents),
        "beat",
        day_of("offense_date").alias("offense_day"),
    )
    window = (
        Window.partitionBy("beat")
        .orderBy(F.unix_date("offense_day"))
        .rangeBetween(-baseline_days, -1)
    )
    n = F.col("n").cast("decimal(18)")
    total, sum_squares = (
        F.coalesce(F.sum(term).over(window), F.lit(0)) for term in (n, n * n)
    )
    # Scale by the number of days and square both sides to keep the test in integer arithmetic.
    excess = F.expr(f"{baseline_days} * n - total")
    scaled_variance = F.expr(f"{baseline_days} * squares - total * total")
    return (
        daily.withColumns({"total": total, "squares": sum_squares})
        .filter(
            (n >= min_count)
            & (excess > 0)
            & (excess * excess > z_threshold**2 * scaled_variance)
        )
        .select(
            *daily.columns,
            (F.col("total").cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )


def fit_weekly_trend(incidents: DataFrame, first_day: date, n_weeks: int) -> DataFrame:
    """Fit a least-squares line to the weekly counts of each beat and category.

    Empty weeks contribute nothing to the regression sums, so they are not zero-filled.
    """
    if n_weeks < 2:
        raise ValueError("a trend needs at least two weeks")
    last_day = first_day + timedelta(weeks=n_weeks) - DAY
    weekly = count_by(
        _filter_known_beats(incidents).filter(
            in_date_range(F.col("offense_date"), first_day, last_day)
        ),
        "beat",
        "offense_category",
        F.expr(f"datediff(date(offense_date), DATE '{first_day}') div 7 AS week"),
    )
    # The sums are integers, so a constant series gives exact zeros.
    sums = (
        weekly.withColumn("y", F.expr("cast(n AS decimal(18))"))
        .groupBy("beat", "offense_category")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"double(sum(y * (2 * week - {n_weeks - 1}))) / 2 AS covariation"),
            F.expr(
                f"double({n_weeks} * sum(y * y) - sum(y) * sum(y)) / {n_weeks} AS variation"
            ),
            F.expr(f"double(sum(y * ({2 * n_weeks - 1} - 3 * week))) AS at_start"),
        )
    )
    week_sum_squares = (n_weeks**3 - n_weeks) / 12
    fit_exprs = {
        "slope": f"covariation / {week_sum_squares}d",
        "intercept": f"2 * at_start / {n_weeks * (n_weeks + 1)}",
        "r_squared": f"try_divide(covariation * covariation, {week_sum_squares}d * variation)",
    }
    return sums.selectExpr(
        "beat",
        "offense_category",
        "n",
        *(
            f"if(abs({expr}) < 1e-12, 0d, {expr}) AS {name}"
            for name, expr in fit_exprs.items()
        ),
    )


def nowcast(incidents: DataFrame, as_of: date, max_lag_days: int = 60) -> DataFrame:
    """Adjust recent daily counts for reporting lag by dividing by their expected completeness.

    Completeness is estimated per sub-category from days old enough to be fully reported.
    """
    lagged = incidents.selectExpr(
        "offense_sub_category",
        "datediff(date(report_date_time), date(offense_date)) AS lag",
        f"datediff(DATE '{as_of}', date(offense_date)) AS age",
    ).filter(f"lag BETWEEN 0 AND {max_lag_days} AND lag <= age")
    # Count mature incidents by lag and recent ones by age in a shared `days` column, so a running
    # sum gives the completeness at each age without a join.
    counts = count_by(
        lagged,
        "offense_sub_category",
        F.expr(f"age >= {max_lag_days} AS is_mature"),
        F.expr(f"if(age >= {max_lag_days}, lag, age) AS days"),
    )
    window = Window.partitionBy("offense_sub_category")
    n_mature = F.sum(F.expr("if(is_mature, n, 0)"))
    completeness = F.try_divide(
        n_mature.over(window.orderBy("days")), n_mature.over(window)
    )
    return (
        counts.withColumn("completeness", completeness)
        .filter("NOT is_mature")
        .selectExpr(
            "offense_sub_category",
            f"DATE '{as_of}' - days AS offense_day",
            "n AS observed",
            "completeness",
            "try_divide(n, completeness) AS expected",
        )
    )


def _filter_known_beats(incidents: DataFrame) -> DataFrame:
    return incidents.filter(F.col("beat") != NO_LABEL)
