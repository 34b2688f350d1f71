"""Daily incremental feed loads: resume points, pagination, run previews and missed reports."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_time
from blotter.functions.times import elapsed_micros, to_micros, in_date_range
from blotter.operators.ordered import OrderedGroups
from blotter.schemas import REPORT_KEY

HISTORY_START = date(2025, 1, 1)
DAILY_RUN_TIME = timedelta(hours=19)


def offense_time() -> Column:
    """Parse the offense timestamp of a raw record, returning null if it is invalid."""
    return parse_time(F.col("offense_date"))


def resume_point(stored: DataFrame) -> DataFrame:
    """Return one row with the latest stored offense date (`latest_day`) and the `next_day`."""
    return stored.agg(
        F.max(offense_time()).cast("date").alias("latest_day")
    ).withColumn(
        "next_day", F.coalesce(F.date_add("latest_day", 1), F.lit(HISTORY_START))
    )


def start_day(latest_day: date | None, lookback_days: int = 0) -> date:
    """Return the first day to fetch. A lookback refetches recent days to pick up late reports."""
    return (
        HISTORY_START
        if latest_day is None
        else latest_day + timedelta(days=1 - lookback_days)
    )


def filter_by_offense_date(
    feed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the records whose offense date is within the inclusive range."""
    # A valid timestamp starts with its year and month, so a prefix filter can be pushed down to
    # the scan. The month may have one or two digits.
    raw_date = F.col("offense_date")
    prefilter = raw_date.between(f"{first_day.year:04}-", f"{last_day.year:04}.")
    months = range(
        first_day.year * 12 + first_day.month - 1, last_day.year * 12 + last_day.month
    )
    if 0 < len(months) < 12:
        prefixes = {
            f"{n // 12:04}-{n % 12 + 1:0{width}}-" for n in months for width in (1, 2)
        }
        prefilter &= reduce(or_, map(raw_date.startswith, sorted(prefixes)))
    return feed.filter(prefilter & in_date_range(offense_time(), first_day, last_day))


def paginate(
    feed: DataFrame, first_day: date, last_day: date, page_size: int
) -> DataFrame:
    """Assign each arrival a deterministic page offset and record number within its offense day."""
    if page_size < 1:
        raise ValueError("page_size must be positive")
    arrivals = (
        filter_by_offense_date(feed, first_day, last_day)
        .select("arrival_seq", REPORT_KEY, offense_time().alias("time"))
        .distinct()
        .selectExpr(
            "*", "date(time) AS offense_day", f"{REPORT_KEY} IS NULL AS keyless"
        )
    )
    daily_groups = OrderedGroups.of(
        arrivals, ["offense_day"], ["time", "keyless", REPORT_KEY, "arrival_seq"]
    )
    return daily_groups.scan(sum_before={"place": F.lit(1)}).rows.selectExpr(
        "arrival_seq",
        REPORT_KEY,
        "offense_day",
        f"place - place % {page_size} AS page_offset",
        f"int(place % {page_size}) AS record_no",
    )


def preview_runs(
    feed: DataFrame,
    stored: DataFrame,
    as_of_days: Sequence[date],
    lookbacks: Sequence[int],
) -> DataFrame:
    """Count what a run would fetch, insert and update per as-of day and lookback, in one pass."""
    latest_day = resume_point(stored).first().latest_day
    runs = [
        (as_of, lookback, start_day(latest_day, lookback))
        for as_of, lookback in product(as_of_days, lookbacks)
    ]
    day = offense_time().cast("date").alias("day")
    per_report = (
        feed.select("arrival_seq", REPORT_KEY, day)
        .distinct()
        .groupBy(REPORT_KEY)
        .agg(
            *(
                F.expr(
                    f"count_if(day BETWEEN DATE '{start}' AND DATE '{as_of}') AS n_{i}"
                )
                for i, (as_of, _, start) in enumerate(runs)
            )
        )
        .join(
            stored.select(REPORT_KEY, F.lit(True).alias("is_stored")),
            REPORT_KEY,
            "left",
        )
    )
    summary_exprs = (
        f"""named_struct(
            'as_of', DATE '{as_of}',
            'lookback_days', {lookback},
            'start_day', DATE '{start}',
            'up_to_date', {start > as_of},
            'fetched', coalesce(sum(n_{i}), 0),
            'without_key', coalesce(sum(if({REPORT_KEY} IS NULL, n_{i}, 0)), 0),
            'inserted', count_if(n_{i} > 0 AND {REPORT_KEY} IS NOT NULL AND is_stored IS NULL),
            'matched', count_if(n_{i} > 0 AND is_stored))"""
        for i, (as_of, lookback, start) in enumerate(runs)
    )
    return per_report.agg(F.array(*map(F.expr, summary_exprs)).alias("runs")).select(
        F.inline("runs")
    )


def count_missed_reports(
    feed: DataFrame,
    lookbacks: Sequence[int] = (7, 30, 90),
    run_time: timedelta = DAILY_RUN_TIME,
) -> DataFrame:
    """Count, per offense month, the reports that first arrive after the run for their offense day.

    `missed_<n>` counts those that a lookback of n days would still miss.
    """
    received_at = F.col("received_at")
    received_day = received_at.cast("date")
    is_after_run = elapsed_micros(
        received_day.cast("timestamp_ntz"), received_at
    ) > to_micros(run_time)
    arrivals = feed.select(
        REPORT_KEY,
        "arrival_seq",
        offense_time().cast("date").alias("offense_day"),
        F.date_add(received_day, is_after_run.cast("int")).alias("run_day"),
    ).filter(f"{REPORT_KEY} IS NOT NULL AND offense_day IS NOT NULL")
    first_arrivals = arrivals.groupBy(REPORT_KEY).agg(
        F.expr("trunc(min_by(offense_day, arrival_seq), 'month') AS offense_month"),
        F.expr("min_by(datediff(run_day, offense_day), arrival_seq) AS lag"),
    )
    return first_arrivals.groupBy("offense_month").agg(
        F.expr("count(1) AS reports"),
        F.expr("count_if(lag > 0) AS missed"),
        *(F.expr(f"count_if(lag > {days}) AS missed_{days}") for days in lookbacks),
    )
