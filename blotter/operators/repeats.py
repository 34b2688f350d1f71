"""Detect repeat locations, near-repeat offenses and duplicate reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import has_mappable_position
from blotter.functions.times import HOUR, WEEK, elapsed_micros, to_micros
from blotter.operators import tile_search
from blotter.operators.ordered import OrderedGroups
from blotter.operators.proximity import search_nearby
from blotter.operators.sessions import sessionize_slots, with_time_slot
from blotter.operators.skew import lookup_join
from blotter.runtime import checkpoint_with_metrics
from blotter.schemas import POSITION_COLUMNS, REPORT_KEY

REPEAT_GAP = timedelta(days=30)


def find_repeat_locations(incidents: DataFrame, min_count: int = 3) -> DataFrame:
    """Return the positions with at least `min_count` incidents and their recurrence statistics."""
    mappable = incidents.filter(has_mappable_position())
    location_stats = mappable.groupBy(*POSITION_COLUMNS).agg(
        F.expr("count(1) AS n"),
        F.expr("count(DISTINCT offense_sub_category) AS n_sub_categories"),
        F.expr("min(offense_date) AS first_offense"),
        F.expr("max(offense_date) AS last_offense"),
    )
    timestamp_counts = mappable.groupBy(*POSITION_COLUMNS, "offense_date").agg(
        F.count("*").alias("n")
    )
    lagged = OrderedGroups.of(
        timestamp_counts, POSITION_COLUMNS, ["offense_date"]
    ).scan(last_before={"previous": F.col("offense_date")})
    gap_counts = (
        lagged.rows.withColumn(
            "step", elapsed_micros(F.col("previous"), F.col("offense_date"))
        )
        .selectExpr(*POSITION_COLUMNS, "stack(2, step, 1L, 0L, n - 1) AS (gap, times)")
        .filter("gap IS NOT NULL AND times > 0")
        .groupBy(*POSITION_COLUMNS, "gap")
        .agg(F.sum("times").alias("times"))
    )
    ranked = OrderedGroups.of(gap_counts, POSITION_COLUMNS, ["gap"]).scan(
        sum_before={"rank": F.col("times")}
    )
    lower_median_sql, upper_median_sql = (
        f"max(if(rank <= (n - {k}) div 2, gap, NULL))" for k in (2, 1)
    )
    return (
        lookup_join(
            ranked.rows,
            location_stats.filter(F.col("n") >= max(min_count, 2)),
            POSITION_COLUMNS,
        )
        .groupBy(location_stats.columns)
        .agg(
            F.expr(f"sum(if(gap <= {to_micros(REPEAT_GAP)}, times, 0)) AS repeats_30d"),
            F.expr(
                f"({lower_median_sql} + {upper_median_sql}) / {2 * to_micros(HOUR)} AS median_gap_hours"
            ),
        )
    )


def find_duplicate_reports(
    incidents: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find reports with the same offense code and position that follow each other within `max_gap`.

    Each row includes the `first_report` and size of its session, which is probably a single event.
    """
    group_keys = ["offense_code", *POSITION_COLUMNS]
    valid_incidents = incidents.filter(
        has_mappable_position() & F.col("offense_code").isNotNull()
    )
    slotted = with_time_slot(valid_incidents, "offense_date", max_gap)
    session_slots = sessionize_slots(
        slotted,
        group_keys,
        "offense_date",
        max_gap,
        F.count("*").alias("n"),
        F.min_by(REPORT_KEY, F.struct("offense_date", REPORT_KEY)).alias("opener"),
    )
    session_window = Window.partitionBy(*group_keys, "session")
    duplicate_slots = session_slots.select(
        *group_keys,
        "slot",
        F.min_by("opener", "slot").over(session_window).alias("first_report"),
        F.sum("n").over(session_window).alias("event_size"),
    ).filter("event_size > 1")
    reports = slotted.select(REPORT_KEY, *group_keys, "slot")
    return lookup_join(reports, duplicate_slots, [*group_keys, "slot"]).drop(
        *group_keys, "slot"
    )


def find_near_repeats(
    incidents: DataFrame, radius_m: float = 150, time_span: timedelta = WEEK
) -> DataFrame:
    """Find incidents that follow others of the same sub-category within `radius_m` and `time_span`.

    Prior incidents are counted without materializing pairs. The tree search finds groups within
    the radius, and a binary search on each group's sorted times counts those within the time span.
    """
    category_keys = ["offense_sub_category"]
    valid_incidents = incidents.filter(has_mappable_position()).dropna(
        subset=[*category_keys, "offense_date"]
    )
    events = valid_incidents.selectExpr(
        REPORT_KEY, *category_keys, "offense_date AS time", *POSITION_COLUMNS
    )
    # Collapse incidents with the same sub-category, time and position into one weighted point.
    point_keys = [*category_keys, "time", *POSITION_COLUMNS]
    weighted_points = checkpoint_with_metrics(
        events.groupBy(point_keys).agg(F.count("*").alias("weight"))
    )
    time_type = dict(events.dtypes)["time"]
    result_schema = (
        f"n_forerunners bigint, n_same_position bigint, latest_forerunner {time_type}"
    )
    tile_results = search_nearby(
        weighted_points,
        tile_search.forerunners,
        result_schema,
        radius_m,
        category_keys,
        time_span,
    )
    totals = tile_results.groupBy(point_keys).agg(
        F.sum("n_forerunners").alias("n_forerunners"),
        F.sum("n_same_position").alias("n_same_position"),
        F.max("latest_forerunner").alias("latest_forerunner"),
    )
    return lookup_join(events, totals, point_keys).drop(*point_keys)
