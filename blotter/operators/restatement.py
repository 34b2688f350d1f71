"""Monthly counts as of each month end, with a breakdown of revisions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.runtime import union_all
from blotter.schemas import REPORT_FIELDS, REPORT_KEY

_REVISION_SIGNS = {"added": 1, "moved_in": 1, "moved_out": -1, "removed": -1}


def compute_restatements(
    stored_reports: DataFrame,
    change_records: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Count valid reports and their revisions as of each month end, by offense month and category.

    Each report is reduced to one snapshot per month in which it changed, so the feed is read once
    regardless of the number of months, and a report has at most one row per month.
    """
    last_month_no = (
        12 * (last_month.year - first_month.year) + last_month.month - first_month.month
    )
    if last_month_no < 0:
        raise ValueError("the last month must not be before the first")
    snapshots = cleaning.validate_reports(
        _build_month_end_snapshots(
            stored_reports, change_records, first_month, last_month_no
        ),
        keep=["month_no"],
    )
    group_sql = (
        "struct(trunc(date(offense_date), 'month') AS offense_month, offense_category)"
    )
    count_exprs = (
        F.expr(f"count_if(revision = '{name}') AS {name}") for name in _REVISION_SIGNS
    )
    revision_counts = (
        snapshots.withColumn("now", F.expr(f"if(reason IS NULL, {group_sql}, NULL)"))
        .withColumn(
            "before",
            F.lag("now").over(Window.partitionBy(REPORT_KEY).orderBy("month_no")),
        )
        .filter("NOT now <=> before")
        .selectExpr(
            "month_no",
            """stack(2, now, nvl2(before, 'moved_in', 'added'),
                        before, nvl2(now, 'moved_out', 'removed')) AS (group, revision)""",
        )
        .filter("group IS NOT NULL")
        .groupBy("group", "month_no")
        .agg(F.struct(*count_exprs).alias("n"))
    )
    gap_filled = (
        revision_counts.groupBy("group")
        .agg(F.expr("map_from_entries(collect_list(struct(month_no, n))) AS by_month"))
        .withColumn(
            "month_no",
            F.expr(
                f"explode(sequence(array_min(map_keys(by_month)), {last_month_no}))"
            ),
        )
        .withColumns(
            {
                name: F.expr(f"nvl(by_month[month_no].{name}, 0)")
                for name in _REVISION_SIGNS
            }
        )
    )
    net_change = sum(sign * F.col(name) for name, sign in _REVISION_SIGNS.items())
    cumulative_window = Window.partitionBy("group").orderBy("month_no")
    return (
        gap_filled.withColumn("n", F.sum(net_change).over(cumulative_window))
        .filter("n + moved_out + removed > 0")
        .withColumn("as_of", F.last_day(F.add_months(F.lit(first_month), "month_no")))
        .select("as_of", "group.*", "n", *_REVISION_SIGNS)
    )


def _build_month_end_snapshots(
    stored_reports: DataFrame,
    change_records: DataFrame,
    first_month: date,
    last_month_no: int,
) -> DataFrame:
    """Return each report's merged fields as of the end of every month in which it has a record."""
    months_sql = f"12 * (year(received_at) - {first_month.year}) + month(received_at)"
    month_no_sql = f"greatest({months_sql} - {first_month.month}, 0) AS month_no"
    input_dfs = [
        stored_reports.selectExpr(*REPORT_FIELDS, "0 AS month_no"),
        change_records.selectExpr(*REPORT_FIELDS, "arrival_seq", month_no_sql).filter(
            f"month_no <= {last_month_no}"
        ),
    ]
    value_cols = [name for name in REPORT_FIELDS if name != REPORT_KEY]
    # The stored row has a null `arrival_seq`, so its struct sorts before those of change records.
    latest_value_exprs = (
        f"max(nvl2({name}, struct(arrival_seq, {name} AS text), NULL)) AS {name}"
        for name in value_cols
    )
    cumulative_window = Window.partitionBy(REPORT_KEY).orderBy("month_no")
    return (
        union_all(input_dfs)
        .dropna(subset=REPORT_KEY)
        .groupBy(REPORT_KEY, "month_no")
        .agg(*map(F.expr, latest_value_exprs))
        .withColumns(
            {name: F.max(name).over(cumulative_window)["text"] for name in value_cols}
        )
    )
