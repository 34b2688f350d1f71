"""The dashboard's six cascading filters, for one selection or for a whole table of saved views."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import start_of_day, in_date_range, report_delay
from blotter.operators.skew import lookup_join
from blotter.runtime import checkpoint, union_all
from blotter.schemas import TIME_COLUMNS, require_columns

FIRST_YEAR = 2025
MAX_DELAY_DAYS = 60

# Facets in cascade order, each mapped to its `Selection` field and the SQL expression it filters.
FACETS = {
    "year": ("years", "year(offense_date)"),
    "month": ("months", "month(offense_date)"),
    "day": ("days", "day(offense_date)"),
    "neighborhood": ("neighborhoods", "neighborhood"),
    "offense_sub_category": ("sub_categories", "offense_sub_category"),
    "precinct": ("precincts", "precinct"),
}
# Partition columns that `Selection.partitions` uses for partition pruning.
MONTH_PARTITIONS = {
    "offense_year": FACETS["year"][1],
    "offense_month": FACETS["month"][1],
}

_MONTH_FACETS = ["year", "month"]
_DATE_FACETS = [*_MONTH_FACETS, "day"]
_LABEL_FACETS = [facet for facet in FACETS if facet not in _DATE_FACETS]


@dataclass(frozen=True)
class Selection:
    """Dashboard filter state. `None` matches any non-null value; an empty list matches nothing.

    Trend panels and the point map only show incidents from `first_year` onward.
    """

    years: Sequence[int] | None = None
    months: Sequence[int] | None = None
    days: Sequence[int] | None = None
    neighborhoods: Sequence[str] | None = None
    sub_categories: Sequence[str] | None = None
    precincts: Sequence[str] | None = None
    first_year: int = FIRST_YEAR

    def __post_init__(self) -> None:
        for field_name, _ in FACETS.values():
            if isinstance(getattr(self, field_name), str):
                raise TypeError(f"{field_name} must be a list of values, not one text")

    def passes(self) -> Column:
        """Return a predicate that combines all six filters."""
        predicates = [
            self._allows(facet, F.expr(expr)) for facet, (_, expr) in FACETS.items()
        ]
        # A timestamp range can be pushed down to the scan, but a filter on year() cannot.
        if self.years and all(year in range(MINYEAR, MAXYEAR) for year in self.years):
            first_day = date(min(self.years), 1, 1)
            last_day = date(max(self.years), 12, 31)
            predicates.append(in_date_range(F.col("offense_date"), first_day, last_day))
        return reduce(and_, predicates)

    def partitions(self) -> Column:
        """Return a partition pruning predicate on the `MONTH_PARTITIONS` columns."""
        year_col, month_col = map(F.col, MONTH_PARTITIONS)
        return self._allows("year", year_col) & self._allows("month", month_col)

    def selected(self, incidents: DataFrame) -> DataFrame:
        """Return the incidents that match the filters."""
        require_columns(incidents, ["offense_date", *_LABEL_FACETS], "the incidents")
        return incidents.filter(self.passes())

    def recent(self, incidents: DataFrame) -> DataFrame:
        """Return selected incidents that occurred and were reported in `first_year` or later."""
        return self.selected(incidents).filter(is_recent(self.first_year))

    def summary(self, incidents: DataFrame) -> DataFrame:
        """Return one row with the panels' incident counts and the trend's date range."""
        return self.selected(incidents).agg(*_summary_aggregates(self.first_year))

    def options(self, incidents: DataFrame) -> DataFrame:
        """Return each filter's distinct values among the incidents that match the earlier filters.

        Each option has a sort position `option_no`, a count `n` and an `is_selected` flag.
        """
        require_columns(incidents, ["offense_date", *_LABEL_FACETS], "the incidents")
        option_structs, matches_upstream = [], F.lit(True)
        for facet, (_, expr) in FACETS.items():
            value = F.expr(expr)
            option_value = F.when(matches_upstream, value.cast("string")).alias(
                "option_value"
            )
            is_selected = (
                self._allows(facet, value).eqNullSafe(True).alias("is_selected")
            )
            option_structs.append(
                F.struct(F.lit(facet).alias("facet"), option_value, is_selected)
            )
            matches_upstream &= self._allows(facet, value)
        counts = (
            incidents.select(F.inline(F.array(*option_structs)))
            .filter("option_value IS NOT NULL")
            .groupBy("facet", "option_value", "is_selected")
            .agg(F.count("*").alias("n"))
        )
        return counts.select(
            "facet", "option_value", _option_number(), "n", "is_selected"
        )

    def _allows(self, facet: str, value: Column) -> Column:
        selected_values = getattr(self, FACETS[facet][0])
        return (
            value.isNotNull()
            if selected_values is None
            else value.isin(*selected_values)
        )


SELECT_ALL = Selection()


def is_recent(first_year: int = FIRST_YEAR) -> Column:
    """Return whether both the offense and report timestamps are in `first_year` or later."""
    start = start_of_day(date(first_year, 1, 1))
    return (F.col("offense_date") >= start) & (F.col("report_date_time") >= start)


def compute_view_totals(
    incidents: DataFrame, views: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Compute `Selection.summary` for every saved view in a single scan of the incidents."""
    monthly = _aggregate_by_month(incidents, *_summary_aggregates(first_year))
    count_cols = ["n_selected", "n_recent", "n_delay"]
    totals = (
        _join_selected_months(monthly, views)
        .filter(_view_predicate_sql(_LABEL_FACETS))
        .selectExpr("view_id", "sel_days", "inline(days)")
        .filter(_view_predicate_sql(["day"]))
        .groupBy("view_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    return views.select("view_id").join(totals, "view_id", "left").fillna(0, count_cols)


def get_view_options(incidents: DataFrame, views: DataFrame) -> DataFrame:
    """Return the sorted options for each saved view and filter, given its earlier filters."""

    def unpivot_options(df: DataFrame, facets: Sequence[str]) -> DataFrame:
        stack_args = ", ".join(
            f"'{facet}', if({_view_predicate_sql(facets[:i])}, string({facet}), NULL)"
            for i, facet in enumerate(facets)
        )
        return df.selectExpr(
            "view_id", f"stack({len(facets)}, {stack_args}) (facet, option_value)"
        )

    monthly = _aggregate_by_month(incidents)
    dates = _cross_join_calendar(
        views, monthly.withColumn("day", F.explode("days.day")), _DATE_FACETS
    )
    labels = _join_selected_months(monthly, views).filter(
        "sel_days IS NULL OR arrays_overlap(sel_days, days.day)"
    )
    return (
        union_all(
            [
                unpivot_options(dates, _DATE_FACETS).distinct(),
                unpivot_options(labels, _LABEL_FACETS).distinct(),
            ]
        )
        .filter("option_value IS NOT NULL")
        .select("*", _option_number("view_id"))
    )


def _option_number(*partition_cols: str) -> Column:
    numeric_value = F.when(
        F.col("facet").isin(_DATE_FACETS), F.col("option_value").try_cast("int")
    )
    window = Window.partitionBy(*partition_cols, "facet").orderBy(
        numeric_value, "option_value"
    )
    return F.row_number().over(window).alias("option_no")


def _summary_aggregates(first_year: int) -> list[Column]:
    recent = is_recent(first_year)
    return [
        F.count("*").alias("n_selected"),
        F.count_if(recent).alias("n_recent"),
        F.count_if(recent & report_delay().between(0, MAX_DELAY_DAYS)).alias("n_delay"),
        F.min(F.when(recent, F.least(*TIME_COLUMNS))).cast("date").alias("first_day"),
        F.max(F.when(recent, F.greatest(*TIME_COLUMNS))).cast("date").alias("last_day"),
    ]


def _aggregate_by_month(incidents: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per month and label combination, with daily `aggregates` in a `days` array.

    View filters run against these groups, whose number does not scale with the incident count.
    """
    facet_cols = [F.expr(expr).alias(facet) for facet, (_, expr) in FACETS.items()]
    daily = incidents.groupBy(facet_cols).agg(F.count("*").alias("n"), *aggregates)
    day = F.struct("day", *daily.columns[len(FACETS) :])
    return checkpoint(
        daily.groupBy(*_MONTH_FACETS, *_LABEL_FACETS).agg(
            F.collect_list(day).alias("days")
        )
    )


def _join_selected_months(monthly: DataFrame, views: DataFrame) -> DataFrame:
    view_months = _cross_join_calendar(views, monthly, _MONTH_FACETS).filter(
        _view_predicate_sql(_MONTH_FACETS)
    )
    return lookup_join(monthly, view_months, _MONTH_FACETS)


def _cross_join_calendar(
    views: DataFrame, df: DataFrame, date_cols: Sequence[str]
) -> DataFrame:
    """Cross join views with the distinct months or dates in `df`, a set bounded by the calendar."""
    return views.select(
        "*", F.inline(df.agg(F.collect_set(F.struct(*date_cols))).scalar())
    )


def _view_predicate_sql(facets: Sequence[str]) -> str:
    predicates = ["true"]
    for facet in facets:
        selection_col = f"sel_{FACETS[facet][0]}"
        predicates.append(
            f"nvl2({selection_col}, array_contains({selection_col}, {facet}), {facet} IS NOT NULL)"
        )
    return " AND ".join(predicates)
