"""Aggregations for the dashboard's charts.

Each chart first aggregates incidents to counts. Shares, ranks, trends and delay statistics are
derived from those counts, so window functions and sorts never run on incident-level rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import has_coordinates
from blotter.functions.times import day_of, report_delay
from blotter.operators.selection import MAX_DELAY_DAYS, Selection, is_recent
from blotter.schemas import OTHER_CRIME, PROPERTY_CRIME, VIOLENT_CRIME

TREND_WINDOW_ROWS = 7
HISTOGRAM_BINS = 40
TOP_NEIGHBORHOODS = 15

# Marker colour for each offense category, and field captions for marker pop-ups.
MARKER_COLORS = {OTHER_CRIME: "blue", PROPERTY_CRIME: "red", VIOLENT_CRIME: "green"}
DEFAULT_MARKER_COLOR = "gray"
POPUP_CAPTIONS = {
    "neighbo": "Zone",
    "offense_category": "Category",
    "offense_code_description": "Description",
    "neighborhood": "Neighborhood",
}

# Grouping columns per panel. A panel counts either all selected incidents or only recent ones.
SELECTED_PANELS = {
    "total": (),
    "against": ("crime_against_category",),
    "category": ("offense_category",),
}
RECENT_PANELS = {
    "offense_day": ("offense_day",),
    "report_day": ("report_day",),
    "delay": ("delay",),
    "day_against": ("offense_day", "crime_against_category"),
    "hour_sub": ("offense_hour", "offense_sub_category"),
    "zone_against": ("neighbo", "crime_against_category"),
    "sub": ("offense_sub_category",),
    "description": ("offense_code_description",),
    "zone": ("neighbo",),
    "area": ("cra_nam",),
    "top": ("neighborhood",),
}


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row count `n` for each combination of keys, dropping rows with a null key."""
    keys_df = df.select(*keys).dropna()
    return keys_df.groupBy(keys_df.columns).agg(F.count("*").alias("n"))


def count_by_dimension(
    df: DataFrame, dimensions: Mapping[str, str | Column], name_col: str, value_col: str
) -> DataFrame:
    """Count by several columns separately in one pass, returning a row per dimension and value."""
    dimension_map = F.create_map(
        *(expr for key in dimensions for expr in (F.lit(key), dimensions[key]))
    )
    return count_by(
        df.select(F.explode(dimension_map).alias(name_col, value_col)),
        name_col,
        value_col,
    )


def count_by_category(incidents: DataFrame) -> DataFrame:
    """Count incidents per crime-against category and per offense category."""
    columns = ("crime_against_category", "offense_category")
    return count_by_dimension(
        incidents, {name: name for name in columns}, "dimension", "category"
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add `share` and `place` (rank by descending count) to the output of `count_by_category`."""
    dimension_window = Window.partitionBy("dimension")
    return counts.select(
        "*",
        (F.col("n") / F.sum("n").over(dimension_window)).alias("share"),
        F.row_number()
        .over(dimension_window.orderBy(F.desc("n"), "category"))
        .alias("place"),
    )


def count_by_label(incidents: DataFrame) -> DataFrame:
    """Count incidents per sub-category and per description; `place` ranks labels in byte order."""
    columns = ("offense_sub_category", "offense_code_description")
    counts = count_by_dimension(
        incidents, {name: name for name in columns}, "dimension", "label"
    )
    label_window = Window.partitionBy("dimension").orderBy("label")
    return counts.withColumn("place", F.row_number().over(label_window))


def get_top_labels(
    counts: DataFrame, label_col: str, k: int = TOP_NEIGHBORHOODS
) -> DataFrame:
    """Return the top `k` labels by count, ranked in `place`, breaking ties by label byte order."""
    top_k = counts.orderBy(F.desc("n"), label_col).limit(k)
    ranked = top_k.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("n"), label_col, "n"))).alias("top")
    )
    return ranked.selectExpr("posexplode(top)").selectExpr(
        f"col.{label_col}", "col.n", "pos + 1 AS place"
    )


def count_by_day(incidents: DataFrame) -> DataFrame:
    """Count incidents per day in two series, by `offense` date and by `report` date."""
    day_exprs = {
        "offense": day_of("offense_date"),
        "report": day_of("report_date_time"),
    }
    return count_by_dimension(incidents, day_exprs, "series", "trend_day")


def with_rolling_mean(
    daily_counts: DataFrame, n_rows: int = TREND_WINDOW_ROWS
) -> DataFrame:
    """Add a rolling mean over the last `n_rows` days with incidents to `count_by_day` output."""
    trailing_window = (
        Window.partitionBy("series").orderBy("trend_day").rowsBetween(1 - n_rows, 0)
    )
    return daily_counts.withColumn("rolling_avg", F.avg("n").over(trailing_window))


def date_range(daily_counts: DataFrame) -> DataFrame:
    """Return one row with the first and last day in `count_by_day` output, for the trend axis."""
    return daily_counts.selectExpr(
        "min(trend_day) AS first_day", "max(trend_day) AS last_day"
    )


def count_by_delay(incidents: DataFrame) -> DataFrame:
    """Count incidents per `delay` from offense to report, in whole days up to `MAX_DELAY_DAYS`."""
    return count_by(incidents, charted_delay().alias("delay"))


def charted_delay() -> Column:
    """Return the reporting delay in days, or null if it is negative or too long to chart."""
    delay = report_delay()
    return F.when(delay.between(0, MAX_DELAY_DAYS), delay)


def bucket_delays(delay_counts: DataFrame, width_days: int) -> DataFrame:
    """Sum the output of `count_by_delay` into fixed-width buckets starting at 0."""
    if width_days < 1:
        raise ValueError("width_days must be positive")
    bucket_start = F.col("delay") - F.col("delay") % width_days
    return delay_counts.groupBy(bucket_start.alias("from_days")).agg(
        F.sum("n").alias("n")
    )


def delay_histogram(delay_counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram of `count_by_delay` output over the observed range.

    The result includes empty bins and bin centres. The last bin includes its upper edge, and a
    single-value range is widened by half a day on each side.
    """
    # There is one row per whole day of delay, so the collected list is small. Half-day units keep
    # the binning in integer arithmetic, so rounding errors cannot put a delay in the wrong bin.
    summary = delay_counts.agg(
        F.expr("collect_list(struct(2 * delay AS halves, n)) AS counts"),
        F.expr("2 * min(delay) - int(min(delay) = max(delay)) AS lo"),
        F.expr("2 * max(delay) + int(min(delay) = max(delay)) AS hi"),
    )
    bin_no_sql = f"least({bins} * (c.halves - lo) div (hi - lo) + 1, {bins})"
    return (
        summary.filter("lo IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")
        .selectExpr(
            "bin_no",
            f"(lo + (bin_no - 0.5d) * (hi - lo) / {bins}) / 2 AS center_days",
            f"aggregate(counts, 0L, (total, c) -> total + if({bin_no_sql} = bin_no, c.n, 0)) AS n",
        )
    )


def delay_summary(delay_counts: DataFrame) -> DataFrame:
    """Return one row with the count, mean and exact median delay of `count_by_delay` output."""
    return delay_counts.withColumnRenamed("n", "weight").selectExpr(
        "coalesce(sum(weight), 0) AS n",
        "sum(delay * weight) / sum(weight) AS mean_days",
        "percentile(delay, 0.5, weight) AS median_days",
    )


def build_markers(zoned_incidents: DataFrame) -> DataFrame:
    """Filter to rows with coordinates and add a marker `color` and a plain-text `popup`."""
    category = F.col("offense_category")
    color = F.coalesce(
        *(F.when(category == name, color) for name, color in MARKER_COLORS.items()),
        F.lit(DEFAULT_MARKER_COLOR),
    )
    popup_lines = (
        F.concat(F.lit(f"{caption}: "), name)
        for name, caption in POPUP_CAPTIONS.items()
    )
    return zoned_incidents.filter(has_coordinates()).withColumns(
        {"color": color, "popup": F.concat_ws("\n", *popup_lines)}
    )


def compute_panel_counts(enriched: DataFrame, selection: Selection) -> DataFrame:
    """Compute all panel counts in one scan, as `panel`, `label_1`, `label_2` and `n`.

    Labels are strings, and unused ones are empty. The `top` panel is not yet limited to the top k.
    """

    def build_structs_sql(panels: Mapping[str, Sequence[str]]) -> str:
        padded = {panel: [*labels, "''", "''"] for panel, labels in panels.items()}
        return ", ".join(
            f"named_struct('panel', '{panel}', 'label_1', {labels[0]}, 'label_2', {labels[1]})"
            for panel, labels in padded.items()
        )

    derived_cols = {
        "is_recent": is_recent(selection.first_year),
        "offense_day": day_of("offense_date").cast("string"),
        "report_day": day_of("report_date_time").cast("string"),
        "offense_hour": F.hour("offense_date").cast("string"),
        "delay": charted_delay().cast("string"),
    }
    all_panels_sql = build_structs_sql(SELECTED_PANELS | RECENT_PANELS)
    selected_panels_sql = build_structs_sql(SELECTED_PANELS)
    panel_labels = (
        selection.selected(enriched)
        .withColumns(derived_cols)
        .selectExpr(
            f"inline(if(is_recent, array({all_panels_sql}), array({selected_panels_sql})))"
        )
    )
    return count_by(panel_labels, *panel_labels.columns)
