"""Jobs that publish dashboard data: filter options, charts, map layers and exports."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import has_coordinates
from blotter.functions.times import report_delay
from blotter.operators import panels, zones
from blotter.operators.selection import SELECT_ALL, FACETS, Selection, is_recent
from blotter.plans.reports import log, replace_with_report
from blotter.plans.warehouse import Warehouse
from blotter.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    union_all,
)
from blotter.schemas import (
    ENRICHED_COLUMNS,
    POSITION_COLUMNS,
    TIME_COLUMNS,
    require_columns,
)
from blotter.sources.enriched_csv import read_csv, stage_csv
from blotter.sources.geojson import stage_feature_collection
from blotter.sources.published import Output

MAP_COLUMNS = (
    *TIME_COLUMNS,
    "offense_sub_category",
    "precinct",
    *POSITION_COLUMNS,
    *panels.POPUP_CAPTIONS,
)

_EMPTY_SELECTION_MESSAGE = "no incidents pass the selected filters"
_LABEL_TYPES = {
    "offense_day": "date",
    "report_day": "date",
    "offense_hour": "int",
    "delay": "long",
}


def run_sidebar(
    warehouse: Warehouse, csv_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Run `publish_options` on the enriched CSV in `csv_dir`."""
    return publish_options(warehouse, read_csv(warehouse.spark, csv_dir), selection)


def publish_options(
    warehouse: Warehouse, enriched_df: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Write what the six filters offer under `selection` to `sidebar/options`, and return it."""
    table = warehouse.table("sidebar/options")
    has_matches = F.expr(f"count_if(facet = '{list(FACETS)[-1]}' AND is_selected) > 0")
    report = replace_with_report(
        table, selection.options(enriched_df), any_selected=has_matches
    )
    if not report.metrics["any_selected"]:
        log.warning(_EMPTY_SELECTION_MESSAGE)
    return table.read()


def run_analytics(
    warehouse: Warehouse, csv_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Run `publish_analytics` on the enriched CSV in `csv_dir`."""
    return publish_analytics(warehouse, read_csv(warehouse.spark, csv_dir), selection)


def publish_analytics(
    warehouse: Warehouse, enriched_df: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Write one table per panel under `analytics/` and return the counts for all panels.

    The incidents are scanned once. Shares, trends and delay statistics are derived from the counts.
    """
    require_columns(enriched_df, ENRICHED_COLUMNS, "the enriched incidents")
    checkpointed = checkpoint_with_metrics(
        panels.compute_panel_counts(enriched_df, selection)
    )
    counts_df = checkpointed.rows
    if checkpointed.count == 0:
        log.warning(_EMPTY_SELECTION_MESSAGE)
        counts_df = warehouse.spark.sql("VALUES ('total', '', '', 0L)").toDF(
            *counts_df.columns
        )
    top_df = counts_df.filter("panel = 'top'").orderBy(F.desc("n"), "label_1")
    result_df = union_all(
        [counts_df.filter("panel <> 'top'"), top_df.limit(panels.TOP_NEIGHBORHOODS)]
    )

    write_tasks = (
        partial(warehouse.table(f"analytics/{name}").replace, df)
        for name, df in _build_panel_tables(counts_df).items()
    )
    run_concurrently(warehouse.spark, *write_tasks)
    return result_df


def _build_panel_tables(counts_df: DataFrame) -> dict[str, DataFrame]:
    tables = {
        panel: counts_df.filter(f"panel = '{panel}'").selectExpr(
            *(
                f"try_cast(label_{i} AS {_LABEL_TYPES.get(label, 'string')}) AS {label}"
                for i, label in enumerate(labels, 1)
            ),
            "n",
        )
        for panel, labels in (panels.SELECTED_PANELS | panels.RECENT_PANELS).items()
    }

    def union_panels(panel_labels: dict[str, str], *columns: str) -> DataFrame:
        labeled_dfs = (
            tables[panel].select(F.lit(label), "*")
            for panel, label in panel_labels.items()
        )
        return union_all(df.toDF(*columns, "n") for df in labeled_dfs)

    pie_dimensions = {
        "against": "crime_against_category",
        "category": "offense_category",
    }
    daily_df = union_panels(
        {"offense_day": "offense", "report_day": "report"}, "series", "trend_day"
    )
    return tables | {
        "top": panels.get_top_labels(tables["top"], "neighborhood"),
        "category_shares": panels.with_shares(
            union_panels(pie_dimensions, "dimension", "category")
        ),
        "daily_trend": panels.with_rolling_mean(daily_df),
        "date_range": panels.date_range(daily_df),
        "delay_histogram": panels.delay_histogram(tables["delay"]),
        "delay_summary": panels.delay_summary(tables["delay"]),
    }


def publish_map(
    warehouse: Warehouse,
    enriched_df: DataFrame,
    zones_df: DataFrame,
    selection: Selection = SELECT_ALL,
    single_file: bool = True,
) -> DataFrame:
    """Write the map's zone layer (unfiltered totals) and its filtered point layer.

    Returns the zones with their incident total `n` and marker count `n_points`.
    """
    require_columns(enriched_df, MAP_COLUMNS, "the enriched incidents")
    has_marker = (
        selection.passes() & is_recent(selection.first_year) & has_coordinates()
    )
    points_df = panels.build_markers(selection.recent(enriched_df)).select(
        *POSITION_COLUMNS, "color", *panels.POPUP_CAPTIONS, "popup"
    )
    totals_df, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_choropleth(
            warehouse, enriched_df, zones_df, single_file, n_points=has_marker
        ),
        lambda: replace_with_report(warehouse.table("map/points"), points_df),
    )
    return totals_df


def publish_choropleth(
    warehouse: Warehouse,
    zoned_incidents_df: DataFrame,
    zones_df: DataFrame,
    single_file: bool = True,
    **conditions: Column,
) -> DataFrame:
    """Write the zones with their totals from `zones.with_name_totals` as GeoJSON and return them.

    If `single_file` is false, each task writes its own FeatureCollection, avoiding a serial copy.
    """
    geometries_df = zones_df.select("zone_id", "neighbo", "geometry")
    layer_df = checkpoint(
        zones.with_name_totals(geometries_df, zoned_incidents_df, **conditions)
    )
    output = warehouse.output("map/zones")
    output.publish(stage_feature_collection(layer_df, output, single_file))
    return layer_df


def export_filtered(
    warehouse: Warehouse, enriched_df: DataFrame, selection: Selection = SELECT_ALL
) -> Output:
    """Overwrite the CSV export with the selected recent incidents and their reporting delay."""
    export_df = selection.recent(enriched_df).select(
        *ENRICHED_COLUMNS, report_delay().alias("report_delay_days")
    )
    output = warehouse.output("filtered_export")
    output.publish(stage_csv(export_df, output))
    return output
