"""Metrics and logging for the tables that jobs write."""

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from blotter.sources.published import Table, Version

log = logging.getLogger("blotter")

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class TableReport:
    """A table's row count and columns, with optional preview rows and additional metrics."""

    target: str
    n_rows: int
    columns: list[str]
    preview: list[Row] = field(default_factory=list)
    metrics: dict[str, Any] = field(default_factory=dict)

    def __str__(self) -> str:
        lines = [
            f"{self.target}: {self.n_rows} rows, {len(self.columns)} columns",
            f"  columns: {', '.join(self.columns)}",
            *(f"  {name}: {value}" for name, value in self.metrics.items()),
            *(f"  | {' | '.join(map(str, row))}" for row in self.preview),
        ]
        return "\n".join(lines)


def stage_with_report(
    table: Table, rows: DataFrame, preview: bool = False, **metrics: Column
) -> tuple[Version, TableReport]:
    """Stage `rows` as the table's next version, collecting counts and metrics in the same pass."""
    observation = Observation()
    metric_exprs = (
        metric.alias(name)
        for name, metric in {"n_rows": F.count("*"), **metrics}.items()
    )
    version = table.stage_rows(
        rows, observe=lambda df: df.observe(observation, *metric_exprs)
    )
    metric_values = dict(observation.get)
    preview_rows = table.read_version(version).take(PREVIEW_ROWS) if preview else []
    n_rows = metric_values.pop("n_rows")
    return version, TableReport(
        table.path, n_rows, rows.columns, preview_rows, metric_values
    )


def replace_with_report(
    table: Table, rows: DataFrame, preview: bool = False, **metrics: Column
) -> TableReport:
    """Overwrite the table with `rows` and log a report of the write."""
    version, report = stage_with_report(table, rows, preview, **metrics)
    table.publish(version)
    log.info("%s", report)
    return report


def describe_table(name: str, rows: DataFrame) -> TableReport:
    """Log a table's row count, columns and first rows without writing it."""
    report = TableReport(name, rows.count(), rows.columns, rows.take(PREVIEW_ROWS))
    if report.n_rows == 0:
        log.warning("%s is empty", name)
    log.info("%s", report)
    return report


def log_metrics(title: str, summary_df: DataFrame) -> dict[str, Any]:
    """Collect a single-row summary, log it and return it as a dict."""
    metrics = summary_df.first().asDict()
    log.info("%s: %s", title, metrics)
    return metrics
