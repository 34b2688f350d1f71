"""Streaming queries over raw, unmerged records: deduplication, lateness and per-zone counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.parsing import parse_number, parse_time
from blotter.functions.times import (
    DAY,
    HOUR,
    SECOND,
    WEEK,
    elapsed_micros,
    floor_div,
    to_micros,
)
from blotter.operators.polygons import PolygonIndex
from blotter.plans.warehouse import Warehouse
from blotter.runtime import checkpoint
from blotter.schemas import POSITION_COLUMNS, REPORT_FIELDS, VIOLENT_CRIME
from blotter.streaming.batches import (
    merge_into_totals,
    deduplicate_stream,
    start_foreach_batch,
)

DISTINCT_RECORDS = "distinct_records"
LATENESS = "feed_lateness"
ZONE_FLOW = "zone_flow"

LATENESS_THRESHOLDS = {"over_1h": HOUR, "over_24h": DAY, "over_7d": WEEK}


def start_distinct_records(
    records: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append records deduplicated on the report fields, regardless of how late duplicates arrive."""
    table = warehouse.table(DISTINCT_RECORDS)
    deduplicated = deduplicate_stream(records.select(*REPORT_FIELDS))
    checkpoint_location = warehouse.stream_checkpoint(DISTINCT_RECORDS)
    return start_foreach_batch(
        deduplicated, checkpoint_location, table.append, table, interval
    )


def start_lateness(
    records: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain metrics on the lag between report time and arrival time, grouped by arrival day."""
    table = warehouse.table(LATENESS)
    lag = elapsed_micros(parse_time(F.col("report_date_time")), F.col("received_at"))
    arrivals = records.select(
        "arrival_seq", F.expr("date(received_at) AS day"), lag.alias("lag")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        metrics = batch.select(
            F.expr("day AS received_day"),
            F.expr("1 AS n"),
            F.expr("int(lag IS NULL) AS no_report_time"),
            *(
                F.expr(f"if(lag > {to_micros(t)}, 1, 0) AS {n}")
                for n, t in LATENESS_THRESHOLDS.items()
            ),
            floor_div(F.col("lag"), to_micros(SECOND)).alias("max_lag_seconds"),
        )
        merge_into_totals(
            table, metrics, ["received_day"], label, {"max_lag_seconds": F.max}
        )

    checkpoint_location = warehouse.stream_checkpoint(LATENESS)
    return start_foreach_batch(
        deduplicate_stream(arrivals),
        checkpoint_location,
        process_batch,
        table,
        interval,
    )


def start_zone_flow(
    records: DataFrame,
    warehouse: Warehouse,
    index: PolygonIndex,
    window_duration: timedelta = DAY,
    slide_duration: timedelta = 6 * HOUR,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain record counts per zone over sliding windows of arrival time."""
    table = warehouse.table(ZONE_FLOW)
    arrivals = records.select(
        "arrival_seq",
        "received_at",
        *(parse_number(F.col(name)).alias(name) for name in POSITION_COLUMNS),
        F.col("offense_category")
        .eqNullSafe(VIOLENT_CRIME)
        .cast("int")
        .alias("n_violent"),
    ).dropna(subset=POSITION_COLUMNS)
    window = F.window(
        "received_at",
        f"{window_duration // SECOND} seconds",
        f"{slide_duration // SECOND} seconds",
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        # The batch must be fully consumed for its state to be committed. Without the checkpoint,
        # the join would skip it if there are no zones and rescan it if there are very many.
        metrics = index.join(checkpoint(batch), "inner").select(
            "zone_id",
            window["start"].alias("window_start"),
            F.lit(1).alias("n"),
            "n_violent",
        )
        merge_into_totals(table, metrics, ["zone_id", "window_start"], label)

    checkpoint_location = warehouse.stream_checkpoint(ZONE_FLOW)
    return start_foreach_batch(
        deduplicate_stream(arrivals),
        checkpoint_location,
        process_batch,
        table,
        interval,
    )
