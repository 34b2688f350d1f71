"""Incrementally detect bursts of offenses per street block.

A late record can extend a burst or merge two at any time. All events are therefore stored in time
order, and each occupied time slot of an address records the bounds of its session. Each batch looks
up its own and adjacent slots, then reads and re-aggregates the events of only those sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.feed import offense_time
from blotter.operators.sessions import sessionize_slots, with_time_slot
from blotter.operators.skew import lookup_join
from blotter.plans.warehouse import Warehouse
from blotter.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    union_all,
)
from blotter.schemas import DRAFT_REPORT_NUMBER, REDACTED, REPORT_KEY
from blotter.sources.published import APPEND, Table
from blotter.streaming.batches import start_foreach_batch

_ADDRESS_COLUMN = "block_address"
_SLOT_ADDRESS_KEY = ["slot", _ADDRESS_COLUMN]


def burst_table(warehouse: Warehouse) -> Table:
    """Return the bursts table, keyed by address and starting time slot."""
    return warehouse.table("address_bursts", _ADDRESS_COLUMN, "slot")


def start_bursts(
    records_df: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = timedelta(hours=6),
    min_reports: int = 2,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the bursts table.

    A burst is a session of at least `min_reports` reports at one address, in which consecutive
    events are at most `gap` apart.
    """
    events = warehouse.table("address_sightings", order="slot")
    session_index = warehouse.table("address_slots", *_SLOT_ADDRESS_KEY)
    bursts = burst_table(warehouse)
    valid_df = (
        records_df.filter(
            (F.col(REPORT_KEY) != DRAFT_REPORT_NUMBER)
            & (F.col(_ADDRESS_COLUMN) != REDACTED)
        )
        .select(_ADDRESS_COLUMN, REPORT_KEY, offense_time().alias("time"))
        .filter("time IS NOT NULL")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        staged_version = events.stage_rows(
            with_time_slot(batch_df, "time", gap), APPEND, label
        )
        events_df = events.read_version(staged_version)
        if events.exists():
            events_df = union_all(
                [events_df, _find_adjacent_run_events(events_df, events, session_index)]
            )

        last_slot = F.max("slot").over(Window.partitionBy(_ADDRESS_COLUMN, "session"))
        slots_df = sessionize_slots(events_df, [_ADDRESS_COLUMN], "time", gap)
        updated_slots = checkpoint_with_metrics(
            slots_df.select(*_SLOT_ADDRESS_KEY, "session", last_slot.alias("last_slot"))
        )
        sessions_df = (
            lookup_join(events_df, updated_slots, _SLOT_ADDRESS_KEY)
            .groupBy(_ADDRESS_COLUMN, F.col("session").alias("slot"))
            .agg(
                F.min("time").alias("burst_start"),
                F.max("time").alias("burst_end"),
                F.count_distinct(REPORT_KEY).alias("n_reports"),
            )
        )
        # Every superseded burst starts in an updated slot, so those keys cover all stale rows.
        bursts_df = sessions_df.filter(F.col("n_reports") >= min_reports)
        run_concurrently(
            warehouse.spark,
            lambda: bursts.patch(bursts_df, updated_slots.rows, label),
            lambda: session_index.patch(updated_slots.rows, label=label),
        )
        events.publish(events.folded(staged_version))

    return start_foreach_batch(
        valid_df, warehouse.stream_checkpoint("bursts"), process_batch, events, interval
    )


def _find_adjacent_run_events(
    new_events_df: DataFrame, events: Table, session_index: Table
) -> DataFrame:
    """Return the stored events of all sessions that contain or adjoin a new event's slot."""
    adjacent_slots_df = new_events_df.selectExpr(
        "explode(sequence(slot - 1, slot + 1)) AS slot", _ADDRESS_COLUMN
    ).distinct()
    sessions_df = (
        session_index.read_keys(checkpoint_with_metrics(adjacent_slots_df))
        .drop("slot")
        .distinct()
    )
    affected_slots = checkpoint_with_metrics(
        sessions_df.selectExpr(
            "explode(sequence(session, last_slot)) AS slot", _ADDRESS_COLUMN
        )
    )
    return checkpoint(
        lookup_join(
            events.read_near(affected_slots.rows),
            affected_slots,
            _SLOT_ADDRESS_KEY,
            "left_semi",
        )
    )
