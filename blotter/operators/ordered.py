"""Running aggregates over ordered groups of any size.

A window function sends a whole group to one task, so a plain window is used only when all groups
are small. Otherwise rows are range-partitioned by the group and order columns, which splits large
groups into consecutive blocks. Windows then run per block, and the few groups that span a block
boundary are corrected with partial aggregates from their other blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.skew import group_size_upper_bound
from blotter.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
    get_task_row_limit,
)

_BLOCK_COLUMN = "_block"
_GLOBAL_GROUP_COLUMN = "_one_group"


@dataclass(frozen=True)
class _RunningAggregate:
    """The sum or nearest non-null of `value` over the rows preceding or following each row."""

    value: Column
    is_sum: bool = False
    looks_ahead: bool = False

    def over(self, partition_keys: Sequence[str], order: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*map(F.desc if self.looks_ahead else F.asc, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.is_sum:
            return F.coalesce(F.sum(self.value).over(window), F.lit(0))
        return F.last(self.value, ignorenulls=True).over(window)

    def summary(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate that a block carries over to the next block."""
        if self.is_sum:
            return F.sum(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def combine(self, block_value: Column, carry: Column) -> Column:
        if self.is_sum:
            return block_value + F.coalesce(carry, F.lit(0))
        return F.coalesce(block_value, carry)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, ascending with nulls first."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Prepare `df` for `scan`. If `keys` is empty, all rows form a single group.

        Rows that tie on `order` stay in the same partition, so ties must be few.
        """
        if not keys:
            df = df.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(True))
            keys = [_GLOBAL_GROUP_COLUMN]
        checkpointed = checkpoint_with_metrics(df, largest=group_size_upper_bound(keys))
        if checkpointed.metrics["largest"] <= get_task_row_limit(df.sparkSession):
            return cls(checkpointed.rows, keys, order)
        n_blocks = get_shuffle_partitions(df.sparkSession)
        partitioned = checkpointed.rows.repartitionByRange(n_blocks, *keys, *order)
        # Range bounds are sampled, so checkpoint to keep them stable across later reads.
        blocks = checkpoint(
            partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
        return cls(blocks.repartitionById(n_blocks, _BLOCK_COLUMN), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN, _GLOBAL_GROUP_COLUMN)

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a `transform` that filters rows or adds columns, preserving the partitioning."""
        return replace(self, blocks=transform(self.blocks))

    def scan(
        self,
        *,
        sum_before: Mapping[str, Column] | None = None,
        last_before: Mapping[str, Column] | None = None,
        first_after: Mapping[str, Column] | None = None,
    ) -> "OrderedGroups":
        """Add named running aggregates over each row's group, excluding the current row.

        `sum_before` sums the preceding rows, starting from 0. `last_before` and `first_after` take
        the nearest non-null value from the preceding and following rows respectively.
        """
        aggregates = {
            **{
                name: _RunningAggregate(c, is_sum=True)
                for name, c in (sum_before or {}).items()
            },
            **{name: _RunningAggregate(c) for name, c in (last_before or {}).items()},
            **{
                name: _RunningAggregate(c, looks_ahead=True)
                for name, c in (first_after or {}).items()
            },
        }
        is_split = _BLOCK_COLUMN in self.blocks.columns
        partition_keys = [_BLOCK_COLUMN, *self.keys] if is_split else self.keys
        result = self.blocks.withColumns(
            {
                name: agg.over(partition_keys, self.order)
                for name, agg in aggregates.items()
            }
        )
        if is_split:
            # Safe to broadcast: at most two carry rows per shuffle partition, whatever the data size.
            carries = F.broadcast(self._carries(aggregates))
            combined = {
                name: agg.combine(F.col(name), F.col(f"_carried.{name}"))
                for name, agg in aggregates.items()
            }
            result = result.join(
                carries, F.struct(*partition_keys) == F.col("_part"), "left"
            )
            result = result.withColumns(combined).drop("_part", "_carried")
        return replace(self, blocks=result)

    def _carries(self, aggregates: Mapping[str, _RunningAggregate]) -> DataFrame:
        """Compute carry-in values for each block's first and last group; no others span blocks."""
        partials = self.blocks.groupBy(_BLOCK_COLUMN, *self.keys).agg(
            *(agg.summary(self.order).alias(name) for name, agg in aggregates.items())
        )
        row_struct = F.struct(*partials.columns)
        group_key = F.struct(*self.keys)
        first = F.min_by(row_struct, group_key)
        last = F.max_by(row_struct, group_key)
        first_and_last = F.when(F.count("*") == 1, F.array(first)).otherwise(
            F.array(first, last)
        )
        boundary_groups = (
            partials.groupBy(_BLOCK_COLUMN)
            .agg(first_and_last.alias("ends"))
            .select(F.inline("ends"))
        )
        carry_columns = (
            replace(agg, value=F.col(name)).over(self.keys, [_BLOCK_COLUMN]).alias(name)
            for name, agg in aggregates.items()
        )
        return boundary_groups.select(
            F.struct(_BLOCK_COLUMN, *self.keys).alias("_part"),
            F.struct(*carry_columns).alias("_carried"),
        )
