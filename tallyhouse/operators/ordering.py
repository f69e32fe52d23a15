"""Window functions for groups too large for one task.

A standard window processes each group in a single task. This module first partitions the sorted
rows into blocks. The window runs within each block, and a second, small window over one summary row
per block carries values across block boundaries. The result is identical to a standard window's.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.money import fill_zero
from tallyhouse.storage import materialize

_BLOCK_COLUMN = "_block"
_SEQUENCE_BLOCK_BITS = 16


def _unbounded_preceding_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _unbounded_preceding_frame(window, Window.unboundedFollowing)


class BlockFunction(NamedTuple):
    """A window function evaluated in three phases.

    ``summarize(sort_key)`` aggregates a group's rows within one block.
    ``carry(summary, block_window)`` computes the value carried over from the group's other blocks.
    ``finish(carry, row_window)`` computes each row's result; its ``carry`` argument is null for a
    group contained in a single block.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(expression: str) -> BlockFunction:
    """Sum a non-null expression over the group's rows up to and including the current row."""
    total = F.sum(F.expr(expression))
    return BlockFunction(
        lambda sort_key: total,
        lambda summary, block_window: F.sum(summary).over(
            _unbounded_preceding_frame(block_window, -1)
        ),
        lambda carry, row_window: total.over(_unbounded_preceding_frame(row_window, 0))
        + F.coalesce(carry, F.lit(0)),
    )


def running_max(expression: str) -> BlockFunction:
    """Compute the group's maximum up to and including the current row, ignoring nulls."""
    max_value = F.max(F.expr(expression))
    return BlockFunction(
        lambda sort_key: max_value,
        lambda summary, block_window: F.max(summary).over(
            _unbounded_preceding_frame(block_window, -1)
        ),
        lambda carry, row_window: F.greatest(
            max_value.over(_unbounded_preceding_frame(row_window, 0)), carry
        ),
    )


def group_sum(expression: str) -> BlockFunction:
    """Sum a non-null expression over the whole group."""
    total = F.sum(F.expr(expression))
    return BlockFunction(
        lambda sort_key: total,
        lambda summary, block_window: F.sum(summary).over(
            _unbounded_frame(block_window)
        ),
        lambda carry, row_window: F.coalesce(
            carry, total.over(_unbounded_frame(row_window))
        ),
    )


def block_lag(expression: str) -> BlockFunction:
    """Evaluate a non-null expression on the previous row; null for the group's first row."""
    value = F.expr(expression)
    return BlockFunction(
        lambda sort_key: F.max_by(value, sort_key),
        lambda summary, block_window: F.lag(summary).over(block_window),
        lambda carry, row_window: F.coalesce(F.lag(value).over(row_window), carry),
    )


def block_lead(expression: str) -> BlockFunction:
    """Evaluate a non-null expression on the next row; null for the group's last row."""
    value = F.expr(expression)
    return BlockFunction(
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, block_window: F.lead(summary).over(block_window),
        lambda carry, row_window: F.coalesce(F.lead(value).over(row_window), carry),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, ascending by ``order_by`` and split into similarly sized blocks.

    ``order_by`` must be unique within a group. Without ``keys``, Spark warns about a
    single-partition window, but that window holds only one row per block.
    """

    blocks: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition rows into blocks, materialized because bounds are randomly sampled."""
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        return cls(
            materialize(
                partitioned_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
            ),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN)

    def where(self, condition: str) -> OrderedGroups:
        return replace(self, blocks=self.blocks.where(condition))

    def with_columns(self, **functions: BlockFunction) -> OrderedGroups:
        """Add one column per function."""
        partition_keys = [_BLOCK_COLUMN, *self.keys]
        row_window = Window.partitionBy(*partition_keys).orderBy(*self.order_by)
        block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        sort_key = F.struct(*self.order_by)

        summaries = self.blocks.groupBy(*partition_keys).agg(
            *[
                function.summarize(sort_key).alias(name)
                for name, function in functions.items()
            ]
        )
        carry_columns = [
            f.carry(F.col(name), block_window).alias(name)
            for name, f in functions.items()
        ]
        multi_block_groups = summaries.select(
            F.struct(*partition_keys).alias("_part"),
            F.struct(*carry_columns).alias("_carried"),
            F.count("*").over(_unbounded_frame(block_window)).alias("_n_blocks"),
        ).where("_n_blocks > 1")

        # Only a block's first and last groups can cross its boundaries, so this broadcast has at
        # most two rows per shuffle partition.
        join_condition = F.struct(*partition_keys) == F.col("_part")
        joined_df = self.blocks.join(
            F.broadcast(multi_block_groups), join_condition, "left"
        )
        result_columns = {
            name: function.finish(F.col(f"_carried.{name}"), row_window)
            for name, function in functions.items()
        }
        return replace(
            self,
            blocks=joined_df.withColumns(result_columns).drop(
                *multi_block_groups.columns
            ),
        )


def number_in_sequence(df: DataFrame, key: str, sequence: str, name: str) -> DataFrame:
    """Add a 1-based row number per non-null key, ordered by a unique integer ``sequence``.

    Fixed-width ranges of a unique sequence form blocks of bounded size, so no sampling or
    materialization is needed.
    """
    blocks = df.withColumn(_BLOCK_COLUMN, F.shiftright(sequence, _SEQUENCE_BLOCK_BITS))
    preceding_count = F.sum("count").over(
        _unbounded_preceding_frame(Window.partitionBy(key).orderBy(_BLOCK_COLUMN), -1)
    )
    offsets = (
        blocks.groupBy(key, _BLOCK_COLUMN)
        .count()
        .select(key, _BLOCK_COLUMN, preceding_count.alias("_offset"))
        .where("_offset IS NOT NULL")
    )
    row_number = F.row_number().over(
        Window.partitionBy(key, _BLOCK_COLUMN).orderBy(sequence)
    )
    return blocks.join(offsets, [key, _BLOCK_COLUMN], "left").select(
        *df.columns, (row_number + fill_zero("_offset")).alias(name)
    )
