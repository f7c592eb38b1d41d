"""Ranks, running totals, lags and leads within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.joins import join_null_safe
from tillwright.session import checkpoint, shuffle_partitions

Columns = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_by: Columns,
    order_by: Columns,
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column`.

    For `n` up to 1,000, Spark applies the group limit in each map task before the shuffle,
    so a skewed group shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {n}")


def first_per_group(df: DataFrame, group_by: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def scan_in_order(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Columns,
    *,
    totals: Mapping[str, Column | str] | None = None,
    previous: Mapping[str, Column | str] | None = None,
    following: Mapping[str, Column | str] | None = None,
    many_groups: bool = False,
) -> DataFrame:
    """Compute running sums, lags and leads per group without moving a whole group to one task.

    If `group_by` is empty, the whole table is one group. Each mapping is keyed by output column
    name. `totals` sums a non-null value up to and including the current row; `previous` and
    `following` take the lag and lead of a value within the group.

    Rows are range-partitioned into evenly sized, consecutive blocks, and windows run within
    each block. Values carried across block boundaries are derived from per-block aggregates.
    The blocks are checkpointed because range boundaries are resampled on every evaluation.
    With `many_groups`, an extra scan of the blocks avoids shuffling a subtotal for every group.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    helper_columns = {
        "_block": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    if not group_by:
        helper_columns["_whole_table"], group_by = F.lit(True), ["_whole_table"]
    blocks_df = checkpoint(sorted_df.withColumns(helper_columns))
    partition_keys = ["_block", *group_by]
    window = Window.partitionBy(*partition_keys).orderBy("_row")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def shift_with_carry(shift_fn, name: str, value: Column | str) -> Column:
        at_boundary = shift_fn("_row").over(window).isNull()
        return F.when(at_boundary, F.col(_carry_column_name(name))).otherwise(
            shift_fn(value).over(window)
        )

    window_columns = {
        **{
            name: F.sum(value).over(running_window)
            + F.coalesce(_carry_column_name(name), F.lit(0))
            for name, value in totals.items()
        },
        **{
            name: shift_with_carry(F.lag, name, value)
            for name, value in previous.items()
        },
        **{
            name: shift_with_carry(F.lead, name, value)
            for name, value in following.items()
        },
    }
    # Only a block's first and last groups can cross a boundary, so the broadcast holds at most
    # two rows per partition.
    candidates_df = _boundary_groups(blocks_df, group_by) if many_groups else blocks_df
    carries_df = F.broadcast(
        _boundary_carries(candidates_df, group_by, totals, previous, following)
    )
    partitioned_df = blocks_df.repartitionById(
        shuffle_partitions(df.sparkSession), "_block"
    )
    return join_null_safe(partitioned_df, carries_df, partition_keys, "left").select(
        *df.columns, *(column.alias(name) for name, column in window_columns.items())
    )


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _boundary_groups(blocks_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the rows in the first and last groups of each block."""
    key = F.struct(*group_by)
    bounds_df = blocks_df.groupBy("_block").agg(
        F.min(key).alias("_lowest"), F.max(key).alias("_highest")
    )
    is_boundary_group = (key == F.col("_lowest")) | (key == F.col("_highest"))
    return blocks_df.join(F.broadcast(bounds_df), "_block").filter(is_boundary_group)


def _boundary_carries(
    blocks_df: DataFrame,
    group_by: Sequence[str],
    totals: Mapping,
    previous: Mapping,
    following: Mapping,
) -> DataFrame:
    """Compute the sum offsets, lags and leads carried into each block of a multi-block group."""
    block_aggregates_df = blocks_df.groupBy("_block", *group_by).agg(
        *(
            F.sum(value).alias(_carry_column_name(name))
            for name, value in totals.items()
        ),
        *(
            F.max_by(value, "_row").alias(_carry_column_name(name))
            for name, value in previous.items()
        ),
        *(
            F.min_by(value, "_row").alias(_carry_column_name(name))
            for name, value in following.items()
        ),
    )
    window = Window.partitionBy(*group_by).orderBy("_block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    adjacent_block = F.coalesce(
        F.lag("_block").over(window), F.lead("_block").over(window)
    )
    return block_aggregates_df.select(
        "_block",
        *group_by,
        adjacent_block.alias("_other_block"),
        *(
            F.sum(carry).over(preceding_window).alias(carry)
            for carry in map(_carry_column_name, totals)
        ),
        *(
            F.lag(carry).over(window).alias(carry)
            for carry in map(_carry_column_name, previous)
        ),
        *(
            F.lead(carry).over(window).alias(carry)
            for carry in map(_carry_column_name, following)
        ),
    ).filter("_other_block IS NOT NULL")
