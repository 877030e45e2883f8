"""Order-dependent values (running totals, lags) for groups of any size.

A plain window sorts a whole group in one task. Here, a table that could contain an oversized group
is range partitioned into contiguous slices. The window runs within each slice, and one summary
row per group and slice propagates the result across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ledgerwash.scratch import checkpoint, materialize
from ledgerwash.settings import GROUP_ROWS, SHUFFLE_PARTITIONS

_SLICE = "_slice"
_SLICES_PER_PARTITION = 8


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weight: Column,
    totals: Mapping[str, Column] | None = None,
    progress: Column | None = None,
) -> DataFrame:
    """Add ``before``: the sum of ``weight`` over the group's preceding rows.

    Each entry of ``totals`` adds a column with that expression's sum over the whole group.
    Keys and weights must not be null, and ``order_by`` must be unique within a group.

    ``progress`` is an optional expression that increases uniformly from 0 to 1 along ``order_by``.
    If given, slices are derived from it, and ``df`` is read twice but not sampled or materialized.
    """
    totals = totals or {}
    if progress is None:
        sliced, is_split = _assign_slices(df, keys, order_by)
    else:
        num_slices = _SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.of(df.sparkSession)
        sliced = df.withColumn(_SLICE, floor(progress * num_slices))
        is_split = True
    if not is_split:
        return sliced.withColumns(
            _build_window_sums([*keys, _SLICE], order_by, weight, totals)
        ).drop(_SLICE)

    sum_inputs = {"_weight": weight, **totals}
    cross_slice_sums = _build_window_sums(
        keys, [_SLICE], col("_weight"), {name: col(name) for name in totals}
    )
    offsets = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*(F.sum(value).alias(name) for name, value in sum_inputs.items()))
        .withColumns(cross_slice_sums)
        .withColumnRenamed("before", "_offset")
    )
    return (
        sliced.withColumns(_build_window_sums([*keys, _SLICE], order_by, weight, {}))
        .join(offsets, [*keys, _SLICE])
        .withColumn("before", col("before") + col("_offset"))
        .drop(_SLICE, "_offset", "_weight")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_column: str,
) -> DataFrame:
    """Number each group's rows from 1, without gaps."""
    counted = with_running_total(df, keys, order_by, lit(1))
    return counted.withColumn(output_column, col("before") + 1).drop("before")


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_column: str,
) -> DataFrame:
    """Add the value of ``column`` from the group's previous row. ``column`` must not be null."""
    sliced, is_split = _assign_slices(df, keys, order_by)
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    lagged = sliced.withColumn(output_column, lag(column).over(slice_window))
    if not is_split:
        return lagged.drop(_SLICE)

    boundary_values = (
        sliced.groupBy(*keys, _SLICE)
        .agg(max_by(column, struct(*order_by)).alias("_carried"))
        .withColumn(
            "_carried", lag("_carried").over(Window.partitionBy(*keys).orderBy(_SLICE))
        )
    )
    return (
        lagged.join(boundary_values, [*keys, _SLICE])
        .withColumn(output_column, coalesce(output_column, "_carried"))
        .drop(_SLICE, "_carried")
    )


def with_increasing_id(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add unique ids that increase with ``order_by``. Materialize them before relying on them."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_column, monotonically_increasing_id())


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> tuple[DataFrame, bool]:
    """Return ``df`` with slice ids added, and whether it was large enough to be split."""
    materialized = materialize(df.withColumn(_SLICE, lit(0)))
    if materialized.rows <= GROUP_ROWS.of(df.sparkSession):
        return materialized.frame, False
    # Range boundaries are sampled, so slice ids must be checkpointed before they are reused.
    partitioned = materialized.frame.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned.withColumn(_SLICE, spark_partition_id())), True


def _build_window_sums(
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weight: Column,
    totals: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "before": F.sum(weight).over(running_window) - weight,
        **{name: F.sum(value).over(full_window) for name, value in totals.items()},
    }
