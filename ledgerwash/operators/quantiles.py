"""Exact medians and quartiles, computed without holding a group in memory.

Spark's ``percentile`` collects all of a group's distinct values in one buffer. Here, rows are first
reduced to counts per distinct value, a distributed running total assigns each value its position,
and an ordinary aggregation selects the values at the target positions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    try_sum,
    when,
)

from ledgerwash.functions.columns import all_not_null, named
from ledgerwash.operators.ordering import with_running_total


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Aggregate rows to (``keys``, value, weight), excluding rows with a null key.

    Each row counts once, unless ``weight`` names a column of frequency weights.
    """
    return (
        df.where(all_not_null(keys))
        .groupBy(*keys, named(column).alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("weight"))
    )


def quartiles(
    counts: DataFrame, keys: Sequence[str], *, fill_nulls: bool = False
) -> DataFrame:
    """Compute (``keys``, known, median, q1, q3) from ``value_counts``, omitting all-null groups.

    Quartiles are linearly interpolated at position p(n - 1). With ``fill_nulls`` they are computed
    as if every null had been imputed with the median. The imputed values would all sort to the
    middle, so this only shifts positions and needs no second pass.
    """
    non_null_count = col("known")
    null_count = col("missing")
    median = _median()

    def imputed_value_at(position: Column) -> Column:
        middle = floor(non_null_count / 2)
        original_position = when(position < middle, position).when(
            position >= middle + null_count, position - null_count
        )
        return coalesce(_value_at(original_position), median)

    size, value_at = (
        (non_null_count + null_count, imputed_value_at)
        if fill_nulls
        else (non_null_count, _value_at)
    )
    return (
        _with_positions(counts, keys)
        .groupBy(*keys, "known", "missing")
        .agg(
            median.alias("median"),
            _quantile(0.25, size, value_at).alias("q1"),
            _quantile(0.75, size, value_at).alias("q3"),
        )
        .drop("missing")
    )


def medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute (``keys``, known, median) from ``value_counts``, omitting all-null groups."""
    return (
        _with_positions(counts, keys)
        .groupBy(*keys, "known")
        .agg(_median().alias("median"))
    )


def mean_and_median(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute (``keys``, known, mean, median) from ``value_counts``, omitting all-null groups."""
    groups = _with_positions(counts, keys).groupBy(*keys, "known")
    return groups.agg(_mean().alias("mean"), _median().alias("median"))


def median_bounds(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute (``keys``, known, mean, lower, upper) from ``value_counts``, omitting all-null groups.

    A leave-one-out median lies between two positions. lower and upper each hold the value at one
    of those positions in the full group, followed by the next value.
    """
    middle = (col("known") - 2) / 2
    positions = {"lower": floor(middle), "upper": ceil(middle)}
    pairs = (
        array(_value_at(pos), _value_at(pos + 1)).alias(name)
        for name, pos in positions.items()
    )
    return (
        _with_positions(counts, keys)
        .groupBy(*keys, "known")
        .agg(_mean().alias("mean"), *pairs)
    )


def _mean() -> Column:
    weighted = col("value") * col("weight")
    # Floating-point sums depend on summation order, and the last bit can shift a result by a cent
    # downstream. Decimal sums are deterministic; doubles are the fallback on overflow.
    weighted_decimal = weighted.try_cast("decimal(38, 18)")
    exact_sum = when(
        count(weighted_decimal) == count(weighted),
        try_sum(weighted_decimal).cast("double"),
    )
    return coalesce(exact_sum, F.sum(weighted)) / col("known")


def _with_positions(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-null value with its first position and its group's non-null and null counts."""
    non_null_weight = when(col("value").isNotNull(), col("weight")).otherwise(0)
    totals = {"known": non_null_weight, "missing": col("weight") - non_null_weight}
    return with_running_total(counts, keys, ["value"], non_null_weight, totals).where(
        "value IS NOT NULL"
    )


def _value_at(position: Column) -> Column:
    """Build an aggregate that selects the value at a 0-based position in the sorted group."""
    return F.max(when(col("before") <= position, col("value")))


def _median() -> Column:
    middle = (col("known") - 1) / 2
    return _value_at(floor(middle)) / 2 + _value_at(ceil(middle)) / 2


def _quantile(
    probability: float, size: Column, value_at: Callable[[Column], Column]
) -> Column:
    position = (size - 1) * probability
    below = value_at(floor(position))
    above = value_at(ceil(position))
    return below + (above - below) * (position - floor(position))
