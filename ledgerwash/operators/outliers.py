"""Outlier detection using Tukey's fences: 1.5 interquartile ranges beyond a group's quartiles."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    when,
)

from ledgerwash.functions.columns import all_not_null, first_matching_label, named
from ledgerwash.functions.dates import month_number
from ledgerwash.functions.numbers import round_money
from ledgerwash.operators.columns import union_all
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.quantiles import quartiles, value_counts
from ledgerwash.operators.sketches import coalesce_for_sketching
from ledgerwash.scratch import Stored, materialize
from ledgerwash.settings import GROUP_ROWS

IQR_MULTIPLIER = 1.5

# A value this close to a fence counts as on it, so rounding error never makes it an outlier.
FENCE_TOLERANCE = 1e-6

# Maximum rank error of an approximate quartile, as a fraction of its group's values.
QUARTILE_RANK_ERROR = 0.001

# Reason codes that ``impute_and_flag_prices`` assigns to invalid rows.
NO_GROUP = "no_group"
NO_PRICE = "no_price"
OUTLIER = "outlier"


def iqr_fences(q1: str = "q1", q3: str = "q3") -> tuple[Column, Column]:
    """Compute the lower and upper fences from the quartile columns."""
    margin = (col(q3) - col(q1)) * IQR_MULTIPLIER
    return col(q1) - margin, col(q3) + margin


def is_outlier(value: Column, q1: str = "q1", q3: str = "q3") -> Column:
    """Return whether ``value`` lies outside the ``iqr_fences``."""
    lower, upper = iqr_fences(q1, q3)
    return (value < lower - FENCE_TOLERANCE) | (value > upper + FENCE_TOLERANCE)


def iqr_filter(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep the rows within their group's fences, adding its quartiles as q1 and q3.

    Rows with a null key or value are dropped.
    """
    bounds = quartiles(value_counts(df, keys, column), keys).select(*keys, "q1", "q3")
    return join_lookup(df, bounds, keys, "inner").where(~is_outlier(named(column)))


def compute_price_statistics(df: DataFrame, keys: Sequence[str], column: str) -> Stored:
    """Compute each group's median, and its quartiles q1 and q3 after median imputation."""
    return materialize(quartiles(value_counts(df, keys, column), keys, fill_nulls=True))


def impute_and_flag_prices(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    reason_column: str,
    statistics: Stored | None = None,
    row_id: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Impute missing prices with the group median, flag invalid rows, and round prices to cents.

    No row is dropped. The added ``reason_column`` is null for a valid row, otherwise ``NO_GROUP``
    (a null key), ``NO_PRICE`` (the group has no price) or ``OUTLIER``. Imputed prices count towards
    the quartiles, unless ``statistics`` comes from ``compute_price_statistics`` on another dataset.
    ``extra_columns`` lists further columns of ``statistics`` to add in the same join.
    """
    statistics = statistics or compute_price_statistics(df, keys, column)
    temp_columns = ("_median", "_q1", "_q3")
    lookup = statistics.select(
        *keys, *extra_columns, *(col(name[1:]).alias(name) for name in temp_columns)
    )
    checks = [
        (NO_GROUP, ~all_not_null(keys)),
        (NO_PRICE, isnull("_median")),
        (OUTLIER, is_outlier(named(column), "_q1", "_q3")),
    ]
    price = round_money(coalesce(named(column), "_median"))
    joined = join_lookup(df, lookup, keys, row_id=row_id)
    return joined.withColumns(
        {column: price, reason_column: first_matching_label(checks)}
    ).drop(*temp_columns)


def clean_prices(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Apply ``impute_and_flag_prices`` and keep only the valid rows."""
    return (
        impute_and_flag_prices(df, keys, column, "_fault")
        .where(isnull("_fault"))
        .drop("_fault")
    )


def approx_fences(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Estimate each group's quartiles from a sketch, and count its outliers exactly.

    Returns ``keys``, known, q1, median, q3, lower_fence, upper_fence and outliers.
    """
    non_null_rows = df.where(all_not_null([*keys, column])).select(*keys, column)
    quartile_names = ("q1", "median", "q3")
    sketch = percentile_approx(
        column, [0.25, 0.5, 0.75], round(1 / QUARTILE_RANK_ERROR)
    )
    quartile_exprs = (
        sketch[index].alias(name) for index, name in enumerate(quartile_names)
    )
    estimates = (
        coalesce_for_sketching(non_null_rows).groupBy(*keys).agg(*quartile_exprs)
    )
    lower, upper = iqr_fences()
    return (
        join_lookup(non_null_rows, estimates, keys, "inner")
        .groupBy(*keys, *quartile_names)
        .agg(
            F.count("*").alias("known"),
            count_if(is_outlier(named(column))).alias("outliers"),
        )
        .withColumns({"lower_fence": lower, "upper_fence": upper})
        .select(
            *keys, "known", *quartile_names, "lower_fence", "upper_fence", "outliers"
        )
    )


def find_trailing_outliers(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    date_column: str,
    lookback_months: int,
    min_history: int,
) -> DataFrame:
    """Find the rows outside the fences computed from their group's preceding calendar months.

    Adds history (the number of values in the lookback window), q1, q3 and side ("low" or "high").
    Rows with fewer than ``min_history`` such values are skipped.
    """
    period_keys = [*keys, "_month"]
    dated = df.where(all_not_null([column, date_column])).withColumn(
        "_month", month_number(named(date_column))
    )
    # Replicate each month's value counts, not its rows, to the months whose lookback includes it.
    later_months = sequence(col("_month") + 1, col("_month") + lookback_months)
    lookback_counts = value_counts(dated, period_keys, column).withColumn(
        "_month", explode(later_months)
    )
    bounds = (
        quartiles(
            value_counts(lookback_counts, period_keys, "value", "weight"), period_keys
        )
        .where(col("known") >= min_history)
        .select(*period_keys, col("known").alias("history"), "q1", "q3")
    )
    return (
        join_lookup(dated, bounds, period_keys, "inner")
        .where(is_outlier(named(column)))
        .withColumn("side", when(named(column) < col("q1"), "low").otherwise("high"))
        .drop("_month")
    )


def flag_outliers_iteratively(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Flag outliers by repeating the IQR filter on each group until it finds no more.

    Returns the rows without a null key or value. The added ``output_column`` holds the 1-based
    pass that flagged the row, or null if the row is not an outlier.

    A group with few enough distinct values runs all its passes within one task. Larger groups
    are processed in successive distributed passes.
    """
    non_null_rows = df.where(all_not_null([*keys, column]))
    counts = materialize(value_counts(non_null_rows, keys, column))
    max_group_rows = GROUP_ROWS.of(df.sparkSession)
    small_group_counts = counts.frame
    large_group_outliers = []
    if counts.rows > max_group_rows:
        sizes = counts.frame.groupBy(*keys).count()
        large_groups = materialize(
            sizes.where(col("count") > max_group_rows).select(*keys)
        )
        if large_groups.rows:
            small_group_counts = join_lookup(
                counts.frame, large_groups, keys, "left_anti"
            )
            large_group_outliers = _find_outliers_distributed(
                join_lookup(counts.frame, large_groups, keys, "left_semi"), keys
            )
    outliers = union_all(
        [_find_outliers_local(small_group_counts, keys), *large_group_outliers]
    )
    return join_lookup(
        non_null_rows, outliers.toDF(*keys, column, output_column), [*keys, column]
    )


def _find_outliers_distributed(
    counts: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame of (``keys``, value, pass) for each pass that finds outliers."""
    outliers_by_pass = []
    while True:
        bounds = quartiles(counts, keys).select(*keys, "q1", "q3")
        outlier_flag = is_outlier(col("value")).alias("falls")
        flagged = materialize(
            join_lookup(counts, bounds, keys).select(
                *keys, "value", "weight", outlier_flag
            ),
            fallen=count_if("falls"),
        )
        if not flagged.metrics["fallen"]:
            return outliers_by_pass
        outliers = flagged.frame.where("falls")
        outliers_by_pass.append(
            outliers.select(
                *keys, "value", lit(len(outliers_by_pass) + 1).alias("pass")
            )
        )
        inliers = flagged.frame.where("NOT falls").drop("falls")
        counts = join_lookup(
            inliers, outliers.select(*keys).distinct(), keys, "left_semi"
        )


def _find_outliers_local(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (``keys``, value, pass) for the outliers in groups small enough for one task."""
    entries = sort_array(collect_list(struct("value", "weight")))
    passes = arrow_udf(_compute_outlier_passes_by_group, "array<int>")(
        "value", "weight"
    )
    return (
        counts.groupBy(*keys)
        .agg(entries["value"].alias("value"), entries["weight"].alias("weight"))
        .withColumn("pass", passes)
        .select(*keys, inline(arrays_zip("value", "pass")))
        .where(col("pass") > 0)
    )


def _compute_outlier_passes_by_group(values: pa.Array, weights: pa.Array) -> pa.Array:
    groups = zip(
        values.to_numpy(zero_copy_only=False), weights.to_numpy(zero_copy_only=False)
    )
    return pa.array(
        [_compute_outlier_passes(*group) for group in groups], pa.list_(pa.int32())
    )


def _compute_outlier_passes(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Given sorted distinct values, return the pass that flags each one, or 0 for inliers."""
    passes = np.zeros(len(values), np.int32)
    for pass_number in count(1):
        cumulative_weights = np.cumsum(weights * (passes == 0))
        positions = (cumulative_weights[-1] - 1) * np.array([0.25, 0.75])
        below = values[
            np.searchsorted(cumulative_weights, np.floor(positions), side="right")
        ]
        above = values[
            np.searchsorted(cumulative_weights, np.ceil(positions), side="right")
        ]
        q1, q3 = below + (above - below) * (positions % 1)
        margin = (q3 - q1) * IQR_MULTIPLIER
        lower_fence = q1 - margin - FENCE_TOLERANCE
        upper_fence = q3 + margin + FENCE_TOLERANCE
        outlier_mask = (passes == 0) & ((values < lower_fence) | (values > upper_fence))
        if not outlier_mask.any():
            break
        passes[outlier_mask] = pass_number
    return passes
