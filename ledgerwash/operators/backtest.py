"""Backtest imputation rules with leave-one-out validation on the non-null values.

Rules are not refitted per row. Removing one value shifts a median by at most one position and can
only change a mode to the runner-up, so a few statistics per group give every prediction exactly.

Each ``guess_by`` function returns one row per distinct value in a group: value, weight (its row
count) and guess, which is null where the rule can't make a prediction.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct, try_divide, when
from pyspark.sql.types import NumericType

from ledgerwash.functions.columns import all_not_null, named
from ledgerwash.operators.columns import create_label_rows, union_all
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.quantiles import medians, median_bounds, value_counts
from ledgerwash.scratch import checkpoint

# Maximum absolute error for a numeric prediction to count as correct.
TOLERANCE = 1e-6


def guess_by_median(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Predict each value as the exact leave-one-out median of its group."""
    stats = _counts_with_middle_values(rows, keys, column)
    return stats.select("value", "weight", _leave_one_out_median().alias("guess"))


def guess_by_mean_median(rows: DataFrame, column: str) -> DataFrame:
    """Predict each value as the average of the global leave-one-out mean and median."""
    stats = _counts_with_middle_values(
        rows.select(named(column), lit(0).alias("_all")), ["_all"], column
    )
    mean = col("mean") + try_divide(col("mean") - col("value"), col("known") - 1)
    return stats.select(
        "value", "weight", (mean / 2 + _leave_one_out_median() / 2).alias("guess")
    )


def guess_by_mode(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Predict each value as its group's leave-one-out mode, breaking ties by smallest value."""
    value = col("value")
    counts = _non_null_value_counts(rows, keys, column)

    def sort_key(frequency: Column) -> Column:
        return when(frequency > 0, struct((-frequency).alias("rank"), value))

    for rank_col, is_eligible in (
        ("winner", lit(True)),
        ("second", value != col("winner.value")),
    ):
        groups = counts.where(all_not_null(keys) & is_eligible).groupBy(*keys)
        counts = join_lookup(
            counts, groups.agg(F.min(sort_key(col("weight"))).alias(rank_col)), keys
        )
    adjusted_mode = least(sort_key(col("weight") - 1), "second")
    prediction = when(value == col("winner.value"), adjusted_mode).otherwise(
        col("winner")
    )
    return counts.select("value", "weight", prediction["value"].alias("guess"))


def score_predictions(trials: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of metrics per trial: trial, known, guessed, hits, mean_error, median_error.

    Errors are absolute and cover only non-null predictions. They are null for non-numeric values.
    """
    evaluated_dfs = [
        _evaluate_exact_matches(df).withColumn("trial", lit(name))
        for name, df in trials.items()
    ]
    placeholders = create_label_rows(evaluated_dfs[0].sparkSession, "trial", trials)
    results = checkpoint(union_all([*evaluated_dfs, placeholders]))

    def count_where(condition: str) -> Column:
        return F.sum(when(expr(condition), col("weight")).otherwise(0))

    totals = results.groupBy("trial").agg(
        count_where("weight > 0").alias("known"),
        count_where("is_hit IS NOT NULL").alias("guessed"),
        count_where("is_hit").alias("hits"),
        try_divide(F.sum(expr("error * weight")), count_where("error >= 0")).alias(
            "mean_error"
        ),
    )
    median_errors = medians(
        value_counts(results, ["trial"], "error", "weight").dropna(), ["trial"]
    )
    return join_lookup(
        totals, median_errors.selectExpr("trial", "median AS median_error"), ["trial"]
    )


def _evaluate_exact_matches(df: DataFrame) -> DataFrame:
    actual, predicted = col("value"), col("guess")
    if isinstance(df.schema["value"].dataType, NumericType):
        error = F.abs(actual - predicted)
        return df.select(
            "weight", (error <= TOLERANCE).alias("is_hit"), error.alias("error")
        )
    return df.selectExpr(
        "weight", "value = guess AS is_hit", "CAST(NULL AS DOUBLE) AS error"
    )


def _non_null_value_counts(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Count values like ``value_counts``, but exclude null values and keep null keys."""
    groups = rows.where(named(column).isNotNull()).groupBy(
        *keys, named(column).alias("value")
    )
    return checkpoint(groups.agg(count("*").alias("weight")))


def _counts_with_middle_values(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    counts = _non_null_value_counts(rows, keys, column)
    return join_lookup(
        counts, median_bounds(counts.where(all_not_null(keys)), keys), keys
    )


def _leave_one_out_median() -> Column:
    """Return the median without one occurrence of the value, which shifts later values down one rank."""

    def value_after_removal(pair: Column) -> Column:
        return when(pair[0] < col("value"), pair[0]).otherwise(pair[1])

    return when(
        col("known") > 1,
        value_after_removal(col("lower")) / 2 + value_after_removal(col("upper")) / 2,
    )
