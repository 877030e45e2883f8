"""Measure drift in column distributions between consecutive periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from ledgerwash.functions.columns import named
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.ordering import with_running_total
from ledgerwash.scratch import checkpoint, materialize

_SERIES_KEYS = ["period", "column_name"]


def measure_period_drift(
    df: DataFrame, period: str, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> DataFrame:
    """Compare each column's distribution of non-null values with that of the previous period.

    ``period`` holds consecutive integers. Rows with a null period are ignored, and both periods
    must have rows. Returns period, column_name, lines, lines_before, known, known_before and
    distance: the Kolmogorov-Smirnov statistic for ``numeric_cols``, and the total variation
    distance for ``string_cols``. The distance is null if either period has only nulls.

    Rows are aggregated to value counts in one pass. Proportions are compared as integers over a
    common denominator, so the result is exact and independent of partitioning.
    """
    counts = checkpoint(_paired_counts(df, period, numeric_cols, string_cols))
    has_value = isnotnull("number") | isnotnull("text")
    totals = materialize(
        counts.groupBy(*_SERIES_KEYS)
        .agg(
            F.sum("now").alias("lines"),
            F.sum("then").alias("lines_before"),
            F.sum(col("now") * has_value.cast("int")).alias("known"),
            F.sum(col("then") * has_value.cast("int")).alias("known_before"),
        )
        .where("lines > 0 AND lines_before > 0")
    )
    n_current, n_previous = (
        col(name).cast("decimal(18)") for name in ("known", "known_before")
    )
    diff = (col("now") * n_previous - col("then") * n_current).alias("gap")
    diffs = join_lookup(counts, totals, _SERIES_KEYS, "inner").select(
        *_SERIES_KEYS, "number", "text", diff
    )

    string_groups = diffs.where(isnotnull("text")).groupBy(*_SERIES_KEYS)
    cdf_diffs = with_running_total(
        diffs.where(isnotnull("number")), _SERIES_KEYS, ["number"], col("gap")
    )
    numerators = string_groups.agg(
        (F.sum(F.abs("gap")).cast("double") / 2).alias("moved")
    ).union(cdf_diffs.groupBy(*_SERIES_KEYS).agg(F.max(F.abs("before")).cast("double")))
    distance = try_divide("moved", (n_current * n_previous).cast("double"))
    return (
        totals.frame.join(numerators, _SERIES_KEYS, "left")
        .withColumn("distance", distance)
        .drop("moved")
    )


def _paired_counts(
    df: DataFrame, period: str, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> DataFrame:
    """Count each column's values in the current period (now) and the previous period (then)."""
    structs = [struct(lit(name), named(name), lit(None)) for name in numeric_cols]
    structs += [struct(lit(name), lit(None), named(name)) for name in string_cols]
    typed_structs = (
        c.cast("struct<column_name: string, number: double, text: string>")
        for c in structs
    )
    value_keys = ("column_name", "number", "text")
    return (
        df.select(named(period).alias("period"), inline(array(*typed_structs)))
        .groupBy("period", *value_keys)
        # Counting the period excludes nulls without a filter that would evaluate it a second time.
        .agg(count("period").alias("count"))
        .withColumn("lag", explode(lit([0, 1])))
        .groupBy((col("period") + col("lag")).alias("period"), *value_keys)
        .agg(expr("sum(count * (1 - lag)) AS now"), expr("sum(count * lag) AS then"))
    )
