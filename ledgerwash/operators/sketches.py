"""Approximate aggregations using mergeable, bounded-size sketches. Each scans its input once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from ledgerwash.functions.columns import quoted

# Base-2 logarithms of the sketch sizes. They give standard errors of about 0.8% and 0.4%.
HLL_LOG_BUCKETS = 14
THETA_LOG_ENTRIES = 16

# With this many counters, a frequent-items sketch's error is below 0.04% of the total count.
TRACKED_ITEMS = 10_000

_MAX_PARTIAL_SKETCHES = 10_000


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of input partitions without a shuffle.

    Each task builds a partial sketch per group, and a single task merges them. That merge would
    become a bottleneck on a very large table with a million input splits.
    """
    return df.coalesce(_MAX_PARTIAL_SKETCHES)


def approx_distinct_profile(
    df: DataFrame, group: str, columns: Mapping[str, Column], overall: str
) -> DataFrame:
    """Estimate the non-null distinct count of several string columns per group.

    Returns ``group``, column_name, lines (exact) and distinct_estimate. The per-group sketches are
    also merged into a grand total group labelled ``overall``.
    """

    def summarize_column(name: str) -> Column:
        sketch = hll_sketch_agg(name, HLL_LOG_BUCKETS)
        return struct(count(name).alias("lines"), sketch.alias("sketch")).alias(name)

    return (
        coalesce_for_sketching(df)
        .select(group, *(column.alias(name) for name, column in columns.items()))
        .groupBy(group)
        .agg(*map(summarize_column, columns))
        .unpivot(group, list(columns), "column_name", "summary")
        .where("summary.lines > 0")
        .withColumn(group, explode(array(group, lit(overall))))
        .groupBy(group, "column_name")
        .agg(
            F.sum("summary.lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("summary.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values estimated to make up at least ``min_share`` of a column's non-null values.

    Returns column_name, spelling, lines_estimate and column_lines (exact).
    """
    # Leave room for null, which the sketch counts as a value, and for overestimates.
    max_items = min(TRACKED_ITEMS, int(2 / min_share))

    def summarize_column(name: str) -> Column:
        cast_expr = f"CAST({quoted(name)} AS STRING)"
        top_k = expr(f"approx_top_k({cast_expr}, {max_items}, {TRACKED_ITEMS})")
        return struct(count(quoted(name)).alias("lines"), top_k.alias("top")).alias(
            name
        )

    return (
        coalesce_for_sketching(df)
        .agg(*map(summarize_column, columns))
        .unpivot([], None, "column_name", "summary")
        .select("column_name", inline("summary.top"), "summary.lines")
        .toDF("column_name", "spelling", "lines_estimate", "column_lines")
        .where(isnotnull("spelling"))
        .where(col("lines_estimate") >= col("column_lines") * min_share)
    )


def build_key_sketch(df: DataFrame, key: str) -> DataFrame:
    """Build a theta sketch of the non-null keys, as a single row of at most about 1 MB."""
    return coalesce_for_sketching(df).agg(
        theta_sketch_agg(key, THETA_LOG_ENTRIES).alias("sketch")
    )


def compare_key_sketches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the key sets of two ``build_key_sketch`` results, as (measure, estimate) rows."""
    combined = before.toDF("old").unionByName(
        after.toDF("new"), allowMissingColumns=True
    )
    old, new = F.max("old"), F.max("new")
    sketches = {
        "before": old,
        "after": new,
        "common": theta_intersection(old, new),
        "removed": theta_difference(old, new),
        "added": theta_difference(new, old),
    }
    estimates = (
        theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    )
    return combined.agg(*estimates).unpivot([], None, "measure", "estimate")
