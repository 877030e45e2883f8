"""Dropping and imputing missing values. NaN in numeric columns must already be replaced by null."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from ledgerwash.functions.columns import all_not_null, first_matching_label, named
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.modes import group_mode, with_mode
from ledgerwash.operators.quantiles import mean_and_median, medians, value_counts
from ledgerwash.operators.sketches import coalesce_for_sketching
from ledgerwash.overlap import run_concurrently
from ledgerwash.scratch import Stored, materialize

# Maximum rank error of an approximate median, as a fraction of the number of values.
MEDIAN_RANK_ERROR = 0.0001


def drop_null_rows(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop the rows that have a null in any required column."""
    return rows.where(all_not_null(required))


def fill_defaults(rows: DataFrame, defaults: Mapping[str, float | str]) -> DataFrame:
    """Replace nulls with a constant per column. Columns not in the schema are skipped."""
    existing_columns = (name for name in defaults if name in rows.columns)
    return rows.withColumns(
        {c: coalesce(named(c), lit(defaults[c])) for c in existing_columns}
    )


def handle_missing(
    rows: DataFrame, required: Sequence[str], defaults: Mapping[str, float | str]
) -> DataFrame:
    """Drop the rows that lack a required value, and fill the remaining nulls with defaults."""
    return fill_defaults(drop_null_rows(rows, required), defaults)


def mean_median_fills(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the midpoint of each column's mean and exact median, omitting all-null columns."""
    unpivoted = rows.unpivot([], list(columns), "column_name", "number")
    statistics = mean_and_median(
        value_counts(unpivoted, ["column_name"], "number"), ["column_name"]
    )
    return {
        row.column_name: (row.mean + row.median) / 2 for row in statistics.collect()
    }


def approx_mean_median_fill_values(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Like ``mean_median_fills``, with an approximate median: one scan and no shuffle of values."""
    accuracy = round(1 / MEDIAN_RANK_ERROR)
    midpoints = ((avg(c) + percentile_approx(c, 0.5, accuracy)) / 2 for c in columns)
    fill_values = coalesce_for_sketching(rows).agg(*midpoints).first()
    return {
        name: value for name, value in zip(columns, fill_values) if value is not None
    }


def impute_mean_median(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with the midpoint of its overall mean and median, unrounded."""
    return fill_defaults(rows, mean_median_fills(rows, columns))


def impute_group_median(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Fill nulls with their group's exact median. Values with a null key are set to null."""
    group_medians = medians(value_counts(rows, keys, column), keys)
    imputed = when(all_not_null(keys), coalesce(named(column), "_median"))
    return (
        join_lookup(
            rows, group_medians.select(*keys, col("median").alias("_median")), keys
        )
        .withColumn(column, imputed)
        .drop("_median")
    )


def fill_with_hierarchical_mode(
    rows: DataFrame, column: str, levels: Sequence[str], min_observations: int
) -> DataFrame:
    """Fill nulls with the mode of the first level that has enough observations.

    ``levels`` are string columns, most specific first. A level applies if the row's value for it
    is neither null nor empty and at least ``min_observations`` rows with that value have a
    non-null ``column``. The fallback is the midpoint of the overall mean and median. An added
    column, source, holds "given", the level's name or "overall".
    """

    def compute_level_modes(level: str) -> Stored:
        modes = group_mode(rows.where(named(level) != ""), [level], column)
        return materialize(
            modes.where(col("voters") >= min_observations).select(level, "mode")
        )

    midpoints, *lookups = run_concurrently(
        rows.sparkSession,
        partial(mean_median_fills, rows, [column]),
        *(partial(compute_level_modes, level) for level in levels),
    )
    # Only the rows with a missing value go through the joins.
    null_rows = rows.where(named(column).isNull())
    fill_columns = {level: f"_fill_{index}" for index, level in enumerate(levels)}
    for level, modes in zip(levels, lookups):
        null_rows = with_mode(null_rows, modes, [level], fill_columns[level])

    fallback = lit(midpoints.get(column))
    source = first_matching_label(
        ((level, isnotnull(name)) for level, name in fill_columns.items()), "overall"
    )
    imputed = null_rows.withColumns(
        {column: coalesce(*fill_columns.values(), fallback), "source": source}
    )
    non_null_rows = rows.where(named(column).isNotNull()).withColumn(
        "source", lit("given")
    )
    return non_null_rows.unionByName(imputed.drop(*fill_columns.values()))
