"""Exact profiles of string columns.

Each profile scans the table once, counts the distinct values of all columns in one shuffle, and
runs its string operations on those distinct values rather than on every row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    lower,
    min_by,
    when,
)

from ledgerwash.functions.text import layout_pattern, trim
from ledgerwash.operators.canonical import build_vocabulary
from ledgerwash.operators.columns import ColumnRule, melt, create_label_rows, union_all
from ledgerwash.operators.modes import most_frequent
from ledgerwash.operators.ordering import with_row_number
from ledgerwash.operators.quantiles import value_counts


def value_dictionary(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """List each column's distinct non-null values, numbered in order of first appearance.

    Returns column_name, name, lines, first_seen (the minimum of ``order_by``) and ordinal.
    """
    values = _distinct_values(df, columns, order_by)
    return with_row_number(values, ["column_name"], ["first_seen"], "ordinal")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: null, blank, padded and distinct counts, max length and mode."""
    counts = value_counts(melt(df, columns), ["column_name"], "value")
    placeholders = create_label_rows(df.sparkSession, "column_name", columns)
    value = col("value")
    trimmed = col("trimmed")
    weight = col("weight")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, weight)), lit(0))

    return (
        union_all([counts, placeholders])
        .withColumn("trimmed", trim(value))
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_values"),
            count_rows_where(trimmed == "").alias("blank_values"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias(
                "padded_values"
            ),
            count(value).alias("distinct_values"),
            count_distinct(lower(trimmed)).alias("distinct_folded"),
            F.max(length(value)).alias("max_length"),
            most_frequent("value", "weight").alias("top_value"),
            F.max(when(value.isNotNull(), weight)).alias("top_lines"),
        )
    )


def format_patterns(
    df: DataFrame, parsers: Mapping[str, ColumnRule], order_by: str
) -> DataFrame:
    """Count the rows and parse failures for each format pattern in each column.

    Returns column_name, pattern, lines, unreadable and example (the first value by ``order_by``).
    """
    value = col("name")
    is_unparseable = coalesce(
        *(
            when(col("column_name") == column, parse(value).isNull())
            for column, parse in parsers.items()
        )
    )
    return (
        _distinct_values(df, list(parsers), order_by)
        .withColumns({"pattern": layout_pattern(value), "is_lost": is_unparseable})
        .groupBy("column_name", "pattern")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(when(col("is_lost"), col("lines")).otherwise(0)).alias("unreadable"),
            min_by(value, "first_seen").alias("example"),
        )
    )


def _distinct_values(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    return build_vocabulary(
        melt(df, columns, keep=[order_by]), "value", order_by, ["column_name"]
    )
