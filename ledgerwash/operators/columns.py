"""Schema, column and reshaping operators. None of them triggers a shuffle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from ledgerwash.functions.columns import named, quoted
from ledgerwash.functions.numbers import finite, to_number
from ledgerwash.functions.text import trim

ColumnRule = Callable[[Column], Column]


class InputError(ValueError):
    """Raised when a job's input is invalid, for example when a required column is missing."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``InputError`` if any of the given columns is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"The input lacks required columns: {', '.join(missing)}")


def has_columns(df: DataFrame, *columns: str) -> bool:
    """Return whether the DataFrame has all the given columns."""
    return set(columns) <= set(df.columns)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def apply_to(df: DataFrame, rule: ColumnRule, columns: Iterable[str]) -> DataFrame:
    """Apply ``rule`` to each of the given columns, skipping any that are missing."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: rule(named(name)) for name in columns if name in existing_cols}
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from every string column."""
    return apply_to(df, trim, text_columns(df))


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], parse: ColumnRule = to_number
) -> DataFrame:
    """Convert columns to finite doubles, using ``parse`` for strings and a cast for other types."""
    string_cols = set(text_columns(df))
    parsed = apply_to(df, parse, (name for name in columns if name in string_cols))
    non_string_cols = (name for name in columns if name not in string_cols)
    return apply_to(parsed, lambda value: finite(value.cast("double")), non_string_cols)


def enforce_schema(
    df: DataFrame,
    numbers: Sequence[str],
    texts: Sequence[str],
    null_text: str | None = None,
) -> DataFrame:
    """Cast ``numbers`` to doubles and ``texts`` to trimmed strings (``null_text`` if null)."""

    def to_trimmed_string(value: Column) -> Column:
        return coalesce(trim(value.cast("string")), lit(null_text))

    return apply_to(coerce_numeric(df, numbers), to_trimmed_string, texts)


def upper_headers(df: DataFrame) -> DataFrame:
    """Upper-case every column name."""
    return df.toDF(*(name.upper() for name in df.columns))


def with_original(df: DataFrame, *columns: str) -> DataFrame:
    """Snapshot the given columns in an ``_original`` struct for use by ``has_changed``."""
    return df.withColumn("_original", struct(*columns))


def has_changed(column: str) -> Column:
    """Check whether a column differs from its ``with_original`` snapshot (null-safe)."""
    return ~col(column).eqNullSafe(col(f"_original.{column}"))


def melt(
    df: DataFrame,
    values: Sequence[str] | Mapping[str, Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns into (``keep``, column_name, value) rows to process them in a single pass.

    ``values`` lists column names or maps names to expressions. Values are cast to string.
    """
    if not isinstance(values, Mapping):
        values = {name: named(name) for name in values}
    wide = df.select(
        *keep, *(value.cast("string").alias(name) for name, value in values.items())
    )
    return wide.unpivot(
        list(keep), [quoted(name) for name in values], "column_name", "value"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_label_rows(
    spark: SparkSession, column: str, labels: Iterable[object]
) -> DataFrame:
    """Create one placeholder row per label. Union them before aggregating to keep empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(column)
    )
