"""Helpers for referencing columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all the named columns are non-null."""
    return reduce(and_, (named(name).isNotNull() for name in names))


def first_matching_label(
    conditions: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    labels = [when(condition, label) for label, condition in conditions]
    return coalesce(*labels, lit(default))
