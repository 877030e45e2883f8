"""Measure, validate and repair functional dependencies, such as "product determines brand"."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledgerwash.functions.columns import all_not_null, named
from ledgerwash.operators.columns import melt, union_all
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.modes import group_mode, with_mode
from ledgerwash.operators.quantiles import value_counts
from ledgerwash.scratch import Stored, checkpoint, stage, materialize

TIE_SEPARATOR = "|"


def find_conflicting_modes(df: DataFrame, determinant: str, dependent: str) -> Stored:
    """Return (``determinant``, mode) for groups with multiple distinct ``dependent`` values."""
    modes = group_mode(df, [determinant], dependent)
    return materialize(modes.where("candidates > 1").select(determinant, "mode"))


def repair_dependency(
    df: DataFrame,
    determinant: str,
    dependent: str,
    *,
    ignore_empty: bool = False,
    disputed: Stored | None = None,
) -> DataFrame:
    """Replace ``dependent`` with its mode among rows with the same ``determinant``.

    Rows with a null in either column are excluded from the mode and left unchanged. With
    ``ignore_empty``, so are rows with an empty string. To use precomputed modes, possibly from
    another DataFrame, pass the result of ``find_conflicting_modes`` as ``disputed``.
    """
    is_eligible = all_not_null([determinant, dependent])
    if ignore_empty:
        is_eligible = (named(determinant) != "") & (named(dependent) != "")
    disputed = disputed or find_conflicting_modes(
        df.where(is_eligible), determinant, dependent
    )
    repaired = coalesce(when(is_eligible, col("_mode")), named(dependent))
    return (
        with_mode(df, disputed, [determinant])
        .withColumn(dependent, repaired)
        .drop("_mode")
    )


def find_dependency_violations(
    df: DataFrame, determinant: str, dependent: str, *, list_ties: bool = False
) -> DataFrame:
    """Return the rows whose ``dependent`` is not a mode of their ``determinant`` group.

    All tied modes are accepted, and rows with a null in either column are ignored. The added column
    expected holds the smallest mode or, with ``list_ties``, all modes joined by "|".
    """
    non_null = df.where(all_not_null([determinant, dependent]))
    violations = find_minority_values(
        value_counts(non_null, [determinant], dependent), determinant, list_ties
    )
    if violations is None:
        return non_null.limit(0).withColumn(
            "expected", lit("") if list_ties else named(dependent)
        )
    violations = violations.select(
        determinant, col("value").alias(dependent), "expected"
    )
    return join_lookup(non_null, violations, [determinant, dependent], "inner")


def find_minority_values(
    counts: DataFrame, determinant: str, list_ties: bool = False
) -> DataFrame | None:
    """Return the ``value_counts`` rows below their group's maximum, or None if there are none.

    The added column expected holds the smallest mode or, with ``list_ties``, all tied modes.
    """
    counts = checkpoint(counts)
    conflicting_groups = materialize(
        counts.groupBy(determinant)
        .agg(F.max("weight").alias("top"), F.min("weight").alias("bottom"))
        .where("bottom < top")
    )
    if not conflicting_groups.rows:
        return None
    conflicts = join_lookup(counts, conflicting_groups, [determinant], "inner")
    tied_modes = array_join(sort_array(collect_list("value")), TIE_SEPARATOR)
    expected_values = (
        conflicts.where("weight = top")
        .groupBy(determinant)
        .agg((tied_modes if list_ties else F.min("value")).alias("expected"))
    )
    return join_lookup(
        conflicts.where("weight < top").drop("top"), expected_values, [determinant]
    )


def dependency_strength(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the strength of the functional dependency for each ordered pair of columns.

    entries_to_change counts the entries that a mode-based repair would rewrite, and strength is the
    fraction left unchanged. The input is scanned once, and each unordered pair is aggregated once.

    Each pair is aggregated in separate tasks, so task memory depends on partition size but not on
    the number of columns compared.
    """
    string_cols = (
        named(name).cast("string").alias(f"_{index}")
        for index, name in enumerate(columns)
    )
    staged = stage(df.select(*string_cols))
    pair_stats = (
        _count_bidirectional_violations(staged.select(a_alias, b_alias), a, b)
        for (a, a_alias), (b, b_alias) in combinations(zip(columns, staged.columns), 2)
    )
    strength = 1 - try_divide("entries_to_change", "entries")
    return union_all(pair_stats).withColumn("strength", strength)


def _count_bidirectional_violations(df: DataFrame, a: str, b: str) -> DataFrame:
    """Return violation counts for the dependencies a -> b and b -> a, one row per direction."""
    counts = df.toDF("a", "b").dropna().groupBy("a", "b").count()
    groups = (
        counts.select(posexplode(array("a", "b")).alias("side", "value"), "count")
        .groupBy("side", "value")
        .agg(F.sum("count").alias("members"), F.max("count").alias("majority"))
    )
    violation_count = col("members") - col("majority")

    def build_stats(side: int, determinant: str, dependent: str) -> Column:
        matches_side = col("side") == side
        return struct(
            lit(determinant).alias("determinant"),
            lit(dependent).alias("dependent"),
            zeroifnull(F.sum(when(matches_side, col("members")))).alias("entries"),
            count_if(matches_side).alias("group_count"),
            count_if(matches_side & (violation_count > 0)).alias("conflicting_groups"),
            zeroifnull(F.sum(when(matches_side, violation_count))).alias(
                "entries_to_change"
            ),
        )

    stats = array(build_stats(0, a, b), build_stats(1, b, a)).alias("both")
    return groups.agg(stats).select(inline("both"))


def find_group_conflicts(
    df: DataFrame, key: str, values: Mapping[str, Column]
) -> DataFrame:
    """Find groups with conflicting values in columns that should be constant within a group.

    Returns ``key``, column_name, distinct_values, majority and dissenting_lines. Nulls are ignored.
    """
    # Most rows in a group have identical values, so pre-aggregate before unpivoting.
    variants = df.groupBy(
        key, *(value.alias(name) for name, value in values.items())
    ).count()
    unpivoted = melt(variants, list(values), keep=[key, "count"])
    return (
        group_mode(unpivoted, [key, "column_name"], "value", weight="count")
        .where("candidates > 1")
        .selectExpr(
            key,
            "column_name",
            "candidates AS distinct_values",
            "mode AS majority",
            "voters - votes AS dissenting_lines",
        )
    )
