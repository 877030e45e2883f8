"""Standardize spellings with a table of synonym rules, and propose rules from co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from ledgerwash.functions.columns import named
from ledgerwash.functions.text import trim
from ledgerwash.operators.columns import melt
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.matrices import sparse_product
from ledgerwash.scratch import stage, materialize

MIN_TOGETHER = 3

_FIELD_AND_GROUP = ["field_name", "group"]
_FIELD_AND_SPELLING = ["field_name", "spelling"]
# Groups with more distinct spellings than this are only expanded into pairs when necessary.
_WIDE_GROUP = 32


def get_active_rules(rules: DataFrame) -> DataFrame:
    """Return each spelling's latest rule with a preferred value: field_name, spelling, preferred."""
    grouped = rules.where(isnotnull("preferred")).groupBy(*_FIELD_AND_SPELLING)
    return grouped.agg(max_by("preferred", "rule_id").alias("preferred"))


def apply_rules(rows: DataFrame, rules: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace values with their preferred spelling, and count each row's matches in ``replaced``.

    ``rules`` has rule_id, field_name, spelling and preferred. A rule matches on the trimmed value
    of the column it names. The highest rule_id takes precedence, undecided rules (null preferred)
    are ignored, and replacements are not applied recursively. Unmatched values are left unchanged.
    """
    relevant_rules = get_active_rules(rules.where(col("field_name").isin(*columns)))
    rule_lookup = materialize(
        relevant_rules.toDF("field_name", "_spelling", "_preferred")
    )
    rows = rows.withColumn("replaced", lit(0))
    for column in columns:
        column_rules = rule_lookup.where(col("field_name") == column).select(
            "_spelling", "_preferred"
        )
        with_spelling = rows.withColumn("_spelling", trim(named(column)))
        joined = join_lookup(with_spelling, column_rules, ["_spelling"])
        rows = joined.withColumns(
            {
                column: coalesce("_preferred", named(column)),
                "replaced": col("replaced") + isnotnull("_preferred").cast("int"),
            }
        ).drop("_spelling", "_preferred")
    return rows


def propose_rules(
    rows: DataFrame, key: str, columns: Sequence[str], min_support: int = MIN_TOGETHER
) -> DataFrame:
    """Find spellings that usually co-occur with a more frequent one in rows that share a ``key``.

    A spelling is a trimmed, non-null, non-empty value. A group is a non-null key with at least two
    rows that have a spelling. Returns field_name, spelling, preferred, groups (number of groups
    containing the spelling) and together (number containing both). Among spellings found in more
    groups, the preferred one co-occurs most often; ties are broken by highest frequency, then by
    sort order. It must co-occur in at least ``min_support`` of the spelling's groups, and in more
    than half of them. Proposals are not resolved transitively.
    """
    group_spellings = _get_group_spellings(rows, key, columns)
    required_support = greatest(expr("groups DIV 2 + 1"), lit(min_support))
    # Defer a spelling's wide groups if they can't reach the required support alone, since all its
    # candidates must then appear in its other groups. A skewed placeholder key that contains every
    # spelling is then checked against only those few candidates.
    spelling_stats = (
        group_spellings.groupBy(*_FIELD_AND_SPELLING)
        .agg(count("*").alias("groups"), count_if("is_wide").alias("wide"))
        .withColumn(
            "put_off", when(col("wide") < required_support, col("wide")).otherwise(0)
        )
        .withColumn("needed", required_support)
    )
    label = struct(*_FIELD_AND_SPELLING, "groups", "needed", "put_off").alias("label")
    entries = join_lookup(
        group_spellings,
        spelling_stats.where("groups >= needed"),
        _FIELD_AND_SPELLING,
        "inner",
    )
    entries = stage(
        entries.select(*_FIELD_AND_GROUP, "is_wide", label, lit(1).alias("weight"))
    )
    is_deferred = expr("is_wide AND label.put_off > 0")
    is_less_frequent = col("row.groups") < col("column.groups")
    cooccurrences = sparse_product(
        entries.where(~is_deferred), entries, _FIELD_AND_GROUP, is_less_frequent
    )
    candidates = materialize(cooccurrences.where("weight + row.put_off >= row.needed"))

    deferred_entries = entries.where(is_deferred).select(
        "group", col("label").alias("row")
    )
    wide_entries = entries.where("is_wide").select(
        "group", col("label").alias("column"), "weight"
    )
    deferred_matches = join_lookup(
        deferred_entries, candidates.select("row", "column"), ["row"], "inner"
    ).join(wide_entries, ["group", "column"])
    sort_key = struct(-col("together"), -col("column.groups"), col("column.spelling"))
    return (
        candidates.frame.unionByName(deferred_matches.drop("group"))
        .groupBy("row", "column")
        .agg(F.sum("weight").alias("together"))
        .where("together >= row.needed")
        .groupBy("row")
        .agg(
            F.min(sort_key)["spelling"].alias("preferred"),
            F.max("together").alias("together"),
        )
        .select("row.field_name", "row.spelling", "preferred", "row.groups", "together")
    )


def classify_proposals(proposals: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a verdict: "known" if the active rule agrees, "conflict" if not, "new" if none exists."""
    active_rules = get_active_rules(rules).withColumnRenamed("preferred", "_ruled")
    matches_rule = col("_ruled") == col("preferred")
    verdict = (
        when(matches_rule, "known").when(~matches_rule, "conflict").otherwise("new")
    )
    joined = join_lookup(proposals, active_rules, _FIELD_AND_SPELLING)
    return joined.withColumn("verdict", verdict).drop("_ruled")


def _get_group_spellings(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return distinct (field_name, group, spelling) rows with each group's is_wide flag."""
    keyed = rows.where(named(key).isNotNull()).withColumn("_group", named(key))
    cells = melt(keyed, {name: trim(named(name)) for name in columns}, keep=["_group"])
    counts = (
        cells.groupBy(*cells.columns)
        .count()
        .toDF("group", *_FIELD_AND_SPELLING, "count")
    )
    counts = stage(counts).where("spelling != ''")
    groups = (
        counts.groupBy(*_FIELD_AND_GROUP)
        .agg((count("*") > _WIDE_GROUP).alias("is_wide"), F.sum("count").alias("lines"))
        .where("lines >= 2")
    )
    return stage(
        join_lookup(
            counts.drop("count"), groups.drop("lines"), _FIELD_AND_GROUP, "inner"
        )
    )
