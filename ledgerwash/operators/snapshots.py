"""Compare two snapshots of a table. Keys need not be unique unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from ledgerwash.functions.columns import (
    all_not_null,
    first_matching_label,
    named,
    quoted,
)
from ledgerwash.operators.matrices import sparse_product
from ledgerwash.scratch import checkpoint

WHOLE_ROW = "*"


def shared_columns(before: DataFrame, after: DataFrame) -> list[str]:
    """Return the names of the columns present in both snapshots."""
    return [name for name in before.columns if name in after.columns]


def row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return both snapshots' row counts as a single row: rows_before and rows_after."""
    return _union_snapshots(before, after, []).agg(
        *_side_counts("rows_before", "rows_after")
    )


def key_diff(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys found in only one snapshot: ``key``, change and lines (row count)."""
    return find_unmatched_keys(counts_by_key(before, after, key)).toDF(
        key, "change", "lines"
    )


def counts_by_key(
    before: DataFrame, after: DataFrame, key: str, column: str | None = None
) -> DataFrame:
    """Count rows by non-null key and, optionally, ``column``. Returns key, [value,] old and new."""
    columns = {"key": key, "value": column} if column else {"key": key}
    snapshots = (
        df.select(*map(quoted, columns.values())).toDF(*columns)
        for df in (before, after)
    )
    combined = _union_snapshots(*snapshots, list(columns)).where(all_not_null(["key"]))
    return combined.groupBy(*columns).agg(*_side_counts("old", "new"))


def find_unmatched_keys(counts: DataFrame) -> DataFrame:
    """Find keys in only one snapshot, given ``counts_by_key``. Returns key, change and lines."""
    return (
        counts.groupBy("key")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .where("old = 0 OR new = 0")
        .selectExpr(
            "key", "IF(old = 0, 'added', 'removed') AS change", "old + new AS lines"
        )
    )


def null_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the shared columns whose null count changed, largest decrease first.

    Returns column_name, nulls_before, nulls_after, nulls_removed and ordinal.
    """
    columns = shared_columns(before, after)

    def count_nulls(df: DataFrame, output_column: str) -> DataFrame:
        null_counts = df.agg(
            *(count_if(isnull(quoted(name))).alias(name) for name in columns)
        )
        return null_counts.unpivot([], None, "column_name", output_column)

    counts = (
        count_nulls(before, "nulls_before")
        .unionByName(count_nulls(after, "nulls_after"), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("nulls_before").alias("nulls_before"),
            F.sum("nulls_after").alias("nulls_after"),
        )
        .withColumn("nulls_removed", col("nulls_before") - col("nulls_after"))
        .where("nulls_removed != 0")
    )
    # There is at most one row per column, so they can be ranked in a single array.
    ranked = sort_array(
        collect_list(struct((-col("nulls_removed")).alias("rank"), "*"))
    )
    return (
        counts.agg(ranked.alias("ranked"))
        .select(posexplode("ranked"))
        .select("col.*", (col("pos") + 1).alias("ordinal"))
        .drop("rank")
    )


def value_transitions(
    before: DataFrame, after: DataFrame, key: str, column: str
) -> DataFrame:
    """Count the before/after row pairs with the same key and different values: old, new and n.

    Each snapshot is pre-aggregated by key and value and the counts are multiplied, which avoids a
    join explosion on hot keys. Nulls are ignored.
    """
    return transitions_from_counts(
        checkpoint(counts_by_key(before, after, key, column))
    )


def transitions_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``value_transitions`` from materialized ``counts_by_key`` output."""
    old, new = (
        counts.selectExpr("key", "value AS label", f"{side} AS weight")
        .where("weight > 0")
        .dropna()
        for side in ("old", "new")
    )
    is_changed = col("row") != col("column")
    return sparse_product(old, new, ["key"], is_changed).toDF("old", "new", "n")


def cell_diff(before: DataFrame, after: DataFrame, row_id: str) -> DataFrame:
    """List every changed value between snapshots, joined on the unique, non-null ``row_id``.

    Returns ``row_id``, column_name, change, old_value and new_value. A value is "filled", "erased"
    or "edited". An unmatched row is reported once as "added" or "removed", with column_name "*".
    """
    columns = [name for name in shared_columns(before, after) if name != row_id]
    values = array(*(named(name).cast("string") for name in columns))
    old, new = col("_old"), col("_new")
    joined = before.select(row_id, values.alias("_old")).join(
        after.select(row_id, values.alias("_new")), row_id, "full"
    )
    # An unmatched row has no value pairs, so explode_outer emits a single null cell for it.
    changed_cells = F.filter(
        arrays_zip(lit(columns).alias("name"), old, new),
        lambda cell: ~cell["_old"].eqNullSafe(cell["_new"]),
    )
    change_conditions = [
        ("added", old.isNull()),
        ("removed", new.isNull()),
        ("filled", isnull("cell._old")),
        ("erased", isnull("cell._new")),
    ]
    return (
        joined.where(~old.eqNullSafe(new))
        .withColumn("cell", explode_outer(changed_cells))
        .select(
            row_id,
            coalesce("cell.name", lit(WHOLE_ROW)).alias("column_name"),
            first_matching_label(change_conditions, "edited").alias("change"),
            col("cell._old").alias("old_value"),
            col("cell._new").alias("new_value"),
        )
    )


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two sets of rows: change is "delete" if only in ``old``, "insert" if only in ``new``.

    A single aggregation finds both, whereas ``subtract`` would shuffle each table twice.
    """
    columns = [quoted(name) for name in old.columns]
    return (
        _union_snapshots(old, new, old.columns)
        .groupBy(*columns)
        .agg(*_side_counts("_old", "_new"))
        .where("_old = 0 OR _new = 0")
        .selectExpr("IF(_old = 0, 'insert', 'delete') AS change", *columns)
    )


def _union_snapshots(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    def tag_snapshot(df: DataFrame, is_after: bool) -> DataFrame:
        return df.select(*map(quoted, columns), lit(is_after).alias("_is_after"))

    return tag_snapshot(before, False).union(tag_snapshot(after, True))


def _side_counts(before_alias: str, after_alias: str) -> tuple[Column, Column]:
    is_after = col("_is_after")
    return count_if(~is_after).alias(before_alias), count_if(is_after).alias(
        after_alias
    )
