"""Build a change report: a compact table of the differences between two snapshots."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import astuple
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from ledgerwash.functions.columns import named
from ledgerwash.operators.columns import InputError, create_label_rows, union_all
from ledgerwash.operators.dependencies import find_minority_values
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.quantiles import value_counts
from ledgerwash.operators.snapshots import transitions_from_counts, find_unmatched_keys
from ledgerwash.operators.summaries import (
    VIOLATIONS_SAMPLE_SIZE,
    ColumnRoles,
    Summary,
    summarize,
)
from ledgerwash.overlap import run_concurrently
from ledgerwash.scratch import checkpoint, materialize

SECTIONS = (
    "columns",
    "rows",
    "keys",
    "removed_sample",
    "nulls",
    "status",
    "brands",
    "brand_sample",
)

REMOVED_KEYS_SAMPLE_SIZE = 10

# Timestamp column added when a report is written.
GENERATED_AT = "generated_at"

_REPORT_COLUMNS = ("section", "item", "detail", "expected", "n", GENERATED_AT)


def change_report(
    before: DataFrame,
    after: DataFrame,
    key: str,
    *,
    status: str = "status",
    product: str = "produto",
    brand: str = "marca",
    order: str = "line_id",
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compare any two tables. Returns section, item, detail, expected, ``key`` and n.

    ============== ===============================================================================
    rows           item is "before" or "after"; n is the row count.
    keys           item is "added" or "removed"; n is the distinct key count.
    removed_sample The smallest removed keys.
    nulls          item is a shared column; n is its null count before minus after. Omitted if 0.
    status         item is the old status, detail the new; n counts row pairs with the same key.
    brands         n counts ``after`` rows whose brand is not among their product's most frequent.
    brand_sample   The first of those rows by ``order``: item is the product and detail the brand.
    ============== ===============================================================================

    Sections whose input columns are missing are omitted, and unused fields are null. If the key's
    name collides with a report column, it is prefixed in the output (e.g. n becomes key_n).
    ``labels`` optionally maps column names to display names.
    """
    roles = ColumnRoles(key, status, product, brand, order)
    unused_columns = (set(before.columns) ^ set(after.columns)) - set(astuple(roles))
    summaries = (summarize(df.drop(*unused_columns), roles) for df in (before, after))
    return compare_summaries(*summaries, labels)


def compare_summaries(
    before: Summary, after: Summary, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the ``change_report`` for two snapshots from their summaries."""
    if before.roles != after.roles:
        raise InputError(
            f"Summaries by {before.roles} and by {after.roles} can't be compared."
        )
    builders = [partial(_count_sections, before, after, labels or {})]
    if "keys" in before.tables and "keys" in after.tables:
        builders.append(
            partial(_key_sections, before.tables["keys"], after.tables["keys"])
        )
    if "brands" in after.tables:
        builders.append(
            partial(_brand_sections, after.tables["brands"], after.tables["examples"])
        )

    steps = (partial(_materialize_sections, builder) for builder in builders)
    report = union_all(run_concurrently(after.tables["totals"].sparkSession, *steps))
    key = after.roles.key
    key_type = {**before.columns, **after.columns}.get(key, "string")
    types = {
        "item": "string",
        "detail": "string",
        "expected": "string",
        "key": key_type,
    }
    missing_columns = {
        c: lit(None).cast(dtype)
        for c, dtype in types.items()
        if c not in report.columns
    }
    full_report = report.withColumns(missing_columns).select("section", *types, "n")
    return full_report.withColumnRenamed(
        "key", f"key_{key}" if key.lower() in _REPORT_COLUMNS else key
    )


def with_column_changes(
    report: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Append the "columns" section: item is the column name, detail is "removed" or "added"."""
    sections = [report]
    for change, df, other_df in (("removed", before, after), ("added", after, before)):
        if names := [name for name in df.columns if name not in other_df.columns]:
            items = create_label_rows(report.sparkSession, "item", names)
            sections.append(
                _build_section("columns", items, item="item", detail=lit(change))
            )
    return union_all(sections)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a report by section, with the largest counts first."""
    section_order = array_position(lit(list(SECTIONS)), col("section"))
    return report.orderBy(section_order, desc("n"), *map(named, report.columns[1:]))


def _materialize_sections(
    build_sections: Callable[[], Iterator[DataFrame]],
) -> DataFrame:
    return checkpoint(union_all(build_sections()))


def _count_sections(
    before: Summary, after: Summary, labels: Mapping[str, str]
) -> Iterator[DataFrame]:
    shared = [name for name in before.columns if name in after.columns]
    items = lit(["before", "after", *(labels.get(name, name) for name in shared)])

    def explode_counts(summary: Summary, rows: list[Column], sign: int) -> DataFrame:
        indices = lit(list(map(list(summary.columns).index, shared))).cast("array<int>")
        null_counts = transform(indices, lambda index: sign * get("nulls", index))
        exploded = posexplode(concat(array(*rows), null_counts)).alias("place", "n")
        return summary.tables["totals"].select(exploded)

    row_counts = [col("rows"), lit(0)]
    combined = explode_counts(before, row_counts, 1).union(
        explode_counts(after, row_counts[::-1], -1)
    )
    section = when(col("place") < len(row_counts), "rows").otherwise("nulls")
    totals = (
        combined.groupBy("place")
        .agg(section, items[col("place")], F.sum("n"))
        .drop("place")
    )
    yield totals.toDF("section", "item", "n").where("section = 'rows' OR n != 0")


def _key_sections(before: DataFrame, after: DataFrame) -> Iterator[DataFrame]:
    shared = [name for name in before.drop("rows").columns if name in after.columns]
    combined = before.selectExpr(*shared, "rows AS old", "0 AS new").union(
        after.selectExpr(*shared, "0", "rows")
    )
    counts = combined.groupBy(*shared).agg(
        *(F.sum(side).alias(side) for side in ("old", "new"))
    )
    counts = checkpoint(counts.withColumnRenamed("status", "value"))
    changes = find_unmatched_keys(counts)
    count_exprs = (
        count_if(col("change") == kind).alias(kind) for kind in ("added", "removed")
    )
    yield _build_section(
        "keys",
        changes.agg(*count_exprs).unpivot([], None, "item", "n"),
        item="item",
        n="n",
    )
    removed_sample = (
        changes.where("change = 'removed'")
        .orderBy("key")
        .limit(REMOVED_KEYS_SAMPLE_SIZE)
    )
    yield _build_section("removed_sample", removed_sample, key="key")
    if "value" in counts.columns:
        transitions = transitions_from_counts(counts)
        yield _build_section(
            "status",
            transitions,
            item=_as_string("old"),
            detail=_as_string("new"),
            n="n",
        )


def _brand_sections(brands: DataFrame, examples: DataFrame) -> Iterator[DataFrame]:
    minority_values = find_minority_values(
        value_counts(brands, ["product"], "brand", "rows"), "product"
    )
    if minority_values is None:
        zero_count = create_label_rows(brands.sparkSession, "n", [0])
        yield _build_section("brands", zero_count, item=lit("violations"), n="n")
        return
    minority_brands = materialize(minority_values.withColumnRenamed("value", "brand"))
    yield _build_section(
        "brands", minority_brands.frame, item=lit("violations"), n=F.sum("weight")
    )
    fields = {
        "item": _as_string("product"),
        "detail": _as_string("brand"),
        "expected": _as_string("expected"),
    }
    if "key" in examples.columns:
        fields["key"] = "key"
    violations = join_lookup(examples, minority_brands, ["product", "brand"], "inner")
    sample = violations.orderBy(*map(named, examples.columns)).limit(
        VIOLATIONS_SAMPLE_SIZE
    )
    yield _build_section("brand_sample", sample, **fields)


def _build_section(
    section: str, rows: DataFrame, /, **fields: Column | str
) -> DataFrame:
    return rows.select(lit(section), *fields.values()).toDF("section", *fields)


def _as_string(column: str) -> Column:
    return named(column).cast("string")
