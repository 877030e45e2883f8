"""Audit reports on how cleaning affects lines, individual values and revenue.

These jobs use the classic profile unless stated otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, when

from ledgerwash.functions.columns import first_matching_label
from ledgerwash.functions.numbers import to_number
from ledgerwash.operators.columns import melt, create_label_rows, union_all
from ledgerwash.operators.lookup import prefiltered_inner_join
from ledgerwash.overlap import run_concurrently
from ledgerwash.plans.cleaning import Profile, clean, clean_by_both_profiles
from ledgerwash.plans.standardize import sale_month, with_amounts
from ledgerwash.purchases import AMOUNTS, PURCHASE_ID, TEXT_COLUMNS
from ledgerwash.scratch import resolve_output_dir
from ledgerwash.sources.tables import EXPORT, read_export, read_table, write_table

# Absolute tolerance for treating two amounts as equal.
AMOUNT_TOLERANCE = 1e-6

_CELL_FATES = ("unchanged", "rewritten", "filled", "lost")


def clean_sales_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each line dropped during cleaning, with the first applicable reason.

    The lines are also written with their raw values to a quarantine table, so they can be fixed
    at the source. Reruns overwrite the table.
    """
    dropped_df = clean(read_export(spark, data_dir)).dropped_lines()
    quarantine_df = prefiltered_inner_join(
        read_table(spark, data_dir, EXPORT), dropped_df, "line_id"
    )
    written_df = write_table(
        quarantine_df, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )
    return written_df.select("line_id", PURCHASE_ID, "reason", "duplicate_of")


def cleaning_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, rewritten, filled and lost values per column of the cleaned output.

    Amounts are compared numerically, so parsing "R$ 12,50" does not count as a change.
    """
    raw_df = read_export(spark, data_dir)
    joined_df = (
        with_amounts(raw_df)
        .alias("old")
        .join(clean(raw_df).traced_rows().alias("new"), "line_id")
    )
    changes_df = melt(
        joined_df, {name: _classify_cell_change(name) for name in TEXT_COLUMNS}
    )
    return (
        union_all([changes_df, create_label_rows(spark, "column_name", TEXT_COLUMNS)])
        .groupBy("column_name")
        .agg(
            *(count_if(col("value") == change).alias(change) for change in _CELL_FATES)
        )
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue across stated, duplicate, rejected and clean totals."""
    raw_df = read_export(spark, data_dir)
    result = clean(raw_df)
    stated_df = raw_df.select(
        "line_id",
        sale_month().alias("sale_month"),
        to_number(col("total")).alias("stated"),
    )
    clean_df = result.traced_rows().select("line_id", PURCHASE_ID, "total")
    is_rejected = isnotnull("reason")
    is_delivered = isnotnull("total")
    return (
        stated_df.join(result.rejected, "line_id", "left")
        .join(clean_df, "line_id", "left")
        .groupBy("sale_month")
        .agg(
            count("*").alias("raw_lines"),
            F.sum("stated").alias("stated_total"),
            F.sum(when(~is_rejected & ~is_delivered, col("stated"))).alias(
                "duplicate_total"
            ),
            F.sum(when(is_rejected, col("stated"))).alias("rejected_total"),
            count_if(is_delivered).alias("clean_lines"),
            count_distinct(PURCHASE_ID).alias("clean_purchases"),
            F.sum("total").alias("clean_total"),
        )
        .fillna(0)
    )


def profile_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line outcomes and revenue between the classic and corrected profiles.

    Returns one row per pair of outcomes ("delivered", "duplicate" or a rejection reason), with
    the line count, the count of delivered lines whose totals differ, and each profile's total.
    """
    raw_df = read_export(spark, data_dir)
    results = clean_by_both_profiles(raw_df)

    def get_outcomes(profile: Profile) -> DataFrame:
        result = results[profile]
        clean_df = result.traced_rows().selectExpr(
            "line_id", "'delivered' AS reason", "total"
        )
        outcomes_df = union_all([clean_df, result.rejected])
        return outcomes_df.toDF("line_id", f"{profile}_outcome", f"{profile}_total")

    classic_df, corrected_df = run_concurrently(
        spark,
        lambda: get_outcomes(Profile.CLASSIC),
        lambda: get_outcomes(Profile.CORRECTED),
    )
    return (
        raw_df.select("line_id")
        .join(classic_df, "line_id", "left")
        .join(corrected_df, "line_id", "left")
        .fillna("duplicate")
        .groupBy("classic_outcome", "corrected_outcome")
        .agg(
            count("*").alias("lines"),
            count_if(col("classic_total") != col("corrected_total")).alias(
                "changed_totals"
            ),
            F.sum("classic_total").alias("classic_total"),
            F.sum("corrected_total").alias("corrected_total"),
        )
        .fillna(0)
    )


def _classify_cell_change(column: str) -> Column:
    old = col(f"old.{column}")
    new = col(f"new.{column}")
    if column in AMOUNTS:
        is_changed = F.abs(old - new) > AMOUNT_TOLERANCE
    else:
        is_changed = old != new.cast("string")
    change_rules = [
        ("filled", old.isNull() & new.isNotNull()),
        ("lost", old.isNotNull() & new.isNull()),
        ("rewritten", is_changed),
    ]
    return first_matching_label(change_rules, "unchanged")
