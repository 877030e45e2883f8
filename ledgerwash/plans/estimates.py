"""Low-cost approximations of the exact jobs, for checks that run on every load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwash.functions.text import folded_or_null
from ledgerwash.operators import sketches
from ledgerwash.operators.columns import has_changed, with_original
from ledgerwash.operators.missing import approx_mean_median_fill_values, fill_defaults
from ledgerwash.operators.outliers import approx_fences
from ledgerwash.plans.standardize import sale_month
from ledgerwash.purchases import PRICE_GROUP_KEYS, PURCHASE_ID
from ledgerwash.scratch import resolve_output_dir
from ledgerwash.sources.tables import (
    read_export,
    read_marketplace,
    read_snapshots,
    write_table,
)

COUNTED_NAMES = ("cliente", "produto", "vendedor", "cep")
KEY_COLUMNS = (PURCHASE_ID, *COUNTED_NAMES, "cidade")

# Values with a frequency of at least 1% should be reported, and those below 0.5% should not.
# Using the midpoint as the threshold allows for sketch error in both directions.
DOMINANT_SHARE = 0.0075


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price quartiles and outlier fences of every product and brand."""
    fences_df = approx_fences(
        read_marketplace(spark, data_dir), PRICE_GROUP_KEYS, "valor"
    )
    return fences_df.withColumnRenamed("known", "prices")


def approx_impute_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices and fees with the midpoint of the mean and approximate median."""
    amount_columns = ("valor", "frete")
    lines = read_marketplace(spark, data_dir, *amount_columns)
    imputed_df = fill_defaults(
        with_original(lines, *amount_columns),
        approx_mean_median_fill_values(lines, amount_columns),
    )
    imputed_flags = (
        has_changed(name).alias(f"{name}_filled") for name in amount_columns
    )
    return imputed_df.select("entry_id", *amount_columns, *imputed_flags)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct purchases, customers, products, sellers and postal codes by month."""
    lines = read_export(spark, data_dir).withColumn("sale_month", sale_month())
    value_exprs = {name: folded_or_null(col(name)) for name in COUNTED_NAMES}
    value_exprs[PURCHASE_ID] = col(PURCHASE_ID)
    return sketches.approx_distinct_profile(
        lines, "sale_month", value_exprs, overall="all"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in key columns, such as placeholder IDs and best-selling products."""
    lines = read_export(spark, data_dir)
    return sketches.approx_frequent_values(lines, KEY_COLUMNS, DOMINANT_SHARE)


def approx_key_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch of each export's purchase IDs and compare the two sketches."""
    output_dir = resolve_output_dir(spark, output_dir)
    before_sketch, after_sketch = (
        write_table(
            sketches.build_key_sketch(lines, PURCHASE_ID), f"{output_dir}/keys_{side}"
        )
        for side, lines in zip(("before", "after"), read_snapshots(spark, data_dir))
    )
    return sketches.compare_key_sketches(before_sketch, after_sketch)
