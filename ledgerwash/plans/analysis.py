"""Analytics tables derived from the cleaned or standardized lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    forall,
    isnotnull,
    isnull,
    struct,
    when,
)

from ledgerwash.functions.dates import month_number
from ledgerwash.operators.drift import measure_period_drift
from ledgerwash.operators.modes import group_mode
from ledgerwash.plans.cleaning import clean
from ledgerwash.plans.standardize import standardize
from ledgerwash.purchases import AMOUNTS, DEFAULTS, NULL_TEXT, PURCHASE_ID
from ledgerwash.scratch import resolve_output_dir, stage
from ledgerwash.sources.tables import read_export, write_table

WATCHED_TEXTS = (
    "produto",
    "marca",
    "status",
    "pagamento",
    "vendedor",
    "cidade",
    "estado",
)

# Attributes with a single value per purchase, mapped to their columns.
PURCHASE_FACTS = {
    "customer": ("cliente",),
    "stage": ("status",),
    "payment": ("pagamento",),
    "address": ("cep", "cidade", "estado"),
}
# Sentinel strings that represent missing values in cleaned lines.
PLACEHOLDERS = ("", NULL_TEXT, DEFAULTS["cep"])


def consolidate_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the export and write a table with one row per purchase."""
    lines = stage(clean(read_export(spark, data_dir)).clean_rows())
    return write_table(
        aggregate_purchases(lines), f"{resolve_output_dir(spark, output_dir)}/purchases"
    )


def aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines by purchase, keeping the earliest date and its earliest time.

    Each attribute in ``PURCHASE_FACTS`` takes the mode of its non-missing values, with ties broken
    by the smallest value. ``disputed`` flags purchases with conflicting values for any attribute.
    An address counts as missing if any of its parts is missing.
    """
    time_key = when(isnotnull("data"), struct("data", isnull("hora"), "hora"))
    sum_columns = ("quantidade", "frete", "total")
    totals_df = lines.groupBy(PURCHASE_ID).agg(
        F.min(time_key).alias("earliest"),
        F.min("vendedor").alias("vendedor"),
        count("*").alias("lines"),
        count_distinct("produto").alias("products"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return totals_df.join(_compute_purchase_modes(lines), PURCHASE_ID).select(
        *(
            PURCHASE_ID,
            "earliest.data",
            "earliest.hora",
            "cliente",
            "vendedor",
            "status",
        ),
        *(
            "pagamento",
            "cep",
            "cidade",
            "estado",
            "lines",
            "products",
            *sum_columns,
            "disputed",
        ),
    )


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each monitored column."""
    lines = standardize(read_export(spark, data_dir))
    with_month_df = lines.withColumn("month", month_number(col("data")))
    drift_df = measure_period_drift(with_month_df, "month", AMOUNTS, WATCHED_TEXTS)
    month_label = expr(
        "format_string('%04d-%02d', (period - 1) DIV 12, (period - 1) % 12 + 1)"
    )
    return drift_df.withColumn("period", month_label).withColumnRenamed(
        "period", "sale_month"
    )


def _compute_purchase_modes(lines: DataFrame) -> DataFrame:
    """Compute the mode of every attribute for all purchases in one aggregation."""

    def array_if_complete(columns: tuple[str, ...]) -> Column:
        parts = array(*columns)
        return when(forall(parts, lambda part: ~part.isin(*PLACEHOLDERS)), parts)

    attributes = (
        array_if_complete(columns).alias(attribute)
        for attribute, columns in PURCHASE_FACTS.items()
    )
    unpivoted_df = lines.select(PURCHASE_ID, *attributes).unpivot(
        PURCHASE_ID, None, "fact", "parts"
    )
    mode_exprs = (
        F.max(when(col("fact") == attribute, col("mode")[index])).alias(name)
        for attribute, columns in PURCHASE_FACTS.items()
        for index, name in enumerate(columns)
    )
    modes_df = group_mode(unpivoted_df, [PURCHASE_ID, "fact"], "parts")
    return modes_df.groupBy(PURCHASE_ID).agg(
        *mode_exprs, (F.max("candidates") > 1).alias("disputed")
    )
