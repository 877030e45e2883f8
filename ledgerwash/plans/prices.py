"""Imputation and outlier detection for marketplace prices, grouped by product and brand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from ledgerwash.operators import missing, outliers
from ledgerwash.purchases import PRICE_GROUP_KEYS
from ledgerwash.sources.tables import read_marketplace

# Lookback window length. A price is only checked if its window has at least MIN_HISTORY prices.
TRAILING_MONTHS = 3
MIN_HISTORY = 8


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices with the exact median price of the same product and brand."""
    df = _read_prices(spark, data_dir).withColumn("was_missing", isnull("valor"))
    is_imputed = (col("was_missing") & isnotnull("valor")).alias("imputed")
    imputed_df = missing.impute_group_median(df, PRICE_GROUP_KEYS, "valor")
    return imputed_df.select("entry_id", "valor", is_imputed)


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose price is an IQR outlier for their product and brand."""
    return outliers.iqr_filter(_read_prices(spark, data_dir), PRICE_GROUP_KEYS, "valor")


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices, drop outliers and round to cents, in one job."""
    df = _read_prices(spark, data_dir).withColumn("imputed", isnull("valor"))
    return outliers.clean_prices(df, PRICE_GROUP_KEYS, "valor")


def iqr_filter_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IQR outliers iteratively to detect those masked by more extreme values."""
    df = _read_prices(spark, data_dir)
    flagged_df = outliers.flag_outliers_iteratively(
        df, PRICE_GROUP_KEYS, "valor", "dropped_in_round"
    )
    return flagged_df.drop(*PRICE_GROUP_KEYS)


def trailing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to the preceding months, to account for price drift."""
    df = read_marketplace(spark, data_dir, *PRICE_GROUP_KEYS, "valor", "data")
    outliers_df = outliers.find_trailing_outliers(
        df, PRICE_GROUP_KEYS, "valor", "data", TRAILING_MONTHS, MIN_HISTORY
    )
    return outliers_df.drop(*PRICE_GROUP_KEYS, "data")


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_marketplace(spark, data_dir, *PRICE_GROUP_KEYS, "valor")
