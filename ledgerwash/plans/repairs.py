"""Missing value imputation and conflict resolution for the typed marketplace data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from ledgerwash.functions import numbers
from ledgerwash.operators import backtest, dependencies, missing, modes
from ledgerwash.operators.columns import apply_to, has_changed, with_original
from ledgerwash.overlap import run_concurrently
from ledgerwash.plans.cleaning import with_total
from ledgerwash.purchases import (
    AMOUNTS,
    DEFAULTS,
    NON_NULL_TEXT_COLUMNS,
    PRICE_GROUP_KEYS,
    PURCHASE_ID,
    REQUIRED_AMOUNTS,
)
from ledgerwash.sources.tables import read_marketplace

# Geographic levels for fee imputation, most specific first, and the minimum non-null fees per group.
FEE_LEVELS = ("cep", "cidade", "estado")
MIN_FEES_PER_PLACE = 3


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null seller, price, quantity or total."""
    df = read_marketplace(spark, data_dir)
    return missing.drop_null_rows(df, ["vendedor", *REQUIRED_AMOUNTS])


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing shipping fees, statuses, postal codes and payment methods with defaults."""
    df = read_marketplace(spark, data_dir, *DEFAULTS)
    return missing.fill_defaults(df, DEFAULTS)


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows missing a required amount and fill the remaining nulls with defaults."""
    df = read_marketplace(spark, data_dir, *AMOUNTS, *NON_NULL_TEXT_COLUMNS)
    return missing.handle_missing(df, REQUIRED_AMOUNTS, DEFAULTS)


def clamp_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp negative prices, quantities and shipping fees to zero."""
    amount_columns = ("valor", "quantidade", "frete")
    df = read_marketplace(spark, data_dir, *amount_columns)
    return apply_to(df, numbers.clamp_min, amount_columns)


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round prices, shipping fees and totals to cents."""
    money_columns = ("valor", "frete", "total")
    df = read_marketplace(spark, data_dir, *money_columns)
    return apply_to(df, numbers.round_money, money_columns)


def recompute_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each total with price times quantity plus fee, then round the fee to cents."""
    df = with_total(read_marketplace(spark, data_dir)).select(
        "entry_id", "frete", "total"
    )
    return apply_to(df, numbers.round_money, ["frete"])


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shipping fee mode per city, with its frequency and the non-null fee count."""
    fee_modes = modes.group_mode(read_marketplace(spark, data_dir), ["cidade"], "frete")
    return fee_modes.selectExpr(
        "cidade", "mode AS frete", "votes", "voters AS known_fees"
    )


def lookup_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing shipping fees with the most frequent fee for the row's city."""
    df = with_original(read_marketplace(spark, data_dir, "cidade", "frete"), "frete")
    imputed_df = modes.fill_with_mode(df, ["cidade"], "frete")
    return imputed_df.select("entry_id", "frete", has_changed("frete").alias("filled"))


def fee_fill_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute fees with the mode of the most specific level with enough data, recording the source."""
    df = read_marketplace(spark, data_dir, "frete", *FEE_LEVELS)
    return missing.fill_with_hierarchical_mode(
        df, "frete", FEE_LEVELS, MIN_FEES_PER_PLACE
    ).drop(*FEE_LEVELS)


def impute_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices and fees with the midpoint of their overall mean and median."""
    amount_columns = ("valor", "frete")
    return missing.impute_mean_median(
        read_marketplace(spark, data_dir, *amount_columns), amount_columns
    )


def overwrite_with_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each row's seller with the most frequent seller for its purchase."""
    df = read_marketplace(spark, data_dir, PURCHASE_ID, "vendedor")
    return modes.overwrite_with_mode(df, [PURCHASE_ID], "vendedor")


def repair_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce one brand per product, using the product's most frequent brand."""
    df = with_original(read_marketplace(spark, data_dir, "produto", "marca"), "marca")
    repaired_df = dependencies.repair_dependency(df, "produto", "marca")
    return repaired_df.select(
        "entry_id", "produto", "marca", has_changed("marca").alias("changed")
    )


def repair_address_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the city from the postal code, then the state from the repaired city."""
    df = read_marketplace(spark, data_dir, "cep", "cidade", "estado")
    df = with_original(df, "cidade", "estado")
    df = dependencies.repair_dependency(df, "cep", "cidade", ignore_empty=True)
    df = dependencies.repair_dependency(df, "cidade", "estado", ignore_empty=True)
    change_count = has_changed("cidade").cast("int") + has_changed("estado").cast("int")
    return df.select(
        "entry_id", "cep", "cidade", "estado", change_count.alias("changed")
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each imputation strategy on known values using leave-one-out validation."""
    df = read_marketplace(spark, data_dir)
    predictors = {
        ("valor", "impute_group_median"): partial(
            backtest.guess_by_median, df, PRICE_GROUP_KEYS
        ),
        ("valor", "impute_mean_median"): partial(backtest.guess_by_mean_median, df),
        ("frete", "impute_mean_median"): partial(backtest.guess_by_mean_median, df),
        ("frete", "lookup_fill"): partial(backtest.guess_by_mode, df, ["cidade"]),
        ("vendedor", "overwrite_with_mode"): partial(
            backtest.guess_by_mode, df, [PURCHASE_ID]
        ),
        ("marca", "repair_dependency"): partial(
            backtest.guess_by_mode, df, ["produto"]
        ),
    }
    predictions = run_concurrently(
        spark,
        *(partial(predict, column) for (column, _), predict in predictors.items())
    )
    scores = backtest.score_predictions(
        dict(zip(map(" ".join, predictors), predictions))
    )
    trial_parts = split("trial", " ")
    return scores.select(
        trial_parts[0].alias("column_name"), trial_parts[1].alias("rule"), "*"
    ).drop("trial")
