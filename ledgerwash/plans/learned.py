"""Cleaning jobs that use trained models instead of fixed rules.

Models are trained only on rows dated before ``TRAINING_ENDS``. Later rows are held out for an
unbiased evaluation of the predictions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    rint,
    struct,
    substring_index,
)

from ledgerwash.functions.numbers import clamp_min, line_total
from ledgerwash.functions.text import fold, non_empty
from ledgerwash.models.additive import AdditiveModel
from ledgerwash.models.anomalies import DeviationModel
from ledgerwash.models.labeller import NameLabeller
from ledgerwash.models.matcher import NameMatcher, threshold_curve
from ledgerwash.operators.columns import apply_to
from ledgerwash.operators.missing import drop_null_rows
from ledgerwash.operators.ordering import with_row_number
from ledgerwash.overlap import run_concurrently
from ledgerwash.plans.standardize import product_name
from ledgerwash.purchases import AMOUNTS
from ledgerwash.scratch import checkpoint
from ledgerwash.sources.tables import (
    NAME_PAIRS,
    read_marketplace,
    read_table,
    repartition_small_scan,
)

TRAINING_ENDS = date(2024, 10, 1)

# Approximate relative deviation from the expected amount below which a value is not anomalous.
_ORDINARY_DEVIATION = 0.25


def learn_match_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the similarity threshold that best separates misspellings from different products."""
    pairs_df = _read_name_pairs(spark, data_dir).where(isnotnull("same_product"))
    return threshold_curve(
        apply_to(pairs_df, product_name, ["name_a", "name_b"]), "same_product"
    )


def learned_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability for each pair of product names, labelled or not."""
    pairs_df = _read_name_pairs(spark, data_dir)
    train_df = pairs_df.where(
        isnotnull("same_product") & (col("reviewed_on") < TRAINING_ENDS)
    )
    scored_df = NameMatcher.fit(train_df, "same_product").predict(pairs_df)
    return scored_df.select(
        "pair_id", "probability", (col("probability") >= 0.5).alias("is_match")
    )


def learned_fee_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict shipping fees from location, product and quantity, and impute the missing ones."""
    lines = repartition_small_scan(read_marketplace(spark, data_dir), "entry_id")
    model = _fit_fee_model(lines.where(col("data") < TRAINING_ENDS))
    return apply_to(model.predict(lines, "predicted"), clamp_min, ["predicted"]).select(
        "entry_id",
        "predicted",
        coalesce("frete", "predicted").alias("frete"),
        isnull("frete").alias("was_missing"),
    )


def learned_brand_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict brands from product names, and impute the missing ones."""
    lines = apply_to(
        read_marketplace(spark, data_dir).where("produto != ''"), non_empty, ["marca"]
    )
    train_df = lines.where(isnotnull("marca") & (col("data") < TRAINING_ENDS))
    model = NameLabeller.fit(train_df, "produto", "marca")
    return model.predict(lines, "produto", "predicted").select(
        "entry_id",
        "predicted",
        coalesce("marca", "predicted").alias("marca"),
        isnull("marca").alias("was_missing"),
    )


def learned_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all lines by a joint anomaly score over price, quantity, fee and total.

    Each amount is compared with its expected value: price and quantity given the product, the fee
    given the product and location, and the total given the line's own amounts. A fee that is
    typical overall can therefore be anomalous for its city. Signs are ignored, since negative
    amounts can be detected without a model. Rank 1 is the most anomalous line, and ``cause`` names
    the amount to inspect first. Detection is unsupervised, so no lines are held out.
    """
    lines = repartition_small_scan(read_marketplace(spark, data_dir), "entry_id")
    product = fold(col("produto"))
    price_features = [_product_category(), product, struct(product, fold(col("marca")))]
    fitted_models = run_concurrently(
        spark,
        lambda: AdditiveModel.fit(lines.where("valor > 0"), "valor", price_features),
        lambda: AdditiveModel.fit(
            lines.where("quantidade > 0"), "quantidade", [product]
        ),
        lambda: _fit_fee_model(lines),
    )
    models = dict(zip(("valor", "quantidade", "frete"), fitted_models))
    for amount, model in models.items():
        lines = model.predict(lines, f"expected_{amount}")
    lines = lines.withColumn("expected_total", line_total(*map(F.abs, models)))

    expected_columns = [f"expected_{amount}" for amount in AMOUNTS]
    # asinh compares large amounts by ratio, like a logarithm, but is also defined at zero.
    residuals = (
        asinh(F.abs(amount)) - asinh(expected)
        for amount, expected in zip(AMOUNTS, expected_columns)
    )
    residuals_df = checkpoint(
        lines.select("entry_id", struct(*AMOUNTS, *expected_columns), *residuals).toDF(
            "entry_id", "amounts", *AMOUNTS
        )
    )
    scored_df = DeviationModel.fit(residuals_df, AMOUNTS, _ORDINARY_DEVIATION).predict(
        residuals_df
    )
    ranked_df = with_row_number(
        scored_df.drop(*AMOUNTS), [], [desc("score"), "entry_id"], "rank"
    )
    return ranked_df.select("entry_id", "rank", "score", "cause", "amounts.*")


def _fit_fee_model(lines: DataFrame) -> AdditiveModel:
    """Fit the shipping fee model, excluding zero fees (promotions) and negative fees (errors)."""
    features = [
        fold(col("estado")),
        _product_category(),
        fold(col("cidade")),
        fold(col("produto")),
        rint("quantidade"),
    ]
    return AdditiveModel.fit(lines.where("frete > 0"), "frete", features)


def _product_category() -> Column:
    """Return the product name's first word as its category, which generalizes to new listings."""
    return substring_index(fold(col("produto")), " ", 1)


def _read_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs_df = repartition_small_scan(
        read_table(spark, data_dir, NAME_PAIRS), "pair_id"
    )
    return drop_null_rows(pairs_df, ["name_a", "name_b"])
