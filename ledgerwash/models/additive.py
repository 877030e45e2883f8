"""Robust regression on categorical features: an intercept plus one effect per factor."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    isnotnull,
    lit,
    percentile,
    rint,
    sinh,
    xxhash64,
)

from ledgerwash.functions.numbers import round_money
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.quantiles import value_counts
from ledgerwash.scratch import Stored, checkpoint, materialize

# Minimum number of rows required to estimate an effect for a factor level.
MIN_LEVEL_ROWS = 3

# Relative bin width used to quantize residuals before computing their median.
_PRECISION = 0.002


@dataclass(frozen=True)
class AdditiveModel:
    """An additive model with one effect table per factor, fitted sequentially on the residuals.

    Each effect is the median residual of its level (Tukey's median polish). This minimises the
    absolute error, is robust to outliers and is deterministic across clusters. Unseen levels have
    zero effect, so order factors from coarse to fine. The effect tables stay distributed.
    """

    base: float | None
    factors: Sequence[Column]
    effects: Sequence[Stored]

    @classmethod
    def fit(
        cls, df: DataFrame, target_col: str, factors: Sequence[Column]
    ) -> "AdditiveModel":
        """Fit the model on the rows where ``target_col`` is not null."""
        level_cols = [f"level_{index}" for index in range(len(factors))]
        hashed_factors = (
            xxhash64(factor).alias(name) for factor, name in zip(factors, level_cols)
        )
        train_df = df.where(isnotnull(target_col)).select(*hashed_factors, target_col)
        counts = checkpoint(value_counts(train_df, level_cols, target_col))

        (base,) = counts.agg(_approx_weighted_median()).first()
        residuals = counts.withColumn("value", col("value") - lit(base))
        effects = []
        for level_col in level_cols:
            effect_df = (
                residuals.groupBy(col(level_col).alias("_level"))
                .agg(
                    _approx_weighted_median().alias("_effect"),
                    F.sum("weight").alias("seen"),
                )
                .where(col("seen") >= MIN_LEVEL_ROWS)
            )
            effects.append(materialize(effect_df.drop("seen")))
            residuals = _apply_effect(
                residuals, "value", col(level_col), effects[-1], sign=-1
            )
        return cls(base, factors, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, rounded to two decimals. Null only if there was no training data."""
        df = df.withColumn(output_col, lit(self.base).cast("double"))
        for factor, effect in zip(self.factors, self.effects):
            df = _apply_effect(df, output_col, xxhash64(factor), effect, sign=1)
        return df.withColumn(output_col, round_money(col(output_col)))


def _approx_weighted_median() -> Column:
    """Return a weighted median aggregate that uses log-scale bins to bound its buffer size."""
    bin_index = rint(asinh("value") / _PRECISION)
    return sinh(percentile(bin_index, 0.5, col("weight")) * _PRECISION)


def _apply_effect(
    df: DataFrame, column: str, level: Column, effect: Stored, sign: int
) -> DataFrame:
    adjusted = col(column) + sign * coalesce("_effect", lit(0.0))
    joined_df = join_lookup(df.withColumn("_level", level), effect, ["_level"])
    return joined_df.withColumn(column, adjusted).drop("_level", "_effect")
