"""Multivariate anomaly scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullifzero,
    percentile_approx,
    sqrt,
)

from ledgerwash.functions.columns import first_matching_label
from ledgerwash.operators.sketches import coalesce_for_sketching

# Each deviation is scaled by this quantile of its absolute value (1.64 sigma for Gaussian noise).
_SCALE_QUANTILE = 0.9

# Scaled deviations are clipped to this limit during fitting so outliers don't bias the model.
_LEARNING_LIMIT = 3.0

# Added to each variance so that a deviation with near-zero variance can't dominate the score.
_RIDGE = 0.25


@dataclass(frozen=True)
class DeviationModel:
    """An anomaly detector based on the scales and covariance of deviation columns.

    A deviation column is near zero for typical rows and null where unknown. A row's score is the
    Mahalanobis distance of its deviations, using a robust covariance estimate.
    """

    scales: Mapping[str, float]
    precision: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, deviation_cols: Sequence[str], min_scale: float
    ) -> "DeviationModel":
        """Fit the model in two aggregations, using ``min_scale`` as a lower bound on each scale."""
        quantile_exprs = (
            percentile_approx(F.abs(name), _SCALE_QUANTILE) for name in deviation_cols
        )
        quantiles = coalesce_for_sketching(df).agg(*quantile_exprs).first()
        scales = {
            name: max(q or 0.0, min_scale) for name, q in zip(deviation_cols, quantiles)
        }

        limit = lit(_LEARNING_LIMIT)
        clipped = [greatest(least(z, limit), -limit) for z in _scale_features(scales)]
        index_pairs = list(combinations_with_replacement(range(len(scales)), 2))
        moments = df.agg(
            *(avg(clipped[i] * clipped[j]) for i, j in index_pairs)
        ).first()
        covariance = np.zeros((len(scales), len(scales)))
        for (i, j), moment in zip(index_pairs, moments):
            covariance[i, j] = covariance[j, i] = moment or 0.0
        return cls(scales, np.linalg.inv(covariance + _RIDGE * np.eye(len(scales))))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``cause`` columns. The cause is null if nothing deviates.

        The cause is the first deviation whose scaled magnitude is at least half of the largest,
        so list each deviation before any that depend on it.
        """
        scaled = _scale_features(self.scales)
        terms = (
            scaled[i] * scaled[j] * float(p)
            for (i, j), p in np.ndenumerate(self.precision)
        )
        max_abs = nullifzero(greatest(*map(F.abs, scaled), lit(0.0)))
        cause = first_matching_label(
            (name, F.abs(z) >= max_abs / 2) for name, z in zip(self.scales, scaled)
        )
        return df.withColumns({"score": sqrt(F.abs(sum(terms))), "cause": cause})


def _scale_features(scales: Mapping[str, float]) -> list[Column]:
    return [coalesce(col(name) / scale, lit(0.0)) for name, scale in scales.items()]
