"""Predict a label, such as a brand, from a short name that may be unseen or misspelt."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, ceil, coalesce, col, explode, lit, log2

from ledgerwash.models.tokens import character_ngrams, normalize_text, split_words
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.modes import group_mode, most_frequent
from ledgerwash.scratch import Stored, materialize

# Minimum votes for a name's most frequent label to be used directly, without feature voting.
MIN_CONFIDENT_VOTES = 3

_NGRAM_SIZE = 4

# Feature weight is purity to this power, so a few discriminative features outweigh many weak ones.
_PURITY_POWER = 6

# Weights are scaled to integers so that their sums don't depend on aggregation order.
_STRENGTH_SCALE = 1_000_000


@dataclass(frozen=True)
class NameLabeller:
    """Classify frequent names by their majority label and other names by weighted feature voting.

    Each feature (a word or character n-gram) votes only for its top label, so prediction joins
    one row per feature regardless of the number of labels.
    """

    sure_names: Stored
    clues: Stored
    fallback: str | None

    @classmethod
    def fit(cls, df: DataFrame, name_col: str, label_col: str) -> "NameLabeller":
        """Fit the model on rows that have both a name and a label."""
        label_modes = group_mode(
            df.select(name_col, label_col).toDF("name", "label"), ["name"], "label"
        )
        names = materialize(label_modes, fallback=most_frequent("mode", "votes"))
        # Weight names by log vote count so that best sellers don't dominate every feature.
        features = names.frame.select(
            _explode_features().alias("clue"),
            "mode",
            ceil(log2(col("votes") + 1)).alias("say"),
        )
        purity = col("votes") / (col("voters") + 1)
        strength = ceil(F.pow(purity, _PURITY_POWER) * _STRENGTH_SCALE).alias(
            "strength"
        )
        feature_labels = group_mode(features, ["clue"], "mode", weight="say").select(
            "clue", "mode", strength
        )
        confident_names = names.where(col("votes") >= MIN_CONFIDENT_VOTES).select(
            "name", "mode"
        )
        return cls(
            confident_names, materialize(feature_labels), names.metrics["fallback"]
        )

    def predict(self, df: DataFrame, name_col: str, output_col: str) -> DataFrame:
        """Add the predicted label. Null only if there was no training data."""
        names = df.select(col(name_col).alias("name")).distinct()
        unmatched_df = join_lookup(names, self.sure_names, ["name"], "left_anti")
        voted_labels = (
            join_lookup(
                unmatched_df.select("name", _explode_features().alias("clue")),
                self.clues,
                ["clue"],
                "inner",
            )
            .groupBy("name", "mode")
            .agg(F.sum("strength").alias("support"))
            .groupBy("name")
            .agg(most_frequent("mode", "support").alias("mode"))
        )
        labels = voted_labels.unionByName(self.sure_names.frame).toDF(
            name_col, output_col
        )
        with_fallback = coalesce(output_col, lit(self.fallback))
        return join_lookup(df, labels, [name_col]).withColumn(output_col, with_fallback)


def _explode_features() -> Column:
    normalized = normalize_text(col("name"))
    return explode(
        array_union(split_words(normalized), character_ngrams(normalized, _NGRAM_SIZE))
    )
