"""Fuzzy name matching that distinguishes misspellings of one product from different products."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from ledgerwash.functions.similarity import similarity
from ledgerwash.functions.text import extract_digits
from ledgerwash.models.tokens import character_ngrams, normalize_text, split_words
from ledgerwash.operators.columns import create_label_rows, union_all
from ledgerwash.scratch import materialize

_REGULARISATION = 0.001
_MAX_ITERATIONS = 8


@dataclass(frozen=True)
class NameMatcher:
    """A logistic regression on string similarity features of name pairs.

    A single score can't separate "Berço 17" vs. "Berço" (another product) from "Berco 17"
    (a typo). Separate features cover spelling, word order, numbers and unmatched words.
    All features are symmetric in the two names and ignore padding.
    """

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, pairs: DataFrame, label_col: str) -> "NameMatcher":
        """Fit the model on name_a, name_b and a boolean label, all of which must be non-null."""
        features = _build_features()
        examples = materialize(
            _with_normalized_names(pairs).select(
                array(*features.values()).alias("features"),
                col(label_col).cast("double").alias("label"),
            ),
            matches=count_if(col("label") == 1),
        )
        num_matches = examples.metrics["matches"]
        if num_matches in (0, examples.rows):
            return cls({}, float("inf") if num_matches else float("-inf"))
        # With so few features, reweighted least squares needs far fewer passes than L-BFGS.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS
        )
        model = regression.fit(
            examples.frame.withColumn("features", array_to_vector("features"))
        )
        return cls(dict(zip(features, map(float, model.coefficients))), model.intercept)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``probability`` that name_a and name_b refer to the same product."""
        features = _build_features()
        terms = (features[name] * weight for name, weight in self.weights.items())
        log_odds = sum(terms, start=lit(self.intercept))
        probability = (1 / (1 + exp(-log_odds))).alias("probability")
        return _with_normalized_names(pairs).select(*pairs.columns, probability)


def threshold_curve(pairs: DataFrame, label_col: str) -> DataFrame:
    """Evaluate every similarity threshold from 0 to 100 against labelled (name_a, name_b) pairs.

    Returns threshold, true_matches, false_matches, missed, f1 and best, which flags the highest
    threshold with the maximum F1. Pairs are first aggregated to counts per score, so the rest of
    the computation has at most 101 input rows.
    """
    counts_by_score = (
        pairs.select(similarity(col("name_a"), col("name_b")).alias("score"), label_col)
        .groupBy("score")
        .agg(
            count_if(label_col).alias("same"),
            count_if(~col(label_col)).alias("different"),
        )
        .withColumn("threshold", explode(sequence(lit(0), lit(100))))
    )
    meets_threshold = col("score") >= col("threshold")

    def count_pairs_where(condition: Column, count_col: str) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    numerator = 2 * col("true_matches")
    f1 = try_divide(numerator, numerator + col("false_matches") + col("missed"))
    curve = (
        union_all(
            [
                counts_by_score,
                create_label_rows(pairs.sparkSession, "threshold", range(101)),
            ]
        )
        .groupBy("threshold")
        .agg(
            count_pairs_where(meets_threshold, "same").alias("true_matches"),
            count_pairs_where(meets_threshold, "different").alias("false_matches"),
            count_pairs_where(~meets_threshold, "same").alias("missed"),
        )
        .withColumn("f1", coalesce(f1, lit(0.0)))
    )
    best_threshold = F.max(struct("f1", "threshold"))["threshold"].alias("winner")
    return (
        curve.agg(collect_list(struct("*")).alias("points"), best_threshold)
        .select(inline("points"), "winner")
        .withColumn("best", col("threshold") == col("winner"))
        .drop("winner")
    )


def _with_normalized_names(pairs: DataFrame) -> DataFrame:
    """Add a sorted array of the two normalized names."""
    names = sort_array(
        array(normalize_text(col("name_a")), normalize_text(col("name_b")))
    )
    return pairs.withColumn("_plain", names)


def _build_features() -> dict[str, Column]:
    names = [col("_plain")[side] for side in (0, 1)]
    letters = [regexp_replace(name, "[ 0-9]+", "") for name in names]
    sorted_words = [array_join(sort_array(split_words(name)), " ") for name in names]
    bigrams = [character_ngrams(name, 2) for name in names]
    digits = [extract_digits(name) for name in names]
    # Standalone numbers are model numbers; those with a unit, like 220V, are often just descriptive.
    model_numbers = [regexp_extract_all(name, lit(r"\b\d+\b"), 0) for name in names]

    num_shared_bigrams = array_size(array_intersect(*bigrams))
    both_have_digits = (digits[0] != "") & (digits[1] != "")
    features = {
        "spelling": _normalized_edit_distance(*letters),
        "sorted_spelling": _normalized_edit_distance(*sorted_words),
        "overlap": num_shared_bigrams / array_size(array_union(*bigrams)),
        "containment": num_shared_bigrams / least(*map(array_size, bigrams)),
        "unmatched_word": least(
            _max_word_distance(*names), _max_word_distance(*reversed(names))
        ),
        "figures_differ": digits[0] != digits[1],
        "figures_conflict": both_have_digits
        & ~greatest(*digits).startswith(least(*digits)),
        "models_differ": model_numbers[0] != model_numbers[1],
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _normalized_edit_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance divided by the length of the longer string."""
    return levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def _max_word_distance(name: Column, other: Column) -> Column:
    """Return the maximum distance from a word in ``name`` to its nearest word in ``other``."""

    def min_distance(word: Column) -> Column:
        return array_min(
            transform(
                split_words(other),
                lambda other_word: _normalized_edit_distance(word, other_word),
            )
        )

    return array_max(transform(split_words(name), min_distance))
