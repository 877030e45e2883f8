"""Rule-based filtering with cost-based rule ordering and short-circuit evaluation.

Each rule's runtime and rejections are measured on a sample. Rules are then ordered greedily: first
the one that rejects the most rows per second, then the best one for the remaining rows, and so on
(Babu, Motwani, Munagala, Nishizawa and Widom, 2004). The cascade is a single CASE expression, so
evaluation stops at the first rule that rejects a row.
"""

import time
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, regexp_count, when

from ledgerwash.llm.documents import text_or_empty
from ledgerwash.llm.text_statistics import with_text_statistics
from ledgerwash.scratch import checkpoint

SAMPLE_ROWS = 1000
MIN_WORDS = 50

# Timed runs per rule. The fastest is used, since the first run includes compilation.
_TIMING_RUNS = 2
# A rule that costs less than the job overhead is indistinguishable from timing noise. All such
# rules are assigned this cost, so they are ordered by rejections alone.
_MIN_SECONDS = 0.005


class RuleEstimate(NamedTuple):
    """A rule's runtime in seconds and its rejection rate, measured on the full sample."""

    name: str
    seconds: float
    rejected: float


def prose_rules() -> dict[str, Column]:
    """Return rejection predicates on ``with_text_statistics`` output for space-delimited prose."""
    n_words = col("n_words")
    n_lines = col("n_lines")
    word_chars = col("word_chars")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text_or_empty(), lit(pattern))

    return {
        "too_short": n_words < MIN_WORDS,
        "repeated_words": 2 * col("n_repeat_words") > n_words,
        "repeated_lines": 2 * col("n_dup_lines") > n_lines,
        "odd_word_length": ~word_chars.between(2 * n_words, 15 * n_words),
        "symbols": 10 * col("n_symbols") > n_words,
        "shouting": count_matches(r"\p{Lu}{2,}+") > n_words / 2,
        "few_letters": count_matches(r"(?:^|\s)[^\s\p{L}]++(?!\S)") > n_words / 3,
        "cut_off_lines": count_matches(r"(?m)(?:\.\.\.|…)$")
        > greatest(n_lines / 3, lit(2)),
        "placeholder": text_or_empty().rlike("(?i)lorem ipsum"),
    }


def filter_by_rules(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Evaluate every row against ``rules``, which defaults to ``prose_rules``.

    Adds the text statistics, ``rejected_by`` and ``kept``, overwriting columns with those names. A
    sample of about ``sample_rows`` rows determines only the rule order, so ``kept`` is
    deterministic, while ``rejected_by`` may name any of the rules that a row fails.

    Each row is evaluated independently and in full, regardless of its id, so duplicates are
    preserved. A null text is treated as empty, and therefore too short. A rule that evaluates to
    null passes the row. Empty input produces an empty result.
    """
    rules = prose_rules() if rules is None else rules
    fraction = min(1.0, sample_rows / max(1, documents.count()))
    sample = with_text_statistics(documents.sample(fraction, seed=0).repartition(1))
    ordered_rules = order_rules(checkpoint(sample), rules)
    rejected_by = first_rejection(
        {rule.name: rules[rule.name] for rule in ordered_rules}
    )
    evaluated = with_text_statistics(documents).withColumn("rejected_by", rejected_by)
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[RuleEstimate]:
    """Profile the rules on a small materialized sample and order them by rejections per second."""
    predicates = {name: coalesce(rule, lit(False)) for name, rule in rules.items()}
    overhead, _ = _time_rule(sample, lit(False))
    seconds, reject_masks = {}, {}
    for name, rule in predicates.items():
        elapsed, reject_masks[name] = _time_rule(sample, rule)
        seconds[name] = elapsed - overhead if elapsed > 2 * overhead else _MIN_SECONDS

    ordered_rules, remaining = [], True
    while reject_masks:
        scores = {
            name: np.sum(mask & remaining) / seconds[name]
            for name, mask in reject_masks.items()
        }
        best = max(scores, key=lambda name: (scores[name], -seconds[name]))
        rejected = reject_masks.pop(best)
        ordered_rules.append(
            RuleEstimate(best, seconds[best], rejected.sum() / max(1, len(rejected)))
        )
        remaining = remaining & ~rejected
    return ordered_rules


def first_rejection(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that rejects a row, or null. Later rules are skipped."""
    cascade = when(lit(False), lit(None).cast("string"))
    for name, predicate in rules.items():
        cascade = cascade.when(predicate, name)
    return cascade


def _time_rule(sample: DataFrame, rule: Column) -> tuple[float, np.ndarray]:
    durations = []
    for _ in range(_TIMING_RUNS):
        start_time = time.perf_counter()
        rows = sample.select(rule).collect()
        durations.append(time.perf_counter() - start_time)
    return min(durations), np.array([row[0] for row in rows], bool)
