"""Similarity joins over tables of distinct names: find candidate pairs, then score them exactly.

Input tables have a ``name`` column that is unique within each ``block`` (the blocking key). Names
in different blocks are never compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct

from ledgerwash.functions.similarity import similarity
from ledgerwash.operators import candidates
from ledgerwash.operators.balls import BallIndex, is_worth_indexing
from ledgerwash.operators.candidates import INDEX_COLUMNS, Threshold, index_names
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored

# If one side has at most this many names, direct comparison is faster than indexing the other.
_FEW_NAMES = 16


def similar_pairs(
    names: Stored,
    threshold: Threshold,
    block: Sequence[str] = (),
    others: Stored | None = None,
    wanted: Column | bool = True,
) -> DataFrame:
    """Find all unique pairs of distinct indexed names that meet the similarity threshold.

    If ``others`` is given, ``names`` is joined to it instead of to itself. Returns the block
    columns, structs a and b with each side's remaining columns, and the score. ``wanted`` is a
    predicate on a and b that is applied before scoring.
    """
    smaller, larger = sorted([names, others or names], key=lambda side: side.rows)
    if smaller.rows <= _FEW_NAMES or not is_worth_indexing(larger, block):
        pairs = candidates.pair_by_length(names, others, threshold, block)
    elif others is None:
        pairs = BallIndex(names, threshold, block).own_pairs()
    else:
        probe_index, target_index = (
            BallIndex(side, threshold, block) for side in (names, others)
        )
        pairs = target_index.meet(
            probe_index.visits_to(target_index), target_index.names, larger.rows
        )
    return scored(pairs.where(lit(wanted)), threshold)


def scored(pairs: DataFrame, threshold: Threshold) -> DataFrame:
    """Score candidate pairs and keep those that meet the threshold."""
    with_score = pairs.withColumn("score", similarity(col("a.name"), col("b.name")))
    return with_score.where(col("score") >= candidates.threshold_column(threshold))


def similarity_join(names: DataFrame, threshold: int) -> DataFrame:
    """Return all similar pairs of distinct names as (name_a, name_b, score), name_a < name_b."""
    return _as_sorted_pairs(similar_pairs(index_names(names.select("name")), threshold))


def approx_similarity_join(
    names: DataFrame,
    threshold: int,
    recall: float = 0.9,
    hashes_per_band: int = 5,
    bands: int | None = None,
) -> DataFrame:
    """Approximate ``similarity_join`` with MinHash LSH, for high thresholds and large vocabularies.

    Returns no false positives. By default, ``bands`` is chosen to give the expected ``recall`` even
    for the least similar true pairs. Whether a pair is found depends only on its two names and the
    banding parameters. Raising ``hashes_per_band`` requires more bands but reduces random
    collisions; for most data, add one for each tenfold increase beyond a million names.
    """
    bands = bands or candidates.bands_needed(threshold, recall, hashes_per_band)
    indexed = index_names(names.select("name"))
    pairs = candidates.pair_by_minhash(indexed, threshold, bands, hashes_per_band)
    return _as_sorted_pairs(scored(pairs, threshold))


def with_best_match(names: DataFrame, choices: DataFrame, threshold: int) -> DataFrame:
    """Join each distinct name to its best match in ``choices`` and add the score.

    ``choices`` is matched on ``name``. Its other columns are added to the result and break ties in
    ascending order. The added columns are null if no choice meets the threshold.
    """
    choice_columns = [column for column in choices.columns if column != "name"]
    indexed = index_names(names)
    pairs = similar_pairs(indexed, threshold, others=index_names(choices))
    sort_key = struct(
        (-col("score")).alias("rank"), *(f"b.{column}" for column in choice_columns)
    )
    best_matches = (
        pairs.groupBy(col("a.name").alias("name"))
        .agg(F.min(sort_key).alias("best"), F.max("score").alias("score"))
        .select("name", *(f"best.{column}" for column in choice_columns), "score")
    )
    return join_lookup(indexed.frame.drop(*INDEX_COLUMNS), best_matches, ["name"])


def _as_sorted_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("a.name", "b.name").alias("name_a"),
        greatest("a.name", "b.name").alias("name_b"),
        "score",
    )
