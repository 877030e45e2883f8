"""Detect benchmark contamination in a training corpus using its ``PositionalIndex``.

Each benchmark item is split into sliding word windows, and each distinct window is searched once.
Checking a new benchmark only requires the index, not the document texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerwash.llm.documents import ID, text_or_empty
from ledgerwash.llm.positional_index import PositionalIndex, extract_terms
from ledgerwash.llm.spans import merge_spans
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import checkpoint

ITEM_ID = "item_id"
WINDOW_WORDS = 10
SLOP = 2


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return all matches of the benchmark windows as (item_id, doc_id, start, end, gaps).

    ``benchmark`` must have item_id and text; other columns are ignored. Positions are 0-based word
    offsets. gaps is the number of extra words inside the match, at most ``slop``, and is 0 for an
    exact match. An item with fewer than ``window_words`` words yields a single window, and an item
    with null text or no words yields none. Duplicate items are counted once.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}.")
    word_count = array_size("all_terms")
    starts = sequence(lit(1), greatest(word_count - window_words + 1, lit(1)))
    slices = transform(starts, lambda start: F.slice("all_terms", start, window_words))
    windows = checkpoint(
        benchmark.select(ITEM_ID, extract_terms(text_or_empty()).alias("all_terms"))
        .select(ITEM_ID, explode(when(word_count > 0, slices)).alias("terms"))
        .withColumn("phrase", xxhash64("terms"))
    )
    matches = index.search(windows.drop(ITEM_ID).distinct(), slop)
    item_matches = join_lookup(
        matches, windows.drop("terms").distinct(), ["phrase"], "inner"
    )
    return item_matches.select(ITEM_ID, ID, "start", "end", "gaps")


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Aggregate ``find_benchmark_matches`` per indexed document, including those with no matches.

    Returns doc_id, n_words, spans (the merged word ranges of exact matches), items (their sorted
    item ids), and near_spans and near_items, which also include matches with gaps. Rows with the
    same item_id are treated as one item. An item with a null id contributes spans but isn't listed.
    An empty benchmark leaves all documents uncontaminated; an empty index returns an empty result.
    """
    is_exact = col("gaps") == 0
    span = struct("start", "end")
    doc_matches = (
        find_benchmark_matches(index, benchmark, window_words, slop)
        .groupBy(ID)
        .agg(
            collect_set(when(is_exact, span)).alias("spans"),
            sort_array(collect_set(when(is_exact, col(ITEM_ID)))).alias("items"),
            collect_set(span).alias("near_spans"),
            sort_array(collect_set(ITEM_ID)).alias("near_items"),
        )
        .withColumns(
            {name: _merge_match_spans(col(name)) for name in ("spans", "near_spans")}
        )
    )
    coalesced = {name: coalesce(name, array()) for name in doc_matches.drop(ID).columns}
    return (
        index.word_counts()
        .join(doc_matches.hint("merge"), ID, "left")
        .withColumns(coalesced)
    )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def _merge_match_spans(spans: Column) -> Column:
    bounds = struct(
        *(sort_array(spans[bound]).alias(bound) for bound in ("start", "end"))
    )
    # Bind the bounds to a lambda variable so they are sorted once instead of at every reference.
    return transform(array(bounds), lambda b: merge_spans(b["start"], b["end"]))[0]
