"""Extend the matches found by a merge scan of suffix arrays to their exact length.

A match is a suffix that shares its prefix (``head``) with another suffix. It carries the bounds and
digest of its context, the widest range that a repeat through it can cover. Matches with equal
digests are exact duplicates and need no further comparison. Bytes are fetched and compared only
where the digests differ, at the two ends of a repeat. Equal strings sample suffixes at the same
offset from their starts, so the comparison runs one offset at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    inline,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from ledgerwash.llm.arrays import fixed_slices, flatten_bytes, factorize, rebatch_by_key
from ledgerwash.llm.documents import ID, TEXT, text_bytes
from ledgerwash.llm.suffix_sampling import SuffixSampling
from ledgerwash.operators.columns import union_all
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import stage, materialize
from ledgerwash.settings import GROUP_ROWS

SPAN = f"{ID} bigint, start int, end int"
# head is a hash of the prefix, which starts ``before`` bytes into the context. load is the index of
# the texts table holding the document. is_settled marks a context known to be repeated in full.
MATCH = f"head bigint, digest binary, load int, {SPAN}, before int, is_settled boolean"

_PLACE = ("load", ID, "start", "end", "before")


def extend_matches(
    new_matches: DataFrame,
    prior_matches: DataFrame,
    texts: Sequence[DataFrame],
    sampling: SuffixSampling,
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated spans found from new matches, and the matches to save for later loads.

    Only ``prior_matches`` that share a head with a new match are considered. ``texts`` holds one
    document table per load, sharded by id.
    """
    matches = new_matches.withColumn("is_new", lit(True))
    if prior_matches.inputFiles():
        related = join_lookup(
            prior_matches, new_matches.select("head").distinct(), ["head"], "left_semi"
        )
        matches = matches.unionByName(stage(related).withColumn("is_new", lit(False)))
    # A scan may report the same suffix several times, so a repeat requires distinct locations.
    has_duplicates = (F.min(ID) != F.max(ID)) | (F.min("start") != F.max("start"))
    contexts = stage(
        matches.groupBy("head", "digest").agg(
            *(first(name).alias(name) for name in _PLACE),
            (has_duplicates | bool_or("is_settled")).alias("is_settled"),
            bool_and("is_new").alias("is_new"),
            bool_or(expr("is_settled AND NOT is_new")).alias("was_settled"),
        )
    )
    repeated_digests = contexts.where("is_settled").select("digest")
    full_repeats = join_lookup(
        matches.where("NOT is_settled"), repeated_digests, ["digest"], "left_semi"
    )
    spans = full_repeats.select(ID, "start", "end").union(
        _find_partial_repeats(contexts, texts, sampling)
    )
    return spans, contexts.where("is_new OR is_settled != was_settled").select(
        new_matches.columns
    )


def _find_partial_repeats(
    contexts: DataFrame, texts: Sequence[DataFrame], sampling: SuffixSampling
) -> DataFrame:
    """Compare the distinct contexts of each head that could still yield new repeats."""
    is_pending = expr("count(*) > 1 AND bool_or(is_new) AND NOT bool_and(is_settled)")
    is_skewed = count("*") > GROUP_ROWS.of(contexts.sparkSession)
    heads = contexts.groupBy("head").agg(
        is_pending.alias("is_open"), is_skewed.alias("is_crowded")
    )
    pending_heads = materialize(
        heads.where("is_open").drop("is_open"), crowded=count_if("is_crowded")
    )
    fetched = _with_bytes(
        join_lookup(contexts, pending_heads, ["head"], "inner"), texts
    )
    spans = []
    if pending_heads.metrics["crowded"]:
        fetched = stage(fetched)
        spans.append(
            _find_repeats_by_digest(fetched.where("is_crowded"), sampling.length)
        )
    partitioned = (
        fetched.where("NOT is_crowded").repartition("head").sortWithinPartitions("head")
    )
    return union_all(
        [
            *spans,
            partitioned.mapInArrow(partial(_compare_contexts, sampling=sampling), SPAN),
        ]
    )


def _with_bytes(contexts: DataFrame, texts: Sequence[DataFrame]) -> DataFrame:
    """Fetch each context's bytes by joining to the sharded texts, without shuffling the texts."""
    doc_contexts = collect_list(struct("head", "start", "end", "before", "is_crowded"))
    requests = materialize(
        contexts.groupBy("load", ID).agg(doc_contexts.alias("wanted")),
        loads=collect_set("load"),
    )

    def extract_context(span: Column) -> Column:
        return span.withField(
            "context", substring(TEXT, span.start + 1, span.end - span.start)
        )

    return union_all(
        texts[load]
        .select(ID, text_bytes())
        .join(requests.frame.where(col("load") == load).hint("shuffle_hash"), ID)
        .select(ID, inline(transform("wanted", extract_context)))
        for load in requests.metrics["loads"] or [len(texts) - 1]
    )


def _find_repeats_by_digest(contexts: DataFrame, length: int) -> DataFrame:
    """Find repeats for skewed heads too large for one task by grouping substrings on SHA-256."""
    offsets = sequence(lit(0), F.length("context") - length)
    substrings = contexts.withColumn("offset", explode(offsets)).select(
        ID,
        (col("start") + col("offset")).alias("start"),
        unhex(sha2(substring("context", col("offset") + 1, length), 256)).alias(
            "digest"
        ),
    )
    repeated_digests = (
        substrings.groupBy("digest").count().where("count > 1").select("digest")
    )
    repeats = join_lookup(substrings, repeated_digests, ["digest"], "left_semi")
    return repeats.select(ID, "start", (col("start") + length).alias("end"))


def _compare_contexts(
    batches: Iterable[pa.RecordBatch], sampling: SuffixSampling
) -> Iterator[pa.RecordBatch]:
    """Yield at most one span per context, covering its repeated substrings, which all overlap."""
    for batch in rebatch_by_key(batches, ["head"]):
        data, offsets = flatten_bytes(batch["context"])
        head_offsets = batch["before"].to_numpy()
        num_substrings = np.diff(offsets) - sampling.length + 1
        span_start, span_end = np.zeros((2, len(batch)), np.int32)
        for distance in range(sampling.choices):
            starts = head_offsets - distance
            rows = np.flatnonzero((starts >= 0) & (starts < num_substrings))
            if len(rows) > 1:
                ids = factorize(
                    fixed_slices(data, offsets[rows] + starts[rows], sampling.length)
                )
                rows = rows[np.bincount(ids)[ids] > 1]
                span_start[rows] = starts[rows]
                span_end[rows] = np.maximum(
                    span_end[rows], starts[rows] + sampling.length
                )
        context_start = batch["start"].to_numpy()
        spans = pa.record_batch(
            {
                ID: batch[ID],
                "start": context_start + span_start,
                "end": context_start + span_end,
            }
        )
        yield spans.filter(span_end > 0)
