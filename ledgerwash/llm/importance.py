"""Select documents similar to a target corpus using importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one for the target and one for
the raw corpus. A document's weight is the ratio of its probabilities under the two models. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement in
proportion to their weights (Xie, Santurkar, Ma and Liang, 2023).
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerwash.functions.hashing import mix64
from ledgerwash.llm.arrays import uint64_windows, flatten_bytes, iter_text_chunks
from ledgerwash.llm.documents import (
    ID,
    TEXT,
    select_id_and_bytes,
    limit_arrow_batch_size,
    deduplicate_by_id,
    text_bytes,
    join_results,
)
from ledgerwash.operators.ordering import with_running_total, with_row_number
from ledgerwash.scratch import checkpoint, materialize

BUCKETS = 10_000

_WEIGHT_SCHEMA = f"{ID} bigint, log_weight double, has_words boolean"

# Additive smoothing for every bucket of both models, to limit the influence of rare n-grams.
_PSEUDO_COUNT = 50.0

# A token is a run of bytes of the same kind. All non-ASCII bytes are treated as letters.
_SPACE, _LETTER, _PUNCTUATION = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _LETTER if byte.isalnum() or byte >= b"\x80" else _PUNCTUATION
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
# Replaces any token equal to the previous one, so all consecutive repeats share the same features.
_REPEAT_MARKER = 1


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    size: float | DataFrame,
    buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample documents without replacement, favouring those similar to the ``target`` texts.

    ``size`` is either the fraction to keep (the row count is rounded up) or a DataFrame of labels
    (doc_id, is_good) for some documents, in which case the sample size maximises label agreement.
    Adds or overwrites ``log_weight``, ``draw`` (the 1-based sampling order) and ``kept``. Each
    model is fitted on its full corpus.

    A text that is null or has no words gets log weight 0, but is ranked last and never kept. If the
    target is empty, all log weights are 0. Long texts are not truncated. Duplicate texts get equal
    weights but independent noise, which depends only on ``seed`` and the id; ties go to the smaller
    id. Null ids are dropped and duplicate ids are counted once (see ``deduplicate_by_id``). Empty
    input returns an empty result.
    """
    if not isinstance(size, DataFrame) and not 0 <= size <= 1:
        raise ValueError(f"The share to keep must lie between 0 and 1, not {size}.")
    documents = deduplicate_by_id(documents)
    weight_fn = partial(
        _compute_log_weights, log_ratios=fit_log_ratios(documents, target, buckets)
    )
    weighted = select_id_and_bytes(documents).mapInArrow(weight_fn, _WEIGHT_SCHEMA)
    weights = materialize(weighted, worded=count_if("has_words"))
    sort_key = when(col("has_words"), col("log_weight") + gumbel_noise(col(ID), seed))
    keyed = weights.frame.select(ID, "log_weight", sort_key.alias("key"))
    ranked = checkpoint(
        with_row_number(keyed, [], [desc("key"), ID], "draw").drop("key")
    )
    if isinstance(size, DataFrame):
        k = _select_sample_size(ranked, size, weights.rows)
    else:
        k = math.ceil(round(size * weights.rows, 6))
    is_sampled = col("draw") <= min(k, weights.metrics["worded"])
    return join_results(documents, ranked.withColumn("kept", is_sampled))


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Fit both models and return log(target probability / raw probability) for each bucket."""
    count_fn = partial(_count_buckets, buckets=buckets)
    raw_counts, target_counts = (
        limit_arrow_batch_size(corpus.select(text_bytes()))
        .mapInArrow(count_fn, "bucket bigint, n bigint")
        .withColumn("model", lit(model))
        for model, corpus in enumerate((raw, target))
    )
    totals = (
        raw_counts.union(target_counts).groupBy("model", "bucket").sum("n").toArrow()
    )
    model, bucket, n = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((2, buckets))
    counts[model, bucket] = n
    # Scale to the same total so both models are smoothed equally and their normalisers cancel.
    counts[0] *= counts[1].sum() / max(counts[0].sum(), 1)
    return np.log(counts[1] + _PSEUDO_COUNT) - np.log(counts[0] + _PSEUDO_COUNT)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return standard Gumbel noise that is deterministic for a given key and seed."""
    uniform = (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / 2.0**52
    return -ln(-ln(uniform))


def _select_sample_size(ranked: DataFrame, labels: DataFrame, n_documents: int) -> int:
    """Return the largest sample size that maximises good labels minus bad labels in the sample."""
    score = F.sum(2 * col("is_good").cast("int") - 1).alias("points")
    labelled = ranked.join(labels.groupBy(ID).agg(score).dropna(), ID).select(
        "draw", "points"
    )
    best, total = (
        with_running_total(labelled, [], ["draw"], col("points"))
        .agg(F.max(struct("before", "draw")), F.sum("points"))
        .first()
    )
    return n_documents if best is None or total >= best.before else best.draw - 1


def _count_buckets(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for chunk in iter_text_chunks(batches):
        counts += np.bincount(_hash_ngrams(chunk[TEXT], buckets)[1], minlength=buckets)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})


def _compute_log_weights(
    batches: Iterable[pa.RecordBatch], log_ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        rows, ngrams = _hash_ngrams(chunk[TEXT], len(log_ratios))
        log_weights = np.bincount(rows, log_ratios[ngrams], len(chunk)).astype(
            np.float64
        )
        has_words = np.bincount(rows, minlength=len(chunk)) > 0
        yield pa.record_batch(
            {ID: chunk[ID], "log_weight": log_weights, "has_words": has_words}
        )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    data, offsets = flatten_bytes(texts)
    kinds = _BYTE_KINDS.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = kinds[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    lengths = np.diff(boundaries)[is_token]

    tokens = _hash_slices(data, starts, lengths)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    is_same_row = rows[1:] == rows[:-1]
    tokens[1:][is_same_row & (tokens[1:] == tokens[:-1])] = _REPEAT_MARKER
    bigrams = mix64(3 * tokens[:-1] + tokens[1:])[is_same_row]
    ngrams = np.concatenate([tokens, bigrams]) % np.uint64(buckets)
    return np.concatenate([rows, rows[1:][is_same_row]]), ngrams.view(np.int64)


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty slices of any length by summing the hashes of their 8-byte blocks."""
    n_blocks = (lengths + 7) >> 3
    first_blocks = np.cumsum(n_blocks) - n_blocks
    offsets = np.repeat(starts - 8 * first_blocks, n_blocks) + 8 * np.arange(
        n_blocks.sum()
    )
    bytes_left = (np.repeat(starts + lengths, n_blocks) - offsets).view(np.uint64)
    blocks = uint64_windows(data)[offsets] << (64 - 8 * np.minimum(bytes_left, 8))
    return np.add.reduceat(mix64(blocks + bytes_left), first_blocks)
