"""Passage deduplication using sliding windows of sentences (based on Raffel et al., 2020).

Each span of consecutive sentences is hashed, the hashes are joined across the corpus, and every
sentence in a later occurrence of a span is removed.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh3_128_digest

from ledgerwash.llm.arrays import iter_text_chunks
from ledgerwash.llm.documents import ID, TEXT, select_id_and_bytes, deduplicate_by_id
from ledgerwash.llm.spans import remove_spans
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import stage, workspace

# A sentence ends at a newline, terminal punctuation followed by whitespace, or CJK terminal
# punctuation. Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(
    r"""(?:\n|\.["')\]]*\s|!["')\]]*\s|\?["')\]]*\s|。|！|？)\s*""".encode()
)
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPAN_SCHEMA = f"digest_high bigint, digest_low bigint, {ID} bigint, start int, end int, is_echo boolean"


@dataclass(frozen=True)
class SpanConfig:
    """Thresholds for spans: the shortest qualifying windows starting or ending at each sentence.

    A window needs ``sentences`` sentences and ``min_words`` words, so chance repeats such as "Yes.
    No. Why?" are not removed. A window with ``enough_words`` words qualifies with fewer sentences.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 24

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.enough_words) < 1:
            raise ValueError("A span needs at least one sentence and one word.")

    def runs(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return spans as sorted (start, end) sentence indices, given per-sentence word counts."""
        word_offsets = [0, *accumulate(word_counts)]
        spans = set()
        for i, offset in enumerate(word_offsets):
            end = max(
                i + self.sentences, bisect_left(word_offsets, offset + self.min_words)
            )
            spans.add(
                (i, min(end, bisect_left(word_offsets, offset + self.enough_words)))
            )
            start = min(
                i - self.sentences,
                bisect_right(word_offsets, offset - self.min_words) - 1,
            )
            spans.add(
                (
                    max(
                        start,
                        bisect_right(word_offsets, offset - self.enough_words) - 1,
                    ),
                    i,
                )
            )
        return sorted(
            span for span in spans if span[0] >= 0 and span[1] <= len(word_counts)
        )


def remove_repeated_sentences(
    documents: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove sentences in spans that occur earlier in the same document or in one with a lower ID.

    Spans are compared by a 128-bit hash of their whitespace-normalized text. Adds ``spans`` (the
    merged byte ranges removed) and ``kept`` (the remaining text), replacing any existing columns
    with those names.

    Null text is treated as empty, texts too short for a span are unchanged, and long texts are
    processed in full. Rows with null IDs are dropped and the rest are deduplicated by ID (see
    ``deduplicate_by_id``). Empty input gives an empty result.
    """
    documents = deduplicate_by_id(documents)
    with workspace(documents.sparkSession) as retain:
        duplicate_spans = retain(_find_duplicate_spans(documents, shape))
    return remove_spans(documents, duplicate_spans).withColumn(
        "kept", col("kept").cast("string")
    )


def _find_duplicate_spans(documents: DataFrame, shape: SpanConfig) -> DataFrame:
    """Return (doc_id, start, end) for every occurrence of a span after the first."""
    hashed = stage(
        select_id_and_bytes(documents).mapInArrow(
            partial(_hash_spans, shape=shape), _SPAN_SCHEMA
        )
    )
    spans = hashed.where("NOT is_echo")
    shared_digests = (
        spans.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(ID).alias("first_id"), count("*").alias("documents"))
        .where("documents > 1")
        .drop("documents")
    )
    joined = join_lookup(
        spans, shared_digests, _DIGEST_COLUMNS, "inner", row_id=ID, may_broadcast=False
    )
    duplicates = joined.where(col(ID) > col("first_id"))
    span_cols = (ID, "start", "end")
    return duplicates.select(*span_cols).union(
        hashed.where("is_echo").select(*span_cols)
    )


def _hash_spans(
    batches: Iterable[pa.RecordBatch], shape: SpanConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per span. ``is_echo`` flags within-document duplicates, found without a join."""
    for chunk in iter_text_chunks(batches):
        spans_per_doc = [
            list(_iter_spans(text, shape)) for text in chunk[TEXT].to_pylist()
        ]
        if any(spans_per_doc):
            digests, starts, ends, is_duplicate = zip(
                *(span for spans in spans_per_doc for span in spans)
            )
            digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {
                    **dict(zip(_DIGEST_COLUMNS, digest_halves)),
                    ID: np.repeat(chunk[ID].to_numpy(), list(map(len, spans_per_doc))),
                    "start": np.array(starts, np.int32),
                    "end": np.array(ends, np.int32),
                    "is_echo": np.array(is_duplicate),
                }
            )


def _iter_spans(
    text: bytes, shape: SpanConfig
) -> Iterator[tuple[bytes, int, int, bool]]:
    bounds = [len(text) - len(text.lstrip())]
    bounds += [match.end() for match in _SENTENCE_END.finditer(text, bounds[0])]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    words = [text[start:end].split() for start, end in pairwise(bounds)]
    sentences = list(map(b" ".join, words))
    seen = set()
    for first, end in shape.runs(list(map(len, words))):
        digest = xxh3_128_digest(b" ".join(sentences[first:end]))
        yield digest, bounds[first], bounds[end], digest in seen
        seen.add(digest)
