"""Per-document text statistics used by quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerwash.llm.arrays import chunk_bounds, flatten_bytes, factorize
from ledgerwash.llm.documents import limit_arrow_batch_size, text_or_empty

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_REPEAT_WINDOW = 3
# Small enough for a chunk's hash tables to fit in the CPU cache.
_CHUNK_BYTES = 2**17


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, overwriting any columns with those names.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    All statistics are 0 for null or empty text.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    statistics = arrow_udf(_compute_statistics, schema)(text_or_empty())
    return limit_arrow_batch_size(documents).withColumns(
        {name: statistics[name] for name in STATISTICS}
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    chunk_counts = [
        _compute_chunk_counts(texts[start:end])
        for start, end in chunk_bounds(texts, _CHUNK_BYTES)
    ]
    counts = np.hstack([np.empty((len(STATISTICS), 0)), *chunk_counts]).astype(np.int64)
    return pa.StructArray.from_arrays(list(counts), STATISTICS)


def _compute_chunk_counts(texts: pa.Array) -> np.ndarray:
    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts))

    data, offsets = flatten_bytes(texts)
    word_rows, words = _flatten_non_blank(pc.ascii_split_whitespace(texts))
    line_rows, lines = _flatten_non_blank(pc.split_pattern(texts, "\n"))
    distinct_lines = np.unique(line_rows << 32 | factorize(lines))
    return np.stack(
        [
            count_per_text(word_rows),
            count_per_text(word_rows, pc.utf8_length(words).to_numpy()),
            np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), offsets)),
            count_per_text(line_rows),
            count_per_text(line_rows) - count_per_text(distinct_lines >> 32),
            count_per_text(word_rows[_in_repeated_window(word_rows, factorize(words))]),
        ]
    )


def _flatten_non_blank(split_texts: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten the lists and return the row indices and values of the non-blank strings."""
    values = split_texts.flatten()
    is_non_blank = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(values)), 0)
    return pc.list_parent_indices(split_texts).filter(
        is_non_blank
    ).to_numpy(), values.filter(is_non_blank)


def _in_repeated_window(word_rows: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        word_rows[_REPEAT_WINDOW - 1 :] == word_rows[: 1 - _REPEAT_WINDOW]
    )
    ngram_ids = word_rows[starts]
    # Extend the n-grams one word at a time, pruning those that are already unique in their text.
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids << 32 | word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    repeat_mask = np.zeros(len(word_ids), bool)
    repeat_mask[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return repeat_mask
