"""Text similarity scoring, and signatures for pruning candidate pairs in similarity joins.

The score is 200 times the length of the longest common subsequence (LCS), divided by the sum of
the text lengths. Spark has no built-in for this, and ``levenshtein`` ranks pairs differently, so
these functions are vectorised over Arrow batches with NumPy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerwash.functions.hashing import mix64

_WORD_BITS = 64
# For longer texts or fewer pairs, Python's big integers are faster than arrays of 64-bit words.
_MAX_WORDS = 8
_MIN_PAIRS_PER_WORD = 32

# Letter profiles bucket characters into 64 classes. These characters are common in Portuguese and
# each get their own class; all others share the remaining classes. The choice affects only join
# performance, never the result.
_COMMON_CHARACTERS = "wúõêóçkôyjíáéxzfbqãgvhplctumdnirsoea "
LETTER_CLASSES = _WORD_BITS

# Maximum number of occurrences per class that a profile can distinguish.
PROFILE_PLANES = 4
PLANE_FIELDS = tuple(f"plane{index}" for index in range(PROFILE_PLANES))


def similarity(left: Column, right: Column) -> Column:
    """Score the similarity of two texts from 0 to 100, rounding half to even. Equal texts get 100."""
    # Marked non-deterministic so that a filter on the score doesn't evaluate the UDF twice.
    return arrow_udf(_similarity_scores, "int").asNondeterministic()(left, right)


def lcs_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common subsequence of two texts, which must not be null."""

    def compute_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(lcs_lengths(*_factorize_pairs(left, right)))

    return arrow_udf(compute_lengths, "bigint").asNondeterministic()(left, right)


def letter_profile(text: Column) -> Column:
    """Summarise a text's character counts in a fixed-size struct.

    * ``length``: the number of code points.
    * ``plane0`` to ``plane3``: bit c of plane k is set if class c occurs more than k times.
    * ``spare``: the number of characters that overflow the bit planes.
    """
    planes_ddl = ", ".join(f"{name} bigint" for name in PLANE_FIELDS)
    return arrow_udf(
        _compute_letter_profiles, f"length bigint, {planes_ddl}, spare bigint"
    )(text)


def minhash_bands(
    text: Column, num_bands: int, hashes_per_band: int, seed: int = 0
) -> Column:
    """Return an array of ``num_bands`` MinHash LSH keys over the text's character bigrams.

    Two texts with Jaccard similarity s match on a given key with probability
    ``s ** hashes_per_band``.
    """

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        keys = minhash_keys(
            texts.fill_null("").to_pylist(), num_bands, hashes_per_band, seed
        )
        return _to_list_array(pa.array(keys.T.ravel()), num_bands)

    return arrow_udf(compute_band_keys, "array<bigint>")(text)


def minhash_keys(
    texts: list[str], num_bands: int, hashes_per_band: int, seed: int = 0
) -> np.ndarray:
    """Compute ``minhash_bands`` for a batch of texts within a task, returning one row per band."""
    codes, starts, _ = _code_points([f"\0{text}" for text in texts])
    codes = codes.astype(np.uint64)
    # The sentinel prefixed to the next text completes the last bigram of the current one.
    bigram_hashes = mix64(codes << np.uint64(32) | np.roll(codes, -1))
    shape = (num_bands, hashes_per_band)
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64) | 1
    )
    keys = np.zeros((num_bands, len(texts)), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        keys[band] = mix64(keys[band]) + np.minimum.reduceat(
            bigram_hashes * multiplier, starts
        )
    return keys.view(np.int64)


def lcs_lengths(texts: list[str], pairs: np.ndarray) -> np.ndarray:
    """Compute ``lcs_length`` for a batch of pairs within a task.

    ``pairs`` is a (2, n) array of indexes into ``texts``.
    """
    lengths = np.fromiter(map(len, texts), np.int64)
    shorter, longer = np.where(
        lengths[pairs[0]] <= lengths[pairs[1]], pairs, pairs[::-1]
    )
    result = np.zeros(len(shorter), np.int64)
    widths = np.maximum(lengths[shorter] - 1, 0) // _WORD_BITS + 1
    for num_words in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == num_words)
        if num_words <= _MAX_WORDS and len(rows) >= num_words * _MIN_PAIRS_PER_WORD:
            text_ids, inverse = np.unique(
                [shorter[rows], longer[rows]], return_inverse=True
            )
            result[rows] = _bit_parallel_lcs_lengths(
                [texts[i] for i in text_ids], *inverse.reshape(2, -1), num_words
            )
        else:
            result[rows] = [
                _bit_parallel_lcs_length(texts[shorter[i]], texts[longer[i]])
                for i in rows
            ]
    return result


def _similarity_scores(left: pa.Array, right: pa.Array) -> pa.Array:
    texts, pairs = _factorize_pairs(left, right)
    match_lengths = lcs_lengths(texts, pairs)
    total_lengths = np.fromiter(map(len, texts), np.int64)[pairs].sum(axis=0)
    scores = np.where(
        total_lengths > 0,
        np.rint(200 * match_lengths / np.maximum(total_lengths, 1)),
        100,
    )
    return pa.array(
        scores.astype(np.int32), mask=np.logical_or(left.is_null(), right.is_null())
    )


def _factorize_pairs(left: pa.Array, right: pa.Array) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode two columns, returning the distinct texts and a (2, n) index array."""
    encoded = pa.concat_arrays([left, right]).fill_null("").dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy().reshape(2, -1)


def _bit_parallel_lcs_length(pattern: str, text: str) -> int:
    """Compute the LCS length with the bit-parallel algorithm of Hyyrö (2004)."""
    match_masks: dict[str, int] = {}
    for index, character in enumerate(pattern):
        match_masks[character] = match_masks.get(character, 0) | 1 << index
    unmatched = all_bits = (1 << len(pattern)) - 1
    for character in text:
        matches = unmatched & match_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & all_bits
    return len(pattern) - unmatched.bit_count()


def _bit_parallel_lcs_lengths(
    texts: list[str], shorter: np.ndarray, longer: np.ndarray, num_words: int
) -> np.ndarray:
    """Compute ``_bit_parallel_lcs_length`` for a batch of index pairs.

    The shorter text of each pair must fit in ``num_words`` 64-bit words, at one bit per character.
    """
    codes, starts, lengths = _code_points(texts)
    alphabet, char_ids = np.unique(codes, return_inverse=True)
    text_ids = np.repeat(np.arange(len(texts)), lengths)
    word_offsets, bit_offsets = np.divmod(
        np.arange(len(codes)) - starts[text_ids], _WORD_BITS
    )
    match_masks = np.zeros((num_words, len(texts), len(alphabet)), np.uint64)
    np.bitwise_or.at(
        match_masks,
        (word_offsets % num_words, text_ids, char_ids),
        1 << bit_offsets.astype(np.uint64),
    )

    # Sort by descending length so the active pairs are always a prefix of the arrays.
    order = np.argsort(-lengths[longer], kind="stable")
    patterns = shorter[order]
    cursors = starts[longer[order]]
    steps = lengths[longer[order]]
    unmatched = np.full((num_words, len(order)), ~np.uint64(0))
    for step, num_active in enumerate(
        np.searchsorted(-steps, -np.arange(steps.max(initial=0)))
    ):
        current_chars = char_ids[cursors[:num_active] + step]
        carry = 0
        for word, state in enumerate(unmatched[:, :num_active]):
            matches = state & match_masks[word, patterns[:num_active], current_chars]
            total = state + matches + carry
            if word + 1 < num_words:
                carry = (matches | state & ~total) >> (_WORD_BITS - 1)
            np.bitwise_or(total, state - matches, out=state)

    result = np.empty(len(order), np.int64)
    result[order] = np.bitwise_count(~unmatched).sum(axis=0)
    return result


def _compute_letter_profiles(texts: pa.Array) -> pa.Array:
    codes, _, lengths = _code_points(texts.fill_null("").to_pylist())
    num_shared_classes = LETTER_CLASSES - len(_COMMON_CHARACTERS)
    classes = codes % num_shared_classes
    for rank, character in enumerate(_COMMON_CHARACTERS):
        classes[codes == ord(character)] = num_shared_classes + rank
    bins = np.repeat(np.arange(len(texts)), lengths) * LETTER_CLASSES + classes
    counts = np.bincount(bins, minlength=len(texts) * LETTER_CLASSES).reshape(
        -1, LETTER_CLASSES
    )

    fields = {"length": lengths}
    for index, name in enumerate(PLANE_FIELDS):
        fields[name] = (
            np.packbits(counts > index, axis=1, bitorder="little").view("<i8").ravel()
        )
    fields["spare"] = np.maximum(counts - PROFILE_PLANES, 0).sum(axis=1)
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points, and the start offset and length of each text."""
    lengths = np.array([len(text) for text in texts], np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return codes, np.cumsum(lengths) - lengths, lengths


def _to_list_array(values: pa.Array, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )
