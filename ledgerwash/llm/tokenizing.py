"""Executor-side text tokenization using a ``tokenizers`` library tokenizer file."""

import os
import string
from collections.abc import Callable
from dataclasses import astuple, dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerwash.llm.arrays import binary_array, chunk_bounds, flatten_bytes

TOKENIZER_DIR = "TOKENIZER_DIR"

# Recommended input batch size for an encoder.
ENCODED_AT_ONCE_BYTES = 2 * 2**20

_REMEMBERED_BYTES = 20 * 2**20
_BYTES_PER_CALL = 2**12
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ENDS_WORD = np.isin(np.arange(256), list(b'!"#$%&()*+,-.'))
_PLAIN_WORD = r"^ \pL+$"
# The character that byte-level tokenizers use to represent a space.
_SPACE_MARK = "Ġ"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token id.

    Set ``by_word`` if the tokenizer always splits at the space before a word, at punctuation
    following a letter, and at the start of a line, as standard byte-level and word-level BPE
    tokenizers do. Each distinct word is then encoded only once, which produces the same ids
    several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR, ""), name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)

    def largest_id(self) -> int:
        """Return the maximum token id, including the end-of-document id."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


class Encoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())

        # Word boundaries are marked by a suffix on the last token or a prefix on the first.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        token_to_id = self._tokenizer.get_vocab()
        self._is_marked = np.zeros(max(token_to_id.values()) + 1, bool)
        self._is_marked[list(token_to_id.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_SPACE_MARK)
            )
            for token in token_to_id
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending the end id to each. Return the token ids and offsets."""
        data, offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._vocabulary.by_word:
            is_split[_word_starts(data)] = True
            is_split[offsets[1:] - 1] = False
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)

        words = binary_array(data, split_offsets).dictionary_encode()
        id_bytes, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        token_offsets = word_offsets[np.searchsorted(split_offsets, offsets)] // 4
        ids = np.insert(
            id_bytes.view("<u4"), token_offsets[1:], self._vocabulary.end_id
        )
        return ids, token_offsets + np.arange(len(token_offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's ids as packed 32-bit integers, encoding any cache misses."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        positions = pc.index_in(self._words, words)
        slots = np.full(len(words), -1)
        slots[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(slots < 0)
        matches = pc.match_substring_regex(
            words.take(misses).view(pa.string()), _PLAIN_WORD
        )
        is_plain = matches.to_numpy(zero_copy_only=False)
        cached_words = [self._words]
        cached_ids = [self._ids]
        for indices, tokenize in (misses[is_plain], self._as_one_text), (
            misses[~is_plain],
            self._singly,
        ):
            slots[indices] = sum(map(len, cached_words)) + np.arange(len(indices))
            new_words = words.take(indices)
            cached_words.append(new_words)
            cached_ids += (
                tokenize(new_words[a:b])
                for a, b in chunk_bounds(new_words, _BYTES_PER_CALL)
            )
        self._words, self._ids = pa.concat_arrays(cached_words), pa.concat_arrays(
            cached_ids
        )
        # Arrow's pool would otherwise retain the old buffers, which are too small to be reused.
        pa.default_memory_pool().release_unused()
        return self._ids.take(slots)

    def _as_one_text(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one string (twice as fast) and split at word boundary markers."""
        text = flatten_bytes(words)[0].tobytes().decode()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        markers = np.flatnonzero(self._is_marked[ids])
        # Every word has at least one marker, so equal counts imply exactly one per word.
        if len(markers) != len(words):
            return self._singly(words)
        offsets = (
            np.append(0, markers + 1) if self._suffix else np.append(markers, len(ids))
        )
        return binary_array(ids.view(np.uint8), 4 * offsets)

    def _singly(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return binary_array(np.array(encoding.ids, "<u4").view(np.uint8), 4 * offsets)


def make_encoder_provider(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per Python worker.

    Workers reuse broadcast values across tasks, so an encoder stored in one is loaded once and
    keeps its word cache. Only the vocabulary (a few megabytes) is broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": astuple(vocabulary)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                Vocabulary(*broadcast.value["vocabulary"])
            )
        return broadcast.value["encoder"]

    return get_encoder


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where text can be split without changing its tokenization."""
    prev_idx = np.flatnonzero(data[1:-1] <= ord("."))
    prev_byte = data[prev_idx]
    byte = data[1:][prev_idx]
    next_byte = data[2:][prev_idx]
    word_follows = ~_MAY_BEGIN_SPACE.take(next_byte)
    starts_word = (byte == ord(" ")) & word_follows
    ends_word = _ENDS_WORD.take(byte) & _IS_ASCII_LETTER.take(prev_byte)
    ends_line = (byte == ord("\n")) & (prev_byte == ord(".")) & word_follows
    return np.concatenate(
        [prev_idx[starts_word | ends_word] + 1, prev_idx[ends_line] + 2]
    )
