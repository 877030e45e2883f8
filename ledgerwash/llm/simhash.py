"""Near-duplicate document clustering with SimHash and an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their eight bytes.
Distinct fingerprints are indexed by (position, byte). Pairs in the same posting list that match in
at least 8 - d byte positions are candidates, which are verified by exact Hamming distance.

A close pair matches in one of its first d + 1 bytes, so only those are indexed. It also matches in
two of its first d + 2, and so on, so a list can be split by the next shared byte without losing a
pair. A single-byte list holds 1/256 of the corpus and is always split once; oversized sublists are
split repeatedly. When no further byte is guaranteed to match, the remaining bits are partitioned
into d + 1 sets, at least one of which must match. No task compares all pairs of a long list.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    transform,
)
from xxhash import xxh64_intdigest

from ledgerwash.llm.arrays import run_bounds, iter_text_chunks, rebatch_by_key
from ledgerwash.llm.documents import (
    ID,
    TEXT,
    select_id_and_bytes,
    deduplicate_by_id,
    join_results,
)
from ledgerwash.operators.columns import union_all
from ledgerwash.operators.graphs import connected_components, reduce_to_star_edges
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import checkpoint, stage, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
LIST_SIZE = 256

_BYTES = 8
_SHINGLE_SEED = 42
# Posting list key: a mask of the bytes its members share, and the values of those bytes.
_LIST = ["mask", "value"]
# Tokenize text in chunks of about this many bytes, so per-chunk counts fit in 16 bits.
_STRETCH_BYTES = 2**16
_SPACE = re.compile(rb"\s")
# A bit set is less selective than a byte, so splitting pays off only on lists this many times longer.
_BIT_SPLIT_FACTOR = 4


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, adding or replacing ``fingerprint`` and ``component_id``.

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the ASCII-lowercased
    shingles. Fingerprints within Hamming distance ``max_distance`` are linked, and each connected
    component is labeled with its lowest doc_id. Exact duplicates are never expanded into pairs.

    A text with too few words forms one shingle, and long texts are processed in full. Null and
    blank texts have fingerprint 0 and are linked normally. Rows with null IDs are dropped and the
    rest are deduplicated by ID (see ``deduplicate_by_id``). Empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")
    documents = deduplicate_by_id(documents)
    hash_batches = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed = checkpoint(
        select_id_and_bytes(documents).mapInArrow(
            hash_batches, f"{ID} bigint, node bigint"
        )
    )
    nodes = checkpoint(hashed.groupBy("node").agg(F.min(ID).alias("first_id")))
    edges = build_spanning_edges(
        nodes.select(col("node").alias("fingerprint")), max_distance
    )
    members = connected_components(nodes, edges)
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = join_lookup(members, component_ids, ["component"]).select(
        "node", "component_id"
    )
    labeled = join_lookup(hashed, labels, ["node"]).withColumnRenamed(
        "node", "fingerprint"
    )
    return join_results(documents, labeled)


def build_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Return (source, target) edges with the same connectivity as all close fingerprint pairs."""
    return (
        build_posting_lists(fingerprints, max_distance, list_size)
        .repartition(*_LIST)
        .sortWithinPartitions(*_LIST)
        .mapInArrow(
            lambda batches: reduce_to_star_edges(
                _find_close_pairs(batches, max_distance)
            ),
            "source bigint, target bigint",
        )
    )


def build_posting_lists(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Index distinct fingerprints as (mask, value, fingerprint) so close pairs share a posting list.

    Lists longer than ``list_size`` are split until their members share 8 - ``max_distance`` bytes.
    Any that are still several times that size are split further by bit sets.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"Bytes can vouch for distances from 0 to 7, not {max_distance}."
        )
    max_key_bytes = _BYTES - max_distance
    min_key_bytes = min(2, max_key_bytes)
    postings = fingerprints.selectExpr("fingerprint", "0L AS mask", "-1 AS position")
    for key_bytes in range(min_key_bytes):
        postings = _post_by_next_byte(postings, last_position=max_distance + key_bytes)
    finished = []
    for key_bytes in range(min_key_bytes, max_key_bytes):
        oversized = materialize(_find_oversized_lists(postings, list_size))
        if not oversized.rows:
            break
        finished.append(join_lookup(postings, oversized, _LIST, "left_anti"))
        to_split = stage(
            join_lookup(postings, oversized, _LIST, "left_semi").drop("value")
        )
        postings = _post_by_next_byte(to_split, last_position=max_distance + key_bytes)
    else:
        postings = union_all(
            _split_by_bits(postings, max_distance, _BIT_SPLIT_FACTOR * list_size)
        )
    return union_all([*finished, postings]).select(*_LIST, "fingerprint")


def _post_by_next_byte(postings: DataFrame, last_position: int) -> DataFrame:
    positions = sequence(col("position") + 1, lit(last_position))
    return (
        postings.withColumn("position", explode(positions))
        .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
        .withColumn("value", expr("fingerprint & mask"))
    )


def _find_oversized_lists(postings: DataFrame, size: int) -> DataFrame:
    return postings.groupBy(*_LIST).count().where(col("count") > size).select(*_LIST)


def _split_by_bits(
    postings: DataFrame, max_distance: int, list_size: int
) -> Iterator[DataFrame]:
    """Yield postings from lists within the size limit, and reindex the rest with wider masks."""
    num_sets, mask = max_distance + 1, col("mask")
    free_bits = F.filter(sequence(lit(0), lit(63)), lambda bit: getbit(mask, bit) == 0)

    def set_bit(acc: Column, bit: Column) -> Column:
        return acc.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), bit))

    def extend_mask(set_index: Column) -> Column:
        # Assign bits round-robin so that each set gets a share of the bits that vary.
        return aggregate(
            F.filter(free_bits, lambda _, i: i % num_sets == set_index), mask, set_bit
        )

    masks = transform(lit(list(range(num_sets))), extend_mask).alias("masks")
    while True:
        splittable = _find_oversized_lists(postings, list_size).where(
            64 - bit_count(mask) > num_sets
        )
        oversized = materialize(splittable.select(*_LIST, masks))
        if not oversized.rows:
            yield postings
            return
        yield join_lookup(postings, oversized, _LIST, "left_anti")
        to_split = join_lookup(postings, oversized, _LIST, "inner")
        reindexed = stage(
            to_split.select("fingerprint", explode("masks").alias("mask"))
        )
        postings = reindexed.withColumn("value", expr("fingerprint & mask"))


def _find_close_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield close pairs by comparing members ``offset`` rows apart, vectorized across lists."""
    for batch in rebatch_by_key(batches, _LIST):
        fingerprints = batch["fingerprint"].to_numpy()
        bounds = run_bounds(*(batch[name].to_numpy() for name in _LIST))
        max_offsets = (
            np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(fingerprints)) - 1
        )
        rows = np.arange(len(fingerprints))
        for offset in range(1, max_offsets.max() + 1):
            rows = rows[max_offsets[rows] >= offset]
            differences = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            shared_bytes = np.bitwise_count(
                (differences.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(shared_bytes >= _BYTES - max_distance)
            verified = rows[
                candidates[np.bitwise_count(differences[candidates]) <= max_distance]
            ]
            if len(verified):
                yield np.stack(
                    [fingerprints[verified], fingerprints[verified + offset]]
                )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        bits = np.stack(
            [_majority_bits(text, shingle_words) for text in chunk[TEXT].to_pylist()]
        )
        yield pa.record_batch({ID: chunk[ID], "node": np.packbits(bits).view(np.int64)})


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for words in _iter_word_chunks(text, shingle_words):
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED))
        bits = np.unpackbits(np.fromiter(digests, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return 2 * bit_counts > num_shingles


def _iter_word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield lowercased words in bounded chunks that overlap so each shingle is in exactly one."""
    words, start, is_short = [], 0, True
    while start < len(text):
        space = _SPACE.search(text, start + _STRETCH_BYTES)
        end = space.end() if space else len(text)
        words = words + text[start:end].lower().split()
        start = end
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        yield words
