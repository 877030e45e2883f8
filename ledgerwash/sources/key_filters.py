"""Bloom filters over the integer keys of sorted Parquet files, used for file skipping in lookups.

Each file's filter is split into segments, one per key range. A key is tested only against the
segment that covers it, so the false positive rate doesn't grow with the number of lookup keys.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    percentile_approx,
    sequence,
    sort_array,
)

from ledgerwash.functions.hashing import mix64

FILTER_SCHEMA = "file string, low bigint, high bigint, bits binary"
_HIT_SCHEMA = "file string, key bigint"

# These give a false positive rate of about 1 in 300.
_BITS_PER_KEY, _HASHES = 12, 6
# Maximum error of the approximate bucket boundaries, as a fraction of one bucket.
_SLICE_ERROR = 0.1


def build_filters(keys_df: DataFrame) -> DataFrame:
    """Build Bloom filters from non-null (file, key) rows without a shuffle."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].unique():
                keys = np.unique(
                    batch["key"].filter(pc.equal(batch["file"], file)).to_numpy()
                )
                bits = np.zeros((len(keys) * _BITS_PER_KEY // 8 + 8) * 8, bool)
                bits[_bit_positions(keys, len(bits))] = True
                fields = (file.as_py(), keys[0], keys[-1], np.packbits(bits).tobytes())
                yield pa.record_batch(
                    [[f] for f in fields], names=["file", "low", "high", "bits"]
                )

    return keys_df.mapInArrow(build, FILTER_SCHEMA)


def probe_filters(filters: DataFrame, keys: Sequence[int]) -> DataFrame:
    """Return (file, key) pairs where the file may contain the key, with no false negatives."""
    lookup_keys = np.unique(np.array(keys, np.int64))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _probe_batch(batch, lookup_keys)

    return filters.mapInArrow(probe, _HIT_SCHEMA)


def probe_in_slices(
    filters: DataFrame, keys_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Like ``probe_filters``, for a column of distinct keys too large to collect to the driver.

    The keys are range-partitioned into ``num_buckets`` (at least two) equal-frequency buckets. Each
    filter segment is replicated to the buckets it overlaps and streamed against their keys.
    """
    keys_df = keys_df.toDF("key").select(col("key").cast("bigint")).dropna()
    fractions = [n / num_buckets for n in range(1, num_buckets)]
    bounds_df = keys_df.agg(
        percentile_approx("key", fractions, round(num_buckets / _SLICE_ERROR))
    )
    bounds = np.array(bounds_df.first()[0] or [], np.int64)

    @arrow_udf("bigint")
    def bucketize(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy()))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_keys = np.empty(0, np.int64)
        for batch in batches:
            key_rows = np.flatnonzero(batch["keys"].is_valid()).tolist()
            for key_row, end in pairwise([-1, *key_rows, len(batch)]):
                if key_row >= 0:
                    lookup_keys = batch["keys"][key_row].values.to_numpy()
                yield from _probe_batch(batch[key_row + 1 : end], lookup_keys)

    sorted_keys = sort_array(collect_list("key")).alias("keys")
    bucket_keys = (
        keys_df.withColumn("slice", bucketize("key")).groupBy("slice").agg(sorted_keys)
    )
    segments = filters.withColumn(
        "slice", explode(sequence(bucketize("low"), bucketize("high")))
    )
    # A bucket's key row has a null file, so it sorts before the bucket's filter segments.
    combined = bucket_keys.unionByName(segments, allowMissingColumns=True).repartition(
        "slice"
    )
    return combined.sortWithinPartitions("slice", "file").mapInArrow(probe, _HIT_SCHEMA)


def _probe_batch(
    segments: pa.RecordBatch, lookup_keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    starts = np.searchsorted(
        lookup_keys, segments["low"].to_numpy(zero_copy_only=False)
    )
    ends = np.searchsorted(
        lookup_keys, segments["high"].to_numpy(zero_copy_only=False), "right"
    )
    for i in np.flatnonzero(starts < ends):
        bits = np.unpackbits(np.frombuffer(segments["bits"][i].as_buffer(), np.uint8))
        candidates = lookup_keys[starts[i] : ends[i]]
        hits = candidates[bits[_bit_positions(candidates, len(bits))].all(axis=0)]
        yield pa.record_batch(
            {"file": pa.repeat(segments["file"][i], len(hits)), "key": hits}
        )


def _bit_positions(keys: np.ndarray, num_bits: int) -> np.ndarray:
    salts = np.arange(_HASHES, dtype=np.uint64)[:, None]
    return mix64(mix64(keys.view(np.uint64)) + salts) % np.uint64(num_bits)
