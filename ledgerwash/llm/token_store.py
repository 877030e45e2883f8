"""Store token ids in raw binary shards, with a minimal perfect hash index for lookup by doc_id.

A store is a folder with the following files. All numbers are little-endian.

- ``shards/<first doc_id>.bin``: the raw token ids of consecutive documents, by ascending doc_id.
- ``shard_list``: a Parquet table with each shard's first doc_id (shard), token count and global
  token offset. Any shard file not listed here is an orphan from a failed run.
- ``index/<part>.mph``: an 8-byte length prefix, the serialized perfect hash function, and one
  ``_RECORD`` per slot. The index stores no keys. Lookups are verified against the record's
  fingerprint, the XXH64 of the doc_id.
- ``store.json``: the token id dtype and the number of index partitions. It is written last.

Tasks write each file under a unique temporary name and then rename it, so failed or retried tasks
leave no corrupt output. The folder must be on a file system that PyArrow can open.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from ledgerwash.llm.arrays import run_bounds, iter_text_chunks
from ledgerwash.llm.documents import ID, TEXT, select_id_and_bytes, deduplicate_by_id
from ledgerwash.llm.perfect_hash import NO_SLOT, PerfectHash
from ledgerwash.llm.tokenizing import (
    ENCODED_AT_ONCE_BYTES,
    Encoder,
    Vocabulary,
    make_encoder_provider,
)
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.ordering import with_running_total
from ledgerwash.scratch import stage, workspace
from ledgerwash.settings import SHUFFLE_PARTITIONS
from ledgerwash.sources.files import resolve_path
from ledgerwash.sources.tables import write_table

SHARD_TOKENS = 2**28
PART_KEYS = 2**15

# offset is a document's token offset within its shard; start is its offset in the whole store.
_FIELDS = ("fingerprint", "shard", "offset", "n_tokens", "start")
_RECORD = np.dtype([(name, "<i8") for name in _FIELDS])
_PLACE = f"{ID} bigint, shard bigint, offset bigint, n_tokens bigint"
_SETTINGS = "store.json"
# The seed used by Spark's xxhash64, which is collision-free for 64-bit ids.
_FINGERPRINT_SEED = 42
_READ_AT_ONCE_TOKENS = 2**21


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store. ``uri`` is its folder, as a URI or an absolute local path."""

    uri: str
    id_type: str
    parts: int

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open a fully written store."""
        with _open_input(uri, _SETTINGS) as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found.

        Takes four small reads regardless of store size and does not need Spark.
        """
        digest = xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _FINGERPRINT_SEED
        )
        fingerprint = np.array([digest], np.uint64).view(np.int64)
        _, records = self._probe(int(fingerprint[0]) % self.parts, fingerprint)
        if not len(records):
            return None
        return self._payloads(
            records["shard"][0], records["offset"], records["n_tokens"]
        )[0]

    def read(self, keys: DataFrame) -> DataFrame:
        """Fetch the document for each distinct ``doc_id`` in ``keys``, skipping unknown ids.

        Returns doc_id, start, n_tokens and ``ids``, the token ids packed as little-endian uint32.
        """
        doc_ids = keys.select(col(ID).cast("bigint").alias(ID)).dropna()
        by_part = self._with_part(doc_ids.distinct()).repartition("part")
        schema = ", ".join(f"{name} bigint" for name in (ID, *_FIELDS))
        records = by_part.sortWithinPartitions("part").mapInArrow(
            self._probe_batches, schema
        )
        # Each small record expands to a full document, so Spark must not coalesce these partitions.
        read_bucket = floor(col("start") / _READ_AT_ONCE_TOKENS)
        by_bucket = records.repartition(
            SHUFFLE_PARTITIONS.of(keys.sparkSession), read_bucket
        )
        return by_bucket.sortWithinPartitions("start").mapInArrow(
            self._fetch_batches,
            f"{ID} bigint, start bigint, n_tokens bigint, ids binary",
        )

    def _with_part(self, rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("fingerprint", xxhash64(ID))
        return hashed.withColumn("part", pmod("fingerprint", lit(self.parts)))

    def _probe(
        self, part: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and records of the fingerprints found in an index partition."""
        with _open_input(self.uri, f"index/{part}.mph") as file:
            header_size = int.from_bytes(file.read(8), "little")
            slots = PerfectHash.from_bytes(file.read(header_size)).slots(fingerprints)
            rows = np.flatnonzero(slots != NO_SLOT)
            if not len(rows):
                return rows, np.empty(0, _RECORD)
            start_slot = int(slots[rows].min())
            end_slot = int(slots[rows].max()) + 1
            file.seek(8 + header_size + start_slot * _RECORD.itemsize)
            slot_records = np.frombuffer(
                file.read((end_slot - start_slot) * _RECORD.itemsize), _RECORD
            )
        records = slot_records[slots[rows] - start_slot]
        is_match = records["fingerprint"] == fingerprints[rows]
        return rows[is_match], records[is_match]

    def _payloads(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Fetch nearby documents from a shard in one range read. Offsets must be ascending."""
        itemsize = np.dtype(self.id_type).itemsize
        starts = offsets - offsets[0]
        with _open_input(self.uri, f"shards/{shard}.bin") as file:
            data = file.read_at(
                int(starts[-1] + lengths[-1]) * itemsize, int(offsets[0]) * itemsize
            )
        token_ids = np.frombuffer(data, self.id_type, starts[-1] + lengths[-1]).astype(
            "<u4"
        )
        return [
            token_ids[start : start + length] for start, length in zip(starts, lengths)
        ]

    def _probe_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            for first, end in pairwise(run_bounds(parts)):
                rows, records = self._probe(parts[first], fingerprints[first:end])
                fields = {name: records[name].copy() for name in _FIELDS}
                yield pa.record_batch({ID: batch[ID].take(first + rows), **fields})

    def _fetch_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, offsets, lengths, starts = (
                batch[name].to_numpy() for name in _FIELDS[1:]
            )
            for first, end in pairwise(
                run_bounds(shards, starts // _READ_AT_ONCE_TOKENS)
            ):
                payloads = self._payloads(
                    shards[first], offsets[first:end], lengths[first:end]
                )
                token_ids = pa.array(
                    [payload.tobytes() for payload in payloads], pa.binary()
                )
                yield batch[first:end].select([ID, "start", "n_tokens"]).append_column(
                    "ids", token_ids
                )


def write_token_store(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    shard_tokens: int = SHARD_TOKENS,
    part_keys: int = PART_KEYS,
) -> TokenStore:
    """Tokenize the documents into a new store in ``folder``, which all executors must share.

    Token ids use two bytes each if the vocabulary fits, and four otherwise. A shard is closed once
    it reaches ``shard_tokens`` tokens, and each index partition has about ``part_keys`` documents.

    Null or empty text is stored as just the end-of-text token, and long texts are never truncated
    or split across shards. Rows with a null id are dropped, the rest are deduplicated by id (see
    ``deduplicate_by_id``), and other columns are ignored. Empty input produces a valid, empty store.
    """
    spark = documents.sparkSession
    uri = resolve_path(spark, folder)[1].toUri().toString()
    _make_folders(uri)
    store = TokenStore(
        uri, "<u2" if vocabulary.largest_id() < 2**16 else "<u4", parts=1
    )

    sorted_docs = (
        select_id_and_bytes(deduplicate_by_id(documents))
        .repartitionByRange(ID)
        .sortWithinPartitions(ID)
    )
    encoder = make_encoder_provider(spark, vocabulary)
    write_shards = partial(
        _write_shards, store=store, encoder=encoder, shard_tokens=shard_tokens
    )
    with workspace(spark):
        locations = stage(sorted_docs.mapInArrow(write_shards, _PLACE))
        store = replace(store, parts=max(1, math.ceil(locations.count() / part_keys)))
        records = _with_global_offset(
            locations, write_table(_summarize_shards(locations), f"{folder}/shard_list")
        )
        _write_index(store, store._with_part(records).select("part", *_FIELDS))
    with _open_atomic_output(uri, _SETTINGS) as file:
        file.write(
            json.dumps({"id_type": store.id_type, "parts": store.parts}).encode()
        )
    return store


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    store: TokenStore,
    encoder: Callable[[], Encoder],
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a task's sorted documents into shard files and yield each document's location."""
    chunks = iter_text_chunks(batches, min(ENCODED_AT_ONCE_BYTES, shard_tokens))
    for first_chunk in chunks:
        shard = first_chunk[ID][0].as_py()
        tokens_written = 0
        with _open_atomic_output(store.uri, f"shards/{shard}.bin") as file:
            for chunk in chain([first_chunk], chunks):
                token_ids, bounds = encoder().encode(chunk[TEXT])
                file.write(token_ids.astype(store.id_type).tobytes())
                locations = {
                    "offset": tokens_written + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
                yield pa.record_batch(
                    {ID: chunk[ID], "shard": [shard] * len(chunk), **locations}
                )
                tokens_written += len(token_ids)
                if tokens_written >= shard_tokens:
                    break


def _summarize_shards(locations: DataFrame) -> DataFrame:
    shards = locations.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    return with_running_total(shards, [], ["shard"], col("tokens"))


def _with_global_offset(locations: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``start``: a document's offset in its shard plus the token count of preceding shards."""
    records = join_lookup(
        locations, shards.select("shard", "before"), ["shard"], row_id=ID
    )
    return records.withColumn("start", col("before") + col("offset"))


def _write_index(store: TokenStore, records: DataFrame) -> None:
    """Write all index partitions, including empty ones."""

    def write_partition(part: pa.Table, rows: pa.Table) -> pa.Table:
        fingerprints = rows["fingerprint"].to_numpy()
        perfect_hash = PerfectHash.build(fingerprints)
        slots = perfect_hash.slots(fingerprints)
        slot_records = np.empty(len(rows), _RECORD)
        for name in _FIELDS:
            slot_records[name][slots] = rows[name].to_numpy()
        header = perfect_hash.to_bytes()
        with _open_atomic_output(
            store.uri, f"index/{part['part'][0].as_py()}.mph"
        ) as file:
            file.write(
                len(header).to_bytes(8, "little") + header + slot_records.tobytes()
            )
        return part

    parts = records.sparkSession.range(store.parts).toDF("part").groupBy("part")
    written_parts = parts.cogroup(records.groupBy("part")).applyInArrow(
        write_partition, "part bigint"
    )
    written_parts.write.format("noop").mode("append").save()


def _make_folders(uri: str) -> None:
    file_system, root = FileSystem.from_uri(uri)
    if file_system.get_file_info(f"{root}/{_SETTINGS}").type != FileType.NotFound:
        raise FileExistsError(f"{uri} already holds a token store.")
    for name in ("shards", "index"):
        file_system.create_dir(f"{root}/{name}")


def _open_input(uri: str, name: str) -> pa.NativeFile:
    file_system, root = FileSystem.from_uri(uri)
    return file_system.open_input_file(f"{root}/{name}")


@contextmanager
def _open_atomic_output(uri: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/{name}.{uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, f"{root}/{name}")
