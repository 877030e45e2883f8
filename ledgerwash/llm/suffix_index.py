"""Remove long repeated substrings using leveled suffix arrays (the logarithmic method).

Each new batch of documents gets a suffix array, which is merge-scanned against the arrays of the
existing levels. Levels with equal batch counts are then merged, as in a binary counter, so n
batches produce at most log n levels and a suffix is rewritten log n times (Bentley and Saxe, 1980).

The arrays are sparse (see ``suffix_sampling``) and are stored as Parquet tables, sharded and sorted
by head, the fixed-length prefix of a suffix. All levels use the same sharding, so scans and merges
need no shuffle. The scan keeps both sides of each match, ``repeat_check`` extends them to their
exact length, and the index stores the resulting spans. Like any suffix array, it also stores the
source texts, which are sharded by id.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerwash.llm.arrays import (
    fixed_slices,
    flatten_bytes,
    iter_text_chunks,
    factorize,
)
from ledgerwash.llm.documents import ID, TEXT, select_id_and_bytes, deduplicate_by_id
from ledgerwash.llm.repeat_check import MATCH, SPAN, extend_matches
from ledgerwash.llm.sharded import Sharding
from ledgerwash.llm.spans import remove_spans
from ledgerwash.llm.suffix_sampling import Suffixes, SuffixSampling
from ledgerwash.operators.columns import union_all
from ledgerwash.scratch import ensure_checkpoint_dir, stage, workspace
from ledgerwash.settings import SHUFFLE_PARTITIONS
from ledgerwash.sources.batches import AppendTable
from ledgerwash.sources.files import UniqueFolder, TemporaryFolder, exists, resolve_path

MIN_LENGTH = 200

_DOCUMENT = f"{ID} bigint, {TEXT} string"
# An entry with multiple occurrences aggregates suffixes that are already matched, so a frequent
# head needs one entry instead of millions. The remaining fields come from the match schema.
_ENTRY = f"head binary, digest binary, load int, {SPAN}, before int, occurrences bigint"
_SORTED_AT_ONCE_BYTES = 4 * 2**20
_DIGEST_BYTES = 16

# Row kinds emitted when sorting a chunk: suffix array entries, intra-chunk matches, repeated spans.
_IN_ARRAY, _MATCHED, _REPEATED = range(3)


class Level(NamedTuple):
    """A stored suffix array and the number of batches it covers."""

    name: str
    batches: int


class SuffixIndex:
    """A single-writer suffix index stored in ``folder``. An existing index is reopened.

    ``min_length`` and ``shards`` (default: the number of shuffle partitions) apply only to a new
    index. A load is committed when its manifest is written, so a failed ``add`` is safe to retry.
    ``superseded`` lists the levels from earlier runs that have been compacted and can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        shards: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = resolve_path(spark, folder)[1].toString()
        self._manifests = AppendTable(spark, f"{folder}/manifest", "state string")
        latest = self._manifests.batches()[-1:]
        state = json.loads(self._manifests.read(latest).first().state) if latest else {}
        self._sampling = SuffixSampling(state.get("min_length", min_length))
        self._shards = state.get("shards", shards or SHUFFLE_PARTITIONS.of(spark))
        self._arrays = Sharding(_ENTRY, self._shards, shard_by="head", sort_by="head")
        self._documents = Sharding(_DOCUMENT, self._shards, shard_by=ID, sort_by=ID)
        self._loads: list[str] = state.get("loads", [])
        self._written: dict[str, UniqueFolder] = {}
        self.levels = [Level(*level) for level in state.get("levels", [])]
        self.superseded: list[str] = state.get("superseded", [])

    def add(self, documents: DataFrame, batches: int = 1) -> None:
        """Index documents and store the repeated spans they introduce. Ids must be unique and new.

        The documents are read once. A large load can be split into several ``batches``, which
        limits how much data is sorted at a time without affecting the result.
        """
        if batches < 1:
            raise ValueError(f"The documents need at least one batch, not {batches}.")
        load_dir = UniqueFolder(self._spark, self._folder, "load")
        texts = documents.select(col(ID).cast("bigint"), TEXT).repartition(
            self._shards, ID
        )
        with workspace(self._spark):
            batched_texts = texts.withColumn("batch", pmod(xxhash64(ID), lit(batches)))
            self._documents.write(
                batched_texts, f"{load_dir.path}/texts", partitionBy="batch"
            )

        matches_dir = TemporaryFolder(self._spark, self._folder)
        levels = self.levels
        for batch_id in range(batches):
            if exists(self._spark, path := f"{load_dir.path}/texts/batch={batch_id}"):
                new_level = self._scan_batch(
                    self._table(_DOCUMENT, [path]), levels, matches_dir.path
                )
                levels = self._merge_equal_levels(levels, new_level)

        loads = [*self._loads, load_dir.name]
        with workspace(self._spark):
            scanned = self._table(MATCH, [matches_dir.path])
            prior_matches = self._table(MATCH, self._parts("matches", self._loads))
            matches, repeats = (
                scanned.where(f"head IS {check}") for check in ("NOT NULL", "NULL")
            )
            spans, retained_matches = extend_matches(
                matches, prior_matches, self._texts(loads), self._sampling
            )
            spans.union(repeats.select(spans.columns)).write.parquet(
                f"{load_dir.path}/spans"
            )
            retained_matches.write.parquet(
                f"{load_dir.path}/matches", compression="zstd"
            )
        matches_dir.remove()
        self._commit(levels, loads)

    def repeated_spans(self) -> DataFrame:
        """Return (doc_id, start, end) spans covering exactly the bytes in repeated substrings."""
        return self._table(SPAN, self._parts("spans", self._loads))

    def documents(self) -> DataFrame:
        """Return the doc_id and text of every indexed document."""
        return union_all(self._texts(self._loads) or [self._table(_DOCUMENT, [])])

    def _scan_batch(
        self, batch: DataFrame, levels: list[Level], matches_path: str
    ) -> Level:
        """Build a batch's suffix array and append its matches to ``matches_path``.

        Repeated spans are written there too, with a null head.
        """
        sort_chunks = partial(
            _sort_chunks, sampling=self._sampling, load=len(self._loads)
        )
        kind = col("kind")
        with workspace(self._spark):
            entries = stage(
                select_id_and_bytes(batch).mapInArrow(
                    sort_chunks, f"{_ENTRY}, kind tinyint"
                )
            )
            suffix_array = entries.where(kind == _IN_ARRAY).drop("kind")
            new_level = self._write(
                suffix_array.repartition(self._shards, "head"), batches=1
            )
            chunk_matches = entries.where(kind != _IN_ARRAY).drop("kind")
            matches = self._merge_scan(new_level, levels).unionByName(chunk_matches)
            head_hash = when(isnotnull("head"), xxhash64("head"))
            matches = matches.withColumns(
                {"head": head_hash, "is_settled": col("occurrences") > 1}
            )
            matches.drop("occurrences").write.mode("append").parquet(matches_path)
        return new_level

    def _merge_scan(self, new_level: Level, levels: list[Level]) -> DataFrame:
        """Return the entries, new or existing, that get their first match from ``new_level``."""
        entries = self._read(new_level)
        with_counts = entries.withColumn(
            "run", count("*").over(Window.partitionBy("head"))
        )
        matches = [with_counts.where("run > 1").drop("run")]
        for level in levels:
            pairs = _sort_merge_join(entries, self._distinct_heads(level), "inner")
            matches.append(pairs.select(inline(array("left", "right"))))
        return union_all(matches).where("occurrences = 1")

    def _merge_equal_levels(self, levels: list[Level], new_level: Level) -> list[Level]:
        """Append ``new_level``, merging it with the last level while their batch counts match."""
        levels = list(levels)
        left_count, right_count = (
            coalesce(f"{side}.occurrences", lit(0)) for side in ("left", "right")
        )
        entry = coalesce("left", "right").withField(
            "occurrences", left_count + right_count
        )
        while levels and levels[-1].batches == new_level.batches:
            joined = _sort_merge_join(
                *map(self._distinct_heads, (levels.pop(), new_level)), "full"
            )
            new_level = self._write(
                joined.select(entry.alias("entry")).select("entry.*"),
                2 * new_level.batches,
            )
            self._keep_only([*self.levels, *levels, new_level])
        return [*levels, new_level]

    def _distinct_heads(self, level: Level) -> DataFrame:
        """Return one entry per head. An unmerged level stores one per head and text chunk."""
        entries = self._read(level)
        if level.batches > 1:
            return entries
        min_exprs = (
            F.min(name).alias(name)
            for name in entries.drop("head", "occurrences").columns
        )
        return entries.groupBy("head").agg(
            *min_exprs, F.sum("occurrences").alias("occurrences")
        )

    def _commit(self, levels: list[Level], loads: list[str]) -> None:
        replaced = (level.name for level in self.levels if level not in levels)
        superseded = [
            *self.superseded,
            *(name for name in replaced if name not in self._written),
        ]
        settings = {"min_length": self._sampling.length, "shards": self._shards}
        state = json.dumps(
            {**settings, "levels": levels, "loads": loads, "superseded": superseded}
        )
        manifest = self._spark.range(1, numPartitions=1).select(
            lit(state).alias("state")
        )
        self._manifests.write(manifest, len(self._loads))
        self.levels, self._loads, self.superseded = levels, loads, superseded
        self._keep_only(levels)

    def _keep_only(self, levels: list[Level]) -> None:
        """Delete the levels written by this instance that are not in ``levels``."""
        for name in self._written.keys() - {level.name for level in levels}:
            self._written.pop(name).remove()

    def _write(self, entries: DataFrame, batches: int) -> Level:
        level_dir = UniqueFolder(self._spark, self._folder, "level")
        self._written[level_dir.name] = level_dir
        self._arrays.write(entries, level_dir.path)
        return Level(level_dir.name, batches)

    def _read(self, level: Level) -> DataFrame:
        return self._arrays.read(self._spark, f"{self._folder}/{level.name}")

    def _texts(self, loads: list[str]) -> list[DataFrame]:
        return [
            self._documents.read(self._spark, path)
            for path in self._parts("texts", loads)
        ]

    def _parts(self, name: str, loads: list[str]) -> list[str]:
        return [f"{self._folder}/{load}/{name}" for load in loads]

    def _table(self, schema: str, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*paths)


def remove_repeated_strings(
    documents: DataFrame, min_length: int = MIN_LENGTH, batches: int = 4
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. The
    documents are loaded into a temporary ``SuffixIndex``; the number of ``batches`` doesn't affect
    the result. Adds ``spans`` (the maximal removed ranges) and ``kept`` (the remaining UTF-8 bytes,
    which may start or end mid-character), overwriting any columns with those names.

    Null text is treated as empty, texts shorter than ``min_length`` are unchanged, and longer ones
    are indexed in full. Rows with a null id are dropped and the rest are deduplicated by id (see
    ``deduplicate_by_id``). Empty input produces an empty result.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_id(documents)
    index = SuffixIndex(
        spark, TemporaryFolder(spark, ensure_checkpoint_dir(spark)).path, min_length
    )
    index.add(documents, batches)
    # The indexed copy joins to the spans without being shuffled, but lacks any extra columns.
    indexed_docs = index.documents()
    spans = index.repeated_spans()
    return remove_spans(
        indexed_docs if indexed_docs.dtypes == documents.dtypes else documents, spans
    )


def _sort_merge_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two suffix arrays on ``head``, shard by shard."""
    left = left.select("head", struct("*").alias("left"))
    return left.join(
        right.select("head", struct("*").alias("right")).hint("merge"), "head", how
    )


def _sort_chunks(
    batches: Iterable[pa.RecordBatch], sampling: SuffixSampling, load: int
) -> Iterator[pa.RecordBatch]:
    """Build each chunk's suffix array, deduplicating identical contexts within the chunk."""
    for chunk in iter_text_chunks(batches, _SORTED_AT_ONCE_BYTES):
        data, offsets = flatten_bytes(chunk[TEXT])
        suffixes = sampling.sample(data, offsets)
        if not len(suffixes.row):
            continue
        heads = fixed_slices(data, suffixes.position, sampling.depth)
        order = pc.sort_indices(heads).to_numpy()
        sorted_heads = heads.take(order)
        is_new_head = pc.not_equal(sorted_heads[1:], sorted_heads[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.append(True, is_new_head))
        run_lengths = np.diff(run_starts, append=len(order))

        matched = np.sort(order[np.repeat(run_lengths > 1, run_lengths)])
        digests = _hash_suffixes(data, suffixes)
        context_ids = factorize(digests.take(matched))
        _, first_indices, context_counts = np.unique(
            context_ids, return_index=True, return_counts=True
        )
        build_entries = partial(_entries, chunk[ID], offsets, load)
        by_kind = {
            _IN_ARRAY: (order[run_starts], run_lengths),
            _MATCHED: (matched[first_indices], context_counts),
        }
        for kind, (indices, counts) in by_kind.items():
            yield build_entries(
                kind,
                suffixes.take(indices),
                heads.take(indices),
                digests.take(indices),
                counts,
            )
        repeats = suffixes.take(matched[context_counts[context_ids] > 1]).joined()
        nulls = pa.nulls(len(repeats.row), pa.binary())
        yield build_entries(
            _REPEATED, repeats, nulls, nulls, np.zeros_like(repeats.row)
        )


def _hash_suffixes(data: np.ndarray, suffixes: Suffixes) -> pa.Array:
    text = data.tobytes()
    bounds = zip(suffixes.start.tolist(), suffixes.end.tolist())
    return pa.array(
        [
            blake2b(text[start:end], digest_size=_DIGEST_BYTES).digest()
            for start, end in bounds
        ]
    )


def _entries(
    ids: pa.Array,
    offsets: np.ndarray,
    load: int,
    kind: int,
    suffixes: Suffixes,
    heads: pa.Array,
    digests: pa.Array,
    occurrences: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "head": heads,
            "digest": digests,
            "load": np.full(len(heads), load, np.int32),
            ID: ids.take(suffixes.row),
            "start": (suffixes.start - offsets[suffixes.row]).astype(np.int32),
            "end": (suffixes.end - offsets[suffixes.row]).astype(np.int32),
            "before": (suffixes.position - suffixes.start).astype(np.int32),
            "occurrences": occurrences,
            "kind": np.full(len(heads), kind, np.int8),
        }
    )
