"""Pack documents into training sequences of several context sizes, with load-balanced steps.

Each task buffers consecutive documents into pools of bounded size, which avoids a shuffle. Within a
pool, documents are assigned to the shortest tier that fits them. Tiers are packed longest first,
with remaining space filled from the shorter ones, and each tier's sequences are grouped into
steps whose workers have about the same attention cost (based on Yao et al., "Hierarchical Balance
Packing", 2025).
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, count, groupby, pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerwash.llm.arrays import iter_text_chunks
from ledgerwash.llm.documents import ID, TEXT, select_id_and_bytes
from ledgerwash.llm.tokenizing import (
    ENCODED_AT_ONCE_BYTES,
    Encoder,
    Vocabulary,
    make_encoder_provider,
)
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.ordering import with_running_total
from ledgerwash.scratch import stage

_PIECES_PER_BATCH = 512
_NUMBERS = (
    *(ID, "row_id", "start", "length", "doc_tokens"),
    *("sequence_id", "offset", "context", "step", "worker"),
)
_PIECES = pa.schema(
    [
        *((name, pa.int64()) for name in _NUMBERS),
        ("ids", pa.binary()),
        ("file", pa.string()),
        ("split", pa.int64()),
        ("run", pa.int64()),
    ]
)


@dataclass(frozen=True)
class PackingConfig:
    """Context sizes, in ascending order, and the capacity of a training step.

    In a step, each of ``workers`` gets ``worker_tokens`` tokens as sequences of one size. A task
    buffers about ``pool_tokens`` tokens at a time. Each pool has at most one sequence that needs
    padding, and at most one partial step per tier.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    workers: int = 8
    worker_tokens: int = 2048
    pool_tokens: int = 2**21

    def __post_init__(self) -> None:
        if not self.tiers or any(a >= b for a, b in pairwise((0, *self.tiers))):
            raise ValueError(
                f"Context sizes must be positive and rising, not {self.tiers}."
            )
        if self.workers < 1 or self.worker_tokens < self.tiers[-1]:
            raise ValueError(
                "A step needs a worker that can take one longest sequence."
            )


class _Piece(NamedTuple):
    length: int
    document: int
    start: int


class _Document(NamedTuple):
    file: str
    split: int
    row_id: int
    doc_id: int | None
    ids: np.ndarray


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, shape: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack the documents, returning one row per document piece.

    A piece has ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    and its token ``ids`` as little-endian 32-bit integers. It is placed at ``offset`` in
    ``sequence_id``, which holds up to ``context`` tokens and is assigned to ``worker`` in ``step``.
    Sequences and steps are numbered consecutively from 0. Pools follow the input order, with files
    sorted by name, so curriculum order is preserved across pools. Packing is deterministic for the
    same input and splits.

    Every row is packed, including rows with a null id. Duplicate rows are packed separately and
    distinguished by ``row_id``. A null or empty text produces only the end token, and a long text
    spans as many sequences as needed. Ties in piece length are broken by input order. Other
    columns are ignored, and empty input produces an empty result.
    """
    source_df = _with_source_metadata(select_id_and_bytes(documents))
    encoder = make_encoder_provider(documents.sparkSession, vocabulary)
    pack = partial(_pack_pools, encoder=encoder, shape=shape)
    pieces = stage(source_df.mapInArrow(pack, from_arrow_schema(_PIECES)))

    # Numbering is local to each run of rows from one split, so each split needs only one offset.
    counter_cols = ("sequence_id", "step")
    run_keys = ["file", "split", "run"]
    runs = pieces.groupBy(*run_keys).agg(
        *((F.max(name) + 1).alias(name) for name in counter_cols)
    )
    for name in counter_cols:
        running_totals = with_running_total(runs, [], run_keys, col(name))
        runs = running_totals.withColumnRenamed("before", f"first_{name}")
    with_offsets = join_lookup(
        pieces, runs.drop("file", "split", *counter_cols), ["run"], row_id="row_id"
    )
    global_ids = {name: col(name) + col(f"first_{name}") for name in counter_cols}
    return with_offsets.withColumns(global_ids).select(*_NUMBERS, "ids")


def _with_source_metadata(rows: DataFrame) -> DataFrame:
    """Add row_id and, where Spark can determine them, each row's source file and split."""
    rows = rows.withColumn("row_id", monotonically_increasing_id())
    try:
        return rows.withColumns(
            {"file": input_file_name(), "split": input_file_block_start()}
        )
    except AnalysisException:
        # Joined rows have no single source file.
        return rows.withColumns({"file": lit(""), "split": lit(0)})


def _pack_pools(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    shape: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    for _, run in groupby(
        _encode_documents(batches, encoder), key=lambda row: (row.file, row.split)
    ):
        first_doc = next(run)
        counters = (count(), count())
        for pool in _iter_pools(chain([first_doc], run), shape.pool_tokens):
            sequences = _pack_tiers(
                _assign_to_tiers([len(document.ids) for document in pool], shape.tiers)
            )
            steps = [
                step
                for tier in shape.tiers
                for step in _group_into_steps(sequences[tier], tier, shape)
            ]
            # Randomize the step order so context sizes and costs are mixed throughout training.
            Random(len(steps)).shuffle(steps)
            pieces = _piece_rows(pool, steps, first_doc.row_id, *counters)
            for rows in batched(pieces, _PIECES_PER_BATCH):
                yield pa.record_batch(list(zip(*rows)), schema=_PIECES)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Callable[[], Encoder]
) -> Iterator[_Document]:
    for chunk in iter_text_chunks(batches, ENCODED_AT_ONCE_BYTES):
        token_ids, offsets = encoder().encode(chunk[TEXT])
        metadata = (chunk[name].to_pylist() for name in ("file", "split", "row_id", ID))
        yield from map(_Document, *metadata, np.split(token_ids, offsets[1:-1]))


def _iter_pools(
    documents: Iterable[_Document], pool_tokens: int
) -> Iterator[list[_Document]]:
    pool, num_tokens = [], 0
    for document in documents:
        if pool and num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
        pool.append(document)
        num_tokens += len(document.ids)
    if pool:
        yield pool


def _assign_to_tiers(
    lengths: list[int], tiers: tuple[int, ...]
) -> dict[int, list[_Piece]]:
    """Split documents at the maximum context size and queue pieces in the smallest fitting tier."""
    queues = {tier: [] for tier in tiers}
    for doc_index, num_tokens in enumerate(lengths):
        for start in range(0, num_tokens, tiers[-1]):
            length = min(tiers[-1], num_tokens - start)
            queues[tiers[bisect_left(tiers, length)]].append(
                _Piece(length, doc_index, start)
            )
    return {tier: sorted(queue) for tier, queue in queues.items()}


def _pack_tiers(queues: dict[int, list[_Piece]]) -> dict[int, list[list[_Piece]]]:
    """Greedily fill one sequence at a time, starting each with the longest queued piece."""
    sequences = {tier: [] for tier in queues}
    for tier in reversed(queues):
        while queues[tier]:
            sequence = [queues[tier].pop()]
            free_space = tier - sequence[0].length
            while free_space and (filler := _take_filler(queues, free_space)):
                sequence.append(filler)
                free_space -= filler.length
            sequences[tier].append(sequence)
    return sequences


def _take_filler(queues: dict[int, list[_Piece]], free_space: int) -> _Piece | None:
    """Pop the longest piece that fits. If none does, split the shortest and requeue the rest."""
    for queue in reversed(queues.values()):
        if num_fitting := bisect_left(queue, (free_space + 1,)):
            return queue.pop(num_fitting - 1)
    for queue in filter(None, queues.values()):
        length, doc_index, start = queue.pop(0)
        remainder = _Piece(length - free_space, doc_index, start + free_space)
        insort(
            queues[min(tier for tier in queues if tier >= remainder.length)], remainder
        )
        return _Piece(free_space, doc_index, start)
    return None


def _group_into_steps(
    sequences: list[list[_Piece]], tier: int, shape: PackingConfig
) -> Iterator[list[tuple[int, int, list[_Piece]]]]:
    """Group sequences with similar attention cost into steps of (tier, worker, sequence).

    Workers are assigned in snake order to balance the remaining differences in cost.
    """
    by_cost = sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    )
    worker_order = [*range(shape.workers), *reversed(range(shape.workers))]
    for step in batched(by_cost, shape.workers * (shape.worker_tokens // tier)):
        yield [
            (tier, worker_order[i % len(worker_order)], pieces)
            for i, pieces in enumerate(step)
        ]


def _piece_rows(
    pool: list[_Document],
    steps: list[list[tuple]],
    run_id: int,
    step_ids: Iterator[int],
    sequence_ids: Iterator[int],
) -> Iterator[tuple]:
    """Yield rows in the ``_PIECES`` schema, with sequences and steps numbered within the run."""
    sequences = (
        (step_id, *entry) for step, step_id in zip(steps, step_ids) for entry in step
    )
    for (step_id, tier, worker, pieces), sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for length, doc_index, start in pieces:
            document = pool[doc_index]
            yield (
                *(document.doc_id, document.row_id, start, length, len(document.ids)),
                *(sequence_id, offset, tier, step_id, worker),
                document.ids[start : start + length].tobytes(),
                *(document.file, document.split, run_id),
            )
            offset += length
