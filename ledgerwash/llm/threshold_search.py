"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Vectors are partitioned into shards, and each shard is sorted once per dimension and stored. Each
(query block, shard) pair is searched in one task. The sorted lists are scanned from their ends
inwards, each candidate is fully scored, and a query terminates once the upper bound on unseen
scores falls below its kth-best score. The first shard provides each query's initial kth-best score,
which is used as a lower bound when searching the remaining shards.

Early termination depends on the data: it comes soon when a few dimensions carry most of the weight,
and late when many dimensions have similar variance. The result is exact either way.
"""

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerwash.scratch import checkpoint, materialize
from ledgerwash.settings import SHUFFLE_PARTITIONS

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 16_384

# Number of queries that scan the lists together and share sorted accesses.
_QUERY_BATCH_SIZE = 128
_CELL_KEYS = ("block", "shard")
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_INT64_INFO = np.iinfo(np.int64)
# An inner product is exact in float64 if its absolute terms sum to less than this.
_EXACT_DOUBLE_LIMIT = 2.0**52
_OVERFLOW_MESSAGE = (
    "A score among the best does not fit in 64 bits. Quantise with a smaller scale."
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null.

    A component that overflows 64 bits fails the job, unless its vector is already invalid.
    """
    is_valid = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    overflow_error = raise_error(
        lit(f"A component does not fit in 64 bits at a scale of {scale}.")
    )

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).when(is_valid, overflow_error)

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored.
    Ranks start at 1, ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates
    returns all of them. ``skip_own_id`` excludes the vector with the same id as the query.

    Rows with a null id, vector or component are dropped. Scores are exact at any magnitude, and the
    job fails only if a score it must return overflows 64 bits. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. If either input is
    empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"At least one result must be asked for, not {k}.")
    valid_queries = materialize(_filter_valid_vectors(queries))
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    n_blocks = max(1, math.ceil(valid_queries.rows / block_queries))
    n_shards = max(1, math.ceil(valid_vectors.rows / shard_vectors))
    by_shard = _with_hash_bucket(valid_vectors.frame, "shard", n_shards).groupBy(
        "shard"
    )
    sorted_lists = checkpoint(
        by_shard.applyInArrow(_sort_shard, "shard int, lists binary")
    )
    query_blocks = _with_hash_bucket(valid_queries.frame, "block", n_blocks)

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(block, shard, k, skip_own_id), _RESULT_SCHEMA
        )

    def search_shards(query_df: DataFrame, shard_ids: range) -> DataFrame:
        # (block, shard) cells are small but CPU-heavy, so Spark must not coalesce their partitions.
        n_partitions = min(
            4 * n_blocks * len(shard_ids), SHUFFLE_PARTITIONS.of(vectors.sparkSession)
        )

        def replicate_to_cells(
            df: DataFrame, key_col: str, key_range: range
        ) -> GroupedData:
            key = explode(sequence(lit(key_range[0]), lit(key_range[-1])))
            return (
                df.withColumn(key_col, key)
                .repartition(n_partitions, *_CELL_KEYS)
                .groupBy(*_CELL_KEYS)
            )

        shard_df = sorted_lists.where(col("shard").between(shard_ids[0], shard_ids[-1]))
        cogrouped = replicate_to_cells(query_df, "shard", shard_ids).cogroup(
            replicate_to_cells(shard_df, "block", range(n_blocks))
        )
        return cogrouped.applyInArrow(search_cell, from_arrow_schema(_RESULT_SCHEMA))

    def select_top_k(candidates: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").where(
            col("rank") <= k
        )

    ranked = select_top_k(
        search_shards(query_blocks.withColumn("floor", lit(-math.inf)), range(1))
    )
    if n_shards > 1:
        initial_top_k = checkpoint(ranked)
        floors = initial_top_k.where(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "double(score) floor"
        )
        bounded_queries = query_blocks.join(floors, "vec_id", "left").fillna(
            {"floor": -math.inf}
        )
        ranked = select_top_k(
            initial_top_k.drop("rank").union(
                search_shards(bounded_queries, range(1, n_shards))
            )
        )
    return ranked.withColumn(
        "score", coalesce("score", raise_error(lit(_OVERFLOW_MESSAGE)))
    )


class SortedLists:
    """A shard's vectors, with one index list per dimension sorted by that component."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray | None = None
    ):
        self._ids, self._vectors = ids, vectors
        self._lists = np.argsort(vectors, axis=0) if lists is None else lists
        self._values = np.take_along_axis(vectors, self._lists, axis=0).astype(
            np.float64
        )
        self.width, self.scored = vectors.shape[1], 0

    @classmethod
    def from_bytes(cls, data: bytes) -> "SortedLists":
        """Deserialize the output of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the shard, downcasting vectors and lists to the smallest dtypes that fit."""
        max_magnitude = max(int(self._vectors.max()), ~int(self._vectors.min()))
        vectors = self._vectors.astype(np.min_scalar_type(~max_magnitude))
        lists = self._lists.astype(np.min_scalar_type(len(vectors)))
        buffer = io.BytesIO()
        np.savez(buffer, ids=self._ids, vectors=vectors, lists=lists)
        return buffer.getvalue()

    def top_k(
        self, queries: np.ndarray, k: int, floors: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` vectors, or all if there are fewer.

        ``floors`` sets a minimum score per query. Results below it are unreliable; discard them.
        """
        floors = np.full(len(queries), -math.inf) if floors is None else floors
        n_vectors = len(self._ids)
        k = min(k, n_vectors)
        best_ids = np.zeros((len(queries), k), np.int64)
        magnitude = self._magnitude(queries).max()
        # Fall back to arbitrary-precision Python ints when scores may not be exact in float64.
        score_dtype = np.int64 if magnitude < _EXACT_DOUBLE_LIMIT else object
        best_scores = np.full((len(queries), k), -2 * int(magnitude) - 1, score_dtype)
        active = np.arange(len(queries))
        seen = np.zeros(n_vectors, bool)
        depth = 0
        while len(active) and not seen.all():
            next_depth = min(n_vectors, depth + 1 + depth // 2)
            active_queries = queries[active]
            candidates = self._sorted_access(active_queries, depth, next_depth)
            candidates = candidates[~seen[candidates]]
            seen[candidates], depth = True, next_depth
            if len(candidates):
                best_ids[active], best_scores[active] = _merge_top_k(
                    best_ids[active],
                    best_scores[active],
                    self._ids[candidates],
                    self._score(active_queries, candidates),
                )
            # An unseen vector that ties the kth score could still win the tie-break on id.
            upper_bound = self._threshold(active_queries, depth)
            active = active[
                (upper_bound >= best_scores[active, -1])
                & (upper_bound >= floors[active])
            ]
        return best_ids, best_scores

    def _sorted_access(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the next row indices from each list's high end, or low end for negative weights."""
        high = self._lists[::-1][start:end, (queries >= 0).any(axis=0)]
        low = self._lists[start:end, (queries < 0).any(axis=0)]
        return np.union1d(high, low)

    def _score(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Score the vectors at ``rows`` (the random access step).

        Uses float64 for speed and recomputes only the pairs too large for it to be exact.
        """
        self.scored += len(queries) * len(rows)
        left = queries.astype(np.float64)
        right = self._vectors[rows].T.astype(np.float64)
        if self._magnitude(queries).max() < _EXACT_DOUBLE_LIMIT:
            return (left @ right).astype(np.int64)
        is_large = np.abs(left) @ np.abs(right) >= _EXACT_DOUBLE_LIMIT
        scores = np.where(is_large, 0, left @ right).astype(np.int64).astype(object)
        for query, query_scores, large_mask in zip(
            queries.astype(object), scores, is_large
        ):
            query_scores[large_mask] = (
                self._vectors[rows[large_mask]].astype(object) @ query
            )
        return scores

    def _threshold(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on scores beyond ``depth``, with a margin for rounding error."""
        high = self._values[-depth]
        low = self._values[depth - 1]
        upper_bound = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
        return upper_bound + self._magnitude(queries) * 2.0**-36

    def _magnitude(self, queries: np.ndarray) -> np.ndarray:
        return np.abs(queries.astype(np.float64)) @ np.maximum(
            -self._values[0], self._values[-1]
        )


def _merge_top_k(
    best_ids: np.ndarray, best_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored vectors into each query's top k, ordered by descending score, then id."""
    k = best_ids.shape[1]
    ids = np.hstack([best_ids, np.broadcast_to(ids, scores.shape)])
    scores = np.hstack([best_scores, scores])
    candidates = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    query_indices = candidates[0]
    ids = ids[candidates]
    scores = scores[candidates]
    query_starts = np.searchsorted(query_indices, np.arange(len(best_ids)))
    top_indices = np.lexsort((ids, -scores, query_indices))[
        query_starts[:, None] + np.arange(k)
    ]
    return ids[top_indices], scores[top_indices]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return (
        rows.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
        .where(col("vec_id").isNotNull() & forall("vector", isnotnull))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _with_hash_bucket(rows: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
    return rows.withColumn(
        bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
    )


def _sort_shard(rows: pa.Table) -> pa.Table:
    width = max(1, pc.max(pc.list_value_length(rows["vector"])).as_py())
    sorted_lists = SortedLists(
        rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], width)
    )
    return pa.table({"shard": rows["shard"][:1], "lists": [sorted_lists.to_bytes()]})


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's top matches for a block of queries.

    Scores below the int64 minimum become null instead of raising, as other shards may outrank them.
    """
    if not len(block) or not len(shard):
        return
    sorted_lists = SortedLists.from_bytes(shard["lists"][0].as_py())
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        queries = block.slice(start, _QUERY_BATCH_SIZE)
        floors = queries["floor"].to_numpy()
        ids, scores = sorted_lists.top_k(
            _to_matrix(queries["vector"], sorted_lists.width), k + skip_own_id, floors
        )
        query_ids = np.broadcast_to(queries["vec_id"].to_numpy()[:, None], ids.shape)
        # Rounding to float64 is monotonic, so a score that meets its floor is never filtered out.
        keep_mask = scores.astype(np.float64) >= floors[:, None]
        keep_mask &= (query_ids != ids) | (not skip_own_id)
        scores = scores[keep_mask]
        if (scores > _INT64_INFO.max).any():
            raise OverflowError(_OVERFLOW_MESSAGE)
        int64_scores = pa.array(
            np.maximum(scores, _INT64_INFO.min).astype(np.int64),
            mask=scores < _INT64_INFO.min,
        )
        yield pa.record_batch(
            [query_ids[keep_mask], ids[keep_mask], int64_scores], schema=_RESULT_SCHEMA
        )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``width``.

    Truncation is safe because the other operand is zero in the dropped dimensions.
    """
    vectors = pc.list_slice(vectors, 0, width)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
