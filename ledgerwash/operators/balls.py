"""A metric index that lets a similarity join compare clusters of names instead of every spelling.

The similarity score is derived from the insertion/deletion (indel) distance, which is a metric.
Similar spellings are clustered into a *ball* centred on one of them. By the triangle inequality,
the longest common subsequence (LCS) of two names is at most that of their centres, plus the
characters each doesn't share with its own centre (``_strays``). So two names can match only if

    400 * lcs_length(centre of a, centre of b) >= need(a) + need(b),

where ``need``, a name's required overlap, depends only on its length and ``_strays``. A ball uses
the minimum over its members, so one comparison of two centres prunes or keeps all their pairs.

The result doesn't depend on how names are clustered, so balls are built by hashing, in linear time.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, xxhash64

from ledgerwash.functions.similarity import (
    lcs_length,
    lcs_lengths,
    minhash_bands,
    minhash_keys,
)
from ledgerwash.operators import candidates
from ledgerwash.operators.buckets import join_buckets
from ledgerwash.operators.candidates import Threshold
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored, checkpoint, materialize
from ledgerwash.settings import NAMES_PER_CELL, SHUFFLE_PARTITIONS, MAX_UNINDEXED_NAMES

# Minimum similarity between a name and its centre. Lower values give fewer balls but prune less.
_LEAST_CLOSENESS = 85
# Each MinHash band yields one candidate centre per name.
_BANDS, _HASHES_PER_BAND = 8, 3
# Cross-partition clustering repeats while a pass leaves at most this fraction of the balls.
_WORTH_ANOTHER_PASS = 0.8


class BallIndex:
    """An index of names clustered into balls, with one summary row per ball."""

    def __init__(
        self, names: Stored, threshold: Threshold, block: Sequence[str] = ()
    ) -> None:
        self.names = cluster_into_balls(names, threshold, block)
        self._threshold, self._block = threshold, block
        length = col("_profile.length")
        min_overlap = F.min(self._need())
        credit = candidates.demand(F.min(length), threshold) - min_overlap
        # Signature joins represent a ball by its centre, with bounds widened to cover all members.
        profile = (
            col("_centre._profile")
            .withField("length", F.min(length))
            .withField("longest", F.max(length))
            .withField("credit", credit)
        )
        self._balls = materialize(
            self.names.frame.groupBy(*block, "_centre")
            .agg(
                profile.alias("_profile"),
                min_overlap.alias("need"),
                F.count("*").alias("members"),
            )
            .withColumns({"name": col("_centre.name"), "_id": _ball(), "ball": _ball()})
            .drop("_centre")
        )

    def own_pairs(self) -> DataFrame:
        """Return each self-join candidate pair once, as the blocking columns, a and b."""
        inter_ball = self._near_balls(None)
        intra_ball = self._balls.frame.where("members > 1").selectExpr(
            "ball", "ball", "400L * length(name)", "need"
        )
        ball_pairs = inter_ball.union(intra_ball)
        is_canonical = expr("a._home != _ball OR a._id < b._id")
        # A large join samples its inputs to detect skew, so checkpoint to avoid computing them twice.
        is_large = self.names.rows > NAMES_PER_CELL.of(ball_pairs.sparkSession)
        probes = self._visits(checkpoint(ball_pairs) if is_large else ball_pairs)
        return self.meet(probes, self.names, self.names.rows, is_canonical)

    def visits_to(self, other: "BallIndex") -> DataFrame:
        """Return one probe row for each name and each ball in ``other`` that may contain a match."""
        return self._visits(checkpoint(self._near_balls(other)))

    def meet(
        self,
        probes: DataFrame,
        targets: Stored,
        num_probe_names: int,
        wanted: Column | bool = True,
    ) -> DataFrame:
        """Join ``probes`` (a) to their candidate matches in ``targets`` (b).

        ``targets`` must be this index's names or a subset of them.
        """
        ball_cols = (_ball().alias("_ball"), self._need().alias("_need"))
        targets_df = targets.frame.select(
            *self._block, *self._summary(targets), *ball_cols
        )
        is_candidate = expr("a._slack >= b._need") & candidates.passes_overlap_filter(
            self._threshold
        )
        return (
            join_buckets(
                probes, targets_df, ["_ball"], "_id", max(num_probe_names, targets.rows)
            )
            .where(is_candidate & wanted)
            .select(*self._block, col("a._own").alias("a"), col("b._own").alias("b"))
        )

    def _near_balls(self, other: "BallIndex | None") -> DataFrame:
        """Return the ball pairs that can't be pruned by comparing their centres."""
        join_args = (self._balls, other and other._balls, self._threshold, self._block)
        pairs = candidates.pair_by_cheapest_strategy(
            *join_args, self._spellings(), other and other._spellings()
        )
        overlap = 400 * lcs_length(col("a.name"), col("b.name"))
        ball_pairs = pairs.withColumn("_shared", overlap).where(
            "_shared >= a.need + b.need"
        )
        return ball_pairs.selectExpr(
            "a.ball AS _home", "b.ball AS _ball", "_shared", "b.need AS _least"
        )

    def _visits(self, ball_pairs: DataFrame) -> DataFrame:
        ball_cols = (_ball().alias("_home"), self._need().alias("_need"))
        probe_names = self.names.select(*self._summary(self.names), *ball_cols)
        return (
            join_lookup(ball_pairs, probe_names, ["_home"], "inner")
            .withColumn("_slack", col("_shared") - col("_need"))
            .where("_slack >= _least")
            .drop("_shared", "_least", "_need")
        )

    def _spellings(self) -> Stored:
        return self.names.select("name", _ball().alias("_id"))

    def _summary(self, names: Stored) -> list[Column]:
        return [
            *candidates.profile_columns(),
            candidates.payload_struct(names, self._block, "_own"),
        ]

    def _need(self) -> Column:
        return candidates.demand(col("_profile.length"), self._threshold) - 400 * col(
            "_strays"
        )


def is_worth_indexing(names: Stored, block: Sequence[str]) -> bool:
    """Return whether any block has enough names to justify the cost of a ball index."""
    limit = MAX_UNINDEXED_NAMES.of(names.frame.sparkSession)
    large_blocks = names.frame.groupBy(*block).count().where(col("count") > limit)
    return names.rows > limit and not (block and large_blocks.isEmpty())


def assign_singleton_balls(names: Stored) -> Stored:
    """Assign each indexed name to its own ball."""
    ball_cols = {
        "_centre": struct("_id", "name", "_profile"),
        "_strays": lit(0).cast("bigint"),
    }
    return replace(names, frame=names.frame.withColumns(ball_cols), size=2 * names.size)


def cluster_into_balls(
    names: Stored, threshold: Threshold, block: Sequence[str] = ()
) -> Stored:
    """Assign each indexed name a centre, unless it has one. Assignments stay valid in any subset.

    Names are sorted by a MinHash of their centre and clustered within each partition. Later passes
    use different hash seeds to merge spellings that landed in different partitions.
    """
    if "_centre" in names.frame.columns:
        return names
    spark = names.frame.sparkSession
    names, num_balls = assign_singleton_balls(names), names.rows
    if names.rows <= MAX_UNINDEXED_NAMES.of(spark):
        return names
    min_similarity = max(
        _LEAST_CLOSENESS, 50 + threshold / 2 if isinstance(threshold, int) else 0
    )
    num_partitions = min(
        math.ceil(names.rows / (2 * NAMES_PER_CELL.of(spark))),
        SHUFFLE_PARTITIONS.of(spark),
    )
    sort_cols = ("_block", "_locality", "_centre._id", "_id")
    for iteration in count():
        locality = minhash_bands(col("_centre.name"), 1, 2, seed=iteration + 1)[0]
        keys = {"_block": xxhash64(lit(0), *block), "_locality": locality}
        keyed_df = names.frame.withColumns(keys)
        partitioned_df = keyed_df.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        partitioned_df = (
            partitioned_df if num_partitions > 1 else keyed_df.coalesce(1)
        ).drop("_locality")
        names = materialize(
            partitioned_df.mapInArrow(
                partial(_assign_centres, closeness=min_similarity), names.frame.schema
            ),
            balls=count_if(_ball() == col("_id")),
        )
        if (
            num_partitions == 1
            or not num_partitions
            < names.metrics["balls"]
            <= _WORTH_ANOTHER_PASS * num_balls
        ):
            return names
        num_balls = names.metrics["balls"]


def _ball() -> Column:
    return col("_centre._id")


def _assign_centres(
    batches: Iterable[pa.RecordBatch], closeness: float
) -> Iterator[pa.RecordBatch]:
    """For each MinHash band, reassign names to the largest ball in their centre's bucket if similar enough."""
    for batch in filter(len, batches):
        centre_ids = batch["_centre"].field("_id").to_numpy()
        _, first_indices, assignments = np.unique(
            centre_ids, return_index=True, return_inverse=True
        )
        centres = batch["_centre"].take(first_indices)
        unmatched_chars = batch["_strays"].to_numpy().copy()
        texts = centres.field("name").to_pylist() + batch["name"].to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64)
        keys = minhash_keys(texts[: len(centres)], _BANDS, _HASHES_PER_BAND)
        keys ^= batch["_block"].to_numpy()[first_indices]
        bands = [np.unique(band, return_inverse=True)[1] for band in keys]
        # The correct spelling shares buckets with more of its variants than any misspelling does.
        collision_scores = sum(np.log(np.bincount(bucket)[bucket]) for bucket in bands)
        for bucket in bands:
            ranking = np.lexsort(
                (-collision_scores, -np.bincount(assignments, minlength=len(centres)))
            )
            best_centres = ranking[np.unique(bucket[ranking], return_index=True)[1]]
            rows = np.flatnonzero(best_centres[bucket[assignments]] != assignments)
            pairs = np.stack(
                [best_centres[bucket[assignments[rows]]], len(centres) + rows]
            )
            overlap = lcs_lengths(texts, pairs)
            is_similar = 200 * overlap >= closeness * lengths[pairs].sum(axis=0)
            assignments[rows[is_similar]] = pairs[0, is_similar]
            unmatched_chars[rows[is_similar]] = (lengths[pairs[1]] - overlap)[
                is_similar
            ]
        columns = dict(zip(batch.schema.names, batch.columns))
        columns |= {"_centre": centres.take(assignments), "_strays": unmatched_chars}
        yield pa.record_batch(columns).drop_columns("_block")
