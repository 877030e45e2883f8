"""Process dense clusters of similar names without an all-pairs comparison.

Taking the names in order, a name is a seed unless it is similar to an earlier seed. A dense cluster
has few seeds regardless of its size, and most operations only need the pairs that involve a seed.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lag,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ledgerwash.functions.similarity import similarity
from ledgerwash.operators.balls import (
    BallIndex,
    assign_singleton_balls,
    cluster_into_balls,
    is_worth_indexing,
)
from ledgerwash.operators.candidates import Threshold, threshold_column, index_names
from ledgerwash.operators.columns import union_all
from ledgerwash.operators.graphs import connected_components, greedy_independent_set
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.ordering import with_increasing_id
from ledgerwash.operators.similarity import scored, similar_pairs
from ledgerwash.overlap import run_concurrently
from ledgerwash.scratch import Stored, checkpoint, materialize
from ledgerwash.settings import GROUP_ROWS, WAVE_PAIRS_PER_NAME


class SeedIndex:
    """Incremental index of seeds, keyed by the vocabulary balls that may contain their matches.

    Each seed is compared with the ball centres once, when it is added. Names then look up candidate
    seeds by joining on their own ball, which skips comparisons with all other seeds.
    """

    def __init__(
        self, vocabulary: Stored, threshold: Threshold, block: Sequence[str] = ()
    ) -> None:
        self._balls = BallIndex(vocabulary, threshold, block)
        self._threshold, self._block = threshold, block
        self._waves: list[DataFrame] = []
        self._seeds = 0
        self.names = self._balls.names

    def add(self, seeds: Stored) -> None:
        """Index a batch of seeds, which must be rows of the vocabulary."""
        batch_index = BallIndex(
            assign_singleton_balls(seeds), self._threshold, self._block
        )
        self._waves.append(checkpoint(batch_index.visits_to(self._balls)))
        self._seeds += seeds.rows

    def links(self, names: Stored, only_newest: bool = False) -> DataFrame:
        """Return (seed, node) edges between a subset of ``self.names`` and their similar seeds.

        With ``only_newest``, only seeds from the latest batch are considered.
        """
        probes = self._waves[-1] if only_newest else union_all(self._waves)
        pairs = self._balls.meet(probes, names, self._seeds)
        return scored(pairs, self._threshold).selectExpr("a.node AS seed", "b.node")


def index_by_first_seen(vocabulary: DataFrame, block: Sequence[str] = ()) -> Stored:
    """Index a vocabulary and add ``node``, an ID that increases in order of first appearance."""
    return index_names(
        with_increasing_id(vocabulary, [*block, "first_seen", "name"], "node")
    )


def find_seed_edges(
    names: Stored, threshold: Threshold, block: Sequence[str] = ()
) -> DataFrame:
    """Return (seed, node) edges from each seed to every similar name, including itself.

    Names are processed in batches. Each batch is self-joined to find its seeds, which are added to
    a ``SeedIndex``. Names that match those seeds are excluded from later batches and linked once
    all seeds are known. A batch is cut off shortly after a dense cluster starts, so most of the
    cluster is compared only with its seeds. Batch boundaries affect performance, not the result.
    """

    def cluster_if_needed() -> Stored:
        return (
            cluster_into_balls(names, threshold, block)
            if is_worth_indexing(names, block)
            else names
        )

    estimate_cutoffs = partial(_estimate_dense_block_cutoffs, names, threshold, block)
    names, cutoffs = run_concurrently(
        names.frame.sparkSession, cluster_if_needed, estimate_cutoffs
    )
    batch = _filter_before_cutoff(names, cutoffs, block)
    seeds, batch_edges = _select_batch_seeds(batch, threshold, block)
    if batch.rows == names.rows:
        return batch_edges

    index = SeedIndex(names, threshold, block)
    pending = index.names
    for batch_number in count(2):
        index.add(materialize(join_lookup(batch.frame, seeds, ["node"], "left_semi")))
        matched = index.links(pending, only_newest=True).select("node").distinct()
        pending = materialize(pending.frame.join(matched, "node", "left_anti"))
        if not pending.rows:
            return checkpoint(index.links(index.names))
        # Allow more pairs in later batches to keep the number of batches low.
        batch = _filter_before_cutoff(
            pending,
            _estimate_dense_block_cutoffs(pending, threshold, block, batch_number),
            block,
        )
        seeds, _ = _select_batch_seeds(batch, threshold, block)


def find_spanning_edges(names: Stored, threshold: int) -> DataFrame:
    """Return (source, target) edges that preserve the similarity graph's connected components.

    Dense clusters are first connected through their seeds. After that, only cross-component pairs
    are scored, and no candidate pairs are generated within the largest component.
    """
    endpoints = ("a.node AS source", "b.node AS target")
    if not _estimate_dense_block_cutoffs(names, threshold).rows:
        return similar_pairs(names, threshold).selectExpr(*endpoints)
    seed_edges = find_seed_edges(names, threshold).toDF("source", "target")
    components = materialize(connected_components(names.frame, seed_edges))
    largest = (
        components.frame.groupBy("component")
        .count()
        .orderBy(desc("count"))
        .first()
        .component
    )
    remaining = materialize(components.frame.where(col("component") != largest))
    is_cross_component = expr(f"a.component < b.component OR b.component = {largest}")
    cross_component_pairs = similar_pairs(
        remaining, threshold, others=components, wanted=is_cross_component
    )
    return seed_edges.union(cross_component_pairs.selectExpr(*endpoints))


def find_earliest_pairs(
    names: Stored, threshold: int, block: Sequence[str]
) -> DataFrame:
    """Return a subset of ``similar_pairs`` that includes each name's earliest match.

    A name's first seed is an upper bound on its earliest match, which prunes nearly all pairs in a
    dense cluster.
    """
    if not _estimate_dense_block_cutoffs(names, threshold, block).rows:
        return similar_pairs(names, threshold, block)
    bounds = (
        find_seed_edges(names, threshold, block)
        .groupBy("node")
        .agg(F.min("seed").alias("bound"))
    )
    bounded = materialize(join_lookup(names.frame, bounds, ["node"]))
    cutoffs = materialize(
        bounded.frame.groupBy(*block).agg((F.max("bound") + 1).alias("end"))
    )
    pair_filter = expr("a.node <= b.bound AND a.node != b.node")
    return similar_pairs(
        _filter_before_cutoff(names, cutoffs, block),
        threshold,
        block,
        bounded,
        pair_filter,
    )


def _estimate_dense_block_cutoffs(
    names: Stored, threshold: Threshold, block: Sequence[str] = (), allowance: int = 1
) -> Stored:
    """For each dense block, estimate the cutoff node (end) that keeps it within the pair budget.

    Each name is scored against one random partner from its block. For n names this samples one in
    n / 2 pairs, so the names before the kth sampled match have about k / 2 similar pairs per name.
    """
    spark = names.frame.sparkSession
    node_hash = xxhash64("node", lit(allowance))
    shard = pmod(node_hash, lit(max(1, math.ceil(names.rows / GROUP_ROWS.of(spark)))))
    partner = lag(struct("node", "name")).over(
        Window.partitionBy(*block, shard).orderBy(node_hash)
    )
    matches = (
        names.frame.select(*block, "node", "name", partner.alias("partner"))
        .where(
            similarity(col("name"), col("partner.name")) >= threshold_column(threshold)
        )
        .select(*block, greatest("node", "partner.node").alias("end"))
    )
    # Spark pushes the limit down, so each task keeps only k rows per block before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*block).orderBy("end"))
    is_kth = col("place") == 2 * allowance * WAVE_PAIRS_PER_NAME.of(spark)
    return materialize(
        matches.withColumn("place", row_number).where(is_kth).drop("place")
    )


def _filter_before_cutoff(
    names: Stored, cutoffs: Stored, block: Sequence[str]
) -> Stored:
    """Keep the names before their block's cutoff. Blocks without a cutoff are kept in full."""
    if not cutoffs.rows:
        return names
    if block:
        with_cutoff = join_lookup(names.frame, cutoffs, block, row_id="node")
    else:
        with_cutoff = names.frame.withColumn("end", lit(cutoffs.frame.first().end))
    return materialize(with_cutoff.where("end IS NULL OR node < end").drop("end"))


def _select_batch_seeds(
    batch: Stored, threshold: Threshold, block: Sequence[str]
) -> tuple[Stored, DataFrame]:
    """Return a batch's seeds and their edges within the batch."""
    endpoints = (
        "least(a.node, b.node) AS earlier",
        "greatest(a.node, b.node) AS later",
    )
    edges = checkpoint(similar_pairs(batch, threshold, block).selectExpr(*endpoints))
    seeds = greedy_independent_set(batch.frame.select("node"), edges)
    self_loops = batch.frame.selectExpr("node AS seed", "node")
    all_edges = self_loops.union(edges).union(edges.select("later", "earlier"))
    return seeds, join_lookup(
        all_edges, seeds.select(col("node").alias("seed")), ["seed"], "left_semi"
    )
