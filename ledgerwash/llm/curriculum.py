"""Source mixing with weights that change during training.

Training time runs from 0 to 1, and each source has a weight schedule over that range. The integral
of a schedule up to a given time is proportional to the number of words required from that source by
then. Each source's documents are put in a seeded random order, and inverting the integral at a
document's midpoint gives its position in training time. A range sort by position produces the
training order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_size,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerwash.llm.documents import ID, WORD, deduplicate_by_id, text_or_empty
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.ordering import with_running_total, with_row_number
from ledgerwash.scratch import checkpoint, materialize

# The source wrapped in a struct, which makes it a null-safe join key.
_SOURCE_KEY = "source_key"


@dataclass(frozen=True)
class Curriculum:
    """A source mixing plan. Sizes are word counts.

    ``supply`` has one row per document: doc_id, size, source_size and its source's target.
    ``draws`` has one row each time a document is sampled: doc_id, epoch (0-based), size, position
    (the training time) and start (the cumulative word count of all earlier draws).
    """

    documents: DataFrame
    supply: DataFrame
    draws: DataFrame

    def in_training_order(self) -> DataFrame:
        """Return the sampled documents, one row per draw, range-sorted by position."""
        starts = self.draws.groupBy(ID).agg(collect_list("start").alias("starts"))
        joined = join_lookup(
            self.documents.select(ID, struct("*").alias("row")), starts, [ID], "inner"
        )
        sampled = joined.select("row", explode("starts").alias("start"))
        return sampled.orderBy("start").select("row.*")


def plan_curriculum(
    documents: DataFrame,
    schedule: Column,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Curriculum:
    """Plan a mix of ``budget`` times the corpus word count. Requires a ``source`` column.

    ``schedule`` is an array of a source's weights at evenly spaced times, linearly interpolated in
    between. It may reference ``source``, ``source_size`` and ``source_rank`` (1-based, in code
    point order, nulls last). The budget is allocated in proportion to each source's mean weight,
    capped at ``max_epochs`` times its size; any excess is redistributed to the other sources in the
    same way. Documents are never split, so a source misses its target by at most half a document.
    The result is deterministic for a given seed.

    A null source is treated as its own source. Null or empty schedules and null or negative
    weights count as zero. Documents with no words, including null texts, are never sampled. Ties in
    position are broken by the smaller ID. Rows with a null ID are dropped and the rest are
    deduplicated (see ``deduplicate_by_id``). Other columns are ignored, and empty input produces an
    empty mix.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError("A mix needs a budget of at least 0 and at least one epoch.")
    documents = deduplicate_by_id(documents)
    size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("size")
    doc_sizes = checkpoint(
        documents.select(ID, struct("source").alias(_SOURCE_KEY), size)
    )
    sources = _with_targets(
        _build_source_schedules(doc_sizes, schedule), budget, max_epochs
    )

    sort_key = xxhash64(ID, lit(seed))
    word_count = col("size")
    doc_offsets = with_running_total(
        doc_sizes,
        [_SOURCE_KEY],
        [sort_key, ID],
        word_count,
        progress=sort_key / 2.0**64 + 0.5,
    )
    supply = checkpoint(join_lookup(doc_offsets, sources, [_SOURCE_KEY], row_id=ID))
    position = col("position")
    draws = with_running_total(
        _draw_documents(supply),
        [],
        [position, ID, "epoch"],
        word_count,
        progress=position,
    )
    return Curriculum(
        documents,
        supply.select(ID, "size", "source_size", "target"),
        draws.withColumnRenamed("before", "start"),
    )


def _build_source_schedules(doc_sizes: DataFrame, schedule: Column) -> DataFrame:
    """Compute each source's size, weights, cumulative integral at each weight, and mean weight."""
    sources = doc_sizes.groupBy(_SOURCE_KEY).agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source", col(_SOURCE_KEY)["source"])
    ranked = with_row_number(sources, [], [asc_nulls_last("source")], "source_rank")

    raw_weights = schedule.cast("array<double>")
    padded = when(array_size(raw_weights) > 1, raw_weights).otherwise(
        array_repeat(get(raw_weights, 0), 2)
    )
    weights = col("weights")
    num_segments = array_size(weights) - 1
    areas = transform(
        F.slice(weights, 2, num_segments), lambda right, i: (weights[i] + right) / 2
    )
    integral = aggregate(
        areas,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )
    return (
        ranked.withColumn("weights", transform(padded, lambda w: greatest(w, lit(0.0))))
        .withColumn("integral", integral)
        .withColumn("weight", element_at("integral", -1) / num_segments)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: each source's target is min(cap, level * weight).

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one
    are capped yields a lower bound on the level, which is exact for the first uncapped source.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    materialized = materialize(sources, words=F.sum("source_size"))
    weighted = materialized.frame.where(weight > 0).withColumn("fills_at", cap / weight)
    cumulative_caps = with_running_total(weighted, [], ["fills_at", "source_rank"], cap)
    cumulative_caps = cumulative_caps.withColumnRenamed("before", "capped")
    remaining_weights = with_running_total(
        cumulative_caps, [], [desc("fills_at"), desc("source_rank")], weight
    )
    remaining_budget = float(budget * (materialized.metrics["words"] or 0)) - col(
        "capped"
    )
    level = (
        remaining_weights.agg(
            F.max(remaining_budget / (weight + col("before")))
        ).first()[0]
        or 0.0
    )
    target = least(cap.cast("double"), level * weight).alias("target")
    return materialized.frame.select(
        _SOURCE_KEY, "source_size", "weights", "integral", target
    )


def _draw_documents(supply: DataFrame) -> DataFrame:
    """Sample a document once for each epoch in which its midpoint is within its source's target."""
    last_epoch = ceil(col("target") / col("source_size")).cast("int") - 1
    midpoint = col("epoch") * col("source_size") + col("before") + col("size") / 2
    return (
        supply.where("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .where(midpoint <= col("target"))
        .withColumn("demand", midpoint / col("target") * element_at("integral", -1))
        .select(
            ID,
            "epoch",
            "size",
            _invert_schedule_integral(col("demand")).alias("position"),
        )
    )


def _invert_schedule_integral(demand: Column) -> Column:
    """Return the time at which a row's schedule integral reaches ``demand`` (must be positive)."""
    weights = col("weights")
    integral = col("integral")
    segment = array_size(F.filter(integral, lambda area: area < demand)) - 1
    left = weights[segment]
    right = weights[segment + 1]
    remainder = demand - integral[segment]
    # Solve left * x + (right - left) * x**2 / 2 = remainder, in a form that allows left = right.
    weight_at_root = sqrt(
        greatest(left * left + 2 * (right - left) * remainder, lit(0.0))
    )
    return (segment + 2 * remainder / (left + weight_at_root)) / (
        array_size(weights) - 1
    )
