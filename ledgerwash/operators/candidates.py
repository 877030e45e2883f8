"""Generate candidate name pairs for similarity scoring using equi-joins on signatures.

There are three kinds of signature. Length bands work at any threshold and produce each pair once.
Segments are far more selective, but only at high thresholds or with large alphabets. Neither misses
a qualifying pair. MinHash bands trade some recall for selectivity at any vocabulary size.

All three joins prune most pairs before emitting them, using bit counts on the letter profiles:
a common subsequence can't be longer than the number of characters that two names share. Each
pairing function returns the blocking keys and the two names' other columns as structs a and b.

A row may also represent a ball, a cluster of names around a centre (see ``balls``). Its profile
then covers lengths from ``length`` to ``longest``, and ``credit`` allows for overlap that the
members may have beyond that of the centre.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from ledgerwash.functions.similarity import PLANE_FIELDS, letter_profile, minhash_bands
from ledgerwash.operators.buckets import count_join_pairs, join_buckets
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored, checkpoint, materialize
from ledgerwash.settings import NAMES_PER_CELL

# A threshold is a score from 1 to 100, or the name of a blocking column that holds one.
Threshold = int | str

INDEX_COLUMNS = ("_id", "_profile", "_centre", "_strays")

_MAX_SEGMENT_LENGTH = 8
# Use the segment join only if its row count is below this fraction of all possible pairs.
_SELECTIVE_SHARE = 0.25

# Segments from this index on are probed at every position, keeping row count linear in text length.
_PLACED_SEGMENTS = 12

# Length bands start one character wide and widen by one for every _BAND_SCALE characters.
_BAND_SCALE = 64
_CELLS_PER_BAND = 32


def index_names(names: DataFrame) -> Stored:
    """Materialize names with the ids and letter profiles required by the candidate joins."""
    profile = col("_profile").withField("longest", col("_profile.length"))
    index_cols = {
        "_id": monotonically_increasing_id(),
        "_profile": letter_profile(col("name")),
    }
    indexed = names.withColumns(index_cols)
    return materialize(
        indexed.withColumn("_profile", profile.withField("credit", lit(0)))
    )


def threshold_column(threshold: Threshold) -> Column:
    """Return the threshold as a Column, validating the range of a literal score."""
    if isinstance(threshold, str):
        return col(threshold)
    if not 1 <= threshold <= 100:
        raise ValueError(
            f"A similarity threshold lies between 1 and 100, not at {threshold}."
        )
    return lit(threshold)


def pair_by_cheapest_strategy(
    left: Stored,
    right: Stored | None,
    threshold: Threshold,
    block: Sequence[str],
    left_spellings: Stored,
    right_spellings: Stored | None,
) -> DataFrame:
    """Generate candidate pairs of balls with a segment join if selective, otherwise by length.

    ``left_spellings`` and ``right_spellings`` list each ball's members as (name, _id).

    The segment join follows Li et al. (2011). With at most k insertions and deletions, the longer
    name is split into k + 1 segments. For some i, segment i is then intact and preceded by exactly
    i edits. Each edit shifts it by one, so the shorter name is probed at only i + 1 positions.
    Selectivity depends on the data, so the join cardinality is computed before running the join.

    If ``right`` is None, self-join ``left`` and return each pair once.
    """
    other = right or left
    cell_size = NAMES_PER_CELL.of(left.frame.sparkSession)
    has_segments = isinstance(threshold, int) and segment_length(threshold) > 0
    try_segments = has_segments and left.rows * other.rows > cell_size**2
    total_pairs = (
        count_join_pairs(left.frame, other.frame, block) if try_segments else 0
    )
    if total_pairs > cell_size * min(left.rows, other.rows):
        a, b = _segment_postings(
            left, right, threshold, block, left_spellings, right_spellings
        )
        join_keys = [*block, "_key"]
        if count_join_pairs(a, b, join_keys) < _SELECTIVE_SHARE * total_pairs:
            joined = join_buckets(a, b, join_keys, "_id", max(left.rows, other.rows))
            return _distinct_pairs(
                joined.where(passes_overlap_filter(threshold)), left, right, block
            )
    return pair_by_length(left, right, threshold, block)


def pair_by_length(
    left: Stored, right: Stored | None, threshold: Threshold, block: Sequence[str]
) -> DataFrame:
    """Generate candidate pairs that pass the length and character overlap filters.

    If ``right`` is None, self-join ``left`` and return each pair once.
    """
    is_candidate = passes_overlap_filter(threshold)
    if right is None:
        is_candidate = expr("a._cell < b._cell OR a._id < b._id") & is_candidate
    return (
        join_on_length_bands(left, right, threshold, block)
        .where(is_candidate)
        .select(
            *block,
            payload_struct(left, block, "a", "a."),
            payload_struct(right or left, block, "b", "b."),
        )
    )


def join_on_length_bands(
    left: Stored, right: Stored | None, threshold: Threshold, block: Sequence[str]
) -> DataFrame:
    """Join each name to the length bands that may hold matches of equal or greater length.

    This is the unfiltered join behind ``pair_by_length``. In a self-join, a name probes its own
    band only from its own cell (hash bucket) onward. Cells are numbered from 1 within a band, and
    offset 0 denotes the whole band. With two inputs, offsets 0 and 1 identify the probe side.
    """
    stride = 1 + (1 if block else _CELLS_PER_BAND)
    length = col("_profile.length")
    doubled_score = _doubled_min_score(threshold_column(threshold))
    cell = col("_cell")

    def get_band(char_count: Column) -> Column:
        return floor(_BAND_SCALE * log1p(char_count / _BAND_SCALE)) * stride

    def build_postings(names: Stored, bucket_keys: Column) -> DataFrame:
        data_cols = (
            column for column in names.frame.columns if column not in INDEX_COLUMNS
        )
        cell_id = get_band(length) + 1 + pmod(xxhash64("_id"), lit(stride - 1))
        bucketed = names.frame.withColumn("_cell", cell_id)
        return bucketed.select(
            *data_cols, *profile_columns(), cell, explode(bucket_keys).alias("_place")
        )

    band, step = get_band(length), lit(stride)
    max_band = get_band(
        floor(col("_profile.longest") * (400 - doubled_score) / doubled_score)
    )
    longer_bands = array_remove(sequence(band, max_band, step), band)
    if right is None:
        a = build_postings(
            left, concat(sequence(cell, band + stride - 1), longer_bands)
        )
        b = build_postings(left, array(band, cell))
    else:
        a = build_postings(
            left, array_append(sequence(band + 1, max_band + 1, step), band)
        )
        b = build_postings(right, array_append(longer_bands, band + 1))
    return join_buckets(
        a, b, [*block, "_place"], "_id", max(left.rows, (right or left).rows)
    )


def segment_length(threshold: int) -> int:
    """Return the longest allowed segment length that gives more segments than possible edits."""
    return min(100 // (200 - _doubled_min_score(threshold)), _MAX_SEGMENT_LENGTH)


def bands_needed(threshold: int, recall: float, hashes_per_band: int) -> int:
    """Estimate the MinHash band count to reach ``recall`` on the least similar qualifying pairs."""
    # Each character outside the common subsequence breaks at most one of its bigrams.
    min_overlap = 1.5 * _doubled_min_score(threshold) / 200 - 1
    if min_overlap <= 0:
        raise ValueError(
            f"Threshold {threshold} is too low for MinHash; use the exact join."
        )
    min_jaccard = min_overlap / (1 - min_overlap)
    return math.ceil(math.log1p(-recall) / math.log1p(-(min_jaccard**hashes_per_band)))


def pair_by_minhash(
    names: Stored, threshold: int, bands: int, hashes_per_band: int
) -> DataFrame:
    """Generate candidate pairs that share a MinHash LSH band over their character bigrams."""
    band_keys = minhash_bands(col("name"), bands, hashes_per_band)
    signatures = checkpoint(
        names.frame.select(*profile_columns(), band_keys.alias("_key"))
    )
    postings = signatures.withColumn("_key", explode("_key"))
    joined = join_buckets(postings, postings, ["_key"], "_id", names.rows)
    return _distinct_pairs(
        joined.where(expr("a._id < b._id") & passes_overlap_filter(threshold)), names
    )


def demand(length: Column, threshold: Threshold) -> Column:
    """Return one name's contribution to a pair's required overlap, in 400ths of a character."""
    return _doubled_min_score(threshold_column(threshold)) * length


def passes_overlap_filter(threshold: Threshold) -> Column:
    """Check whether a and b may share enough characters, based on their ``profile_columns``."""
    overlap_sql = " + ".join(
        f"bit_count(a._{plane} & b._{plane})" for plane in PLANE_FIELDS
    )
    max_overlap = expr(
        f"400 * ({overlap_sql} + least(a._spare, b._spare)) + a._credit + b._credit"
    )
    return max_overlap >= demand(expr("a._length + b._length"), threshold)


def profile_columns() -> list[Column]:
    """Return the id and profile fields as top-level columns, which are faster in join filters."""
    fields = ("length", *PLANE_FIELDS, "spare", "credit")
    return [col("_id"), *(expr(f"_profile.{field} AS _{field}") for field in fields)]


def payload_struct(
    names: Stored, block: Sequence[str], side: str, prefix: str = ""
) -> Column:
    """Pack all columns except the blocking keys and index columns into a struct."""
    payload_cols = (
        column
        for column in names.frame.columns
        if column not in (*block, *INDEX_COLUMNS)
    )
    return struct(*(prefix + column for column in payload_cols)).alias(side)


def _segment_postings(
    left: Stored,
    right: Stored | None,
    threshold: int,
    block: Sequence[str],
    left_spellings: Stored,
    right_spellings: Stored | None,
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of the segment join, deduplicated to one posting per ball and key."""
    left_names = join_lookup(
        left_spellings.frame, left.select(*block, "_id", "_profile"), ["_id"]
    )
    a = _probe_signatures(left_names, threshold, block, direction=0)
    if right is None:
        b = _segment_signatures(left_names, threshold, block, direction=0)
    else:
        right_names = join_lookup(
            right_spellings.frame, right.select(*block, "_id", "_profile"), ["_id"]
        )
        a = a.union(_segment_signatures(left_names, threshold, block, direction=1))
        b = _segment_signatures(right_names, threshold, block, direction=0)
        b = b.union(_probe_signatures(right_names, threshold, block, direction=1))
    return checkpoint(a.distinct()), checkpoint(b.distinct())


def _segment_signatures(
    names: DataFrame, threshold: int, block: Sequence[str], direction: int
) -> DataFrame:
    """Generate index signatures, treating each name as the longer of a pair."""
    max_edits = _max_edits(F.length("name").cast("bigint") * 2, threshold)
    segments = names.withColumn("_segment", explode(sequence(lit(0), max_edits)))
    with_offsets = segments.withColumn(
        "_start", col("_segment") * segment_length(threshold)
    )
    return _segment_keys(with_offsets, threshold, block, direction)


def _probe_signatures(
    names: DataFrame, threshold: int, block: Sequence[str], direction: int
) -> DataFrame:
    """Generate probe signatures, treating each name as the shorter of a pair."""
    length = F.length("name").cast("bigint")
    segment = col("_segment")
    size = segment_length(threshold)
    max_edits = _max_edits(
        floor(length * 400 / _doubled_min_score(threshold)), threshold
    )
    segment_indices = sequence(lit(0), least(max_edits, lit(_PLACED_SEGMENTS)))
    min_start = segment * (size - 1)
    max_start = segment * (size + 1)
    starts = when(
        segment < _PLACED_SEGMENTS, sequence(min_start, max_start, lit(2))
    ).otherwise(sequence(min_start, greatest(min_start, length)))
    segments = names.withColumn("_segment", explode(segment_indices))
    with_offsets = segments.withColumn("_start", explode(starts))
    return _segment_keys(with_offsets, threshold, block, direction)


def _segment_keys(
    segments: DataFrame, threshold: int, block: Sequence[str], direction: int
) -> DataFrame:
    # A segment that runs past the end is truncated, so it only matches the other name's suffix.
    text = substring("name", (col("_start") + 1).cast("int"), segment_length(threshold))
    key = xxhash64(lit(direction), least("_segment", lit(_PLACED_SEGMENTS)), text)
    return segments.select(*block, *profile_columns(), key.alias("_key"))


def _distinct_pairs(
    joined: DataFrame,
    left: Stored,
    right: Stored | None = None,
    block: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the id pairs from a postings join before joining the name columns back."""
    id_pairs = joined.selectExpr("a._id AS _a", "b._id AS _b")
    if right is None:
        right = left
        id_pairs = id_pairs.where("_a != _b").selectExpr(
            "least(_a, _b)", "greatest(_a, _b)"
        )
    pairs = checkpoint(id_pairs.toDF("_a", "_b").distinct())
    a = left.select(col("_id").alias("_a"), *block, payload_struct(left, block, "a"))
    b = right.select(col("_id").alias("_b"), payload_struct(right, block, "b"))
    return join_lookup(join_lookup(pairs, a, ["_a"]), b, ["_b"]).select(
        *block, "a", "b"
    )


def _max_edits(total_length: Column, threshold: int) -> Column:
    """Return the maximum indel distance (insertions and deletions) for a qualifying pair."""
    return floor(total_length * (200 - _doubled_min_score(threshold)) / 200)


def _doubled_min_score(threshold: int | Column) -> int | Column:
    """Return the lowest score that rounds to the threshold, doubled to keep it an integer."""
    return threshold * 2 - 1
