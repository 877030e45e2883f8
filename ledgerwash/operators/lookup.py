"""Skew-aware joins against per-key lookup tables of any size.

Nearly every cleaning step computes a value per key (a mode, a median, a canonical name) and then
applies it to the rows. A window would send each key to a single task, so the steps aggregate first
and use this module to join the result back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from ledgerwash.functions.columns import all_not_null, named, quoted
from ledgerwash.scratch import Stored, checkpoint, materialize
from ledgerwash.settings import BROADCAST_BYTES, ROWS_PER_SALT, SHUFFLE_PARTITIONS

# A key is salted once it exceeds this many rows in the sample used to detect hot keys.
_SAMPLES_PER_SALT = 20
# Caps the broadcast list of hot keys. Any key left out holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SALTS_PER_PARTITION = 4
# Memory cost of one 64-bit bitmap word in a join's hash table.
_WORD_BYTES = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Stored,
    keys: Sequence[str],
    how: str = "left",
    row_id: str | None = None,
    sizes: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``lookup``, which has one or a few rows per key, onto ``df``. Null keys never match.

    The lookup is materialized to measure its size. Up to ``spark.ledgerwash.broadcastBytes`` it is
    broadcast and ``df`` is not shuffled. Above that, both sides are shuffled and hot keys are
    salted. If sampling finds no hot keys, the join is unsalted, so input that is already
    partitioned by the join keys is not reshuffled.

    Two hints make salting cheaper. ``row_id`` names a column that identifies rows, which avoids
    hashing the other columns. ``sizes`` holds the keys and, in its last column, their row counts,
    at least for the large keys, which avoids sampling. Disable ``may_broadcast`` to get the same
    plan at every scale for a lookup that grows with the input.

    ``how`` is "left", "inner", "left_semi" or "left_anti". The column order of ``df`` is preserved.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup can't be attached with a {how!r} join.")
    lookup, keys = materialize(lookup), list(keys)
    if may_broadcast and lookup.size <= BROADCAST_BYTES.of(df.sparkSession):
        joined = df.join(broadcast(lookup.frame), keys, how)
    else:
        hot_keys = _find_hot_keys(
            _estimate_key_counts(df, keys) if sizes is None else sizes, keys
        )
        # Caller-supplied sizes don't cover rows with null keys, which may also need salting.
        if hot_keys.rows or sizes is not None:
            joined = _salted_join(df, lookup.frame, keys, how, hot_keys.frame, row_id)
        else:
            joined = df.join(lookup.frame.hint("merge"), keys, how)
    ordered_columns = dict.fromkeys([*df.columns, *joined.columns])
    return joined.selectExpr(*map(quoted, ordered_columns))


def split_by_hash_bitmap(
    df: DataFrame, row_hash: Column, target_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose 64-bit hash may be in ``target_hashes`` and all other rows.

    Needs no shuffle of ``df``: the single column of target hashes is aggregated into a bitmap that
    is always small enough to broadcast. As with a Bloom filter, false positives increase as the
    bitmap fills up, so an exact check must follow.
    """
    num_words = max(1, BROADCAST_BYTES.of(df.sparkSession) // _WORD_BYTES)
    word_index = f"pmod(shiftright(_hash, 6), {num_words})"
    bit_mask = "shiftleft(1L, int(_hash & 63))"
    bitmap = checkpoint(
        target_hashes.toDF("_hash")
        .groupBy(expr(word_index).alias("_word"))
        .agg(bit_or(expr(bit_mask)).alias("_bits"))
    )
    hashed = df.withColumn("_hash", row_hash).withColumn("_word", expr(word_index))
    joined = hashed.join(broadcast(bitmap), "_word", "left")
    may_match = expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0")
    columns = list(map(quoted, df.columns))
    return joined.where(may_match).select(columns), joined.where(~may_match).select(
        columns
    )


def prefiltered_inner_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join a lookup that few rows match, prefiltering ``df`` before any shuffle."""
    materialized = materialize(lookup)
    candidates, _ = _prefilter_by_key(df, materialized, key)
    return join_lookup(candidates, materialized, [key], "inner")


def prefiltered_anti_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Anti join a lookup that few rows match. Most unmatched rows are never shuffled."""
    materialized = materialize(lookup)
    candidates, non_candidates = _prefilter_by_key(df, materialized, key)
    unmatched = join_lookup(candidates, materialized, [key], "left_anti")
    return unmatched if non_candidates is None else non_candidates.union(unmatched)


def _prefilter_by_key(
    df: DataFrame, lookup: Stored, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows that may match the lookup, and the rest if splitting saves a shuffle."""
    same_key_type = (
        df.select(named(key)).dtypes == lookup.frame.select(named(key)).dtypes
    )
    if not same_key_type or lookup.size <= BROADCAST_BYTES.of(df.sparkSession):
        return df, None
    key_hash = xxhash64(named(key))
    return split_by_hash_bitmap(df, key_hash, lookup.frame.select(key_hash))


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
    row_id: str | None,
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows once per salt."""
    num_salts = coalesce("_salts", lit(1))

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(broadcast(hot_keys), keys, "left")

    # Salts must be deterministic across task retries, so they are derived from a row hash.
    # The partition id separates exact duplicates.
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    row_hash = xxhash64(
        *map(quoted, [row_id] if row_id else atomic_columns), spark_partition_id()
    )
    # A row with a null key never matches, so it can go to any partition.
    salt = when(all_not_null(keys), pmod(row_hash, num_salts)).otherwise(row_hash)
    salted = with_salt_count(df).withColumn("_salt", salt)
    replicated = with_salt_count(lookup).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate the row counts of large keys from a sample. This only affects partitioning."""
    fraction = min(1.0, _SAMPLES_PER_SALT / ROWS_PER_SALT.of(df.sparkSession))
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*") / fraction)
    )


def _find_hot_keys(sizes: DataFrame, keys: list[str]) -> Stored:
    """Return the keys that need more than one salt, with the salt count for each."""
    spark = sizes.sparkSession
    required_salts = ceil(named(sizes.columns[-1]) / ROWS_PER_SALT.of(spark))
    max_salts = lit(_SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark))
    return materialize(
        sizes.select(*keys, least(required_salts, max_salts).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
