"""Co-occurrence counts for pairs that share a key, computed as a sparse matrix product.

A key with r entries on the left and c on the right adds an r by c block to the product. Small
blocks come from a join on the key. Heavy (skewed) keys are handled separately: their entries are
hashed into chunks, and each pair of chunks produces one tile of the block. This distributes the
work across the cluster while shuffling only the chunks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgerwash.operators.buckets import bucket_sizes
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored, materialize
from ledgerwash.settings import GROUP_ROWS, SHUFFLE_PARTITIONS

# Spark sizes tasks by their input, so a key is also heavy if its join fan-out exceeds this ratio.
_MOST_PAIRS_PER_ENTRY = 32


def sparse_product(
    left: DataFrame, right: DataFrame, keys: Sequence[str], wanted: Column | bool = True
) -> DataFrame:
    """Sum the weight products of entries with matching keys, returning (row, column, weight).

    Both inputs have ``keys``, label and weight, with labels unique per key. Left labels become
    rows and right labels become columns. Only cells that satisfy the ``wanted`` predicate are
    summed. Each input is read up to three times.
    """
    spark, keys = left.sparkSession, list(keys)
    num_pairs = col("_rows").cast("double") * col("_columns")
    num_entries = expr("_rows + _columns")
    is_heavy = (num_pairs + num_entries > GROUP_ROWS.of(spark)) | (
        num_pairs > _MOST_PAIRS_PER_ENTRY * num_entries
    )
    heavy = materialize(bucket_sizes(left, right, keys).where(is_heavy))
    a = left.select(*keys, struct("label", "weight").alias("a"))
    b = right.select(*keys, struct("label", "weight").alias("b"))
    if heavy.rows:
        light_a, light_b = (
            join_lookup(side, heavy, keys, "left_anti") for side in (a, b)
        )
        pairs = (
            light_a.join(light_b, keys)
            .select("a", "b")
            .union(_tiles(a, b, heavy, keys))
        )
    else:
        pairs = a.join(b, keys)
    cells = pairs.selectExpr(
        "a.label AS row", "b.label AS column", "a.weight * b.weight AS weight"
    )
    return (
        cells.where(lit(wanted))
        .groupBy("row", "column")
        .agg(F.sum("weight").alias("weight"))
    )


def _tiles(a: DataFrame, b: DataFrame, heavy: Stored, keys: list[str]) -> DataFrame:
    """Generate all (a, b) pairs for the heavy keys, in tiles of about ``GROUP_ROWS`` pairs."""
    spark = a.sparkSession
    chunk_size = math.isqrt(GROUP_ROWS.of(spark))
    tile_keys = [*keys, "_row", "_column"]

    def build_chunks(
        side: DataFrame, entry_column: str, chunk_axis: str, other_axis: str
    ) -> DataFrame:
        num_chunks, num_other_chunks = (
            ceil(col(f"{axis}s") / chunk_size) for axis in (chunk_axis, other_axis)
        )
        chunk_id = pmod(xxhash64(f"{entry_column}.label"), num_chunks).alias(chunk_axis)
        return (
            join_lookup(side, heavy.where("_rows > 0 AND _columns > 0"), keys, "inner")
            .groupBy(*keys, chunk_id, num_other_chunks.alias("_partners"))
            .agg(collect_list(entry_column).alias(entry_column))
            .withColumn(other_axis, explode(sequence(lit(0), col("_partners") - 1)))
            .repartition(SHUFFLE_PARTITIONS.of(spark), *tile_keys)
        )

    row_chunks = build_chunks(a, "a", "_row", "_column")
    column_chunks = build_chunks(b, "b", "_column", "_row")
    tiles = row_chunks.join(column_chunks.hint("merge"), tile_keys)
    return tiles.select(explode("a").alias("a"), "b").withColumn("b", explode("b"))
