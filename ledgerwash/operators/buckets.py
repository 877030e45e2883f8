"""A many-to-many equi-join that salts skewed buckets to bound the work per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored, materialize
from ledgerwash.settings import NAMES_PER_CELL, SHUFFLE_PARTITIONS

_MEMBERS_PER_PARTITION = 1000
_SAMPLED_PER_CELL = 64


def join_buckets(
    left: DataFrame, right: DataFrame, keys: Sequence[str], id_col: str, num_ids: int
) -> DataFrame:
    """Join two DataFrames on ``keys``, aliased as a and b.

    ``id_col`` must be unique within a bucket, and ``num_ids`` is the number of ids on the larger
    side. A bucket with more than ``spark.ledgerwash.cellNames`` rows on either side is salted into
    a grid: each left row is assigned to one grid row and each right row to one grid column, so
    every pair is joined in exactly one cell.

    Filters on the result are pushed into the join condition, so rejected pairs are never emitted.
    """
    spark = left.sparkSession
    keys = list(keys)
    cell_size = NAMES_PER_CELL.of(spark)
    if num_ids > cell_size:
        grids = _estimate_salt_grids(left, right, keys, cell_size)
        if grids.rows:
            left = _add_salt(left, grids, keys, id_col, own="_row", other="_column")
            right = _add_salt(right, grids, keys, id_col, own="_column", other="_row")
            keys += ["_row", "_column"]

    # The inputs are small relative to the join's cost. By default, Spark would coalesce their
    # partitions or broadcast one side, and run all comparisons in a few tasks.
    target_partitions = min(
        SHUFFLE_PARTITIONS.of(spark), num_ids // _MEMBERS_PER_PARTITION
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, target_partitions)
    a = left.repartition(num_partitions, *keys).alias("a")
    b = right.repartition(num_partitions, *keys).alias("b")
    return a.join(b.hint("merge"), keys)


def bucket_sizes(
    left: DataFrame, right: DataFrame, keys: Sequence[str], fraction: float = 1.0
) -> DataFrame:
    """Count left rows (_rows) and right rows (_columns) per join key, optionally on a sample."""
    is_left = col("_is_left")
    return (
        left.select(*keys, lit(True).alias("_is_left"))
        .unionByName(right.select(*keys, lit(False).alias("_is_left")))
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count_if(is_left).alias("_rows"), count_if(~is_left).alias("_columns"))
    )


def count_join_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> float:
    """Compute the cardinality of a join on ``keys`` without running the join."""
    sizes = bucket_sizes(left, right, keys)
    return (
        sizes.agg(F.sum(col("_rows").cast("double") * col("_columns"))).first()[0]
        or 0.0
    )


def _estimate_salt_grids(
    left: DataFrame, right: DataFrame, keys: list[str], cell_size: int
) -> Stored:
    """Estimate each skewed bucket's salt grid size from a sample. This affects only partitioning."""
    samples_per_cell = min(cell_size, _SAMPLED_PER_CELL)
    grid_dims = {
        axis: ceil(col(axis) / samples_per_cell) for axis in ("_rows", "_columns")
    }
    sizes = bucket_sizes(left, right, keys, fraction=samples_per_cell / cell_size)
    return materialize(sizes.withColumns(grid_dims).where("_rows * _columns > 1"))


def _add_salt(
    df: DataFrame, grids: Stored, keys: list[str], id_col: str, own: str, other: str
) -> DataFrame:
    num_salts, num_replicas = (coalesce(f"{axis}s", lit(1)) for axis in (own, other))
    return (
        join_lookup(df, grids, keys)
        .withColumn(own, pmod(xxhash64(id_col), num_salts))
        .withColumn(other, explode(sequence(lit(0), num_replicas - 1)))
        .drop("_rows", "_columns")
    )
