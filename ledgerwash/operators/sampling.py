"""Sample rows for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, xxhash64

from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import checkpoint, materialize

# The prefilter keeps an expected factor * sample size + margin rows per stratum. By the
# Chernoff bound, the probability of keeping too few rows is below 1e-40.
_OVERSAMPLE_FACTOR = 4
_OVERSAMPLE_MARGIN = 200


def top_n_with_total(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with the input row count as ``total``."""
    materialized = materialize(df)
    total = lit(materialized.rows).cast("bigint")
    return materialized.frame.orderBy(*order_by).limit(limit).withColumn("total", total)


def stratified_sample(
    df: DataFrame, stratum: str, row_id: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``size`` rows from each stratum, or all rows if it has fewer.

    Adds stratum_lines and weight, the number of input rows each sampled row represents. Selects
    the rows with the lowest hashes of the unique ``row_id``, so the sample is independent of
    partitioning and row order. Rows are prefiltered by hash so that only a small subset is sorted.
    """
    df = checkpoint(df)
    stratum_counts = df.groupBy(stratum).agg(count("*").alias("stratum_lines"))
    stratum_size = col("stratum_lines")
    row_hash = xxhash64(row_id, lit(seed))
    normalized_hash = row_hash / 2.0**64 + 0.5
    row_number = F.row_number().over(
        Window.partitionBy(stratum).orderBy(row_hash, row_id)
    )
    return (
        join_lookup(df, stratum_counts, [stratum])
        .where(
            normalized_hash * stratum_size
            <= _OVERSAMPLE_FACTOR * size + _OVERSAMPLE_MARGIN
        )
        .withColumn("_place", row_number)
        .where(col("_place") <= size)
        .withColumn("weight", stratum_size / least(stratum_size, lit(size)))
        .drop("_place")
    )
