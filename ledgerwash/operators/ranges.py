"""Point-in-interval range joins, implemented as a binned equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from ledgerwash.operators.lookup import join_lookup

_BINS = 10_000


def with_narrowest_range(
    df: DataFrame,
    column: str,
    ranges: DataFrame,
    start_column: str,
    end_column: str,
    max_value: int,
) -> DataFrame:
    """Add the struct ``range``: the narrowest row of ``ranges`` that contains ``column``, or null.

    ``column`` holds integers from 0 to ``max_value``, and both range bounds are inclusive. Ties
    between equally narrow ranges resolve to the smallest row, comparing columns in order.

    The value domain is split into bins, each listing the ranges that overlap it, narrowest first.
    Each row joins a single bin and takes the first matching range, so the join never fans out.
    """
    bin_width = max_value // _BINS + 1
    start = col(start_column).cast("bigint")
    end = col(end_column).cast("bigint")
    clamped_start = greatest(start, lit(0))
    clamped_end = least(end, lit(max_value))
    entry = struct((end - start).alias("span"), struct(*ranges.columns).alias("range"))
    bins = (
        ranges.where(clamped_start <= clamped_end)
        # Deduplicate ranges with identical bounds, since only one can ever be selected.
        .groupBy(start_column, end_column)
        .agg(F.min(entry).alias("entry"))
        .withColumn(
            "_bin",
            explode(
                sequence(
                    floor(clamped_start / bin_width), floor(clamped_end / bin_width)
                )
            ),
        )
        .groupBy("_bin")
        .agg(sort_array(collect_list("entry"))["range"].alias("_ranges"))
    )
    point = col(column)
    binned = df.withColumn("_bin", floor(point / bin_width))
    matching_ranges = F.filter(
        "_ranges", lambda r: point.between(r[start_column], r[end_column])
    )
    return (
        join_lookup(binned, bins, ["_bin"])
        .withColumn("range", get(matching_ranges, 0))
        .drop("_bin", "_ranges")
    )
