"""Per-group modes. Nulls are ignored, and ties resolve to the smallest value."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnull,
    struct,
    when,
    xxhash64,
)

from ledgerwash.functions.columns import all_not_null, named, quoted
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.quantiles import value_counts
from ledgerwash.scratch import Stored, materialize
from ledgerwash.settings import BROADCAST_BYTES, ROWS_PER_SALT

# Broadcast threshold for the modes of large groups, reached at roughly 50,000 groups.
_LARGE_GROUPS_BYTES = 4 * 2**20


@dataclass(frozen=True)
class GroupModes:
    """The result of ``compute_group_modes``, to be applied to its input rows or a subset of them.

    ``modes`` has the keys, _mode and members of the groups that change, and of all large groups.
    """

    keys: Sequence[str]
    column: str
    overwrites: bool
    modes: Stored

    def apply(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        """Fill or overwrite the column with its mode. The join finds hot keys from group sizes."""
        modes, sizes = (
            self.modes.select(*self.keys, name) for name in ("_mode", "members")
        )
        return self._settled(
            join_lookup(df, modes, self.keys, row_id=row_id, sizes=sizes.frame)
        )

    def apply_distinct(self, df: DataFrame) -> DataFrame:
        """Apply the modes and deduplicate, shuffling the rows once regardless of size.

        Modes that are too large to broadcast are joined using the same partitioning as the
        deduplication. Each small group is collected into one array and joined to its mode. Large
        groups have their mode applied first, and are salted by a hash of the whole row. Duplicates
        are combined map-side, before the shuffle.
        """
        spark, keys = df.sparkSession, list(self.keys)
        if self.modes.size <= BROADCAST_BYTES.of(spark):
            return self.apply(df).distinct()
        modes = self.modes.frame.withColumnRenamed("members", "_members")
        large_groups = materialize(
            modes.where(col("_members") > ROWS_PER_SALT.of(spark))
        )
        if large_groups.size > _LARGE_GROUPS_BYTES:
            return self.apply(df).distinct()

        columns = list(map(quoted, df.columns))
        key_hash = xxhash64(*map(quoted, keys))
        is_small = all_not_null(keys) & isnull("_members")
        salt = when(is_small, key_hash).otherwise(xxhash64(*columns))
        payload = struct(*map(quoted, df.drop(*keys).columns))
        grouped = (
            self._settled(df.join(broadcast(large_groups.frame), keys, "left"))
            .groupBy(*map(quoted, keys), salt.alias("_salt"))
            .agg(collect_set(payload).alias("_rows"))
        )
        salted_modes = modes.withColumn("_salt", key_hash).hint("merge")
        joined = grouped.join(salted_modes, [*keys, "_salt"], "left")
        exploded = joined.select(*map(quoted, keys), "_salt", "_mode", inline("_rows"))
        return self._settled(exploded).distinct().select(*columns)

    def _settled(self, df: DataFrame) -> DataFrame:
        original = named(self.column)
        overwritten = when(all_not_null(self.keys), coalesce("_mode", original))
        resolved = overwritten if self.overwrites else coalesce(original, "_mode")
        return df.withColumn(self.column, resolved).drop("_mode")


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate (value, count) rows to the non-null value with the highest count."""
    candidate = struct(
        (-col(count_column)).alias("rank"), col(value_column).alias("value")
    )
    return F.min(when(col(value_column).isNotNull(), candidate))["value"]


def group_mode(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Find the most frequent value of ``column`` for each non-null key.

    Returns ``keys``, mode, votes (rows equal to the mode), voters (non-null rows), members
    (all rows) and candidates (distinct values). An all-null group has a null mode.
    ``weight`` optionally names a column with the number of rows that each row represents.

    Values are counted before they are compared, so no task holds a group's distinct values in
    memory the way the built-in ``mode`` does.
    """
    non_null_weight = when(col("value").isNotNull(), col("weight")).otherwise(0)
    return (
        value_counts(df, keys, column, weight)
        .groupBy(*keys)
        .agg(
            most_frequent("value", "weight").alias("mode"),
            F.max(non_null_weight).alias("votes"),
            F.sum(non_null_weight).alias("voters"),
            F.sum("weight").alias("members"),
            count("value").alias("candidates"),
        )
    )


def compute_group_modes(
    df: DataFrame, keys: Sequence[str], column: str, overwrite: bool
) -> GroupModes:
    """Compute the modes for ``overwrite_with_mode`` if ``overwrite``, else ``fill_with_mode``."""
    # Groups whose rows already agree, usually nearly all of them, need no lookup entry.
    needs_update = col("votes" if overwrite else "voters").between(
        1, col("members") - 1
    )
    is_large = col("members") > ROWS_PER_SALT.of(df.sparkSession)
    modes = group_mode(df, keys, column).where(needs_update | is_large)
    materialized = materialize(
        modes.select(*keys, col("mode").alias("_mode"), "members")
    )
    return GroupModes(keys, column, overwrite, materialized)


def overwrite_with_mode(
    df: DataFrame, keys: Sequence[str], column: str, row_id: str | None = None
) -> DataFrame:
    """Set ``column`` to its group's mode on every row. Rows with a null key get null."""
    return compute_group_modes(df, keys, column, overwrite=True).apply(df, row_id)


def fill_with_mode(
    df: DataFrame, keys: Sequence[str], column: str, row_id: str | None = None
) -> DataFrame:
    """Fill the nulls in ``column`` with their group's mode, leaving other values unchanged.

    If the modes are too large to broadcast, the join shuffles only the rows with a null value.
    """
    group_modes = compute_group_modes(df, keys, column, overwrite=False)
    is_missing = named(column).isNull()
    if group_modes.modes.size <= BROADCAST_BYTES.of(df.sparkSession):
        return group_modes.apply(df, row_id)
    return df.where(~is_missing).union(group_modes.apply(df.where(is_missing), row_id))


def with_mode(
    df: DataFrame,
    modes: DataFrame | Stored,
    keys: Sequence[str],
    output_column: str = "_mode",
) -> DataFrame:
    """Add each row's mode from a ``group_mode`` table, which may come from another dataset."""
    return join_lookup(df, modes.select(*keys, col("mode").alias(output_column)), keys)
