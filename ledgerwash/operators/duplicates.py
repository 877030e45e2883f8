"""Deduplicate rows and detect near duplicates.

Comparisons are null-safe, and the row with the lowest ``order`` is the first occurrence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from ledgerwash.functions.columns import all_not_null, quoted
from ledgerwash.operators.canonical import build_vocabulary
from ledgerwash.operators.lookup import join_lookup, split_by_hash_bitmap
from ledgerwash.operators.seeds import find_earliest_pairs, index_by_first_seen
from ledgerwash.scratch import Stored, checkpoint, materialize


def drop_duplicates(
    rows: DataFrame, order: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the first occurrence.

    ``count_as`` names an optional output column for the occurrence count. Duplicates are combined
    map-side before the shuffle, so heavily repeated rows don't cause skew.
    """
    count_aggs = {count_as: count("*").alias(count_as)} if count_as else {}
    return (
        rows.groupBy(*_content_columns(rows, order))
        .agg(F.min(order).alias(order), *count_aggs.values())
        .select(*map(quoted, rows.columns), *count_aggs)
    )


def later_copies(rows: DataFrame, order: str) -> DataFrame:
    """Return the rows ``drop_duplicates`` removes; duplicate_of is the retained row's ``order``."""
    content = struct(*_content_columns(rows, order)).alias("_content")
    duplicate_groups = drop_duplicates(rows, order, "_copies").where("_copies > 1")
    originals = duplicate_groups.select(content, col(order).alias("duplicate_of"))
    return (
        join_lookup(rows.select("*", content), originals, ["_content"], "inner")
        .where(col(order) != col("duplicate_of"))
        .drop("_content")
    )


def split_duplicate_candidates(
    rows: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates on ``key_cols`` and rows known to be unique.

    All occurrences of a duplicated row go in the first DataFrame. Only a hash per row is shuffled.
    """
    key_hash = xxhash64(*map(quoted, key_cols))
    duplicate_hashes = (
        rows.groupBy(key_hash.alias("hash")).count().where("count > 1").select("hash")
    )
    return split_by_hash_bitmap(rows, key_hash, duplicate_hashes)


def find_near_duplicates(
    rows: DataFrame, order: str, same: Sequence[Column], name: Column, threshold: int
) -> DataFrame:
    """Find rows that match an earlier row exactly on ``same`` and fuzzy-match it on ``name``.

    Returns ``order``, duplicate_of (the first matching row), score and exact_copy (whether the rows
    differ only in ``order``). Rows with a null in ``same`` or ``name`` are ignored.

    Only distinct names are compared, so exact duplicates are never compared pairwise.
    """
    block = [f"_same_{index}" for index in range(len(same))]
    keys = [*block, "name"]
    keyed = checkpoint(rows.select(order, *same, name).toDF(order, *keys)).where(
        all_not_null(keys)
    )
    # Most rows have a unique blocking key and can be pruned before fuzzy matching.
    duplicate_keys = keyed.groupBy(*block).count().where("count > 1").drop("count")
    candidates = checkpoint(join_lookup(keyed, duplicate_keys, block, "left_semi"))
    names = index_by_first_seen(
        build_vocabulary(candidates, "name", order, block), block
    )
    duplicates = checkpoint(
        join_lookup(
            candidates, _find_first_matches(names, threshold, block), keys, "inner"
        )
        .where(col(order) > col("duplicate_of"))
        .select(order, "duplicate_of", "score")
    )

    # Fetch full rows only for the few remaining pairs.
    row_ids = duplicates.select(
        explode(array(order, "duplicate_of")).alias(order)
    ).distinct()
    content = struct(*_content_columns(rows, order)).alias("content")
    full_rows = materialize(
        join_lookup(rows, row_ids, [order], "left_semi").select(order, content)
    )
    originals = full_rows.select(
        col(order).alias("duplicate_of"), col("content").alias("original")
    )
    return (
        join_lookup(
            join_lookup(duplicates, full_rows, [order]), originals, ["duplicate_of"]
        )
        .withColumn("exact_copy", col("content") == col("original"))
        .drop("content", "original")
    )


def _find_first_matches(
    names: Stored, threshold: int, block: Sequence[str]
) -> DataFrame:
    """Find the earliest row with an equal or similar name, for each name with a duplicate row."""
    pairs = find_earliest_pairs(names, threshold, block)
    a_is_first = col("a.first_seen") < col("b.first_seen")
    fuzzy_matches = pairs.select(
        *block,
        when(a_is_first, col("b.name")).otherwise(col("a.name")).alias("name"),
        least("a.first_seen", "b.first_seen").alias("first_seen"),
        "score",
    )
    exact_matches = names.frame.where("lines > 1").select(
        *block, "name", "first_seen", lit(100).alias("score")
    )
    return (
        fuzzy_matches.unionByName(exact_matches)
        .groupBy(*block, "name")
        .agg(
            F.min("first_seen").alias("duplicate_of"),
            min_by("score", "first_seen").alias("score"),
        )
    )


def _content_columns(rows: DataFrame, order: str) -> list[str]:
    return [quoted(name) for name in rows.columns if name != order]
