"""A keyed table that supports point lookups without scanning its history.

Each batch is sorted by key and written in small Parquet pages. A large batch also has a per-file
Bloom filter on the leading key. A lookup probes the filters to find the candidate files for each
key, opens only those files, and uses predicate pushdown to skip pages. It therefore reads about
one page per existing key, regardless of key distribution.

If there are too many keys to collect to the driver, the filters are probed on the executors, which
eliminates nearly all new keys. With too many hits, each file is scanned from first hit to last.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from ledgerwash.functions.columns import quoted
from ledgerwash.operators.columns import union_all
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored, materialize
from ledgerwash.settings import MAX_COLLECTED_KEYS, MAX_UNFILTERED_ROWS
from ledgerwash.sources.batches import BATCH, DELETED, AppendTable, KeyedTable
from ledgerwash.sources.files import exists
from ledgerwash.sources.key_filters import (
    FILTER_SCHEMA,
    build_filters,
    probe_filters,
    probe_in_slices,
)
from ledgerwash.sources.publishing import with_success_marker

# Bloom filters are stored in the batch folder, under a path that Spark ignores when reading data.
_FILTERS_PATH = "_index/filters"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 128}

# Maximum key ranges per batch and per scan: Spark compiles larger predicates poorly.
_MOST_RANGES, _RANGES_PER_SCAN = 1024, 256

type Range = tuple[int, int]


class ClusteredTable(KeyedTable):
    """A keyed table clustered for ``rows_with`` lookups. The leading key must be an integer."""

    def rows_with(self, lookup_keys: Stored, before: int | None = None) -> DataFrame:
        """Return the rows matching ``lookup_keys``, a table of distinct integer leading keys."""
        active_batches = self._parts(before).items()
        batch_by_folder = {
            table.folder(batch_id): (table, batch_id)
            for table, ids in active_batches
            for batch_id in ids
        }
        if not batch_by_folder:
            return self.read(before)
        leading_key, *trailing_keys = map(quoted, lookup_keys.frame.columns)
        scan_plan = self._places(lookup_keys, leading_key, list(batch_by_folder))

        def scan_batch(
            folder: str, table: AppendTable, batch_id: int
        ) -> Iterator[DataFrame]:
            if folder not in scan_plan:
                yield table.read([batch_id], numbered=True)
                return
            files, candidate_ranges = scan_plan[folder]
            df = table.spark.read.schema(table.schema).parquet(*files)
            ranges = _covering_ranges(candidate_ranges, _MOST_RANGES)
            for chunk in batched(ranges, _RANGES_PER_SCAN) if ranges else [()]:
                yield df.where(_ranges_to_sql(leading_key, chunk)).withColumn(
                    BATCH, lit(batch_id)
                )

        matched_df = union_all(
            df
            for folder, batch in batch_by_folder.items()
            for df in scan_batch(folder, *batch)
        )
        for key in trailing_keys if scan_plan else ():
            matched_df = matched_df.where(_key_range_predicate(lookup_keys.frame, key))
        matched_df = join_lookup(
            matched_df, lookup_keys, lookup_keys.frame.columns, "left_semi"
        )
        latest_df = (
            matched_df.drop(BATCH)
            if len(batch_by_folder) == 1
            else self._latest(matched_df)
        )
        is_deleted = (
            col(DELETED).eqNullSafe(True)
            if DELETED in matched_df.columns
            else lit(False)
        )
        return latest_df.where(~is_deleted).drop(DELETED)

    def _write(self, table: AppendTable, rows: DataFrame, batch_id: int) -> None:
        stored = materialize(rows)
        sorted_df = stored.frame.repartitionByRange(*self._keys).sortWithinPartitions(
            *self._keys
        )
        table.write(sorted_df, batch_id, **_SMALL_PAGE_OPTIONS)
        if stored.rows > MAX_UNFILTERED_ROWS.of(table.spark):
            key = col(self._keys[0]).cast("bigint")
            keys_df = (
                table.read([batch_id])
                .select("_metadata.file_name", key)
                .toDF("file", "key")
            )
            with_success_marker(build_filters(keys_df.dropna()).write).parquet(
                f"{table.folder(batch_id)}/{_FILTERS_PATH}"
            )

    def _places(
        self, lookup_keys: Stored, key: str, folders: list[str]
    ) -> dict[str, tuple[set[str], set[Range]]]:
        """Return the candidate files and key ranges for each folder with usable Bloom filters.

        A batch has no filters if it is small, or if its job failed just before writing them.
        """
        spark = lookup_keys.frame.sparkSession
        indexed_folders = [
            folder
            for folder in folders
            if exists(spark, f"{folder}/{_FILTERS_PATH}/_SUCCESS")
        ]
        if not indexed_folders:
            return {}
        filters_df = union_all(
            spark.read.schema(FILTER_SCHEMA)
            .parquet(f"{folder}/{_FILTERS_PATH}")
            .withColumn("file", concat(lit(f"{folder}/"), "file"))
            for folder in indexed_folders
        )
        max_keys = MAX_COLLECTED_KEYS.of(spark)
        if (keys := _try_collect_keys(lookup_keys.frame, key)) is not None:
            candidates_df = probe_filters(filters_df, keys)
        else:
            keys_df = lookup_keys.frame.select(key).distinct()
            candidates_df = probe_in_slices(
                filters_df, keys_df, math.ceil(lookup_keys.rows / max_keys)
            )
        hits = materialize(
            candidates_df.distinct().selectExpr("file", "key AS low", "key AS high")
        )
        if hits.rows > max_keys:
            hits = materialize(
                hits.frame.groupBy("file").agg(F.min("low"), F.max("high"))
            )
        if hits.rows > max_keys:
            return {}
        files = defaultdict(set)
        candidate_ranges = defaultdict(set)
        for file, low, high in hits.frame.collect():
            folder = file.rpartition("/")[0]
            files[folder].add(file)
            candidate_ranges[folder].add((low, high))
        return {
            folder: (files[folder], candidate_ranges[folder])
            for folder in indexed_folders
        }


def _try_collect_keys(df: DataFrame, key: str) -> list[int] | None:
    """Collect a key's sorted, distinct, non-null values, or return None if there are too many."""
    max_keys = MAX_COLLECTED_KEYS.of(df.sparkSession)
    rows = df.select(key).dropna().distinct().take(max_keys + 1)
    return None if len(rows) > max_keys else sorted(row[0] for row in rows)


def _key_range_predicate(df: DataFrame, key: str) -> Column:
    values = _try_collect_keys(df, key)
    return expr(
        "true"
        if values is None
        else _ranges_to_sql(key, _covering_ranges(zip(values, values)))
    )


def _covering_ranges(
    ranges: Iterable[Range], max_ranges: int = _RANGES_PER_SCAN
) -> list[Range]:
    """Merge key ranges into at most ``max_ranges`` disjoint ranges, split at the widest gaps."""
    sorted_ranges = sorted(ranges)
    lows = [low for low, _ in sorted_ranges]
    running_max = list(accumulate((h for _, h in sorted_ranges), max))
    gaps = sorted(zip(running_max, lows[1:]), key=lambda gap: gap[0] - gap[1])[
        : max_ranges - 1
    ]
    gap_bounds = sorted(key for gap in gaps if gap[1] - gap[0] > 1 for key in gap)
    bounds = [*lows[:1], *gap_bounds, *running_max[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


def _ranges_to_sql(key: str, ranges: Sequence[Range]) -> str:
    """Build a balanced SQL OR tree, since a long chain would overflow the planner's stack."""
    if not ranges:
        return "false"
    if len(ranges) == 1:
        ((low, high),) = ranges
        return (
            f"{key} = {low}L"
            if low == high
            else f"{key} >= {low}L AND {key} <= {high}L"
        )
    mid = len(ranges) // 2
    return f"({_ranges_to_sql(key, ranges[:mid])}) OR ({_ranges_to_sql(key, ranges[mid:])})"
