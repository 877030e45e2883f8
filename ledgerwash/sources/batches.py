"""Parquet tables with idempotent writes, keyed by batch ID.

Each batch has its own folder and becomes visible only once Spark has committed it. A job that
fails midway leaves the table unchanged, and rewriting a batch ID overwrites the earlier attempt.
This gives ``foreachBatch`` sinks exactly-once semantics. Concurrent writers to a table are not
supported.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from ledgerwash.functions.columns import quoted
from ledgerwash.operators.columns import union_all
from ledgerwash.operators.lookup import prefiltered_anti_join
from ledgerwash.sources.files import ManagedFolder, exists, list_committed_folders
from ledgerwash.sources.publishing import StagingPath, publish

BATCH = "batch"

_FOLDER_PREFIX = f"{BATCH}="
DELETED = "_deleted"

# Compaction tiers of a keyed table. The first holds single batches; each compacts into the next.
_TIERS = ("changes", "merged-1", "merged-2", "merged-3")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. ``schema`` is a DDL string."""

    spark: SparkSession
    path: str
    schema: str
    _written: dict[int, ManagedFolder] = field(
        default_factory=dict, init=False, compare=False
    )

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below ``before``."""
        names = list_committed_folders(self.spark, f"{self.path}/{_FOLDER_PREFIX}*")
        batch_ids = sorted(int(name.removeprefix(_FOLDER_PREFIX)) for name in names)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, rows: DataFrame, batch_id: int, **options: object) -> None:
        """Write ``rows`` as the given batch, passing ``options`` to the Parquet writer."""
        columns = StructType.fromDDL(self.schema).names
        folder = self.folder(batch_id)
        # A first attempt can write in place, since readers ignore it until _SUCCESS exists.
        target = folder if exists(self.spark, folder) else StagingPath(folder)
        publish(rows.select(*map(quoted, columns)), target, "parquet", **options)
        self._written[batch_id] = ManagedFolder(self.spark, folder)

    def keep_only(self, batch_ids: Collection[int]) -> None:
        """Delete all other batches written by this instance. Earlier runs' batches are retained."""
        for batch_id in self._written.keys() - batch_ids:
            self._written.pop(batch_id).remove()

    def read(
        self, batch_ids: Sequence[int] | None = None, *, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, or all by default. ``numbered`` adds a batch ID column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        reader = self.spark.read.schema(f"{self.schema}, {BATCH} bigint")
        if batch_ids:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*map(self.folder, batch_ids))
        return df if numbered else df.drop(BATCH)

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's partition folder."""
        return f"{self.path}/{_FOLDER_PREFIX}{batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A batch stores only changed rows, which readers apply on top of the latest snapshot. Once a
    tier has ``compact_every`` batches, they are compacted into one batch in the next tier. This
    keeps both read and write amplification low.

    Without ``keep_history``, folders written by this run are deleted once no retry can need them,
    which is one batch after they were compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 8,
        keep_history: bool = True,
    ) -> None:
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        change_schema = f"{schema}, {DELETED} boolean"
        self._tiers = [
            AppendTable(spark, f"{path}/{name}", change_schema) for name in _TIERS
        ]
        self._keys = [quoted(key) for key in keys]
        self._compact_every = compact_every
        self._keep_history = keep_history

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch, or 0 for a new table."""
        return max(table.next_batch() for table in (self._snapshots, *self._tiers))

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table's contents with ``rows``."""
        self._tidy(batch_id)
        self._write(self._snapshots, rows, batch_id)

    def merge(
        self, rows: DataFrame, batch_id: int, delete_where: Column | bool = False
    ) -> None:
        """Upsert ``rows`` (one per key), deleting the keys of rows that match ``delete_where``."""
        self._tidy(batch_id)
        self._write(
            self._tiers[0], rows.withColumn(DELETED, lit(delete_where)), batch_id
        )
        for tier, next_tier in pairwise([*self._tiers, self._snapshots]):
            batch_ids = self._parts(batch_id + 1)[tier]
            if len(batch_ids) < self._compact_every:
                break
            is_last = next_tier is self._snapshots
            compacted_df = (
                self.read(batch_id + 1)
                if is_last
                else self._latest_changes({tier: batch_ids})
            )
            self._write(next_tier, compacted_df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        active_batches = self._parts(before)
        snapshot_ids = active_batches.pop(self._snapshots)
        snapshot_df = self._snapshots.read(snapshot_ids)
        if not any(active_batches.values()):
            return snapshot_df
        changes_df = self._latest_changes(active_batches)
        upserts_df = changes_df.where(~col(DELETED)).drop(DELETED)
        if not snapshot_ids:
            return upserts_df
        # Wrap the key in a struct to make the join null-safe.
        join_key = struct(*self._keys).alias("_key")
        unchanged_df = prefiltered_anti_join(
            snapshot_df.select("*", join_key), changes_df.select(join_key), "_key"
        )
        return unchanged_df.drop("_key").unionByName(upserts_df)

    def _write(self, table: AppendTable, rows: DataFrame, batch_id: int) -> None:
        table.write(rows, batch_id)

    def _parts(self, before: int | None) -> dict[AppendTable, list[int]]:
        """Return the IDs of the latest snapshot and of each tier's batches not yet superseded."""
        active_batches = {self._snapshots: self._snapshots.batches(before)[-1:]}
        max_covered_id = max(active_batches[self._snapshots], default=-1)
        for tier in reversed(self._tiers):
            active_batches[tier] = [
                batch_id
                for batch_id in tier.batches(before)
                if batch_id > max_covered_id
            ]
            max_covered_id = max(active_batches[tier], default=max_covered_id)
        return active_batches

    def _latest_changes(self, tier_batches: dict[AppendTable, list[int]]) -> DataFrame:
        df = union_all(
            tier.read(ids, numbered=True) for tier, ids in tier_batches.items() if ids
        )
        return (
            df.drop(BATCH)
            if sum(map(len, tier_batches.values())) == 1
            else self._latest(df)
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        row = struct(*(quoted(name) for name in changes_df.columns if name != BATCH))
        latest_df = changes_df.groupBy(*self._keys).agg(
            max_by(row, BATCH).alias("_row")
        )
        # Select keys from the grouping columns, so that key predicates are pushed down to the scan.
        columns = map(quoted, changes_df.drop(BATCH).columns)
        return latest_df.select(
            *(name if name in self._keys else f"_row.{name}" for name in columns)
        )

    def _tidy(self, batch_id: int) -> None:
        if not self._keep_history:
            for table, active_ids in self._parts(before=batch_id).items():
                table.keep_only(active_ids)
