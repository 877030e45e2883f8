"""Incremental updates to the raw ledger and the clean table published from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from ledgerwash.feed import VERSION, get_latest_per_line
from ledgerwash.operators.lookup import prefiltered_inner_join
from ledgerwash.operators.snapshots import row_changes
from ledgerwash.overlap import run_concurrently
from ledgerwash.plans.cleaning import CleaningResult, clean, clean_versions
from ledgerwash.purchases import CLEAN_LINE_SCHEMA, COLUMNS, RAW_LINE_SCHEMA
from ledgerwash.scratch import resolve_output_dir
from ledgerwash.sources.batches import AppendTable, KeyedTable
from ledgerwash.sources.tables import FEED, read_export, read_table

_LEDGER_SCHEMA = (
    f"line_id bigint, {RAW_LINE_SCHEMA}, message_id bigint, event_time timestamp, "
    "is_deleted boolean"
)


class Ledger:
    """A persistent table of raw lines. A merge writes only the changed lines.

    Each line stores the version of its latest message, and deleted lines are kept as tombstones,
    so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _LEDGER_SCHEMA, ["line_id"])

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._table.next_batch() > 0

    def start_from(self, export: DataFrame) -> None:
        """Initialize the ledger from an export, unless it already exists."""
        if not self.exists():
            initial_metadata = {
                "message_id": lit(None).cast("bigint"),
                "event_time": lit(None).cast("timestamp"),
                "is_deleted": lit(False),
            }
            self._table.replace(export.withColumns(initial_metadata), 0)

    def merge(self, messages: DataFrame) -> None:
        """Upsert each line's latest message if it is newer than the stored version."""
        version = struct(*VERSION)
        versioned_df = self._table.read().where(isnotnull("message_id"))
        updates_df = (
            get_latest_per_line(messages, *COLUMNS)
            .join(
                versioned_df.select("line_id", version.alias("stored")),
                "line_id",
                "left",
            )
            .where(isnull("stored") | (version > col("stored")))
        )
        self._table.merge(updates_df, self._table.next_batch())

    def lines(self) -> DataFrame:
        """Return the non-deleted lines, each with the ID of its last applied message, if any."""
        return (
            self._table.read().where("NOT is_deleted").drop("event_time", "is_deleted")
        )


def merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's updates, inserts and deletes into the ledger, and return its lines."""
    ledger = _open_ledger(spark, resolve_output_dir(spark, output_dir))
    ledger.start_from(read_export(spark, data_dir))
    ledger.merge(read_table(spark, data_dir, FEED))
    return ledger.lines()


def published_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the clean table maintained by ``clean_sales_refresh``, keyed on all columns."""
    return KeyedTable(spark, f"{output_dir}/published", CLEAN_LINE_SCHEMA, COLUMNS)


def clean_sales_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the published clean table and return the change set of deletes and inserts.

    The corrected ledger is cleaned in full, because a few changed lines can shift a median or mode
    and so affect lines that no message changed. Each run writes its change set as a new batch
    under ``change_sets`` before applying it, so an interrupted run is safe to retry.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    published = published_table(spark, output_dir)
    export, old_result, new_result = read_export(spark, data_dir), None, None
    # An existing ledger may have been initialized from another export or have merged other feeds.
    is_first_run = (
        published.next_batch() == 0 and not _open_ledger(spark, output_dir).exists()
    )
    corrected = merge_corrections(spark, data_dir, output_dir)
    if is_first_run:
        old_result, new_result = _clean_before_and_after(
            export, read_table(spark, data_dir, FEED), corrected
        )

    def publish_first_version() -> None:
        if published.next_batch() == 0:
            published.replace(
                (old_result or clean(export)).traced_rows().drop("line_id"), 0
            )

    def clean_corrected_ledger() -> DataFrame:
        return (
            (new_result or clean(corrected.drop("message_id")))
            .traced_rows()
            .drop("line_id")
        )

    _, refreshed_df = run_concurrently(
        spark, publish_first_version, clean_corrected_ledger
    )
    schema = f"change string, {CLEAN_LINE_SCHEMA}"
    change_sets = AppendTable(spark, f"{output_dir}/change_sets", schema)
    batch_id = published.next_batch()
    change_sets.write(row_changes(published.read(), refreshed_df), batch_id)
    changes_df = change_sets.read([batch_id])
    published.merge(changes_df, batch_id, delete_where=col("change") == "delete")
    return changes_df


def _open_ledger(spark: SparkSession, output_dir: str) -> Ledger:
    return Ledger(spark, f"{output_dir}/ledger")


def _clean_before_and_after(
    export: DataFrame, feed: DataFrame, corrected: DataFrame
) -> list[CleaningResult]:
    """Clean an export before and after a feed is merged, sharing work on the unchanged lines."""
    current_df = corrected.withColumns(
        {"_old": isnull("message_id"), "_new": lit(True)}
    )
    changed_ids_df = feed.select("line_id").distinct()
    superseded_df = prefiltered_inner_join(
        export.select("line_id", *COLUMNS), changed_ids_df, "line_id"
    )
    previous_df = superseded_df.withColumns({"_old": lit(True), "_new": lit(False)})
    return clean_versions(
        current_df.drop("message_id").unionByName(previous_df), ["_old", "_new"]
    )
