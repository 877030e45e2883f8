"""Snapshot comparisons between the purchase export and a later re-export of the same ledger."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, greatest, lit

from ledgerwash.functions.numbers import to_integer
from ledgerwash.operators import report, snapshots
from ledgerwash.operators.columns import apply_to, union_all
from ledgerwash.operators.sampling import top_n_with_total
from ledgerwash.operators.summaries import ColumnRoles
from ledgerwash.overlap import run_concurrently
from ledgerwash.plans.deliveries import ingest_table
from ledgerwash.plans.ledger import merge_corrections
from ledgerwash.purchases import PURCHASE_ID
from ledgerwash.scratch import resolve_output_dir
from ledgerwash.sources.csv_tables import write_csv
from ledgerwash.sources.history import WHOLE_SNAPSHOT, SnapshotHistory
from ledgerwash.sources.tables import EXPORT, REEXPORT, read_snapshots, read_table


def write_report(report_df: DataFrame, folder: str) -> DataFrame:
    """Write a change report as CSV with a generation timestamp, and return the input unchanged."""
    now = current_timestamp()
    timestamped_df = report.sort_report(report_df).withColumn(report.GENERATED_AT, now)
    write_csv(timestamped_df, folder)
    return report_df


def compare_csv_exports(
    spark: SparkSession,
    before_path: str,
    after_path: str,
    output_dir: str,
    key: str,
    integer_key: bool = False,
) -> DataFrame:
    """Write and return the change report for two CSV files or directories with any schema.

    Column names are matched case-insensitively and reported in lowercase. Values are compared as
    strings, as is the key unless ``integer_key`` is set. Unreadable input is quarantined under
    ``before`` and ``after`` in the output directory.
    """
    key = key.lower()

    def ingest_snapshot(side: str, path: str) -> DataFrame:
        df = ingest_table(spark, path, f"{output_dir}/{side}")
        return apply_to(df, to_integer, [key] if integer_key else [])

    tasks = (
        partial(ingest_snapshot, "before", before_path),
        partial(ingest_snapshot, "after", after_path),
    )
    before_df, after_df = run_concurrently(spark, *tasks)
    report_df = report.change_report(before_df, after_df, key, order=key)
    return write_report(
        report.with_column_changes(report_df, before_df, after_df),
        f"{output_dir}/report",
    )


def record_snapshot(
    rows: DataFrame, output_dir: str, name: str, key: str, part: str = WHOLE_SNAPSHOT
) -> DataFrame | None:
    """Add a full or partial snapshot to the history and write a report against the previous one.

    Snapshots are ordered by name (for example, by date). The first has no report and returns None.
    Only ``rows`` is scanned; the previous snapshot is compared using its stored summary.
    """
    history = SnapshotHistory(
        rows.sparkSession, f"{output_dir}/history", ColumnRoles(key)
    )
    history.add(name, rows, part)
    earlier_snapshots = [
        snapshot for snapshot in history.snapshots() if snapshot < name
    ]
    if not earlier_snapshots:
        return None
    return write_report(
        history.report(earlier_snapshots[-1], name), f"{output_dir}/report"
    )


def snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track changes across the original export, the corrected ledger and the re-export.

    Returns a change report for each consecutive pair, labelled with the later snapshot's name.
    Each snapshot is summarized once, so a rerun with the same ``output_dir`` reads no source tables.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    history = SnapshotHistory(spark, f"{output_dir}/history", ColumnRoles(PURCHASE_ID))
    readers = {
        "export": lambda: read_table(spark, data_dir, EXPORT),
        "corrected": lambda: merge_corrections(spark, data_dir, output_dir).drop(
            "message_id"
        ),
        "reexport": lambda: read_table(spark, data_dir, REEXPORT),
    }

    def record_if_missing(name: str) -> None:
        if not history.parts(name):
            history.add(name, readers[name]())

    def compare_snapshots(before: str, after: str) -> DataFrame:
        return history.report(before, after).select(lit(after).alias("snapshot"), "*")

    run_concurrently(spark, *(partial(record_if_missing, name) for name in readers))
    return union_all(
        run_concurrently(
            spark, *(partial(compare_snapshots, *pair) for pair in pairwise(readers))
        )
    )


def change_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on rows, purchases, nulls, status changes and brand conflicts, with samples."""
    report_df = report.change_report(*read_snapshots(spark, data_dir), PURCHASE_ID)
    return write_report(report_df, f"{resolve_output_dir(spark, output_dir)}/report")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both exports."""
    return snapshots.row_counts(*read_snapshots(spark, data_dir))


def key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchase IDs added or removed between the exports."""
    return snapshots.key_diff(*read_snapshots(spark, data_dir), PURCHASE_ID)


def removed_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten smallest removed purchase IDs and a count of the rest."""
    removed_keys = (
        key_diff(spark, data_dir).where("change = 'removed'").select(PURCHASE_ID)
    )
    sample_df = top_n_with_total(
        removed_keys, [PURCHASE_ID], report.REMOVED_KEYS_SAMPLE_SIZE
    )
    remaining_count = greatest(col("total") - report.REMOVED_KEYS_SAMPLE_SIZE, lit(0))
    return sample_df.select(PURCHASE_ID, remaining_count.alias("remaining"))


def null_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in null count for each column."""
    return snapshots.null_delta(*read_snapshots(spark, data_dir))


def value_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions across all pairs of old and new rows with the same purchase ID."""
    transitions = snapshots.value_transitions(
        *read_snapshots(spark, data_dir), PURCHASE_ID, "status"
    )
    return transitions.toDF("old_status", "new_status", "n")


def snapshot_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff of the exports, including added and removed rows."""
    return snapshots.cell_diff(*read_snapshots(spark, data_dir), "line_id")
