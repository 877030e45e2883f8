"""Check that change reports built from stored summaries match those built from source rows."""

import pytest

from ledgerwash.cli import main
from ledgerwash.operators.columns import InputError
from ledgerwash.operators.report import compare_summaries
from ledgerwash.operators.summaries import ColumnRoles, merge, summarize
from ledgerwash.sources.history import SnapshotHistory
from ledgerwash.sources.tables import read_snapshots
from tests.expected import snapshots as expected
from tests.odd_tables import write_rows
from tests.support import assert_rows
from tests.test_sales import get_report_section, read_output_records

COLUMN_ROLES = ColumnRoles("id_da_compra")


def test_compares_snapshots_without_rereading_previous_rows(spark, odd_shop, tmp_path):
    before_path = tmp_path / "old.parquet"
    write_rows(before_path, "purchase_export", odd_shop["purchase_export"])
    before_df = spark.read.parquet(str(before_path))
    SnapshotHistory(spark, f"{tmp_path}/history", COLUMN_ROLES).add(
        "_2024/1 *é", before_df
    )
    before_path.write_text("made unreadable for the test")

    history = SnapshotHistory(spark, f"{tmp_path}/history", COLUMN_ROLES)
    history.add("_2024/1 *é", before_df)
    _, after_df = read_snapshots(spark, odd_shop.folder)
    for bucket in (0, 1, 1, 2):
        history.add(
            "later",
            after_df.where(f"pmod(line_id, 3) = {bucket}"),
            part=f"branch {bucket}",
        )
    assert (
        history.snapshots() == ["_2024/1 *é", "later"]
        and len(history.parts("later")) == 3
    )
    assert_rows(history.report(*history.snapshots()), expected.change_report(odd_shop))

    with pytest.raises(InputError, match="differ"):
        history.add("later", after_df.drop("marca"), part="another shape")
    with pytest.raises(InputError, match="no snapshot"):
        history.report("later", "absent")


def test_summary_merge_does_not_depend_on_grouping(spark, odd_shop):
    before_df, after_df = read_snapshots(spark, odd_shop.folder)
    a, b, c = (
        summarize(after_df.where(f"pmod(line_id, 3) = {n}"), COLUMN_ROLES)
        for n in range(3)
    )
    merged = merge(
        [
            c,
            merge([b.compacted(), a]).compacted(),
            summarize(after_df.limit(0), COLUMN_ROLES),
        ]
    )
    report_df = compare_summaries(summarize(before_df, COLUMN_ROLES), merged)
    assert_rows(report_df, expected.change_report(odd_shop))


def test_summary_size_does_not_grow_with_duplicate_values(spark):
    constants = (f"0 AS {name}" for name in ("status", "produto", "marca"))
    df = spark.range(100_000).selectExpr(
        "id AS line_id", "id % 2 AS id_da_compra", *constants
    )
    summary = summarize(df, COLUMN_ROLES).compacted()
    row_counts = {name: table.count() for name, table in summary.tables.items()}
    assert row_counts == {"totals": 1, "keys": 2, "brands": 1, "examples": 5}


def test_cli_reports_changes_since_previous_snapshot(spark, tmp_path):
    for day, row_count in (("2025-01-01", 3), ("2025-01-02", 2)):
        assert not (tmp_path / "report").exists()
        spark.range(row_count).write.parquet(f"{tmp_path}/{day}")
        assert (
            main(["record", f"{tmp_path}/{day}", str(tmp_path), day, "--key", "id"])
            == 0
        )
    assert get_report_section(
        read_output_records(tmp_path / "report"), "removed_sample", "id"
    ) == {("2",)}
