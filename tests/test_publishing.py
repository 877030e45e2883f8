"""Test that publishing outputs is all-or-nothing, using injected failures."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from ledgerwash.cli import main
from ledgerwash.plans import sales
from ledgerwash.sources.csv_tables import read_csv, write_csv
from ledgerwash.sources.publishing import Output, publishing
from tests.support import assert_rows


def read_published_ids(spark, folder):
    return sorted(row.id for row in read_csv(spark, str(folder), "id bigint").collect())


def snapshot_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_mid_write_failure_leaves_previous_output_unchanged(spark, tmp_path):
    write_csv(spark.range(3), f"{tmp_path}/out")
    before = snapshot_files(tmp_path)
    fail_on_last_row = when(col("id") < 9999, col("id")).otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        write_csv(
            spark.range(10_000, numPartitions=8).select(fail_on_last_row),
            f"{tmp_path}/out",
        )
    assert snapshot_files(tmp_path / "out") == before
    assert read_published_ids(spark, tmp_path / "out") == [0, 1, 2]


def test_overwrite_can_read_from_target_path(spark, tmp_path):
    folder = f"{tmp_path}/out"
    write_csv(spark.range(3), folder)
    write_csv(read_csv(spark, folder, "id bigint").selectExpr("id * 2 AS id"), folder)
    assert read_published_ids(spark, folder) == [0, 2, 4]


def test_previous_versions_are_retained_and_can_be_restored(spark, tmp_path):
    folder = f"{tmp_path}/out"
    for row_count in (1, 2, 3):
        assert row_count != 2 or main(["roll-back", folder]) == 1
        write_csv(spark.range(row_count), folder)
    list_versions = Output(spark, folder).earlier_versions
    assert [read_published_ids(spark, version) for version in list_versions()] == [
        [0],
        [0, 1],
    ]
    assert main(["roll-back", folder]) == 0
    assert [read_published_ids(spark, path) for path in (folder, *list_versions())] == [
        [0, 1],
        [0],
        [0, 1, 2],
    ]


def test_failed_swap_restores_previous_output(spark, tmp_path, monkeypatch):
    write_csv(spark.range(1), f"{tmp_path}/out")
    original_rename = Output._rename

    def fail_draft_rename(output, src, dst):
        if "/draft-" in src:
            raise OSError("made-up failure")
        original_rename(output, src, dst)

    monkeypatch.setattr(Output, "_rename", fail_draft_rename)
    with pytest.raises(OSError, match="made-up failure"):
        write_csv(spark.range(2), f"{tmp_path}/out")
    assert_rows(spark.read.csv(f"{tmp_path}/out", header=True), [("0",)])


def test_all_outputs_roll_back_if_one_fails_to_publish(spark, tmp_path, monkeypatch):
    folders = [f"{tmp_path}/{name}" for name in ("clean", "added", "report")]
    for folder in folders[::2]:
        write_csv(spark.range(1), folder)
    before = snapshot_files(tmp_path)
    original_rename = Output._rename

    def fail_report_rename(output, src, dst):
        if ".report.versions/draft-" in src:
            raise OSError("made-up failure")
        original_rename(output, src, dst)

    monkeypatch.setattr(Output, "_rename", fail_report_rename)
    with pytest.raises(OSError, match="made-up failure"), publishing(
        spark, *folders
    ) as staging_dirs:
        for staging_dir in staging_dirs:
            write_csv(spark.range(2), staging_dir)
    assert snapshot_files(tmp_path) == before


def test_crash_between_renames_falls_back_on_read_and_recovers_on_write(
    spark, tmp_path
):
    write_csv(spark.range(1), f"{tmp_path}/.out.versions/1")
    write_csv(spark.range(2), f"{tmp_path}/.out.versions/draft-of-a-dead-run/rows")
    assert read_published_ids(spark, tmp_path / "out") == [0]
    write_csv(spark.range(3), f"{tmp_path}/out")
    (previous_version,) = Output(spark, f"{tmp_path}/out").earlier_versions()
    assert [
        read_published_ids(spark, path) for path in (previous_version, tmp_path / "out")
    ] == [[0], [0, 1, 2]]


def test_clean_rows_are_not_published_if_report_fails(
    spark, odd_shop, tmp_path, monkeypatch
):
    for name in ("clean", "report"):
        write_csv(spark.range(2), f"{tmp_path}/{name}")
    before = snapshot_files(tmp_path)
    monkeypatch.setattr(sales, "change_report", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        sales.clean_sales(spark, odd_shop.folder, str(tmp_path))
    assert snapshot_files(tmp_path) == before
