"""Test that partition overwrites are all-or-nothing, using injected failures."""

from contextlib import contextmanager
from itertools import count

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from ledgerwash.cli import main
from ledgerwash.sources import files, partitions
from ledgerwash.sources.partitions import PartitionedOutput
from tests.support import assert_rows

SCHEMA = "id int, month string"
FIRST_BATCH = [(1, "jan"), (2, "feb"), (3, None)]
# The second batch overwrites two partitions and adds one whose name needs escaping.
SECOND_BATCH = [(4, "feb"), (5, None), (6, "a/b=c: 100%")]
ROWS_AFTER_OVERWRITE = [(1, "jan"), *SECOND_BATCH]
# Renames for the second batch: 3 to stage the change, 1 to begin, 5 to swap partitions, 1 to commit.
RENAME_COUNT = 10


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "sales"


@pytest.fixture
def load(spark, folder):
    def overwrite_partitions(rows):
        columns = {"id": [row[0] for row in rows], "month": [row[1] for row in rows]}
        df = spark.createDataFrame(pa.table(columns), SCHEMA).coalesce(1)
        PartitionedOutput(spark, str(folder)).replace(df, "month")

    overwrite_partitions(FIRST_BATCH)
    return overwrite_partitions


def read_stored_table(spark, folder):
    return spark.read.schema(SCHEMA).parquet(str(folder))


def snapshot_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@contextmanager
def failing_renames(broken):
    call_counter = count()

    def rename_or_fail(*args):
        if next(call_counter) in broken:
            raise OSError("made-up failure")
        files.rename(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(partitions, "rename", rename_or_fail)
        yield


def test_rollback_reverts_one_change_at_a_time_without_deleting_files(
    spark, folder, load
):
    before = snapshot_files(folder)
    load(SECOND_BATCH)
    load([])
    assert_rows(read_stored_table(spark, folder), ROWS_AFTER_OVERWRITE)
    contents = sorted(snapshot_files(folder.parent).values())

    assert main(["roll-back", str(folder)]) == 0
    assert snapshot_files(folder) == before
    assert [main(["roll-back", str(folder)]) for _ in range(2)] == [0, 1]
    assert_rows(read_stored_table(spark, folder), [])
    assert sorted(snapshot_files(folder.parent).values()) == contents


def test_failed_write_leaves_table_unchanged(spark, folder, load):
    before = snapshot_files(folder)
    failing_month = when(col("id") < 999, "jan").otherwise(
        raise_error("made-up failure")
    )
    df = spark.range(1000).withColumn("month", failing_month)
    with pytest.raises(PySparkException, match="made-up failure"):
        PartitionedOutput(spark, str(folder)).replace(df, "month")
    assert snapshot_files(folder) == before


def test_rename_failure_at_any_step_leaves_table_unchanged(folder, load):
    before = snapshot_files(folder)
    for step in range(RENAME_COUNT):
        with failing_renames([step]):
            load(SECOND_BATCH)
        assert snapshot_files(folder) == before


def test_recovery_rolls_back_after_crash_at_any_step(spark, folder, load):
    before = snapshot_files(folder)
    for step in range(4, RENAME_COUNT):
        PartitionedOutput(spark, str(folder)).recover()
        assert snapshot_files(folder) == before
        with failing_renames(range(step, 2 * RENAME_COUNT)):
            load(SECOND_BATCH)
    load([(7, "mar")])
    assert_rows(read_stored_table(spark, folder), [*FIRST_BATCH, (7, "mar")])


def test_overwrite_can_read_from_target_partitions(spark, folder, load):
    doubled_df = (
        read_stored_table(spark, folder)
        .where("month = 'feb'")
        .withColumn("id", col("id") * 2)
    )
    PartitionedOutput(spark, str(folder)).replace(doubled_df, "month")
    assert_rows(read_stored_table(spark, folder), [(1, "jan"), (4, "feb"), (3, None)])


def test_rejects_mismatched_partition_column(spark, folder, load):
    with pytest.raises(FileExistsError, match="partitioned by id"):
        PartitionedOutput(spark, str(folder)).replace(
            read_stored_table(spark, folder), "id"
        )
