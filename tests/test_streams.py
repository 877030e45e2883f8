"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import random
import time
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from ledgerwash.catalog import STREAM_JOBS
from ledgerwash.feed import MESSAGE_SCHEMA, get_latest_per_line
from ledgerwash.operators.columns import union_all
from ledgerwash.settings import MAX_UNFILTERED_ROWS
from ledgerwash.sources.batches import AppendTable
from ledgerwash.sources.clustered import ClusteredTable
from ledgerwash.streaming.drop_folder import ingest_folder
from ledgerwash.streaming.redeliveries import deduplicate_messages
from ledgerwash.streaming.runner import (
    TriggerConfig,
    with_adaptive_execution,
    read_feed,
    run_stream,
)
from tests.expected import deliveries as expected_files
from tests.expected import streams as expected
from tests.odd_tables import write_files, write_rows
from tests.support import Tables, assert_rows, count_scanned_rows

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)

# The table that each job writes last in a micro-batch.
LAST_TABLE_BY_JOB = {
    "stream_standardize": "quarantine",
    "stream_price_screen": "verdicts",
    "stream_drop_duplicates": "new_lines",
    "stream_upsert_lines": "lines/changes",
    "stream_seller_mode": "purchases/changes",
    "stream_quality_windows": "hours/changes",
    "stream_status_transitions": "transitions/snapshots",
    "stream_clean_sales": "clean/changes",
}


@contextmanager
def crash_after_writing(table, crashing_batch):
    """Fail the stream after a batch is written but before it is committed to the checkpoint."""
    original_write = AppendTable.write

    def write_and_crash(self, rows, batch, **kwargs):
        original_write(self, rows, batch, **kwargs)
        if batch == crashing_batch and self.path.endswith(table):
            raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "write", write_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_recovers_from_crash_with_out_of_order_batches(
    spark, odd_shop, tmp_path, configure, name
):
    # Some batches are large enough for Bloom filters, and some are not.
    configure(
        {"spark.sql.session.timeZone": "Asia/Kathmandu", MAX_UNFILTERED_ROWS.name: 35}
    )
    messages = random.Random(0).sample(
        odd_shop["purchase_feed"], len(odd_shop["purchase_feed"])
    )
    write_rows(
        tmp_path / "purchase_export.parquet",
        "purchase_export",
        odd_shop["purchase_export"],
    )

    def write_feed_file(file_index):
        path = tmp_path / "purchase_feed.parquet" / f"{file_index}.parquet"
        write_rows(path, "purchase_feed", messages[file_index::3])
        # Backdate each file's modification time to a month before the previous file's.
        mtime = time.time() - file_index * 30 * 86400
        os.utime(path, (mtime, mtime))

    def run_job():
        return STREAM_JOBS[name](
            spark, str(tmp_path), str(tmp_path / "out"), ONE_FILE_PER_BATCH
        )

    write_feed_file(0)
    write_feed_file(1)
    with crash_after_writing(LAST_TABLE_BY_JOB[name], crashing_batch=1):
        run_job()
    write_feed_file(2)
    assert_rows(run_job(), getattr(expected, name)(odd_shop))


@pytest.mark.parametrize("name", ["stream_seller_mode", "stream_status_transitions"])
def test_large_table_code_paths_with_single_file(spark, odd_shop, low_limits, name):
    assert_rows(
        STREAM_JOBS[name](spark, odd_shop.folder), getattr(expected, name)(odd_shop)
    )


def test_most_duplicate_messages_are_dropped_before_shuffle(spark, odd_shop, tmp_path):
    feed = odd_shop["purchase_feed"]
    write_rows(
        tmp_path / "purchase_feed.parquet", "purchase_feed", feed + feed[:1] * 25_000
    )
    query = (
        deduplicate_messages(read_feed(spark, str(tmp_path), ONE_FILE_PER_BATCH))
        .writeStream.trigger(availableNow=True)
        .start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == len(
        {message["message_id"] for message in feed}
    )
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_later_batches_are_deduplicated_without_reading_history(
    spark, odd_shop, tmp_path
):
    feed = odd_shop["purchase_feed"]
    write_rows(
        tmp_path / "purchase_export.parquet",
        "purchase_export",
        odd_shop["purchase_export"],
    )
    for file_index in range(2):
        path = tmp_path / "purchase_feed.parquet" / f"{file_index}.parquet"
        write_rows(path, "purchase_feed", feed[file_index::2])
        for file in tmp_path.glob("out/export_digests/*/*.parquet"):
            file.write_text("made unreadable for the test")
        deduplicated_df = STREAM_JOBS["stream_drop_duplicates"](
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_rows(deduplicated_df, expected.stream_drop_duplicates(odd_shop))


def test_small_batch_with_sparse_keys_scans_small_fraction_of_history(
    spark, tmp_path, monkeypatch
):
    def run_batch(first_message_id, num_messages, line_id_expr, seller):
        messages_df = spark.range(num_messages, numPartitions=1).selectExpr(
            *(f"id + {first_message_id} AS message_id", f"{line_id_expr} AS line_id"),
            *(f"{line_id_expr} AS id_da_compra", f"'{seller}' AS vendedor"),
            *("false AS is_deleted", "TIMESTAMP '2025-01-01' AS received_at"),
        )
        feed_df = union_all(
            [messages_df, spark.createDataFrame([], MESSAGE_SCHEMA)]
        ).coalesce(1)
        feed_df.write.mode("append").parquet(f"{tmp_path}/purchase_feed.parquet")
        return STREAM_JOBS["stream_seller_mode"](
            spark, str(tmp_path), f"{tmp_path}/out"
        )

    run_batch(0, 100_000, "id * 3", "Ana")
    run_batch(100_000, 100_000, "id * 3 + 1", "Ana")
    scanned_row_counts = []
    original_rows_with = ClusteredTable.rows_with

    def fetch_and_count(*args, **kwargs):
        matched_df = original_rows_with(*args, **kwargs)
        scanned_row_counts.append(count_scanned_rows(matched_df))
        return matched_df

    monkeypatch.setattr(ClusteredTable, "rows_with", fetch_and_count)
    seller_counts_df = (
        run_batch(200_000, 150, "id * 1999", "Bia").groupBy("vendedor").count()
    )
    assert_rows(seller_counts_df, [("Ana", 199_900), ("Bia", 150)])
    assert len(scanned_row_counts) == 2 and all(
        100 <= count < 200_000 / 10 for count in scanned_row_counts
    )


def test_feed_is_cleaned_with_parameters_fitted_on_export(spark, small_shop):
    cleaned_df = STREAM_JOBS["stream_clean_sales"](spark, small_shop.folder)
    assert_rows(cleaned_df, expected.stream_clean_sales(small_shop))


def test_sales_batch_looks_up_lines_only_in_earlier_batches(
    spark, small_shop, tmp_path, monkeypatch
):
    # Synthetic data with duplicates, nulls, a redelivery, a delete and a late-arriving seller.
    base_line = small_shop["purchase_feed"][0] | {
        "is_deleted": False,
        "vendedor": "Ana",
    }
    base_line |= {
        "produto": "Mesa",
        "marca": "Alfa",
        "valor": "10",
        "quantidade": "1",
        "frete": "2",
    }

    def make_message(message_id, line_id, purchase_id, **overrides):
        return (
            base_line
            | {
                "message_id": message_id,
                "line_id": line_id,
                "id_da_compra": purchase_id,
            }
            | overrides
        )

    first_batch = [make_message(n, n, 1) for n in (1, 1, 2, 3)]
    first_batch += [
        make_message(4, 4, 2, vendedor=None),
        make_message(5, 5, None),
        make_message(6, 6, 3),
    ]
    second_batch = [
        make_message(7, 1, 1, is_deleted=True),
        make_message(8, 8, 2),
        make_message(9, 6, 3, produto=None),
    ]
    write_rows(tmp_path / "purchase_export.parquet", "purchase_export", [base_line])
    input_files = []
    original_rows_with = ClusteredTable.rows_with

    def fetch_and_record(*args, **kwargs):
        matched_df = original_rows_with(*args, **kwargs)
        input_files.extend(matched_df.inputFiles())
        return matched_df

    monkeypatch.setattr(ClusteredTable, "rows_with", fetch_and_record)
    for batch_id, (messages, expected_line_ids) in enumerate(
        [(first_batch, [1, 6]), (second_batch, [2, 4])]
    ):
        path = tmp_path / "purchase_feed.parquet" / f"{batch_id}.parquet"
        write_rows(path, "purchase_feed", messages)
        cleaned_df = STREAM_JOBS["stream_clean_sales"](
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert_rows(cleaned_df.select("line_id"), zip(expected_line_ids))
        assert_rows(cleaned_df, expected.stream_clean_sales(Tables(tmp_path)))
        assert not any(f"/batch={batch_id}/" in file for file in input_files)
    assert any("/usable_lines/changes/batch=0/" in file for file in input_files)


def test_small_batch_shuffles_coalesce_to_one_partition(spark, odd_shop, tmp_path):
    for file_index in range(2):
        path = tmp_path / "purchase_feed.parquet" / f"{file_index}.parquet"
        write_rows(path, "purchase_feed", odd_shop["purchase_feed"][file_index::2])
    partition_counts = []

    def record_partition_count(batch_df, _):
        products_df = batch_df.select("produto").distinct()
        partition_counts.append(products_df.rdd.getNumPartitions())

    latest_df = get_latest_per_line(
        read_feed(spark, str(tmp_path), ONE_FILE_PER_BATCH), "produto"
    )
    run_stream(
        latest_df,
        with_adaptive_execution(spark, record_partition_count),
        f"{tmp_path}/out",
        ONE_FILE_PER_BATCH,
    )
    assert partition_counts == [1, 1]


def test_stream_preserves_session_config(spark, empty_shop):
    original_conf = spark.conf.getAll
    assert STREAM_JOBS["stream_upsert_lines"](spark, empty_shop.folder).isEmpty()
    assert spark.conf.getAll == original_conf


def test_ingest_folder_loads_each_file_exactly_once(spark, odd_shop, tmp_path):
    records = odd_shop["csv_records"]
    input_dir = write_files(
        tmp_path / "drop", [row for row in records if row["file_name"] < "c"]
    )
    with crash_after_writing("raw", crashing_batch=0):
        ingest_folder(spark, input_dir, str(tmp_path))
    write_files(input_dir, [row for row in records if row["file_name"] >= "c"])
    for _ in range(2):
        totals_df = ingest_folder(spark, input_dir, str(tmp_path))
    assert_rows(totals_df, expected_files.control_totals(odd_shop))
    raw_df = spark.read.parquet(f"{tmp_path}/raw").drop("record_id", "batch")
    assert_rows(raw_df, expected_files.scan_delivery_rows(odd_shop))
    assert spark.read.parquet(f"{tmp_path}/refused_files").count() == 5
