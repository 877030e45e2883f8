"""Tests for persisted tables: reruns, incremental updates and recovery from interrupted runs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, isnull, lit, raise_error

from ledgerwash.plans import accounting, cleaning, ledger, names, standardize
from ledgerwash.scratch import materialize
from ledgerwash.settings import MAX_COLLECTED_KEYS
from ledgerwash.sources.batches import KeyedTable
from ledgerwash.sources.clustered import ClusteredTable
from ledgerwash.sources.key_filters import build_filters, probe_filters, probe_in_slices
from tests.expected import ledger as expected_ledger
from tests.expected import names as expected_names
from tests.expected import values as v
from tests.expected.sales import classic
from tests.odd_tables import write_tables
from tests.support import (
    Tables,
    assert_rows,
    recorded_scans,
    collect_rows,
    count_scanned_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "key int, word string", ["key"], compact_every=3
    )


def entries(spark, mapping):
    return spark.createDataFrame(list(mapping.items()), "key int, word string")


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, table):
    batches = [
        {1: "a", None: "n"},
        {1: None, 2: "b"},
        {1: "c"},
        {None: "m", 2: None},
        {3: None},
    ]
    expected_states = [{}]
    assert_rows(table.read(), [])
    for batch_id, batch in enumerate(batches):
        assert table.next_batch() == batch_id
        table.merge(entries(spark, batch), batch_id, delete_where=isnull("word"))
        expected_states.append(
            {key: word for key, word in (expected_states[-1] | batch).items() if word}
        )
        assert_rows(table.read(), expected_states[-1].items())
    assert_rows(table.read(before=2), expected_states[2].items())
    assert not any("changes/batch=0" in file for file in table.read().inputFiles())


def test_table_without_history_deletes_only_obsolete_directories_it_wrote(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "id bigint, n int", ["id"], 2, keep_history=False
        )

    def merge_batch(table, batch_id):
        df = spark.range(batch_id, batch_id + 3, numPartitions=1).withColumn(
            "n", lit(batch_id)
        )
        table.merge(
            df, batch_id, delete_where=(col("id") == batch_id) & (batch_id % 2 == 1)
        )

    merge_batch(open_table(), 0)
    table = open_table()
    for batch_id in [*range(1, 8), *range(7, 18)]:
        merge_batch(table, batch_id)
    assert_rows(table.read(), [*((n, n) for n in range(0, 18, 2)), (18, 17), (19, 17)])
    batch_dirs = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/batch=*")
    }
    latest_dirs = {"changes/batch=16", "changes/batch=17", "merged-1/batch=17"}
    assert batch_dirs == {"changes/batch=0", "snapshots/batch=15", *latest_dirs}


def test_point_lookups_scan_small_fraction_of_history(spark, tmp_path, configure):
    table = ClusteredTable(spark, str(tmp_path), "id bigint, n int", ["id"])
    for batch_id in range(2):
        unsorted_df = spark.range(500_000).selectExpr(
            "id * 7919 % 500000 AS id", f"{batch_id} AS n"
        )
        table.merge(unsorted_df, batch_id)
    lookup_keys = [-5, 3, 250_000, 250_001, 499_999, 2**63 - 1]
    configure({"spark.sql.adaptive.enabled": "false"})
    matched_df = table.rows_with(
        materialize(spark.createDataFrame([(key,) for key in lookup_keys], "id bigint"))
    )
    assert 8 < count_scanned_rows(matched_df) < 4000
    assert_rows(matched_df, [(key, 1) for key in lookup_keys[1:-1]])


def test_lookup_skips_files_for_absent_keys_and_tolerates_missing_bloom_filters(
    spark, tmp_path
):
    table = ClusteredTable(spark, str(tmp_path), "id bigint, n int", ["id"])
    table.replace(spark.range(0, 200_000, 2).withColumn("n", lit(0)), 0)
    changes_df = spark.range(0, 200_000, 20).withColumn("n", lit(1))
    table.merge(changes_df, 1, delete_where=col("id") % 40 == 0)

    def fetch_rows(*keys):
        return table.rows_with(
            materialize(spark.createDataFrame([(k,) for k in keys], "id bigint"))
        )

    assert fetch_rows(-(2**63), 7, 100_001, None).inputFiles() == []
    assert_rows(fetch_rows(2, 20, 40, 41), [(2, 0), (20, 1)])
    (tmp_path / "changes/batch=1/_index/filters/_SUCCESS").unlink()
    assert_rows(fetch_rows(2, 20, 40, 41), [(2, 0), (20, 1)])
    bulk_keys = range(0, 200_000, 114)
    assert_rows(
        fetch_rows(*bulk_keys),
        [(key, int(key % 20 == 0)) for key in bulk_keys if key % 40],
    )


def test_lookup_skips_most_history_when_keys_exceed_collect_limit(
    spark, tmp_path, configure
):
    configure({MAX_COLLECTED_KEYS.name: 1000, "spark.sql.adaptive.enabled": "false"})
    table = ClusteredTable(spark, str(tmp_path), "id bigint, n int", ["id"])
    table.replace(spark.range(0, 800_000, 2).withColumn("n", lit(0)), 0)
    changes_df = spark.range(0, 800_000, 100).withColumn("n", lit(1))
    table.merge(changes_df, 1, delete_where=col("id") % 200 == 0)

    def check_lookup(*key_groups):
        keys = [key for key_group in key_groups for key in key_group]
        matched_df = table.rows_with(
            materialize(spark.createDataFrame(zip([*keys, None]), "id bigint"))
        )
        scanned_row_count = count_scanned_rows(matched_df)
        existing_keys = (
            key for key in keys if key in range(0, 800_000, 2) and key % 200
        )
        assert_rows(matched_df, ((key, int(key % 100 == 0)) for key in existing_keys))
        return scanned_row_count

    mostly_absent_keys = (
        range(1, 800_000, 100),
        range(800_000, 810_000),
        [2, 100, 200, 799_998],
    )
    assert check_lookup(*mostly_absent_keys) < 20_000
    assert check_lookup(range(5_000, 9_000), range(700_000, 704_000)) < 20_000
    check_lookup(range(-14, 900_000, 70))


@pytest.mark.parametrize("slices", [2, 40])
def test_sliced_bloom_filter_probe_matches_list_probe(spark, configure, slices):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    file_keys_df = spark.range(-3000, 3000, 3).selectExpr(
        "string(pmod(id, 2)) AS file", "id AS key"
    )
    filters_df = materialize(build_filters(file_keys_df)).frame
    keys = [-(2**63), *range(-2000, 1000, 7), 2**63 - 1]
    matched_df = probe_in_slices(
        filters_df, spark.createDataFrame(zip(keys), "id bigint"), slices
    )
    assert_rows(matched_df.distinct(), collect_rows(probe_filters(filters_df, keys)))


def test_uncommitted_batch_is_ignored_until_rewritten(spark, table, tmp_path):
    table.replace(entries(spark, {1: "a"}), 0)
    with pytest.raises(PySparkException):
        table.merge(entries(spark, {1: "b"}).where(raise_error("word").isNull()), 1)
    table.merge(entries(spark, {1: "c", 2: "c"}), 1)
    (tmp_path / "changes" / "batch=1" / "_SUCCESS").unlink()
    assert_rows(table.read(), [(1, "a")])

    table.merge(entries(spark, {2: "d"}), table.next_batch())
    assert_rows(table.read(), [(1, "a"), (2, "d")])


def test_merge_corrections_is_order_independent_and_idempotent(
    spark, odd_shop, tmp_path
):
    export = odd_shop["purchase_export"]
    feed = odd_shop["purchase_feed"]
    for index, batch in enumerate([feed[1::2], feed[::2], feed[1::2]]):
        input_dir = write_tables(
            tmp_path / str(index), purchase_export=export, purchase_feed=batch
        )
        merged_df = ledger.merge_corrections(spark, input_dir, str(tmp_path))
    assert_rows(merged_df, expected_ledger.merge_corrections(odd_shop))


def test_refresh_can_be_retried_after_publish_failure(
    spark, odd_shop, tmp_path, monkeypatch
):
    export = odd_shop["purchase_export"][:80]
    feed = odd_shop["purchase_feed"][:40]
    tables = Tables(
        write_tables(tmp_path / "in", purchase_export=export, purchase_feed=feed)
    )
    published_table = ledger.published_table(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(ledger, "published_table", lambda *_: published_table)
        patch.setattr(published_table, "merge", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger.clean_sales_refresh(spark, tables.folder, str(tmp_path))
    assert_rows(published_table.read(), classic(export).kept)

    changes_df = ledger.clean_sales_refresh(spark, tables.folder, str(tmp_path))
    assert_rows(changes_df, expected_ledger.clean_sales_refresh(tables))
    corrected_rows = classic(expected_ledger.merge_corrections(tables)).kept
    assert_rows(published_table.read(), set(map(v.content, corrected_rows)))
    assert ledger.clean_sales_refresh(spark, tables.folder, str(tmp_path)).isEmpty()


def test_initial_refresh_standardizes_unchanged_lines_once(
    spark, odd_shop, tmp_path, monkeypatch
):
    export = odd_shop["purchase_export"][:80]
    feed = odd_shop["purchase_feed"][:40]
    tables = Tables(
        write_tables(tmp_path / "in", purchase_export=export, purchase_feed=feed)
    )
    row_counts = []
    original_standardize = cleaning.standardize

    def count_and_standardize(raw, **kwargs):
        row_counts.append(raw.count())
        return original_standardize(raw, **kwargs)

    monkeypatch.setattr(cleaning, "standardize", count_and_standardize)
    changes_df = ledger.clean_sales_refresh(spark, tables.folder, str(tmp_path))
    assert_rows(changes_df, expected_ledger.clean_sales_refresh(tables))
    merged_rows = expected_ledger.merge_corrections(tables)
    assert sum(row_counts) == len(export) + sum(
        row["message_id"] is not None for row in merged_rows
    )


def test_versions_share_scans_for_names_prices_and_fees(spark, odd_shop):
    export_df = spark.read.parquet(f"{odd_shop.folder}/purchase_export.parquet").limit(
        40
    )
    version_flags = {"even": expr("line_id % 2 = 0"), "whole": lit(True)}
    with recorded_scans(spark) as scans:
        cleaning.clean_versions(
            export_df.withColumns(version_flags), list(version_flags)
        )
    assert sum("vendedor" not in columns for columns in scans) == 3


def test_versions_are_cleaned_independently(spark, odd_shop, tmp_path):
    lines = odd_shop["purchase_export"][:60]
    columns = ("id_da_compra", "produto", "marca", "valor", "frete", "vendedor")
    lines_with_nulls = [
        line | {column: None} for column in columns for line in lines[:8]
    ]
    export = [
        line | {"line_id": n}
        for n, line in enumerate(lines + lines_with_nulls + lines[:10])
    ]
    versions = {
        "v1.0": export[:80],
        "v2.0": export[20:],
        "no fees": [line for line in export if line["frete"] is None],
        "no lines": [],
    }
    version_flags = {
        name: col("line_id").isin([line["line_id"] for line in version_lines])
        for name, version_lines in versions.items()
    }
    input_dir = write_tables(tmp_path, purchase_export=export)
    raw_df = spark.read.parquet(f"{input_dir}/purchase_export.parquet").withColumns(
        version_flags
    )
    for result, version_lines in zip(
        cleaning.clean_versions(raw_df, list(versions)), versions.values()
    ):
        assert_rows(result.clean_rows(), classic(version_lines).kept)


def test_extend_name_dictionary_is_idempotent(spark, odd_shop, tmp_path):
    for _ in range(2):
        dictionary_df = names.extend_name_dictionary(
            spark, odd_shop.folder, str(tmp_path)
        )
    assert_rows(dictionary_df, expected_names.extend_name_dictionary(odd_shop))


def test_quarantine_overwrites_previous_output_and_preserves_raw_values(
    spark, odd_shop, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/quarantine")
    accounting.clean_sales_quarantine(spark, odd_shop.folder, str(tmp_path))
    raw_by_id = {row["line_id"]: row for row in odd_shop["purchase_export"]}
    dropped_rows = [
        row | raw_by_id[row["line_id"]]
        for row in classic(odd_shop["purchase_export"]).dropped
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantine"), dropped_rows)


def test_staging_overwrites_only_affected_month_partitions(spark, tmp_path):
    batches = [{1: "2024-01-05", 2: "2024-02-05", 3: None}, {4: "2024-02-06"}]
    for index, batch in enumerate(batches):
        lines = [
            {"line_id": line_id, "data": sale_date}
            for line_id, sale_date in batch.items()
        ]
        input_dir = write_tables(tmp_path / str(index), purchase_export=lines)
        staged_df = standardize.standardize_lines(spark, input_dir, str(tmp_path))
    assert_rows(staged_df.select("line_id"), [(1,), (3,), (4,)])
    months = {
        path.name.split("=")[1] for path in tmp_path.glob("standardized/sale_month=*")
    }
    assert months == {"2024-01", "2024-02", "unknown"}
