"""Test the mechanisms that distribute work across a cluster."""

import re
import subprocess
import sys
import time
from itertools import permutations
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from ledgerwash import scratch, settings
from ledgerwash.functions import similarity
from ledgerwash.operators import matrices
from ledgerwash.operators.buckets import join_buckets
from ledgerwash.operators.dependencies import dependency_strength
from ledgerwash.operators.lookup import join_lookup, prefiltered_inner_join
from ledgerwash.operators.modes import compute_group_modes, overwrite_with_mode
from ledgerwash.operators.snapshots import value_transitions
from ledgerwash.overlap import run_concurrently
from ledgerwash.plans import accounting, cleaning, prices, standardize
from ledgerwash.plans.cleaning import clean
from ledgerwash.purchases import COLUMNS
from ledgerwash.sources.tables import repartition_small_scan
from tests.expected.accounting import profile_differences
from tests.expected.sales import classic, corrected
from tests.support import (
    assert_rows,
    iter_executed_plan_nodes,
    collect_rows,
    measure_shuffle_sizes,
)

NO_BROADCAST_CONF = {
    settings.BROADCAST_BYTES.name: 0,
    settings.ROWS_PER_SALT.name: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 16,
}


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_share(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(9000).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(5000).selectExpr("id AS key", "CAST(id * 2 AS STRING) AS found")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, lookup, configure, how):
    configure(NO_BROADCAST_CONF)
    joined_df = join_lookup(skewed, lookup, ["key"], how)
    assert joined_df.columns[:2] == skewed.columns
    assert_rows(
        joined_df,
        collect_rows(skewed.join(lookup, "key", how).select(joined_df.columns)),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(skewed, lookup, configure):
    configure(NO_BROADCAST_CONF)
    assert get_max_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert get_max_partition_share(join_lookup(skewed, lookup, ["key"])) < 1 / 7


def test_lookup_is_broadcast_only_within_size_threshold(
    skewed, lookup, configure, capsys
):
    materialized = scratch.materialize(lookup)
    assert materialized.rows == 5000
    configure(NO_BROADCAST_CONF | {settings.BROADCAST_BYTES.name: materialized.size})
    assert "_salt" not in capture_plan(
        join_lookup(skewed, materialized, ["key"]), capsys
    )
    configure({settings.BROADCAST_BYTES.name: materialized.size - 1})
    assert "_salt" in capture_plan(join_lookup(skewed, materialized, ["key"]), capsys)


def test_hot_bucket_is_distributed_across_partitions(spark, configure):
    configure({settings.NAMES_PER_CELL.name: 20})
    members_df = spark.range(200).selectExpr("id", "id DIV 1000 AS bucket")
    pairs_df = join_buckets(members_df, members_df, ["bucket"], "id", 200).select(
        "a.id", "b.id"
    )
    assert_rows(
        pairs_df.toDF("a", "b"), [(a, b) for a in range(200) for b in range(200)]
    )
    assert get_max_partition_share(pairs_df) < 0.4


def test_scan_is_repartitioned_only_with_too_few_files(spark, tmp_path, capsys):
    for num_files, expect_shuffle in (
        (1, True),
        (spark.sparkContext.defaultParallelism, False),
    ):
        spark.range(100, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{num_files}"
        )
        plan = capture_plan(
            repartition_small_scan(spark.read.parquet(f"{tmp_path}/{num_files}"), "id"),
            capsys,
        )
        assert ("Exchange" in plan) == expect_shuffle


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (standardize.parse_date_time, ["line_id", "data", "hora"]),
        (prices.clean_prices, ["entry_id", "produto", "marca", "valor"]),
    ],
)
def test_jobs_prune_columns_and_avoid_python_udfs(
    spark, odd_shop, capsys, job, columns
):
    plan = capture_plan(job(spark, odd_shop.folder), capsys)
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == columns
    assert not re.search("Python|Cartesian|NestedLoop|Window", plan)


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.stage(spark.range(3, numPartitions=1)).inputFiles()
    assert scratch.ensure_checkpoint_dir(spark).removeprefix("file:") in file


def test_staging_scope_removes_only_its_own_tables(spark):
    def create_staged_file():
        (uri,) = scratch.stage(spark.range(3, numPartitions=1)).inputFiles()
        return Path(urlparse(uri).path)

    existing_file = create_staged_file()
    with scratch.staging_scope():
        scoped_file = create_staged_file()
        assert scoped_file.exists()
    assert [
        file.exists() for file in (existing_file, scoped_file, create_staged_file())
    ] == [True, False, True]


def test_staging_scope_removes_its_checkpoints(spark):
    def list_checkpoints():
        return set(
            Path(urlparse(scratch.ensure_checkpoint_dir(spark)).path).rglob("rdd-*")
        )

    before = list_checkpoints()
    with scratch.staging_scope():
        materialized = scratch.materialize(spark.range(3))
        (scoped_checkpoint,) = list_checkpoints() - before
    assert materialized.rows == 3 and not scoped_checkpoint.exists()


def test_workspace_cleans_up_shuffles_and_staged_tables_but_keeps_result(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    before = list_shuffle_files()
    original_setting = spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING)
    with scratch.workspace(spark) as persist_result:
        staged_df = scratch.stage(spark.range(100).repartition(3, "id"))
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        counts_df = persist_result(staged_df.groupBy(col("id") % 2).count())
    # Spark removes shuffle files asynchronously in a background thread.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - before and not staged_file.exists()
    assert sorted(map(tuple, counts_df.collect())) == [(0, 50), (1, 50)]
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == original_setting

    unscoped_df = spark.range(100).repartition(3, "id")
    assert len(unscoped_df.collect()) == 100 and list_shuffle_files() - before


def test_overwrite_with_mode_distributes_hot_and_null_keys_by_frequency(
    skewed, configure
):
    configure(NO_BROADCAST_CONF)
    result_df = overwrite_with_mode(
        skewed.withColumn("vote", lit("same")), ["key"], "vote", "id"
    )
    assert get_max_partition_share(result_df) < 1 / 7


@pytest.mark.parametrize("overwrite", [True, False])
def test_mode_imputation_and_deduplication_share_one_shuffle(
    skewed, configure, overwrite
):
    configure(NO_BROADCAST_CONF)
    key = "IF(key = 7, -7, key DIV 12) AS key"
    vote = "nullif(id % 7 % 3, 0) AS vote"
    # Half of the hot key's rows are duplicates of a single row.
    note = "repeat(md5(CAST(IF(id % 6 = 0, 0, id DIV 6) AS STRING)), 30) AS note"
    df = skewed.selectExpr(key, vote, note)
    vote = compute_group_modes(df, ["key"], "vote", overwrite)
    two_step_df = vote.apply(df).distinct()
    fused_df = vote.apply_distinct(df)
    assert_rows(fused_df, collect_rows(two_step_df))
    assert sum(size > 10**6 for size in measure_shuffle_sizes(two_step_df)) == 2
    (shuffle_bytes,) = (
        size for size in measure_shuffle_sizes(fused_df) if size > 10**6
    )
    assert shuffle_bytes < 9000 * 960 and get_max_partition_share(fused_df) < 1 / 7


@pytest.mark.parametrize("profile", ["classic", "corrected"])
@pytest.mark.parametrize(("limit", "moves"), [(2000, 1), (0, 2)])
def test_cleaning_shuffles_wide_rows_once_for_large_mode_tables_and_once_for_large_catalog(
    spark, configure, profile, limit, moves
):
    configure(NO_BROADCAST_CONF)
    configure({settings.BROADCAST_BYTES.name: limit, "spark.sql.shuffle.partitions": 4})
    overrides = {
        "id_da_compra": expr("IF(line_id < 1000, 0, line_id DIV 4)"),
        "vendedor": expr("IF(line_id % 4 = 0, NULL, 'Ana')"),
        "note": expr("repeat(md5(CAST(line_id DIV 2 AS STRING)), 90)"),
    }
    raw_df = (
        spark.range(3000)
        .toDF("line_id")
        .withColumns(dict.fromkeys(COLUMNS, lit("1")) | overrides)
    )
    cleaned_df = clean(raw_df, profile).clean_rows()
    assert sum(size > 10**6 for size in measure_shuffle_sizes(cleaned_df)) == moves
    assert_rows(cleaned_df.groupBy("vendedor").count(), [("Ana", 1500)])


def test_corrected_profile_shuffles_wide_rows_twice_with_five_large_lookups(
    spark, configure
):
    configure(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": 4})
    overrides = {
        "id_da_compra": expr("line_id DIV 4"),
        "vendedor": expr("IF(line_id % 4 = 0, NULL, 'Ana')"),
        "produto": expr(
            "array('Notebook', 'Notebook', 'Notebok', 'Mesa', NULL)[line_id % 5]"
        ),
        "marca": expr(
            "get(array('Arbo', 'Arbo', 'Arbo', 'Arbo', 'Belu', 'Cima'), line_id % 7)"
        ),
        "valor": expr(
            "CASE line_id % 11 WHEN 0 THEN NULL WHEN 1 THEN '900' ELSE '5' END"
        ),
        "frete": expr("IF(line_id % 53 = 0, NULL, '3')"),
        "note": expr("repeat(md5(CAST(line_id AS STRING)), 90)"),
    }
    raw_df = (
        spark.range(3000)
        .toDF("line_id")
        .withColumns(dict.fromkeys(COLUMNS, lit("1")) | overrides)
    )
    raw_rows = raw_df.toArrow().to_pylist()
    cleaned_df = clean(raw_df, "corrected").clean_rows()
    assert_rows(cleaned_df, corrected(raw_rows).kept)
    assert sum(measure_shuffle_sizes(cleaned_df)) < 2.3 * sum(
        len(row["note"]) for row in raw_rows
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_prefiltered_join_with_bitmap_collisions_matches_plain_join(
    skewed, lookup, configure, key_type
):
    configure(NO_BROADCAST_CONF | {settings.BROADCAST_BYTES.name: 6400})
    lookup = lookup.withColumn("key", col("key").cast(key_type))
    joined_df = prefiltered_inner_join(skewed, lookup, "key")
    assert_rows(
        joined_df, collect_rows(skewed.join(lookup, "key").select(joined_df.columns))
    )


@pytest.fixture
def wide_lines(spark):
    """Return wide rows where 2 in 100 are duplicates except for seller; one also differs in state."""
    overrides = {
        "id_da_compra": expr("IF(line_id % 50 = 1, line_id - 1, line_id)"),
        "vendedor": expr("IF(line_id % 50 IN (1, 2), NULL, 'Ana')"),
        "estado": expr("repeat(md5(string(line_id - int(line_id % 100 = 1))), 90)"),
    }
    df = spark.range(3000).toDF("line_id")
    return df.withColumns(dict.fromkeys(COLUMNS, lit("1")) | overrides)


def test_tracing_shuffles_only_duplicate_candidates(wide_lines):
    traced_df = clean(wide_lines).traced_rows()
    assert sum(measure_shuffle_sizes(traced_df)) < 10**6
    assert_rows(traced_df, classic(wide_lines.toArrow().to_pylist()).kept)


def test_quarantine_avoids_comparing_or_shuffling_most_valid_rows(
    spark, wide_lines, configure, tmp_path, monkeypatch
):
    configure(
        {
            settings.BROADCAST_BYTES.name: 2000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    wide_lines.write.parquet(f"{tmp_path}/purchase_export.parquet")
    duplicates_spy = Mock(wraps=cleaning.later_copies)
    write_spy = Mock(wraps=accounting.write_table)
    monkeypatch.setattr(cleaning, "later_copies", duplicates_spy)
    monkeypatch.setattr(accounting, "write_table", write_spy)
    quarantined_df = accounting.clean_sales_quarantine(spark, str(tmp_path))
    assert_rows(quarantined_df, classic(wide_lines.toArrow().to_pylist()).dropped)
    assert duplicates_spy.call_args.args[0].count() < 400
    assert sum(measure_shuffle_sizes(write_spy.call_args.args[0])) < 10**6


def test_profile_comparison_standardizes_export_once(spark, odd_shop, monkeypatch):
    standardize_spy = Mock(wraps=cleaning.standardize)
    monkeypatch.setattr(cleaning, "standardize", standardize_spy)
    diff_df = accounting.profile_differences(spark, odd_shop.folder)
    assert_rows(diff_df, profile_differences(odd_shop))
    assert standardize_spy.call_count == 1


def test_no_task_aggregates_counts_for_all_column_pairs(spark):
    df = spark.range(1000, numPartitions=1).withColumns(
        dict.fromkeys("abcd", col("id"))
    )
    strength_df = dependency_strength(df, list("abcd"))
    agg_nodes = (
        node
        for node in iter_executed_plan_nodes(strength_df)
        if node.nodeName() == "HashAggregate"
    )
    assert (
        max(node.metrics().apply("numOutputRows").value() for node in agg_nodes) <= 2000
    )
    assert_rows(
        strength_df,
        [(*pair, 1000, 1000, 0, 0, 1.0) for pair in permutations("abcd", 2)],
    )


def test_key_with_high_status_cardinality_is_distributed_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 16})
    tile_dfs, original_tiles = [], matrices._tiles
    monkeypatch.setattr(
        matrices,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    # Key 0 has 5,000 distinct statuses; the first ten appear twice.
    hot_key_df = spark.range(5010).selectExpr("0L AS key", "id % 5000 AS status")
    before_df, after_df = (
        hot_key_df.union(spark.range(1, 4).selectExpr("id", status)) for status in "12"
    )
    transitions_df = value_transitions(before_df, after_df, "key", "status")
    assert get_max_partition_share(tile_dfs[0]) < 1 / 7

    pairs = ((old, new) for old in (1, 4999) for new in range(5000) if old != new)
    expected = (
        (a, b, (1 + (a < 10)) * (1 + (b < 10)) + 3 * ((a, b) == (1, 2)))
        for a, b in pairs
    )
    assert_rows(transitions_df.where("old IN (1, 4999)"), expected)
    assert tile_dfs[0].selectExpr("sum(a.weight * b.weight)").first()[0] == 5010**2


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=60)

    def run_step(name):
        sc.setLocalProperty("step", sc.getLocalProperty("step") + name)
        write_barrier.wait()
        return sc.getLocalProperty("step")

    sc.setLocalProperty("step", "job/")
    assert run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        "job/a",
        "job/b",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_pickled_helper_runs_without_importing_package(tmp_path):
    script = (
        "import pickle, sys; assert pickle.load(sys.stdin.buffer)('abcd', 'xbd') == 2; "
        "assert 'ledgerwash' not in sys.modules"
    )
    pickled_helper = cloudpickle.dumps(similarity._bit_parallel_lcs_length)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_helper, cwd=tmp_path, check=True
    )


def make_stub_session(master):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf={}), checkpoint_dirs


def test_cluster_session_requires_checkpoint_dir():
    session, _ = make_stub_session("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(session)


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session("local[2]")
    assert [scratch.ensure_checkpoint_dir(session)] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).is_dir()
