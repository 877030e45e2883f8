"""Tests for executor-side file listing and the persisted drop folder manifest."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from py4j.clientserver import JavaClient

from ledgerwash.operators.columns import InputError
from ledgerwash.purchases import COLUMNS
from ledgerwash.sources.batches import AppendTable
from ledgerwash.sources.csv_delivery import read_delivery
from ledgerwash.sources.csv_files import find_files, read_lines
from ledgerwash.sources.listing import FileManifest, FileTree
from ledgerwash.sources.storage import HadoopStorage
from ledgerwash.streaming.drop_folder import ingest_folder
from ledgerwash.streaming.runner import TriggerConfig
from tests.odd_tables import write_files
from tests.support import assert_rows

PURCHASE_CSV = ",".join(COLUMNS) + "\n7"


def write_text_files(folder, contents):
    records = ({"file_name": name, "raw_text": text} for name, text in contents.items())
    return write_files(folder, records)


def read_delivery_lines(spark, path):
    return read_lines(*find_files(spark, path))


@pytest.fixture
def walks(monkeypatch):
    """Return a list that records (folders listed, files found) for each FileTree.walk call."""
    counts, original_walk = [], FileTree.walk

    def walk_and_count(*args):
        listing = original_walk(*args)
        counts.append((listing.listed, listing.files.rows))
        return listing

    monkeypatch.setattr(FileTree, "walk", walk_and_count)
    return counts


def test_100k_files_are_listed_and_read_on_executors(
    spark, tmp_path, monkeypatch, walks
):
    for day in range(20):
        folder = tmp_path / "drop" / str(day % 4) / str(day)
        folder.mkdir(parents=True)
        (folder / "0.csv").write_text("a,b\n1,2\n")
        for index in range(1, 5000):
            (folder / f"{index}.{'txt' if index % 10 else 'csv'}").hardlink_to(
                folder / "0.csv"
            )
    py4j_calls = []
    original_send = JavaClient.send_command

    def count_and_send(client, command, *args, **kwargs):
        py4j_calls.append(command)
        return original_send(client, command, *args, **kwargs)

    monkeypatch.setattr(JavaClient, "send_command", count_and_send)
    lines_df = read_delivery_lines(spark, f"{tmp_path}/drop")
    assert_rows(
        lines_df.groupBy("text").count(),
        [("a,b", 10_000), ("1,2", 10_000), ("", 90_000)],
    )
    assert 0 < len(py4j_calls) < 5000 and lines_df.inputFiles() == []

    manifest = FileManifest(FileTree(spark, f"{tmp_path}/drop"), f"{tmp_path}/manifest")
    assert [manifest.refresh(2**30) for _ in range(2)] == [100_000, 0]
    write_text_files(tmp_path / "drop", {"1/5/late.csv": "a", "2/new/deep/_x.csv": ""})
    assert (
        manifest.refresh(2**30) == 2 and manifest.files().distinct().count() == 100_002
    )
    assert walks == [(25, 100_000), (25, 100_000), (0, 0), (4, 5002)]


@pytest.mark.parametrize(
    ("pattern", "names"),
    [
        ("2024/a.csv", ["a.csv"]),
        ("2024/", ["a.csv", "b/c.csv", "_d.csv"]),
        ("*/a.csv", ["2024/a.csv", "2025/a.csv"]),
        ("202[^5]", ["2024/a.csv", "2024/b/c.csv", "2024/_d.csv"]),
        ("{2024/b,2025}/?.csv", ["2024/b/c.csv", "2025/a.csv"]),
        ("*.csv", ["top (1)+.csv"]),
    ],
)
def test_walk_resolves_files_folders_and_globs(spark, tmp_path, pattern, names):
    all_files = [
        "2024/a.csv",
        "2024/b/c.csv",
        "2024/_d.csv",
        "2025/a.csv",
        "top (1)+.csv",
        "xcsv",
    ]
    folder = write_text_files(tmp_path, dict.fromkeys(all_files, "abc"))
    assert_rows(
        FileTree(spark, f"{folder}/{pattern}").walk().files.frame,
        [(n, 3) for n in names],
    )


@pytest.mark.parametrize("path", ["absent", "absent/*.csv", "*.csv"])
def test_unmatched_path_raises_input_error(spark, tmp_path, path):
    with pytest.raises(InputError):
        read_delivery_lines(spark, f"{tmp_path}/{path}")


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_every_file_is_read_or_rejected(spark, tmp_path, through_hadoop):
    valid_files = ["x é+%20[1].csv", "_held/.y.csv", "deep/er/z.csv"]
    verdicts = dict.fromkeys(
        ["_temporary/0/a.csv", "x/.y.versions/1/a.csv"], "uncommitted"
    )
    verdicts["notes.txt"] = "bad_name"
    contents = dict.fromkeys([*valid_files, *verdicts], '\ufeff"a",b\n1,2\n')
    path = write_text_files(
        tmp_path, contents | {"empty.csv": "", "mark only.csv": "\ufeff\n"}
    )
    if through_hadoop:
        hadoop_conf = spark._jsc.hadoopConfiguration()
        hadoop_conf.set("fs.viewfs.mounttable.shop.link./drop", tmp_path.as_uri())
        path = "viewfs://shop/drop"
    assert isinstance(FileTree(spark, path).storage, HadoopStorage) == through_hadoop

    delivery = read_delivery(spark, path, "ab", "ab")
    assert_rows(delivery.rows(), [(name, 2, "1", "2") for name in valid_files])
    verdicts |= dict.fromkeys(["empty.csv", "mark only.csv"], "bad_header")
    assert_rows(delivery.refused_files().drop("missing_columns"), verdicts.items())


@pytest.mark.parametrize("span", [1, 4, 7])
def test_each_line_belongs_to_one_split(spark, tmp_path, configure, monkeypatch, span):
    configure({"spark.sql.files.maxPartitionBytes": span})
    monkeypatch.setattr("ledgerwash.sources.storage._OPENING_BYTES", 0)
    texts = ["abc", "", "", "d\r", "a longer é", "", "e"]
    lines = read_delivery_lines(
        spark, write_text_files(tmp_path, {"x.csv": "\n".join(texts)})
    ).collect()
    assert [line.text for line in sorted(lines, key=lambda line: line.split)] == texts


def test_empty_folder_returns_no_rows(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    assert read_delivery(spark, f"{tmp_path}/drop", "ab", "ab").rows().collect() == []
    assert ingest_folder(spark, f"{tmp_path}/drop").collect() == []


def test_manifest_refresh_is_idempotent_after_failure_to_save_timestamps(
    spark, tmp_path, monkeypatch, walks
):
    tree = FileTree(
        spark, write_text_files(tmp_path / "drop", {"a.csv": "abc", "b/c.csv": "d"})
    )
    manifest = FileManifest(tree, f"{tmp_path}/manifest")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AppendTable, "write", lambda *_: 1 / 0)
        manifest.refresh(100)
    assert [manifest.refresh(100), manifest.refresh(100, rescan=True)] == [0, 0]
    assert walks == [(2, 2)] * 3
    assert_rows(manifest.files(), [("a.csv", 3), ("b/c.csv", 1)])


def test_stream_ingests_new_files_in_micro_batches_and_skips_listing_when_idle(
    spark, tmp_path, walks
):
    folder = write_text_files(
        tmp_path / "drop", {"a.csv": PURCHASE_CSV, "old/b.csv": PURCHASE_CSV}
    )
    totals = AppendTable(spark, f"{tmp_path}/control_totals", "file_name string")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingest_folder, spark, folder, str(tmp_path), TriggerConfig(1, "1 second")
        )

        def wait_for(condition):
            deadline = time.monotonic() + 240
            while not condition():
                assert time.monotonic() < deadline and not future.done(), future.done()
                time.sleep(0.2)

        try:
            wait_for(lambda: len(walks) >= 2)
            (tmp_path / "c.csv").write_text(PURCHASE_CSV)
            (tmp_path / "c.csv").rename(tmp_path / "drop" / "c.csv")
            wait_for(lambda: len(totals.batches()) == 3)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_rows(totals.read(), [("a.csv",), ("old/b.csv",), ("c.csv",)])
    assert walks[:2] == [(2, 2), (0, 0)] and set(walks[2:]) <= {(0, 0), (1, 2)}
