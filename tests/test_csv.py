"""Tests for reading folders of CSV files. All malformed files are synthetic."""

import csv
import gzip
import random
from pathlib import Path

import pytest

from ledgerwash.cli import main
from ledgerwash.plans.deliveries import (
    csv_file_validation,
    csv_sink,
    ingest_table,
    scan_folder,
)
from ledgerwash.plans.sales import clean_csv_export
from ledgerwash.plans.standardize import DATE_LAYOUTS
from ledgerwash.purchases import COLUMNS, REQUIRED_COLUMNS
from ledgerwash.sources.csv_delivery import read_delivery
from ledgerwash.sources.csv_tables import read_csv, write_csv
from ledgerwash.streaming.drop_folder import ingest_folder
from tests.expected import deliveries as expected
from tests.expected.values import groups
from tests.odd_tables import write_files, write_tables
from tests.support import Tables, assert_rows, recorded_scans


def make_edge_case_rows(count):
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\r", "\\", "#", "🔥", "\0"]
    fields = (
        "".join(rng.choices(tokens, k=rng.randrange(5))) or None
        for _ in range(2 * count)
    )
    return [(next(fields), str(row_id), next(fields)) for row_id in range(count)]


def read_rows(spark, path, columns=("a", "b")):
    return (
        read_delivery(spark, str(path), columns, required=columns)
        .rows()
        .drop("record_id")
    )


def test_scan_folder_maps_columns_by_header_and_quarantines_bad_input(
    spark, odd_shop, tmp_path
):
    folder = write_files(tmp_path / "drop folder", odd_shop["csv_records"])
    assert_rows(
        scan_folder(spark, folder, str(tmp_path)), expected.scan_delivery_rows(odd_shop)
    )

    files = expected.csv_file_validation(expected.round_trip_records(odd_shop))
    sizes = (
        (file["file_name"], Path(folder, file["file_name"]).stat().st_size)
        for file in files
    )
    assert_rows(
        read_csv(spark, f"{tmp_path}/delivered_files", "name string, size bigint"),
        sizes,
    )
    schema = "file_name string, verdict string, missing_columns string"
    rejected_df = read_csv(spark, f"{tmp_path}/refused_files", schema)
    by_verdict = groups(files, "verdict")
    skipped_files = [
        file | {"missing_columns": None} for file in by_verdict["bad_name"]
    ]
    assert_rows(rejected_df, by_verdict["bad_header"] + skipped_files)
    schema = "file_name string, record_id bigint, raw_text string, part_of bigint"
    malformed_df = read_csv(spark, f"{tmp_path}/malformed_records", schema).where(
        "part_of IS NULL"
    )
    counts = ((file["file_name"], file["malformed_records"]) for file in files)
    assert_rows(
        malformed_df.groupBy("file_name").count(), [pair for pair in counts if pair[1]]
    )


def test_results_do_not_depend_on_split_offsets(
    spark, odd_shop, tmp_path, configure, low_limits
):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    folder = write_files(tmp_path, odd_shop["csv_records"])
    delivery = read_delivery(spark, folder, COLUMNS, REQUIRED_COLUMNS).staged()
    assert_rows(
        delivery.rows().drop("record_id"), expected.scan_delivery_rows(odd_shop)
    )
    files = expected.csv_file_validation(expected.round_trip_records(odd_shop))
    opened_files = (file for file in files if file["verdict"] != "bad_name")
    assert_rows(delivery.validation().where("verdict != 'bad_name'"), opened_files)


@pytest.mark.parametrize(
    ("quoting", "line_end"), [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
)
def test_reads_multiline_records_across_splits(
    spark, tmp_path, configure, quoting, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    rows = make_edge_case_rows(1500)
    with open(tmp_path / "x.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=quoting, lineterminator=line_end).writerows(
            ["abc", *rows]
        )
    assert_rows(
        read_rows(spark, tmp_path / "x.csv", "abc"), [("x.csv", *row) for row in rows]
    )


def test_unclosed_quote_drops_only_its_own_line(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n1,"stray\n2,x\n3,x\n4,x\n')
    assert_rows(
        read_rows(spark, tmp_path), [("x.csv", row_id, "x") for row_id in "234"]
    )


def test_ingest_table_scans_lines_three_times(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n1,"two\nlines"\n2,x\ntoo,many,fields\n')
    with recorded_scans(spark) as scans:
        df = ingest_table(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
        assert_rows(df, [("1", "two\nlines"), ("2", "x")])
    assert sum("position" in columns for columns in scans) == 3


@pytest.mark.parametrize("is_large", [False, True])
def test_ingest_table_preserves_null_and_duplicate_keys_with_irregular_headers(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("low_limits")
    files = {
        "late_header.csv": "\n" * 15 + "A,B\n1,x\n1,x\n\n,NA\n2\ntoo,many,fields\n",
        "long_header.csv": 'a,"c\nd"\n' + '3,"y\nz"\n' * 8,
        "only_header.csv": "a,b\n",
        "blank.csv": "\n\n",
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    df = ingest_table(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert df.columns == ["a", "b", "c\nd"]
    single_line_rows = [
        ("1", "x", None),
        ("1", "x", None),
        (None, None, None),
        ("2", None, None),
    ]
    assert_rows(df, single_line_rows + [("3", None, "y\nz")] * 8)
    schema = "file_name string, record_id bigint, raw_text string, part_of bigint"
    malformed_df = read_csv(spark, f"{tmp_path}/out/malformed_records", schema)
    assert_rows(malformed_df, [("late_header.csv", 22, "too,many,fields", None)])
    schema = "file_name string, verdict string, missing_columns string"
    rejected_df = read_csv(spark, f"{tmp_path}/out/refused_files", schema)
    assert_rows(
        rejected_df,
        [("blank.csv", "bad_header", None), ("empty.csv", "bad_header", None)],
    )


def test_malformed_record_is_quarantined_with_its_continuation_lines(spark, tmp_path):
    (tmp_path / "x.csv").write_text(
        'a,b\n1,"stray\nshort\ntoo,many,fields\n2,"x\ny"\nshort'
    )
    delivery = read_delivery(spark, str(tmp_path), "ab", "ab")
    assert_rows(
        delivery.rows().drop("file_name"), [(5, "2", "x\ny"), (7, "short", None)]
    )
    expected_malformed = [
        (2, '1,"stray', None),
        (3, "short", 2),
        (4, "too,many,fields", 2),
    ]
    assert_rows(delivery.malformed_records().drop("file_name"), expected_malformed)


@pytest.mark.parametrize("is_cut", [False, True])
def test_fuzzed_csv_matches_sequential_reader(spark, tmp_path, request, is_cut):
    if is_cut:
        request.getfixturevalue("low_limits")
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\r\n",
        "x",
        "1,2\n",
        '1,"\n",',
        "\n" * 14,
    ]
    headers = ["a,b\n", '\n"a","b"\n', 'a,b,"' + "\n" * 30 + '"\n']
    texts = (
        rng.choice(headers) + "".join(rng.choices(tokens, k=90)) for _ in range(30)
    )
    records = [
        {"file_name": f"{n}.csv", "raw_text": text} for n, text in enumerate(texts)
    ]

    expected_rows = []
    for file in records:
        raw_records = filter(None, expected.split_records(file["raw_text"]))
        header, *body = map(expected.fields, raw_records)
        valid_rows = (
            [*fields, ""] for fields in body if fields and len(fields) <= len(header)
        )
        expected_rows += [
            (file["file_name"], row[0] or None, row[1] or None) for row in valid_rows
        ]
    assert_rows(read_rows(spark, write_files(tmp_path, records)), expected_rows)


def make_purchase_line(row_id, produto="Mesa", cidade="Itu"):
    return f"{row_id},2024-01-05,10:00:00,Ana,{produto},Dom,10,1,5,15,PC,Pix,Eva,1,{cidade},SP,Br"


@pytest.fixture(scope="module")
def hard_files(tmp_path_factory):
    """Return edge-case files that risk dropped or spurious rows, as a record table and a folder."""
    files = {
        "inch.csv": [
            make_purchase_line(1, 'TV 42"', '"Rio\nSul"'),
            make_purchase_line(2),
        ],
        "open.csv": [
            '3,"never closed',
            *(make_purchase_line(n % 9) for n in range(1000)),
        ],
        "open long.csv": [
            '4,"never closed',
            *(make_purchase_line(n % 7) for n in range(100_001)),
        ],
        "tall.csv": [
            make_purchase_line(5, cidade='"' + "x\n" * 100_001 + '"'),
            make_purchase_line(6),
        ],
        "cut.csv": [make_purchase_line(7), '8,2024-01-05,10:00:00,"broken,\noff'],
        "_late.csv": [make_purchase_line(10)],
        ".dot é+%20.csv": [
            make_purchase_line(11),
            make_purchase_line(12, cidade='"a\nb"'),
        ],
        "_held=1/.back/deep.csv": [make_purchase_line(13)],
    }
    texts = [
        (name, text)
        for name, body in files.items()
        for text in (",".join(COLUMNS), *body)
    ]
    records = [
        {"record_id": record_id, "file_name": name, "raw_text": text}
        for record_id, (name, text) in enumerate(
            [*texts, ("empty.csv", ""), ("_notes.txt", "x")]
        )
    ]
    folder = tmp_path_factory.mktemp("hard")
    tables = Tables(write_tables(folder / "tables", csv_records=records))
    return tables, write_files(folder / "drop", records)


def test_edge_case_file_row_counts_match_validation_report(spark, hard_files, tmp_path):
    tables, folder = hard_files
    df = scan_folder(spark, folder, str(tmp_path))
    accepted_df = csv_file_validation(spark, tables.folder).where("verdict = 'ok'")
    valid_counts = accepted_df.selectExpr(
        "file_name", "records - malformed_records"
    ).collect()
    assert (
        dict(valid_counts)["open long.csv"] == 100_001
        and dict(valid_counts)["tall.csv"] == 2
    )
    assert_rows(df.groupBy("file_name").count(), valid_counts)
    assert_rows(df, expected.scan_delivery_rows(tables))
    rejected_df = spark.read.csv(f"{tmp_path}/refused_files", header=True).drop(
        "missing_columns"
    )
    assert_rows(rejected_df, [("empty.csv", "bad_header"), ("_notes.txt", "bad_name")])


def test_edge_case_files_are_cleaned_and_streamed_without_data_loss(
    spark, hard_files, tmp_path
):
    tables, folder = hard_files
    cleaned = clean_csv_export(spark, folder, f"{tmp_path}/batch")
    assert dict(
        cleaned.report.where("section = 'rows'").select("item", "n").collect()
    ) == {
        "before": 101_010,
        "after": 15,
    }
    assert_rows(
        ingest_folder(spark, folder, f"{tmp_path}/stream"),
        expected.control_totals(tables),
    )
    assert spark.read.parquet(f"{tmp_path}/stream/refused_files").count() == 2


def test_cleans_folder_as_single_export(spark, odd_shop, tmp_path):
    folder = write_files(tmp_path / "in", odd_shop["csv_records"])
    assert_rows(
        clean_csv_export(spark, folder, str(tmp_path)).clean,
        expected.clean_delivery_rows(odd_shop),
    )


def test_cleans_folder_with_extra_columns_and_all_date_formats(
    spark, odd_shop, tmp_path
):
    folders = (write_files(tmp_path / "in", odd_shop["csv_records"]), str(tmp_path))
    cleaned = clean_csv_export(
        spark, *folders, date_layouts=DATE_LAYOUTS, keep_unknown=True
    )
    assert_rows(
        cleaned.with_extras_listed(), expected.clean_delivery_rows_with_extras(odd_shop)
    )


def test_write_csv_avoids_scientific_notation(spark, tmp_path):
    numbers = [
        12345678.9,
        -1e7,
        1.5e22,
        1.25e-5,
        -1e-4,
        0.001,
        9999999.0,
        0.0,
        1e300,
        5e-324,
    ]
    write_csv(
        spark.createDataFrame([(n,) for n in numbers], "n double").coalesce(1),
        str(tmp_path),
    )
    _, *texts = next(tmp_path.glob("*.csv")).read_text().split()
    assert texts[:5] == [
        "12345678.9",
        "-10000000.0",
        f"15{'0' * 21}.0",
        "0.0000125",
        "-0.0001",
    ]
    assert list(map(float, texts)) == numbers and "E" not in "".join(texts)


def test_glob_read_handles_invalid_utf8_and_binary_files(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "latin.csv").write_bytes(b"a,b\n007,S\xe3o\n")
    (tmp_path / "2024" / "packed.csv").write_bytes(
        gzip.compress(b"a,b\n1,2\n", mtime=0)
    )
    assert_rows(
        read_rows(spark, tmp_path / "20*/*.csv"), [("2024/latin.csv", "007", "S�o")]
    )


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    rows = make_edge_case_rows(1500)
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df.limit(3), str(tmp_path))
    write_csv(df, str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), df.schema), rows)

    records = []
    for path in tmp_path.glob("*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            header, *body = csv.reader(file, strict=True)
        assert header == df.columns
        records += body
    assert sorted(records) == sorted([field or "" for field in row] for row in rows)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_cli_validates_folder(spark, tmp_path):
    header = ",".join(COLUMNS)
    records = [
        {"file_name": "x.csv", "raw_text": text} for text in (header, "1", f"{header},")
    ]
    assert main(["validate", write_files(tmp_path / "in", records), str(tmp_path)]) == 0
    (report,) = tmp_path.glob("validation/*.csv")
    assert report.read_text().splitlines()[1] == "x.csv,ok,,2,1,1"


def test_csv_sink_writes_uppercase_header_to_every_file(spark, odd_shop, tmp_path):
    columns = csv_sink(spark, odd_shop.folder, str(tmp_path)).columns
    headers = {
        path.read_text("utf-8").split("\n")[0] for path in tmp_path.glob("csv/*.csv")
    }
    assert headers == {",".join(columns).upper()}
