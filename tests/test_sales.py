"""Test the sales cleaning job end to end against hand-calculated results."""

import csv
import io

import pytest

from ledgerwash.cli import main
from ledgerwash.operators.report import change_report
from ledgerwash.plans.cleaning import clean
from ledgerwash.plans.snapshots import write_report
from tests.support import assert_rows

# Synthetic purchases. Rows 1 and 2 are duplicates after cleaning, and row 3 has no fee. Purchase 4
# is an outlier, 7 has no seller, 8 no brand, 9 no quantity, and 10 has a thousands separator.
EXPORT_CSV = """\
id_da_compra,data,hora,cliente,produto,marca,valor,quantidade,frete,total,status,pagamento,\
vendedor,cep,cidade,estado,pais
1,2024-01-05,10:00:00, ana ,Notebook,arbo,"R$ 3000,00",1,20,3020,PC,pix,joão,01310100,itu,SP,br
1,2024-01-05,10:00:00,ANA,Notebok!,ARBO,3000.00,1,20,,Pago,PIX,,01310-100,Itu,SP,Br
2,2024-1-6,9:30:00,d'ávila,Notebook,Arbo,"R$ 3100,00",2,,1,Entg,à vista,Maria,1310100,Itu,SP,Br
3,2024-01-07,11:00:00,Carla,Notebook,Arbo,abc,1,10,,Sep,Boleto,Pedro,50000-000,Recife,PE,Br
4,2024-01-08,12:00:00,Davi,Notebook,Arbo,90000,1,10,90010,AP,Pix,Pedro,50000-000,Recife,PE,Br
5,sem data,25:00:00,Eva,Notebook,Belu,2500,1,30,2530,Transp,Pix,Pedro,50000-000,Recife,pe,Br
3,2024-01-07,11:00:00,Carla,Fogão#,Cima,"-500,00",-2,-5,0,Sep,Boleto,Maria,50000-000,Recife,PE,Br
6,2024-01-09,13:00:00,Gil,Fogão,Cima,500,1,10,510,,,Maria,,Recife,PE,Br
7,2024-01-10,14:00:00,Hugo,Fogão,Cima,500,1,15,515,Entregue,Pix,,50000-000,Recife,PE,Br
8,2024-01-11,15:00:00,Iara,Fogão,,500,1,10,510,Entregue,Pix,Maria,50000-000,Recife,PE,Br
9,2024-01-12,16:00:00,Jade,Fogão,Cima,500,,20,520,Entregue,Pix,Maria,50000-000,Recife,PE,Br
10,2024-01-13,17:00:00,Lia,Mesa,Dom,"R$ 1.234,56",1,10,1244.56,Entg,Pix,Maria,50000-000,Recife,PE,Br
"""

# The imputed fee is the midpoint of the mean (15) and median (17.5) of the eight fees left after
# price cleaning. The Fogão total in purchase 3 is computed before negatives are clamped to zero.
CLASSIC = """\
1,2024-01-05,10:00:00,Ana,Notebook,Arbo,3000.0,1.0,20.0,3020.0,Pagamento Confirmado,Pix,João,\
01310-100,Itu,SP,Br
2,2024-01-06,09:30:00,D'Ávila,Notebook,Arbo,3100.0,2.0,16.25,6216.25,Entregue,À Vista,Maria,\
01310-100,Itu,SP,Br
3,2024-01-07,11:00:00,Carla,Notebook,Arbo,3050.0,1.0,10.0,3060.0,Em Separação,Boleto,Maria,\
50000-000,Recife,PE,Br
5,,,Eva,Notebook,Arbo,2500.0,1.0,30.0,2530.0,Em Transporte,Pix,Pedro,50000-000,Recife,pe,Br
3,2024-01-07,11:00:00,Carla,Fogão,Cima,500.0,0.0,0.0,-1005.0,Em Separação,Boleto,Maria,\
50000-000,Recife,PE,Br
6,2024-01-09,13:00:00,Gil,Fogão,Cima,500.0,1.0,10.0,510.0,nan,nan,Maria,nan,Recife,PE,Br
"""

HEADER = EXPORT_CSV.splitlines()[0].split(",")


def read_output_records(folder):
    """Read the records from all CSV files in a folder as dicts."""
    texts = (file.read_text("utf-8") for file in sorted(folder.glob("*.csv")))
    return [record for text in texts for record in csv.DictReader(io.StringIO(text))]


def get_report_section(report, section, *fields):
    return {
        tuple(row[field] for field in fields)
        for row in report
        if row["section"] == section
    }


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run the CLI with each profile in turn, reusing one folder, and return outputs by profile."""
    folder = tmp_path_factory.mktemp("sales")
    (folder / "export.csv").write_text(EXPORT_CSV, "utf-8")
    outputs = {}
    for profile in ("corrected", "classic"):
        assert (
            main(
                ["clean", str(folder / "export.csv"), str(folder), "--profile", profile]
            )
            == 0
        )
        outputs[profile] = read_output_records(folder / "clean"), read_output_records(
            folder / "report"
        )
    return outputs


def test_classic_profile_output_overwrites_previous_run(runs):
    rows, _ = runs["classic"]
    assert list(rows[0]) == [name.upper() for name in HEADER]
    assert sorted(",".join(row.values()) for row in rows) == sorted(
        CLASSIC.splitlines()
    )


def test_classic_profile_report_summarizes_changes(runs):
    _, report = runs["classic"]
    assert get_report_section(report, "rows", "item", "n") == {
        ("before", "12"),
        ("after", "6"),
    }
    assert get_report_section(report, "keys", "item", "n") == {
        ("added", "0"),
        ("removed", "5"),
    }
    removed_keys = get_report_section(report, "removed_sample", "id_da_compra")
    assert removed_keys == {("4",), ("7",), ("8",), ("9",), ("10",)}
    assert dict(get_report_section(report, "nulls", "item", "n")) == (
        dict.fromkeys(["total", "vendedor"], "2")
        | dict.fromkeys(
            ["cep", "frete", "marca", "pagamento", "quantidade", "status"], "1"
        )
        | dict.fromkeys(["data", "hora"], "-1")
    )
    status_counts = dict(get_report_section(report, "status", "item", "n"))
    assert status_counts == {
        "Sep": "4",
        "PC": "1",
        "Pago": "1",
        "Entg": "1",
        "Transp": "1",
    }
    assert get_report_section(report, "brands", "n") == {("0",)}
    assert report[0]["section"] == "rows"
    assert all(row["generated_at"] for row in report)


def test_corrected_profile_fixes_known_bugs(runs):
    rows = {(row["ID_DA_COMPRA"], row["PRODUTO"]): row for row in runs["corrected"][0]}
    assert rows["2", "Notebook"]["FRETE"] == "20.0"
    assert rows["3", "Notebook"]["VENDEDOR"] == "Pedro"
    assert rows["6", "Fogão"]["STATUS"] == "Desconhecido"
    assert rows["8", "Fogão"]["MARCA"] == ""
    assert rows["10", "Mesa"]["VALOR"] == "1234.56"
    assert ("3", "Fogão") not in rows
    for row in rows.values():
        price, quantity, fee = (
            float(row[name]) for name in ("VALOR", "QUANTIDADE", "FRETE")
        )
        assert float(row["TOTAL"]) == pytest.approx(price * quantity + fee)


def test_allows_missing_optional_columns_and_preserves_extra_columns(spark):
    line = dict(zip(HEADER, next(csv.reader([EXPORT_CSV.splitlines()[1]]))))
    line = {
        name: line[name] for name in HEADER if name not in ("hora", "estado", "total")
    }
    line |= {
        "line_id": 1,
        "valor": 1e7,
        "note.1": " Keep Me ",
        "median": 5,
        "reason": "gift",
    }
    (row,) = clean(spark.createDataFrame([line])).clean_rows().collect()
    assert (row["data"], row["total"]) == ("2024-01-05", 10_000_020.0)
    assert (row["note.1"], row["median"], row["reason"]) == ("Keep Me", 5, "gift")


def test_job_fails_on_missing_input(spark, tmp_path, capsys):
    assert main(["clean", str(tmp_path / "absent.csv"), str(tmp_path / "out")]) == 1
    assert "absent.csv" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_job_fails_on_missing_required_columns(spark, odd_shop, tmp_path, capsys):
    export_df = spark.read.parquet(f"{odd_shop.folder}/purchase_export.parquet")
    export_df.drop("marca", "line_id").write.parquet(str(tmp_path / "in"))
    assert (
        main(
            [
                "clean",
                str(tmp_path / "in"),
                str(tmp_path / "out"),
                "--format",
                "parquet",
            ]
        )
        == 1
    )
    assert "line_id, marca" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("name", "fault"), [("export.txt", "*.csv"), ("export.csv", "marca")]
)
def test_job_fails_on_single_invalid_file(spark, tmp_path, capsys, name, fault):
    (tmp_path / name).write_text(EXPORT_CSV.replace("marca", "brand"), "utf-8")
    assert main(["clean", str(tmp_path / name), str(tmp_path)]) == 1
    assert fault in capsys.readouterr().err
    assert not (tmp_path / "clean").exists()


def test_report_omits_sections_for_missing_columns(spark):
    before_df = spark.createDataFrame(
        [("a", None), ("a", 1), ("b", 2)], "code string, size int"
    )
    after_df = spark.createDataFrame([("a", 1), ("c", 3)], "code string, size int")
    base_rows = [
        ("rows", "before", None, 3),
        ("rows", "after", None, 2),
        ("nulls", "size", None, 1),
    ]
    key_rows = [("keys", "added", None, 1), ("keys", "removed", None, 1)]
    assert_rows(
        change_report(before_df, after_df, "absent").drop("detail", "expected"),
        base_rows,
    )
    assert_rows(
        change_report(before_df, after_df, "code").drop("detail", "expected"),
        [*base_rows, *key_rows, ("removed_sample", None, "b", None)],
    )


def test_cli_report_compares_arbitrary_tables(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("before", "after")]
    for path, row_count in zip(paths, (3, 2)):
        spark.range(row_count).write.parquet(path)
    assert main(["report", *paths, str(tmp_path), "--key", "id"]) == 0
    assert get_report_section(
        read_output_records(tmp_path / "report"), "removed_sample", "id"
    ) == {("2",)}


@pytest.mark.parametrize(
    ("key", "reported_as"),
    [
        ("order id",) * 2,
        ("order-id",) * 2,
        ("a.b",) * 2,
        ("item", "key_item"),
        ("n", "key_n"),
    ],
)
def test_report_supports_arbitrary_key_column_names(spark, tmp_path, key, reported_as):
    def make_df(*rows):
        return spark.createDataFrame(rows).toDF(key, "status", "produto", "marca")

    before_df = make_df((1, "new", "x", "a"), (2, "new", "x", None))
    after_df = make_df(
        (1, "sent", "x", "a"), (3, "new", "x", "a"), (4, "new", "x", "b")
    )
    report_df = write_report(change_report(before_df, after_df, key), str(tmp_path))
    assert report_df.columns == [
        "section",
        "item",
        "detail",
        "expected",
        reported_as,
        "n",
    ]
    assert_rows(
        report_df.where("section NOT IN ('rows', 'brands')"),
        [
            ("keys", "added", None, None, None, 2),
            ("keys", "removed", None, None, None, 1),
            ("removed_sample", None, None, None, 2, None),
            ("nulls", "marca", None, None, None, 1),
            ("status", "new", "sent", None, None, 1),
            ("brand_sample", "x", "b", "a", 4, None),
        ],
    )


def test_report_scans_each_input_twice_for_rows_nulls_keys_and_statuses(spark):
    scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scans.add(1)
        yield from batches

    input_df = spark.range(9, numPartitions=1).selectExpr("id", "id % 2 AS status")
    change_report(
        *(input_df.mapInArrow(count_scans, input_df.schema) for _ in range(2)), "id"
    ).collect()
    assert scans.value == 4


def test_cli_report_compares_csv_exports(spark, tmp_path):
    (tmp_path / "new").mkdir()
    (tmp_path / "old.csv").write_text(
        "Order Id,status,gone\n9,a,1\n10,a,1\n011,a,1\n12,NA,1\n"
    )
    (tmp_path / "new/a.csv").write_text('STATUS,ORDER ID\n"b\nc",11\n')
    (tmp_path / "new/b.csv").write_text("order id,Status,Note.1\n12,a,x\n1,2,3,4\n")
    paths = [str(tmp_path / name) for name in ("old.csv", "new", "out")]
    assert (
        main(
            ["report", *paths, "--format", "csv", "--key", "Order ID", "--integer-key"]
        )
        == 0
    )
    report = read_output_records(tmp_path / "out/report")
    column_changes = get_report_section(report, "columns", "item", "detail")
    assert column_changes == {("gone", "removed"), ("note.1", "added")}
    assert [row["order id"] for row in report if row["order id"]] == ["9", "10"]
    assert get_report_section(report, "status", "item", "detail", "n") == {
        ("a", "b\nc", "1")
    }
    assert get_report_section(report, "nulls", "item", "n") == {("status", "1")}
    assert len(read_output_records(tmp_path / "out/after/malformed_records")) == 1


def test_cli_accepts_date_formats_and_preserves_extra_columns(spark, tmp_path):
    line_template = (
        "1,{},10:00:00,Ana,Casa,Dom,12345678.9,1,0,,PC,Pix,Eva,1,Itu,SP,Br,{}"
    )
    cases = [
        ("25/01/2024", " a ,b,NA,d"),
        ("2024-01-25", "a,b,,d"),
        ("1.2.2024", "a,b,c,"),
    ]
    lines = [
        ",".join([*HEADER, "state", "Marca", "a.b", ""]),
        *(line_template.format(*case) for case in cases),
    ]
    (tmp_path / "x.csv").write_text("\n".join(lines))
    options = ["--keep-all", "--dates", "y-m-d", "d/m/y"]
    assert main(["clean", str(tmp_path / "x.csv"), str(tmp_path), *options]) == 0

    files = [list(csv.reader(file.open())) for file in tmp_path.glob("clean/*.csv")]
    assert all(file[0][17:] == ["", "MARCA", "A.B", "STATE"] for file in files)
    assert sorted(
        [row[1], row[6], *row[17:]] for file in files for row in file[1:]
    ) == [
        ["", "12345678.9", "", "b", "c", "a"],
        ["2024-01-25", "12345678.9", "d", "b", "", "a"],
    ]
    assert ("a.b", "1") in get_report_section(
        read_output_records(tmp_path / "report"), "nulls", "item", "n"
    )


def test_cli_runs_and_lists_jobs(spark, odd_shop, tmp_path, capsys):
    assert main(["run", "approx_key_diff", odd_shop.folder, str(tmp_path)]) == 0
    assert {path.name for path in tmp_path.iterdir()} == {
        "keys_before",
        "keys_after",
        "result",
    }
    assert main(["jobs"]) == 0
    assert "clean_sales " in capsys.readouterr().out
