"""Jobs that validate and ingest delivered CSV files and write CSV output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwash.operators.columns import InputError, upper_headers
from ledgerwash.overlap import run_concurrently
from ledgerwash.purchases import COLUMNS, REQUIRED_COLUMNS
from ledgerwash.scratch import resolve_output_dir
from ledgerwash.sources.csv_delivery import Delivery, parse_delivery, read_delivery
from ledgerwash.sources.csv_records import mark_headers
from ledgerwash.sources.csv_tables import read_csv, write_csv
from ledgerwash.sources.tables import (
    CSV_RECORDS,
    REEXPORT,
    read_table,
    repartition_small_scan,
)


def ingest_purchases(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    extra_columns: Sequence[str] = (),
    keep_unknown: bool = False,
) -> Delivery:
    """Read delivered purchase files and write the ingest audit under ``output_dir``."""
    columns = [*COLUMNS, *extra_columns]
    delivery = read_delivery(
        spark, input_path, columns, REQUIRED_COLUMNS, keep_unknown=keep_unknown
    )
    write_ingest_audit(delivery, output_dir)
    return delivery


def ingest_table(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Read any CSV file or folder, keeping all header columns and lowercasing their names."""
    delivery = read_delivery(
        spark, input_path, (), (), keep_unknown=True, ignore_case=True
    )
    if not delivery.extras:
        raise InputError(f"{input_path} holds no *.csv file with a header.")
    staged = delivery.staged()
    write_ingest_audit(staged, output_dir)
    return staged.rows().select(*staged.extras).toDF(*staged.extras.values())


def write_ingest_audit(delivery: Delivery, output_dir: str) -> None:
    """Write a delivery's manifest, rejected files and malformed records under ``output_dir``."""
    run_concurrently(
        delivery.files.sparkSession,
        lambda: write_csv(delivery.manifest, f"{output_dir}/delivered_files"),
        lambda: write_csv(delivery.refused_files(), f"{output_dir}/refused_files"),
        lambda: write_csv(
            delivery.malformed_records(), f"{output_dir}/malformed_records"
        ),
    )


def scan_folder(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Read a folder of purchase files into one DataFrame of strings, with each row's file name."""
    delivery = ingest_purchases(
        spark, input_path, resolve_output_dir(spark, output_dir)
    )
    return delivery.rows().drop("record_id")


def validate_folder(spark: SparkSession, input_path: str) -> DataFrame:
    """Validate the purchase files in a folder without ingesting them."""
    return read_delivery(spark, input_path, COLUMNS, REQUIRED_COLUMNS).validation()


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the name, required columns and records of each file in the CSV records table."""
    records_df = repartition_small_scan(
        read_table(spark, data_dir, CSV_RECORDS), "record_id"
    )
    return parse_delivery(
        mark_headers(records_df), COLUMNS, REQUIRED_COLUMNS
    ).validation()


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the re-export as CSV, including notes with special characters, and read it back."""
    lines = repartition_small_scan(read_table(spark, data_dir, REEXPORT), "line_id")
    csv_dir = f"{resolve_output_dir(spark, output_dir)}/csv"
    write_csv(upper_headers(lines), csv_dir)
    return read_csv(spark, csv_dir, lines.schema)
