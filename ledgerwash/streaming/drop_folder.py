"""Incremental ingestion of CSV files from a drop folder.

The stream reads a file manifest rather than the folder itself, so previously ingested files add no
overhead while the stream is idle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from ledgerwash.functions.dates import parse_date
from ledgerwash.functions.numbers import parse_money
from ledgerwash.purchases import COLUMNS, PURCHASE_ID, REQUIRED_COLUMNS
from ledgerwash.scratch import resolve_output_dir
from ledgerwash.sources.batches import AppendTable
from ledgerwash.sources.csv_delivery import parse_delivery
from ledgerwash.sources.csv_files import read_lines
from ledgerwash.sources.csv_records import assemble_records
from ledgerwash.sources.listing import FileManifest, FileTree, materialize_file_list
from ledgerwash.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    create_file_stream_reader,
    run_stream,
)

_SCHEMAS = {
    "raw": ", ".join(
        ["file_name string, record_id bigint", *(f"{c} string" for c in COLUMNS)]
    ),
    "refused_files": "file_name string, verdict string, missing_columns string",
    "malformed_records": "file_name string, record_id bigint, raw_text string, part_of bigint",
    "control_totals": (
        "file_name string, loaded bigint, purchases bigint, priced bigint, price_sum double, "
        "first_date date, last_date date"
    ),
}


def ingest_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    rescan: bool = False,
) -> DataFrame:
    """Append each new file's rows to the raw table once, and return control totals per file.

    Rejected files and malformed records go to separate tables and never fail the job. Files must
    arrive atomically, for example by being moved into the folder. Only modified folders are listed
    again, unless ``rescan`` forces a full listing.
    """
    file_tree = FileTree(spark, folder)
    output_dir = resolve_output_dir(spark, output_dir)
    raw_table, rejected_table, malformed_table, totals_table = (
        AppendTable(spark, f"{output_dir}/{name}", schema)
        for name, schema in _SCHEMAS.items()
    )
    manifest = FileManifest(file_tree, f"{output_dir}/manifest")

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        records = assemble_records(
            read_lines(file_tree, materialize_file_list(files_df))
        )
        delivery = parse_delivery(records, COLUMNS, REQUIRED_COLUMNS)
        raw_table.write(delivery.rows(), batch_id)
        rejected_table.write(delivery.refused_files(), batch_id)
        malformed_table.write(delivery.malformed_records(), batch_id)
        totals_table.write(compute_control_totals(raw_table.read([batch_id])), batch_id)

    new_files_df = manifest.files(create_file_stream_reader(spark))
    run_stream(
        new_files_df,
        ingest_batch,
        output_dir,
        pace,
        lambda: manifest.refresh(pace.batch_bytes, rescan),
    )
    return totals_table.read()


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Aggregate the loaded rows per file for reconciliation against the sender's totals."""
    return (
        df.withColumns(
            {"price": parse_money(col("valor")), "day": parse_date(col("data"))}
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("loaded"),
            count_distinct(PURCHASE_ID).alias("purchases"),
            count("price").alias("priced"),
            coalesce(F.sum("price"), lit(0.0)).alias("price_sum"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
