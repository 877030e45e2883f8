"""End-to-end cleaning pipeline: read an export, clean it, and write the rows and a report.

The output directory contains the following CSV subdirectories, each overwritten on rerun. The
first two are published together, and only after both writes complete:

* ``clean``: the cleaned rows, with uppercase column names.
* ``report``: the change report comparing raw and cleaned rows, with a generation timestamp.
* ``delivered_files``, ``refused_files`` and ``malformed_records``: the discovered files, rejected
  files and quarantined records (CSV input only).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, struct

from ledgerwash.functions.dates import ISO_LAYOUT
from ledgerwash.functions.numbers import to_integer
from ledgerwash.operators.columns import InputError, upper_headers
from ledgerwash.operators.report import change_report
from ledgerwash.overlap import run_concurrently
from ledgerwash.plans.cleaning import Profile, clean
from ledgerwash.plans.deliveries import ingest_purchases
from ledgerwash.plans.snapshots import write_report
from ledgerwash.purchases import PRODUCT_SIMILARITY_THRESHOLD, PURCHASE_ID
from ledgerwash.scratch import resolve_output_dir, stage
from ledgerwash.sources.csv_tables import write_csv
from ledgerwash.sources.files import is_file
from ledgerwash.sources.publishing import publishing
from ledgerwash.sources.tables import (
    EXPORT,
    REEXPORT,
    repartition_small_scan,
    table_path,
)

# Leave capacity for the small name canonicalization jobs, so they don't queue behind text cleaning.
_TEXT_WORK_SHARE = 0.6


@dataclass(frozen=True)
class CleaningOutput:
    """The outputs written by a cleaning run.

    ``extras`` maps the columns of ``clean`` outside the standard schema to their header names.
    """

    clean: DataFrame
    report: DataFrame
    extras: Mapping[str, str]

    def with_extras_listed(self) -> DataFrame:
        """Return cleaned rows in a fixed schema, with extras packed into one "a=1|b=2" column."""
        key_value_pairs = (
            concat(lit(f"{header}="), column) for column, header in self.extras.items()
        )
        return self.clean.withColumn("extras", concat_ws("|", *key_value_pairs)).drop(
            *self.extras
        )


def clean_parquet_export(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    profile: Profile | str = Profile.CLASSIC,
    threshold: int = PRODUCT_SIMILARITY_THRESHOLD,
    date_layouts: Sequence[str] = (ISO_LAYOUT,),
) -> CleaningOutput:
    """Clean a Parquet export whose row order is defined by a unique ``line_id`` column.

    Fails before anything is written if the input or a required column is missing.
    """
    raw = spark.read.parquet(input_path)
    df = (
        repartition_small_scan(raw, "line_id", _TEXT_WORK_SHARE)
        if "line_id" in raw.columns
        else raw
    )
    cleaning_result = clean(df, profile, "line_id", threshold, date_layouts)
    return _write_outputs(raw, cleaning_result.clean_rows(), output_dir, extras={})


def clean_csv_export(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    profile: Profile | str = Profile.CLASSIC,
    threshold: int = PRODUCT_SIMILARITY_THRESHOLD,
    date_layouts: Sequence[str] = (ISO_LAYOUT,),
    extra_columns: Sequence[str] = (),
    keep_unknown: bool = False,
) -> CleaningOutput:
    """Clean a CSV file, or a directory of CSV files read as one export in filename order.

    Invalid files in a directory are reported and skipped; an invalid single-file input raises.
    Non-standard columns are ignored unless listed in ``extra_columns`` or ``keep_unknown`` is set.
    Retained columns are trimmed and included in the deduplication key.
    """
    ingest_result = ingest_purchases(
        spark, input_path, output_dir, extra_columns, keep_unknown
    ).staged()
    if is_file(spark, input_path) and (
        rejected_file := ingest_result.refused_files().first()
    ):
        missing_columns = rejected_file.missing_columns
        reason = (
            f"lacks required columns: {missing_columns}"
            if missing_columns
            else "is not named *.csv"
        )
        raise InputError(f"{input_path} {reason}.")
    raw = (
        ingest_result.rows()
        .withColumn(PURCHASE_ID, to_integer(col(PURCHASE_ID)))
        .withColumn("_place", struct("file_name", "record_id"))
        .drop("file_name", "record_id")
    )
    cleaning_result = clean(raw, profile, "_place", threshold, date_layouts)
    return _write_outputs(
        raw, cleaning_result.clean_rows(), output_dir, ingest_result.extras
    )


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the purchase export with the classic profile, and write the CSV and the report."""
    return _clean_table(spark, data_dir, output_dir, EXPORT, Profile.CLASSIC).clean


def clean_sales_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the purchase export with fixes for the classic profile's known issues."""
    return _clean_table(spark, data_dir, output_dir, EXPORT, Profile.CORRECTED).clean


def clean_sales_drifted_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the re-export, whose schema drops the time column and adds a notes column."""
    return _clean_table(spark, data_dir, output_dir, REEXPORT, Profile.CLASSIC).clean


def clean_sales_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the purchase export and return the change report."""
    return _clean_table(
        spark, data_dir, output_dir, EXPORT, Profile.CLASSIC
    ).report.drop("expected")


def _clean_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    profile: Profile,
) -> CleaningOutput:
    output_dir = resolve_output_dir(spark, output_dir)
    return clean_parquet_export(spark, table_path(data_dir, table), output_dir, profile)


def _write_outputs(
    raw: DataFrame, cleaned_df: DataFrame, output_dir: str, extras: Mapping[str, str]
) -> CleaningOutput:
    spark, cleaned_df = raw.sparkSession, stage(cleaned_df)
    renamed_df = cleaned_df.toDF(
        *(extras.get(name, name) for name in cleaned_df.columns)
    )
    with publishing(spark, f"{output_dir}/clean", f"{output_dir}/report") as (
        clean_path,
        report_path,
    ):
        _, report_df = run_concurrently(
            spark,
            lambda: write_csv(upper_headers(renamed_df), clean_path),
            lambda: write_report(
                change_report(raw, cleaned_df, PURCHASE_ID, labels=extras), report_path
            ),
        )
    return CleaningOutput(cleaned_df, report_df, extras)
