"""Read and write the shop's Parquet tables, each a ``<name>.parquet`` file or directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from ledgerwash.functions.numbers import finite
from ledgerwash.operators.columns import apply_to
from ledgerwash.purchases import AMOUNTS
from ledgerwash.sources.publishing import publish

EXPORT = "purchase_export"
REEXPORT = "purchase_reexport"
MARKETPLACE = "marketplace_lines"
FEED = "purchase_feed"
CSV_RECORDS = "csv_records"
NAME_PAIRS = "name_pairs"
POSTAL_RANGES = "postal_ranges"
SYNONYM_RULES = "value_synonyms"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table exactly as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet, replacing any previous output, and return the written table."""
    publish(rows, folder, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase export, partitioned across all cores for heavy text processing."""
    return repartition_small_scan(read_table(spark, data_dir, EXPORT), "line_id")


def read_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the original export and the later re-export."""
    return read_table(spark, data_dir, EXPORT), read_table(spark, data_dir, REEXPORT)


def read_marketplace(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the typed marketplace lines, selecting entry_id and ``columns`` (all by default).

    Amounts that are NaN or infinite become null.
    """
    lines = read_table(spark, data_dir, MARKETPLACE)
    return apply_to(
        lines.select("entry_id", *columns) if columns else lines, finite, AMOUNTS
    )


def repartition_small_scan(
    df: DataFrame, id_col: str, core_fraction: float = 1.0
) -> DataFrame:
    """Repartition a file scan that is too small to use every core.

    A scan with many files or splits is returned unchanged, so large inputs are never shuffled. A
    ``core_fraction`` below 1 leaves the remaining cores free for concurrent steps.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) * 2 > num_cores or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(math.ceil(core_fraction * num_cores), id_col)
