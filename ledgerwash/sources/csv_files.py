"""Read a delivery's files as plain text lines, so that Spark can split them across tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from ledgerwash.operators.columns import InputError
from ledgerwash.scratch import Stored
from ledgerwash.sources.listing import FileTree

EXTENSION = ".csv"


def is_uncommitted(file_name: Column) -> Column:
    """Check whether a file is in a Spark temporary folder or a ``publishing`` versions folder."""
    return file_name.rlike(r"(?:\A|/)(?:_temporary|\.[^/]*\.versions)/")


def find_files(spark: SparkSession, path: str) -> tuple[FileTree, Stored]:
    """Return the tree for a file, folder or glob pattern, and all its files, even hidden ones."""
    tree = FileTree(spark, path)
    files = tree.walk().files
    if tree.pattern and not files.rows:
        raise InputError(f"{path} matches no file.")
    return tree, files


def read_lines(tree: FileTree, files: Stored) -> DataFrame:
    """Read the listed files as (file_name, split, text), where split is the input split's offset.

    Files that are empty, uncommitted or not named *.csv aren't opened; each yields one empty line.
    """
    file_name = col("file_name")
    has_records = (
        file_name.endswith(EXTENSION) & (col("size") > 0) & ~is_uncommitted(file_name)
    )
    lines_df = tree.storage.lines(files.where(has_records))
    skipped_df = files.frame.where(~has_records).selectExpr("file_name", "0L", "''")
    return lines_df.withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    ).union(skipped_df)
