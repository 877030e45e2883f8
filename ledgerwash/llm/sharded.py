"""Parquet directories bucketed by one column and sorted within each bucket (shard).

Spark reads each bucket in one task, and joins and groups on that column without a shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerwash.sources.files import resolve_path


@dataclass(frozen=True)
class Sharding:
    """The layout of a bucketed Parquet directory. ``schema`` is a DDL string."""

    schema: str
    shards: int
    shard_by: str
    sort_by: str

    def write(self, rows: DataFrame, folder: str, **options: object) -> None:
        """Write bucketed Parquet. ``rows`` should already be partitioned to match the buckets."""
        spark = rows.sparkSession
        writer = rows.write.bucketBy(self.shards, self.shard_by).sortBy(self.sort_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        with _temp_table_name(spark) as table:
            location = resolve_path(spark, folder)[1].toString()
            writer.saveAsTable(
                table, "parquet", path=location, compression="zstd", **options
            )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read a directory created by ``write`` as a bucketed table."""
        location = (
            resolve_path(spark, folder)[1]
            .toString()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({self.schema}) USING parquet "
                "OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({self.shard_by}) SORTED BY ({self.sort_by}) "
                f"INTO {self.shards} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Bucketing requires a catalog entry."""
    table = f"sharded_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
