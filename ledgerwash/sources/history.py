"""Persisted summaries of named snapshots, so repeated comparisons scan each snapshot only once."""

import json
from dataclasses import asdict
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerwash.operators.columns import InputError
from ledgerwash.operators.report import compare_summaries
from ledgerwash.operators.summaries import ColumnRoles, Summary, merge, summarize
from ledgerwash.overlap import run_concurrently
from ledgerwash.sources.files import glob_status
from ledgerwash.sources.publishing import publishing

WHOLE_SNAPSHOT = "whole"

_SNAPSHOT, _PART = "snapshot-", "rows-"


class SnapshotHistory:
    """A store of snapshot summaries in ``folder``. Existing summaries are reused.

    A snapshot may arrive in named parts, such as one per branch or per day. Each part's summary
    is published atomically and is immutable.
    """

    def __init__(self, spark: SparkSession, folder: str, roles: ColumnRoles) -> None:
        self._spark = spark
        self._folder = folder
        self._roles = roles

    def snapshots(self) -> list[str]:
        """Return the sorted names of the snapshots that have at least one part."""
        statuses = glob_status(self._spark, f"{self._folder}/{_SNAPSHOT}*/{_PART}*")
        dir_names = {status.getPath().getParent().getName() for status in statuses}
        return sorted(unquote(name.removeprefix(_SNAPSHOT)) for name in dir_names)

    def parts(self, snapshot: str) -> list[str]:
        """Return the names of a snapshot's parts."""
        statuses = glob_status(self._spark, self._path(snapshot, "") + "*")
        return [
            unquote(status.getPath().getName().removeprefix(_PART))
            for status in statuses
        ]

    def add(self, snapshot: str, df: DataFrame, part: str = WHOLE_SNAPSHOT) -> None:
        """Summarise a snapshot or one of its parts. Do nothing if the part is already stored."""
        stored_parts = self.parts(snapshot)
        if part in stored_parts:
            return
        summary = summarize(df, self._roles).compacted()
        # Validate before writing: merge raises if this part is incompatible with the others.
        merge(
            [
                summary,
                *(
                    self._read(self._path(snapshot, other))
                    for other in stored_parts[:1]
                ),
            ]
        )
        schemas = {
            name: table.schema.jsonValue() for name, table in summary.tables.items()
        }
        metadata = {
            "roles": asdict(summary.roles),
            "columns": summary.columns,
            "schemas": schemas,
        }
        totals_df = summary.tables["totals"].withColumn(
            "about", lit(json.dumps(metadata))
        )
        tables = {**summary.tables, "totals": totals_df}
        with publishing(self._spark, self._path(snapshot, part)) as (staging,):
            writes = (
                partial(tables[name].write.parquet, f"{staging}/{name}")
                for name in tables
            )
            run_concurrently(self._spark, *writes)

    def summary(self, snapshot: str) -> Summary:
        """Return the merged summary of all parts of a snapshot."""
        paths = [self._path(snapshot, part) for part in self.parts(snapshot)]
        if not paths:
            raise InputError(f"{self._folder} holds no snapshot named {snapshot}.")
        return self._read(*paths)

    def report(self, before: str, after: str) -> DataFrame:
        """Build the change report for two snapshots using only their summaries."""
        return compare_summaries(self.summary(before), self.summary(after))

    def _read(self, *paths: str) -> Summary:
        """Merge parts by reading them together. Their compatibility was validated on write."""
        metadata_df = self._spark.read.schema("about string").parquet(
            f"{paths[0]}/totals"
        )
        metadata = json.loads(metadata_df.first().about)

        def read_table(name: str) -> DataFrame:
            reader = self._spark.read.schema(
                StructType.fromJson(metadata["schemas"][name])
            )
            return reader.parquet(*(f"{path}/{name}" for path in paths))

        tables = {name: read_table(name) for name in metadata["schemas"]}
        return Summary(ColumnRoles(**metadata["roles"]), metadata["columns"], tables)

    def _path(self, snapshot: str, part: str) -> str:
        return (
            f"{self._folder}/{_SNAPSHOT}{quote(snapshot, '')}/{_PART}{quote(part, '')}"
        )
