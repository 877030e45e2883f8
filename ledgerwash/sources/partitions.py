"""All-or-nothing overwrite of selected table partitions, such as individual months.

Each run is a *change*, stored as a directory in the hidden ``out/.sales.changes`` for the table
``out/sales``. It has one subdirectory per written partition, which holds the ``new`` files before
the swap and the ``old`` files after it. The layout therefore records the change's progress, and it
can be rolled back from any point.

A change is named "open" while partitions are being swapped and is numbered on commit. A change left
open has failed and is rolled back. The table remains a plain partitioned directory, other
partitions are never touched, and replaced data is never deleted.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerwash.sources.files import (
    UniqueFolder,
    exists,
    is_file,
    resolve_path,
    list_names,
    rename,
)


class PartitionedOutput:
    """A table partitioned by one column, with its change history. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._file_system, self._location = resolve_path(spark, folder)
        self._folder, parent = (
            self._location.toString(),
            self._location.getParent().toString(),
        )
        self._changes = f"{parent}/.{self._location.getName()}.changes"
        self._open = f"{self._changes}/open"

    def changes(self) -> list[int]:
        """Return the numbers of the committed changes still in effect, oldest first."""
        return sorted(
            map(int, filter(str.isdigit, list_names(self._spark, self._changes)))
        )

    def replace(self, rows: DataFrame, partition_col: str) -> None:
        """Write ``rows`` as Parquet, overwriting only the partitions they belong to."""
        self.recover()
        prefixes = (".", "_", f"{partition_col}=")
        has_unexpected = any(
            not name.startswith(prefixes)
            for name in list_names(self._spark, self._folder)
        )
        if has_unexpected or is_file(self._spark, self._folder):
            raise FileExistsError(
                f"{self._folder} is not a table partitioned by {partition_col}."
            )
        self._file_system.mkdirs(self._location)
        if not self._open_change(rows, partition_col):
            return
        try:
            for live_path, staged_path, backup_path in self._places():
                if exists(self._spark, live_path):
                    rename(self._spark, live_path, backup_path)
                rename(self._spark, staged_path, live_path)
            rename(
                self._spark,
                self._open,
                f"{self._changes}/{max(self.changes(), default=0) + 1}",
            )
        finally:
            self.recover()

    def can_roll_back(self) -> bool:
        """Return whether there is a change to roll back."""
        return bool(self.changes()) or exists(self._spark, self._open)

    def roll_back(self) -> None:
        """Roll back the latest change, committed or not, removing any partitions it added."""
        if not exists(self._spark, self._open):
            rename(self._spark, f"{self._changes}/{self.changes()[-1]}", self._open)
        self.recover()

    def recover(self) -> None:
        """Roll back the open change left by an interrupted run, if any."""
        if not exists(self._spark, self._open):
            return
        for live_path, staged_path, backup_path in self._places():
            if not exists(self._spark, staged_path):
                rename(self._spark, live_path, staged_path)
            if exists(self._spark, backup_path):
                rename(self._spark, backup_path, live_path)
        rename(self._spark, self._open, f"{self._changes}/undone-{uuid4().hex}")

    def _open_change(self, rows: DataFrame, partition_col: str) -> bool:
        """Stage the rows and open a change with one rename. Return False if there are no rows."""
        staging_dir = UniqueFolder(self._spark, self._changes, "draft")
        data_dir = f"{staging_dir.path}/rows"
        change_dir = f"{staging_dir.path}/change"
        try:
            rows.write.partitionBy(partition_col).parquet(data_dir)
            partitions = [
                name for name in list_names(self._spark, data_dir) if "=" in name
            ]
            for name in partitions:
                self._file_system.mkdirs(
                    resolve_path(self._spark, f"{change_dir}/{name}")[1]
                )
                rename(self._spark, f"{data_dir}/{name}", f"{change_dir}/{name}/new")
            if partitions:
                rename(self._spark, change_dir, self._open)
            return bool(partitions)
        finally:
            staging_dir.remove()

    def _places(self) -> list[tuple[str, str, str]]:
        """Return the (live, staged, backup) paths of each partition in the open change."""
        return [
            (
                f"{self._folder}/{name}",
                f"{self._open}/{name}/new",
                f"{self._open}/{name}/old",
            )
            for name in list_names(self._spark, self._open)
        ]
