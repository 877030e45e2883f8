"""Overwrite output directories so that a failed run leaves the previous output intact.

A run stages its data in a hidden versions directory next to the output: ``out/.clean.versions`` for
``out/clean``. Once all staged writes are complete, the current output is archived as the latest
numbered version and the staged data replaces it. The output remains a plain directory that any tool
can read. Previous versions are never deleted; expire them like any other files.

The swap takes two renames, which are instant on local disks, HDFS and other hierarchical stores.
A flat object store copies instead, so its readers should wait until the job has finished.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerwash.sources.files import (
    UniqueFolder,
    exists,
    is_file,
    resolve_path,
    glob_status,
    list_names,
    rename,
)


class StagingPath(str):
    """The path of a staged output. Publishing to it writes directly, without staging again."""


class Output:
    """An output directory and its previous versions. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._file_system, location = resolve_path(spark, folder)
        self._folder = location.toString()
        self._versions = (
            f"{location.getParent().toString()}/.{location.getName()}.versions"
        )

    def earlier_versions(self) -> list[str]:
        """Return the paths of the previous versions, oldest first."""
        versions = sorted(map(int, filter(str.isdigit, self._version_names())))
        return [f"{self._versions}/{version}" for version in versions]

    def readable(self) -> str:
        """Return the output path, or its archived path if a run crashed between the two renames."""
        if exists(self._spark, self._folder) or all(
            map(str.isdigit, self._version_names())
        ):
            return self._folder
        return (self.earlier_versions() or [self._folder])[-1]

    def install(self, source_path: str) -> None:
        """Promote staged data or a previous version to the output, archiving the current one."""
        with self.installing(source_path):
            pass

    @contextmanager
    def installing(self, source_path: str) -> Iterator[None]:
        """Like ``install``, but roll back if the block raises."""
        renames = [(source_path, self._folder)]
        if exists(self._spark, self._folder):
            versions = map(int, filter(str.isdigit, self._version_names()))
            renames.insert(
                0, (self._folder, f"{self._versions}/{max(versions, default=0) + 1}")
            )
        with ExitStack() as rollback:
            for src, dst in renames:
                self._rename(src, dst)
                rollback.callback(self._rename, dst, src)
            yield
            rollback.pop_all()

    def can_roll_back(self) -> bool:
        """Return whether a previous version exists."""
        return bool(self.earlier_versions())

    def roll_back(self) -> None:
        """Swap the current output with the previous version."""
        self.install(self.earlier_versions()[-1])

    @contextmanager
    def draft(self) -> Iterator[StagingPath]:
        """Yield a staging path. Data that has not been installed is deleted on exit."""
        if (readable_path := self.readable()) != self._folder:
            self.install(readable_path)
        visible, part_files = (
            glob_status(self._spark, f"{self._folder}/{glob}")
            for glob in ("[^_.]*", "part-*")
        )
        if len(visible) > len(part_files) or is_file(self._spark, self._folder):
            raise FileExistsError(
                f"{self._folder} holds something other than an earlier output."
            )
        is_first_run = not exists(self._spark, self._versions)
        staging_dir = UniqueFolder(self._spark, self._versions, "draft")
        try:
            yield StagingPath(f"{staging_dir.path}/rows")
        finally:
            staging_dir.remove()
            if is_first_run and not self._version_names():
                self._file_system.delete(
                    resolve_path(self._spark, self._versions)[1], False
                )

    def _version_names(self) -> list[str]:
        return list_names(self._spark, self._versions)

    def _rename(self, src: str, dst: str) -> None:
        rename(self._spark, src, dst)


@contextmanager
def publishing(spark: SparkSession, *folders: str) -> Iterator[list[StagingPath]]:
    """Yield a staging path for each directory, and install them all if the block succeeds.

    If an install fails, the preceding ones are rolled back.
    """
    outputs = {
        folder: Output(spark, folder)
        for folder in folders
        if not isinstance(folder, StagingPath)
    }
    with ExitStack() as stack:
        staged = {
            folder: stack.enter_context(output.draft())
            for folder, output in outputs.items()
        }
        yield [staged.get(folder, folder) for folder in folders]
        with ExitStack() as install_stack:
            for folder, output in outputs.items():
                install_stack.enter_context(output.installing(staged[folder]))


def publish(rows: DataFrame, folder: str, file_format: str, **options: object) -> None:
    """Write ``rows`` to ``folder``, refusing to overwrite anything but a previous output."""
    with publishing(rows.sparkSession, folder) as (staging_path,):
        with_success_marker(rows.write).save(staging_path, file_format, **options)


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to create a ``_SUCCESS`` marker, regardless of the cluster default."""
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
