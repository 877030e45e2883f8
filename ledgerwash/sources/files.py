"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work with any location that Spark can read.
"""

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a single file rather than a folder or a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(status.getPath().getName() for status in statuses)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, which must not exist: Hadoop would nest it in an existing folder."""
    file_system, target = resolve_path(spark, dst)
    if file_system.exists(target) or not file_system.rename(
        resolve_path(spark, src)[1], target
    ):
        raise OSError(f"Could not rename {src} to {dst}.")


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of folders that match a glob pattern and have a ``_SUCCESS`` marker."""
    markers = glob_status(spark, f"{pattern}/_SUCCESS")
    return [marker.getPath().getParent().getName() for marker in markers]


def glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    """Return the Hadoop ``FileStatus`` of each path that matches a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


class ManagedFolder:
    """A folder that the current run created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = resolve_path(spark, path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class UniqueFolder(ManagedFolder):
    """A new, uniquely named folder in ``parent``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._file_system.mkdirs(self._location)


class TemporaryFolder(UniqueFolder):
    """A new folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "staged")
        self._file_system.deleteOnExit(self._location)
