"""Storage backends for listing and reading files: PyArrow on the executors, or a Hadoop fallback.

PyArrow file systems work inside tasks, so any number of files can be listed and read without
collecting their names. They support local and mounted paths, hdfs, s3, gs and abfs. Paths that only
Hadoop can open, such as s3a or viewfs, are listed on the driver and read by Spark.

Directory names are relative to the root and have a trailing slash; the root's name is empty.
"""

import io
import math
import os
import re
import time
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_replace,
    replace,
    sequence,
    substring_index,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerwash.operators.columns import union_all
from ledgerwash.scratch import Stored
from ledgerwash.sources.files import resolve_path

# Entry kinds: the first two describe a directory's children, the last two the directory itself.
FILE = "file"
SUBFOLDER = "subfolder"
LISTED = "listed"
UNCHANGED = "unchanged"
_ENTRY = pa.schema(
    dict(name=pa.string(), kind=pa.string(), size=pa.int64(), stamp=pa.int64())
)

# File systems that update a directory's mtime whenever an entry is added to it.
_TIMESTAMPED_FILESYSTEMS = ("local", "hdfs")
# Worst-case mtime resolution for timestamps with and without fractional seconds.
_FINE_TICK_SECONDS, _COARSE_TICK_SECONDS = 0.02, 2
# Hadoop writes checksum files next to local files and omits them from its listings.
_CHECKSUM_FILE_PATTERN = re.compile(r"\..*\.crc")

_LISTING_BATCH_SIZE = 10_000
_READ_CHUNK_BYTES = 4 * 2**20
# Estimated cost of opening a file, expressed in bytes read.
_OPENING_BYTES = 16 * 2**10

# Spark's readers skip a path if any component starts with an underscore or a dot.
_HIDDEN_PATH_PATTERN = re.compile(r"(?:[^/]*+/)*?[_.]")
_GLOB_SYNTAX = re.compile(r"[*?\[\]{}\\]")


@dataclass(frozen=True)
class ArrowStorage:
    """A storage backend that lists and reads files on the executors using PyArrow."""

    file_system: fs.FileSystem
    top: str

    def describe(self) -> tuple[bool, int | None]:
        """Return whether the root path exists, and its size if it is a file."""
        info = self.file_system.get_file_info(self.top or "/")
        return info.type != fs.FileType.NotFound, info.size if info.is_file else None

    def entries(self, dirs_df: DataFrame) -> DataFrame:
        """Check directories (name, stamp) and list those whose mtime has changed or is unknown.

        Returns name, kind, size and stamp. Directories that no longer exist produce no rows.
        """

        def list_dirs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (
                entry for batch in batches for entry in self._visit(batch.to_pylist())
            )
            for chunk in batched(entries, _LISTING_BATCH_SIZE):
                yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY)

        return dirs_df.mapInArrow(list_dirs, from_arrow_schema(_ENTRY))

    def lines(self, files: Stored) -> DataFrame:
        """Read files (file_name, size) in even splits, using the ``bytes`` metric as total size.

        Returns (file_name, split, text), with the lines of each split contiguous and in order.
        """
        spark = files.frame.sparkSession
        total_bytes = (files.metrics["bytes"] or 0) + files.rows * _OPENING_BYTES
        bytes_per_core = max(
            total_bytes // spark.sparkContext.defaultParallelism + 1, _READ_CHUNK_BYTES
        )
        split_bytes = min(
            bytes_per_core,
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        offsets = sequence(lit(0), col("size") - 1, lit(split_bytes))

        def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch.to_pylist()):
                for block in self._blocks(
                    split["file_name"], split["split"], split_bytes
                ):
                    lines = pc.split_pattern(
                        pa.array([block], pa.binary()), b"\n"
                    ).values
                    metadata = {
                        name: pa.repeat(value, len(lines))
                        for name, value in split.items()
                    }
                    yield pa.record_batch({**metadata, "text": lines})

        return (
            files.frame.select("file_name", explode(offsets).alias("split"))
            .repartition(max(1, math.ceil(total_bytes / split_bytes)))
            .mapInArrow(read_splits, "file_name string, split bigint, text binary")
        )

    def _visit(self, dir_rows: list[dict]) -> Iterator[tuple]:
        infos = self.file_system.get_file_info(
            [f"{self.top}/{row['name']}" for row in dir_rows]
        )
        tracks_mtime = self.file_system.type_name in _TIMESTAMPED_FILESYSTEMS
        read_at = time.monotonic()
        for row, info in zip(dir_rows, infos):
            mtime = info.mtime_ns if tracks_mtime else None
            if info.type != fs.FileType.Directory:
                continue
            if mtime and mtime == row["stamp"]:
                yield row["name"], UNCHANGED, None, mtime
                continue
            if mtime:
                # A file added within the same clock tick doesn't change the mtime. Wait for the
                # tick to end so that the listing includes it; any later file updates the mtime.
                resolution = (
                    _FINE_TICK_SECONDS if mtime % 10**9 else _COARSE_TICK_SECONDS
                )
                time.sleep(max(0.0, read_at + resolution - time.monotonic()))
            yield row["name"], LISTED, None, mtime
            for name, size in self._contents(info.path):
                yield _make_listing_entry(row["name"] + name, size)

    def _contents(self, path: str) -> Iterator[tuple[str, int | None]]:
        """Yield the name and size of each directory entry. The size of a subdirectory is None."""
        if self.file_system.type_name != "local":
            entries = self.file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            yield from (
                (info.base_name, info.size if info.is_file else None)
                for info in entries
            )
            return
        # Unlike PyArrow, scandir doesn't load the whole listing. Entries may be deleted mid-scan.
        with os.scandir(path) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    if entry.is_dir():
                        yield entry.name, None
                    elif entry.is_file() and not _CHECKSUM_FILE_PATTERN.fullmatch(
                        entry.name
                    ):
                        yield entry.name, entry.stat().st_size

    def _blocks(self, name: str, start: int, length: int) -> Iterator[bytes]:
        """Yield the lines that start in a split, as newline-delimited blocks of a few megabytes."""
        with io.BufferedReader(
            self.file_system.open_input_file(f"{self.top}/{name}")
        ) as file:
            if start:
                file.seek(start - 1)
                file.readline(length + 1)
            while (pos := file.tell()) < start + length:
                block = (
                    file.read(min(start + length - pos, _READ_CHUNK_BYTES) - 1)
                    + file.readline()
                )
                if not block:
                    return
                yield block.removeprefix(b"" if pos else BOM_UTF8).removesuffix(b"\n")


@dataclass(frozen=True)
class HadoopStorage:
    """A backend for Hadoop-only paths, with the ``ArrowStorage`` interface but no mtimes."""

    spark: SparkSession
    top: str

    def describe(self) -> tuple[bool, int | None]:
        """Return whether the root path exists, and its size if it is a file."""
        file_system, location = resolve_path(self.spark, self.top)
        status = file_system.exists(location) and file_system.getFileStatus(location)
        return bool(status), status.getLen() if status and status.isFile() else None

    def entries(self, dirs_df: DataFrame) -> DataFrame:
        """List all the given directories on the driver."""
        entries = [
            entry for row in dirs_df.toLocalIterator() for entry in self._list(row.name)
        ]
        return self.spark.createDataFrame(entries, from_arrow_schema(_ENTRY))

    def lines(self, files: Stored) -> DataFrame:
        """Read and split the files with Spark's text reader."""
        names = [file.file_name for file in files.frame.toLocalIterator()]
        hidden = list(filter(_HIDDEN_PATH_PATTERN.match, names))
        visible = (
            f"{self.top}/{name}"
            for name in names
            if not _HIDDEN_PATH_PATTERN.match(name)
        )
        paths = [_GLOB_SYNTAX.sub(r"\\\g<0>", path) for path in visible]
        depth = resolve_path(self.spark, self.top)[1].depth()
        root_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]*+){{{depth}}}/"
        relative_path = regexp_replace("_metadata.file_path", root_pattern, "")
        # Paths are percent-encoded, but a plus sign must not be decoded as a space.
        name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
        scans = [(self.spark.read.text(paths, lineSep="\n"), name)]
        if hidden:
            file_index = substring_index("_metadata.file_path", "/", -1).cast("int")
            scans.append((self._by_number(hidden), lit(hidden)[file_index]))
        line_dfs = (
            df.select(name, "_metadata.file_block_start", "value") for df, name in scans
        )
        return union_all(df.toDF("file_name", "split", "text") for df in line_dfs)

    def _list(self, dir_name: str) -> Iterator[tuple]:
        file_system, location = resolve_path(self.spark, f"{self.top}/{dir_name}")
        if file_system.isDirectory(location):
            yield dir_name, LISTED, None, None
            for status in file_system.listStatus(location):
                size = None if status.isDirectory() else status.getLen()
                yield _make_listing_entry(dir_name + status.getPath().getName(), size)

    def _by_number(self, hidden: list[str]) -> DataFrame:
        """Read hidden files through a ViewFs mount table that aliases each one to its index."""
        table = f"delivery{uuid4().hex}"
        uris = (
            resolve_path(self.spark, f"{self.top}/{name}")[1].toUri().toString()
            for name in hidden
        )
        links = {
            f"fs.viewfs.mounttable.{table}.link./{n}": uri for n, uri in enumerate(uris)
        }
        reader = self.spark.read.options(
            **links, **{"fs.viewfs.impl.disable.cache": True}
        )
        return reader.text(
            [f"viewfs://{table}/{n}" for n in range(len(hidden))], lineSep="\n"
        )


def open_storage(
    spark: SparkSession, scheme: str, host: str, path: str
) -> ArrowStorage | HadoopStorage:
    """Return the storage backend for a path, preferring PyArrow and falling back to Hadoop."""
    if scheme == "file":
        return ArrowStorage(fs.LocalFileSystem(), path)
    try:
        storage = ArrowStorage(
            *fs.FileSystem.from_uri(f"{scheme}://{host}{quote(path)}")
        )
        storage.describe()
    except (OSError, pa.ArrowException):
        return HadoopStorage(spark, f"{scheme}://{host}{path or '/'}")
    return storage


def _make_listing_entry(name: str, size: int | None) -> tuple:
    return (
        (f"{name}/", SUBFOLDER, None, None)
        if size is None
        else (name, FILE, size, None)
    )
