"""List the files under a path as a DataFrame and maintain an incremental manifest of them.

Directories are traversed breadth-first, with one job per level. The manifest stores each
directory's modification time (``stamp``), so a refresh lists only the directories that changed.
"""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, count_if, get, lit, split
from pyspark.sql.streaming import DataStreamReader

from ledgerwash.operators.columns import InputError, create_label_rows, union_all
from ledgerwash.operators.ordering import with_running_total
from ledgerwash.scratch import Stored, materialize
from ledgerwash.settings import SHUFFLE_PARTITIONS
from ledgerwash.sources.batches import AppendTable
from ledgerwash.sources.files import UniqueFolder, resolve_path
from ledgerwash.sources.storage import FILE, LISTED, SUBFOLDER, UNCHANGED, open_storage

_FILE_SCHEMA = "file_name string, size bigint"
_GLOB_CHARACTER = re.compile(r"[*?\[{]")


@dataclass(frozen=True)
class Listing:
    """The result of a directory walk.

    ``files`` has the file_name and size of the files in the ``listed`` directories, with a
    ``bytes`` metric. ``folders`` has the name and stamp of every directory, listed or skipped.
    """

    files: Stored
    folders: DataFrame
    listed: int


class FileTree:
    """The files at a path, which may be a file, a directory or a glob pattern.

    File names are relative to the path's deepest directory before any glob syntax. Raises
    ``InputError`` if that directory doesn't exist.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        uri = spark._jvm.org.apache.hadoop.fs.Path(path).toUri()
        uri = uri if uri.getScheme() else resolve_path(spark, path)[1].toUri()
        storage_args = (spark, uri.getScheme(), uri.getAuthority() or "")
        parts = uri.getPath().split("/")
        base_parts = list(
            takewhile(lambda part: not _GLOB_CHARACTER.search(part), parts)
        )
        self.pattern = "/".join(parts[len(base_parts) :])
        self.storage = open_storage(*storage_args, "/".join(base_parts))
        exists, size = self.storage.describe()
        if not exists:
            raise InputError(f"{path} does not exist.")
        self._only_file = None
        if size is not None and not self.pattern:
            self.storage = open_storage(*storage_args, "/".join(base_parts[:-1]))
            self._only_file = (base_parts[-1], size)

    def walk(self, known_dirs: Stored | None = None) -> Listing:
        """List directories recursively, skipping those whose mtime matches ``known_dirs``."""
        null_mtime = lit(None).cast("bigint")
        root = create_label_rows(self.spark, "name", [""]).withColumn(
            "stamp", null_mtime
        )
        if self._only_file:
            name, size = map(lit, self._only_file)
            return Listing(
                materialize_file_list(root.select(name, size.cast("bigint"))),
                root,
                listed=1,
            )

        kind, levels = col("kind"), []
        pending_dirs = (
            self._shared_out(known_dirs.frame, known_dirs.rows) if known_dirs else root
        )
        while True:
            entries = self.storage.entries(pending_dirs).where(self._fits_pattern())
            counts = {
                name: count_if(kind == name) for name in (FILE, SUBFOLDER, LISTED)
            }
            levels.append(level := materialize(entries, bytes=F.sum("size"), **counts))
            if not level.metrics[SUBFOLDER]:
                break
            subdirs = level.frame.where(kind == SUBFOLDER).select("name", "stamp")
            unvisited = (
                subdirs.join(known_dirs.frame, "name", "left_anti")
                if known_dirs
                else subdirs
            )
            pending_dirs = self._shared_out(unvisited, level.metrics[SUBFOLDER])

        totals = {
            name: sum(lvl.metrics[name] or 0 for lvl in levels)
            for name in level.metrics
        }
        all_entries = union_all(lvl.frame for lvl in levels)
        files = all_entries.where(kind == FILE).selectExpr("name AS file_name", "size")
        return Listing(
            Stored(files, totals[FILE], sum(lvl.size for lvl in levels), totals),
            all_entries.where(kind.isin(LISTED, UNCHANGED)).select("name", "stamp"),
            totals[LISTED],
        )

    def _shared_out(self, dirs_df: DataFrame, num_dirs: int) -> DataFrame:
        return dirs_df.repartition(
            max(1, min(num_dirs, SHUFFLE_PARTITIONS.of(self.spark)))
        )

    def _fits_pattern(self) -> Column:
        """Build a predicate for glob matches, their descendants and their possible ancestors."""
        if not self.pattern:
            return lit(True)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        parts = array_remove(split("name", "/"), "")
        is_dir = col("kind") != FILE

        def matches(depth: int, glob: str) -> Column:
            regex = hadoop.GlobPattern.compile(glob).pattern()
            return coalesce(get(parts, depth).rlike(rf"(?s)\A(?:{regex})\z"), is_dir)

        patterns = (
            pattern.split("/") for pattern in hadoop.GlobExpander.expand(self.pattern)
        )
        return reduce(
            or_,
            (
                reduce(and_, map(matches, range(len(globs)), globs))
                for globs in patterns
            ),
        )


class FileManifest:
    """A single-writer manifest of every file ever seen in a tree, stored in ``folder``.

    Files are deduplicated by name. Directory mtimes are saved only after their files are recorded,
    so an interrupted refresh is completed by the next one.
    """

    def __init__(self, tree: FileTree, folder: str) -> None:
        self._tree = tree
        self._spark = tree.spark
        self._files = f"{folder}/files"
        self._stamps = AppendTable(
            tree.spark, f"{folder}/folders", "name string, stamp bigint"
        )
        file_system, location = resolve_path(tree.spark, self._files)
        file_system.mkdirs(location)

    def files(self, reader: DataStreamReader | None = None) -> DataFrame:
        """Read the recorded (file_name, size) rows. A stream reader gets one chunk per trigger."""
        reader = reader.option("maxFilesPerTrigger", 1) if reader else self._spark.read
        return reader.schema(_FILE_SCHEMA).parquet(
            self._files, recursiveFileLookup=True
        )

    def refresh(self, chunk_bytes: int, rescan: bool = False) -> int:
        """Record new files in chunks of about ``chunk_bytes`` and return the new file count.

        If no directory has changed, neither the input files nor the recorded file list is accessed.
        ``rescan`` forces a full listing, for mounts that don't maintain directory mtimes.
        """
        latest = self._stamps.batches()[-1:]
        known_dirs = (
            materialize(self._stamps.read(latest)) if latest and not rescan else None
        )
        listing = self._tree.walk(known_dirs)
        if not listing.listed:
            return 0
        new_files = materialize_file_list(
            listing.files.frame.join(self.files(), "file_name", "left_anti")
        )
        if new_files.rows:
            self._record(new_files, chunk_bytes)
        batch_id = self._stamps.next_batch()
        self._stamps.write(listing.folders, batch_id)
        self._stamps.keep_only([batch_id])
        return new_files.rows

    def _record(self, files: Stored, chunk_bytes: int) -> None:
        offsets = files.frame.withColumn("before", lit(0))
        if files.metrics["bytes"] > chunk_bytes:
            offsets = with_running_total(files.frame, [], ["file_name"], col("size"))
        chunks = offsets.selectExpr(
            "file_name", "size", f"before DIV {chunk_bytes} AS portion"
        )
        writer = (
            chunks.repartition("portion").write.partitionBy("portion").mode("append")
        )
        writer.parquet(UniqueFolder(self._spark, self._files, "found").path)


def materialize_file_list(files_df: DataFrame) -> Stored:
    """Materialize file names and sizes, recording the total size as the ``bytes`` metric."""
    return materialize(files_df.toDF("file_name", "size"), bytes=F.sum("size"))
