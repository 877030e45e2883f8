"""Checkpoint and stage intermediate results in shared storage so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from functools import partial
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from ledgerwash.functions.columns import quoted
from ledgerwash.sources.files import ManagedFolder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-row and per-field overhead in a join's hash table, excluding variable-length values.
_ROW_BYTES = 32
_FIELD_BYTES = 8

_current_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


@dataclass(frozen=True)
class Stored:
    """A checkpointed DataFrame and the metrics observed while writing it.

    ``rows`` and ``size`` (in bytes) let an operator choose its strategy from runtime statistics
    instead of planner estimates. After ``select`` or ``where`` they are upper bounds.
    """

    frame: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any]

    def select(self, *columns: Column | str) -> "Stored":
        """Select or rename columns, keeping the original statistics."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column | str) -> "Stored":
        """Filter rows, keeping the original statistics."""
        return replace(self, frame=self.frame.where(condition))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure checkpoints go there.

    Only a local session may leave it unset; it then gets a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerwash-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if not active_dir or urlparse(checkpoint_dir).path.lstrip(".") not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{ensure_checkpoint_dir(spark)}/output-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage."""
    ensure_checkpoint_dir(frame.sparkSession)
    # A checkpoint retains column constraints, and Spark can fail to rebind them when it is used
    # twice in one plan. Wrapping the columns in a struct drops the constraints.
    struct_df = frame.select(struct("*").alias("row")).checkpoint()
    if scope := _current_scope.get():
        checkpoint_path = struct_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        scope.callback(ManagedFolder(frame.sparkSession, checkpoint_path).remove)
    return struct_df.select("row.*")


def materialize(table: DataFrame | Stored, **metrics: Column) -> Stored:
    """Checkpoint a table, collecting its row count, size and any extra metrics in the same pass."""
    if isinstance(table, Stored):
        return table
    observation = Observation()
    size_expr = expr(f"sum({_ROW_BYTES}L + {_fields_size_sql(table.schema)})")
    aggs = {"rows": count("*"), "size": size_expr, **metrics}
    frame = checkpoint(
        table.observe(observation, *(c.alias(name) for name, c in aggs.items()))
    )
    stats = dict(observation.get)
    return Stored(frame, stats.pop("rows"), stats.pop("size") or 0, stats)


def stage(frame: DataFrame) -> DataFrame:
    """Truncate lineage by staging to Parquet, kept until the application or staging scope ends.

    Use it for wide tables that are read several times: unlike a checkpoint, it supports
    column pruning.
    """
    spark = frame.sparkSession
    staging_dir = TemporaryFolder(spark, ensure_checkpoint_dir(spark))
    if scope := _current_scope.get():
        scope.callback(staging_dir.remove)
    path = f"{staging_dir.path}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the block's staged tables and checkpoints on exit. Needed by long-running streams."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``staging_scope`` for large steps that deletes shuffle files after each query.

    By default, Spark keeps shuffle files until garbage collection, so disk usage accumulates
    across steps. Yields a function that checkpoints a result so it outlives the scope. Inside the
    scope, collecting a DataFrame twice recomputes its shuffles.
    """
    checkpoint_in_outer_scope = partial(copy_context().run, checkpoint)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        with staging_scope():
            yield checkpoint_in_outer_scope
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def _fields_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL that estimates the size in bytes of the fields of a row or struct."""
    sizes = (
        _value_size_sql(prefix + quoted(field.name), field.dataType) for field in schema
    )
    return " + ".join([str(_FIELD_BYTES * len(schema)), *filter(None, sizes)])


def _value_size_sql(value_sql: str, data_type: DataType) -> str | None:
    """Build SQL that estimates a value's variable-length bytes, or return None if it has none."""
    if isinstance(data_type, StructType):
        return _fields_size_sql(data_type, f"{value_sql}.")
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"coalesce(array_size({value_sql}), 0) * {_FIELD_BYTES}"
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return f"coalesce(octet_length(CAST({value_sql} AS STRING)), 0)"
    return None
