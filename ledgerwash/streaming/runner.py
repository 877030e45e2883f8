"""Helpers for reading the change feed as a stream and running micro-batch queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgerwash.feed import MESSAGE_SCHEMA
from ledgerwash.scratch import staging_scope
from ledgerwash.settings import SHUFFLE_PARTITIONS
from ledgerwash.sources.files import is_file
from ledgerwash.sources.tables import FEED, table_path

# State is never evicted, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark skips a new file that was last modified a week before the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval for a streaming job.

    ``batch_bytes`` limits the input per batch, though a batch always includes at least one file.
    With an ``interval`` such as "1 minute" the job keeps running; without one, it stops after
    processing the available data.
    """

    batch_bytes: int = 16 * 2**30
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``batch_bytes`` per trigger."""
        return create_file_stream_reader(spark).option(
            "maxBytesPerTrigger", self.batch_bytes
        )

    def seconds(self, spark: SparkSession) -> float:
        """Return the trigger interval in seconds, with a minimum of 1."""
        trigger = spark._jvm.org.apache.spark.sql.streaming.Trigger
        return max(1, trigger.ProcessingTime(self.interval).intervalMs() / 1000)


AVAILABLE_NOW = TriggerConfig()


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of modification time."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def read_feed(
    spark: SparkSession, data_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the feed table as a stream of messages."""
    path = table_path(data_dir, FEED)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    return trigger_config.reader(spark).schema(MESSAGE_SCHEMA).parquet(path)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: TriggerConfig,
    refresh_source: Callable[[], object] = lambda: None,
) -> None:
    """Run the stream, passing each micro-batch of new or updated rows and its ID to ``write_batch``.

    After a restart, the last batch may be replayed with the same ID. ``refresh_source`` may add
    data to the source. It is called before the query starts and then once per trigger interval.
    """
    refresh_source = staging_scope()(refresh_source)
    refresh_source()
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(staging_scope()(write_batch))
    )
    spark = stream_df.sparkSession
    settings = dict(_ROCKSDB_STATE_CONF)
    if spark.sparkContext.master.startswith("local"):
        # Each state partition is a RocksDB instance that commits every batch, so the default of 200
        # would overload a single machine.
        settings[SHUFFLE_PARTITIONS.name] = str(spark.sparkContext.defaultParallelism)
    with _QUERY_START_LOCK, _temporary_conf_defaults(spark, settings):
        query = writer.start()
    try:
        while trigger_config.interval and not query.awaitTermination(
            trigger_config.seconds(spark)
        ):
            refresh_source()
        query.awaitTermination()
    finally:
        query.stop()


def with_adaptive_execution(
    spark: SparkSession, write_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap ``write_batch`` to use the adaptive query execution (AQE) setting of ``spark``.

    A stateful stream disables AQE in its own session, which its batches also use. Without AQE,
    every shuffle in a batch runs one task per partition, even for very few rows.
    """

    def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        settings = batch_df.sparkSession.conf
        previous_value = settings.get(_AQE_ENABLED_KEY)
        settings.set(_AQE_ENABLED_KEY, spark.conf.get(_AQE_ENABLED_KEY))
        try:
            write_batch(batch_df, batch_id)
        finally:
            settings.set(_AQE_ENABLED_KEY, previous_value)

    return write_batch_with_aqe


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
