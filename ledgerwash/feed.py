"""Change feed with at-least-once delivery. Each message contains a full raw purchase line.

Messages may arrive out of order or more than once. Rows with the same message_id are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from ledgerwash.purchases import RAW_LINE_SCHEMA

MESSAGE_SCHEMA = (
    "message_id bigint, line_id bigint, changed_at timestamp, received_at timestamp, "
    f"is_deleted boolean, {RAW_LINE_SCHEMA}"
)

# Columns that order the messages for a line from oldest to newest.
VERSION = ("event_time", "message_id")


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add event_time from changed_at, falling back to received_at when it is null."""
    return messages.withColumn("event_time", coalesce("changed_at", "received_at"))


def get_latest_per_line(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the latest message per line: line_id, ``VERSION``, is_deleted and ``columns``.

    Uses an aggregation, so it also works on streams, and skewed keys are partially aggregated
    before the shuffle.
    """
    message = struct(*VERSION, "is_deleted", *columns)
    latest = (
        with_event_time(messages).groupBy("line_id").agg(F.max(message).alias("newest"))
    )
    return latest.select("line_id", "newest.*")
