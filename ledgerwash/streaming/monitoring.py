"""Streaming jobs that maintain running counts and correct them for late-arriving messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    unix_micros,
    when,
    window,
)

from ledgerwash.feed import VERSION, with_event_time
from ledgerwash.functions.numbers import parse_money, to_number
from ledgerwash.functions.text import non_empty, title_case, trim
from ledgerwash.operators.columns import union_all
from ledgerwash.operators.ordering import with_lag
from ledgerwash.plans.standardize import standard_status
from ledgerwash.scratch import checkpoint, resolve_output_dir, materialize
from ledgerwash.sources.batches import KeyedTable
from ledgerwash.sources.clustered import ClusteredTable
from ledgerwash.streaming.redeliveries import deduplicate_messages
from ledgerwash.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)

WINDOW = "1 hour"

# A message is late if it is received more than this long after its event time.
LATE_AFTER = timedelta(hours=1)

_HOUR_SCHEMA = (
    "window_start timestamp, messages bigint, late bigint, deletions bigint, "
    "bad_price bigint, bad_fee bigint, no_seller bigint"
)
_VERSION_SCHEMA = (
    "line_id bigint, event_time timestamp, message_id bigint, status string"
)
_VERSION_KEY = ("line_id", "message_id")
_STATUS_PAIR = ("old_status", "new_status")
_TRANSITION_SCHEMA = (
    "old_status string, new_status string, transitions bigint, lines bigint"
)


def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count messages, late arrivals, deletes and missing or invalid values per UTC event hour."""
    output_dir = resolve_output_dir(spark, output_dir)
    path = f"{output_dir}/hours"
    hourly_table = KeyedTable(
        spark, path, _HOUR_SCHEMA, ["window_start"], keep_history=False
    )
    is_upsert = ~col("is_deleted")
    delay_micros = unix_micros("received_at") - unix_micros("event_time")
    flags = {
        "late": delay_micros > LATE_AFTER // timedelta(microseconds=1),
        "deletions": col("is_deleted"),
        "bad_price": is_upsert & parse_money(col("valor")).isNull(),
        "bad_fee": is_upsert & to_number(col("frete")).isNull(),
        "no_seller": is_upsert & non_empty(trim(col("vendedor"))).isNull(),
    }
    input_columns = (
        "received_at",
        "event_time",
        "is_deleted",
        "valor",
        "frete",
        "vendedor",
    )
    messages_df = with_event_time(read_feed(spark, data_dir, pace)).select(
        "message_id", *input_columns
    )
    counts_df = (
        deduplicate_messages(messages_df)
        .withColumns(flags)
        .groupBy(window("event_time", WINDOW))
        .agg(
            count("*").alias("messages"),
            *(count_if(name).alias(name) for name in flags),
        )
        .withColumn("window_start", col("window.start"))
    )
    run_stream(counts_df, hourly_table.merge, output_dir, pace)
    return hourly_table.read()


def stream_status_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count status transitions between consecutive versions of a line, ignoring spelling changes.

    A late message is inserted in event-time order and may invalidate a counted transition. Each
    batch therefore computes the affected lines' transitions with and without its own messages, and
    adds the delta to the stored counts. Versions of unaffected lines are not read.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    versions_table = ClusteredTable(
        spark,
        f"{output_dir}/versions",
        _VERSION_SCHEMA,
        _VERSION_KEY,
        keep_history=False,
    )
    counts_table = KeyedTable(
        spark,
        f"{output_dir}/transitions",
        _TRANSITION_SCHEMA,
        _STATUS_PAIR,
        keep_history=False,
    )

    def update_transition_counts(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(batch_df.distinct())
        previous_df = versions_table.rows_with(
            materialize(incoming_df.select("line_id").distinct()), before=batch_id
        )
        versions_table.merge(incoming_df, batch_id)
        totals_df = (
            counts_table.read(before=batch_id)
            .unionByName(_compute_transition_deltas(previous_df, incoming_df))
            .groupBy(*_STATUS_PAIR)
            .agg(
                F.sum("transitions").alias("transitions"), F.sum("lines").alias("lines")
            )
        )
        counts_table.replace(totals_df.where("transitions > 0"), batch_id)

    messages_df = (
        with_event_time(read_feed(spark, data_dir, pace))
        .where(~col("is_deleted") & (trim(col("status")) != ""))
        .select(
            "line_id",
            *VERSION,
            title_case(standard_status(col("status"))).alias("status"),
        )
    )
    run_stream(messages_df, update_transition_counts, output_dir, pace)
    return counts_table.read()


def _compute_transition_deltas(
    previous_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Count each line's transitions with (positive) and without (negative) the new versions."""
    history_df = union_all([previous_df.withColumn("is_old", lit(True)), incoming_df])
    signs = when(F.max("is_old"), lit([1, -1])).otherwise(lit([1]))
    signed_history_df = (
        history_df.groupBy("line_id", *VERSION, col("status").alias("new_status"))
        .agg(signs.alias("sides"))
        .withColumn("sign", explode("sides"))
        .drop("sides")
    )
    return (
        with_lag(
            signed_history_df, ["sign", "line_id"], VERSION, "new_status", "old_status"
        )
        .where("old_status != new_status")
        .groupBy("sign", "line_id", *_STATUS_PAIR)
        .count()
        .selectExpr(*_STATUS_PAIR, "sign * count AS transitions", "sign AS lines")
    )
