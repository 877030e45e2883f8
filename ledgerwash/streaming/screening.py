"""Streaming jobs that validate each incoming line once and append the result to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from ledgerwash.functions.columns import first_matching_label
from ledgerwash.functions.numbers import parse_money
from ledgerwash.functions.text import fold
from ledgerwash.operators.columns import apply_to, trim_strings, union_all
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.outliers import is_outlier
from ledgerwash.operators.quantiles import quartiles, value_counts
from ledgerwash.plans.standardize import standardize
from ledgerwash.purchases import (
    CLEAN_LINE_SCHEMA,
    COLUMNS,
    PRICE_GROUP_KEYS,
    PURCHASE_ID,
    RAW_LINE_SCHEMA,
)
from ledgerwash.scratch import checkpoint, resolve_output_dir, materialize
from ledgerwash.sources.batches import AppendTable
from ledgerwash.sources.tables import read_export
from ledgerwash.streaming.redeliveries import deduplicate_messages
from ledgerwash.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)

# No downstream cleaning step can fill nulls in these columns.
UNREPAIRABLE = (PURCHASE_ID, "produto", "marca", "quantidade")

# With digests of this size, the collision probability across a trillion lines is about 1e-15.
_DIGEST_BYTES = 16

_TYPED_SCHEMA = f"message_id bigint, line_id bigint, {CLEAN_LINE_SCHEMA}"
_HISTORY_SCHEMA = "produto string, marca string, median double, q1 double, q3 double"
_VERDICT_SCHEMA = "message_id bigint, valor double, verdict string"


def stream_standardize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Standardize and cast incoming lines, and quarantine those missing a required value.

    Returns the union of both tables. For a quarantined line, ``problem`` names the first required
    column that is null.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    typed_table = AppendTable(spark, f"{output_dir}/typed", _TYPED_SCHEMA)
    quarantine_table = AppendTable(
        spark, f"{output_dir}/quarantine", f"{_TYPED_SCHEMA}, problem string"
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        typed_table.write(batch_df.where(isnull("problem")), batch_id)
        quarantine_table.write(batch_df.where(isnotnull("problem")), batch_id)

    lines = standardize(
        _deduplicate_upserts(read_feed(spark, data_dir, pace), "line_id", *COLUMNS)
    )
    quarantine_reason = first_matching_label(
        (name, isnull(name)) for name in UNREPAIRABLE
    )
    run_stream(
        lines.withColumn("problem", quarantine_reason), route_batch, output_dir, pace
    )
    return union_all([typed_table.read(), quarantine_table.read()])


def stream_price_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Flag price outliers using the export's IQR bounds and impute missing prices with its medians.

    The statistics are persisted on the first run so that a restart uses the same baseline.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    baseline_table = AppendTable(spark, f"{output_dir}/history", _HISTORY_SCHEMA)
    results_table = AppendTable(spark, f"{output_dir}/verdicts", _VERDICT_SCHEMA)
    if not baseline_table.batches():
        counts = value_counts(
            _normalize_price_columns(read_export(spark, data_dir)),
            PRICE_GROUP_KEYS,
            "valor",
        )
        baseline_table.write(quartiles(counts, PRICE_GROUP_KEYS), 0)
    price_stats = materialize(baseline_table.read())
    label_rules = [
        ("no_history", isnull("median")),
        ("imputed", isnull("valor")),
        ("outlier", is_outlier(col("valor"))),
    ]
    result_columns = {
        "verdict": first_matching_label(label_rules, "ok"),
        "valor": coalesce("valor", "median"),
    }

    def validate_prices(batch_df: DataFrame, batch_id: int) -> None:
        results_table.write(
            join_lookup(batch_df, price_stats, PRICE_GROUP_KEYS).withColumns(
                result_columns
            ),
            batch_id,
        )

    messages = _deduplicate_upserts(
        read_feed(spark, data_dir, pace), *PRICE_GROUP_KEYS, "valor"
    )
    run_stream(_normalize_price_columns(messages), validate_prices, output_dir, pace)
    return results_table.read()


def stream_drop_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming lines by trimmed content, against both the stream and the export.

    Streaming state holds a digest of every distinct line seen, so the cost of a batch depends on
    its size and not on the length of the history. The first batch seeds the state with the
    export's digests.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    digests_table = AppendTable(spark, f"{output_dir}/export_digests", "digest binary")
    output_table = AppendTable(spark, f"{output_dir}/new_lines", RAW_LINE_SCHEMA)
    if not digests_table.batches():
        digests_df = _with_digest(_content(read_export(spark, data_dir))).select(
            "digest"
        )
        digests_table.write(digests_df.distinct(), 0)

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        feed_df = batch_df.where("has_arrived")
        # In the first batch, a message may enter the state before its duplicate from the export.
        is_first_batch = batch_id == 0
        output_table.write(
            (
                feed_df.join(digests_table.read(), "digest", "anti")
                if is_first_batch
                else feed_df
            ),
            batch_id,
        )

    messages = read_feed(spark, data_dir, pace).where("NOT is_deleted")
    incoming_df = _with_digest(_content(messages)).withColumn("has_arrived", lit(True))
    export_digests_df = spark.readStream.schema(digests_table.schema).parquet(
        digests_table.folder(0)
    )
    deduplicated_df = deduplicate_messages(
        union_all([incoming_df, export_digests_df]), "digest"
    )
    run_stream(deduplicated_df, append_new_lines, output_dir, pace)
    return output_table.read()


def _deduplicate_upserts(messages: DataFrame, *columns: str) -> DataFrame:
    """Filter out deletes and deduplicate the remaining messages by ``message_id``."""
    return deduplicate_messages(
        messages.where("NOT is_deleted").select("message_id", *columns)
    )


def _normalize_price_columns(lines: DataFrame) -> DataFrame:
    return apply_to(apply_to(lines, fold, PRICE_GROUP_KEYS), parse_money, ["valor"])


def _content(lines: DataFrame) -> DataFrame:
    return trim_strings(lines.select(*COLUMNS))


def _with_digest(content: DataFrame) -> DataFrame:
    digest = unhex(sha2(to_json(struct(*COLUMNS)), 256))
    return content.withColumn("digest", substring(digest, 1, _DIGEST_BYTES))
