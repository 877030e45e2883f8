"""Streaming jobs that maintain current-state tables from line inserts, updates and deletes.

Streaming state holds the latest message per line, including tombstones, so a late-arriving older
message cannot overwrite a newer one or restore a deleted line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from ledgerwash.feed import get_latest_per_line
from ledgerwash.functions.text import title_case
from ledgerwash.operators.columns import apply_to
from ledgerwash.plans.cleaning import with_total
from ledgerwash.plans.standardize import standard_status, with_amounts
from ledgerwash.purchases import PURCHASE_ID
from ledgerwash.scratch import resolve_output_dir, materialize
from ledgerwash.sources.batches import KeyedTable
from ledgerwash.sources.clustered import ClusteredTable
from ledgerwash.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)
from ledgerwash.streaming.votes import SellerVotes

_LINE_SCHEMA = (
    "line_id bigint, message_id bigint, id_da_compra bigint, status string, "
    "valor double, quantidade double, frete double, total double"
)
_BALLOT_SCHEMA = "line_id bigint, id_da_compra bigint, vendedor string"
_PURCHASE_SCHEMA = "id_da_compra bigint, vendedor string, votes bigint, lines bigint"


def stream_upsert_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest version of each changed line into a typed table, recomputing totals."""
    output_dir = resolve_output_dir(spark, output_dir)
    table = KeyedTable(
        spark, f"{output_dir}/lines", _LINE_SCHEMA, ["line_id"], keep_history=False
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, batch_id, delete_where=col("is_deleted"))

    value_columns = (PURCHASE_ID, "status", "valor", "quantidade", "frete")
    latest_df = get_latest_per_line(read_feed(spark, data_dir, pace), *value_columns)
    typed_df = with_total(
        with_amounts(apply_to(latest_df, standard_status, ["status"]))
    )
    run_stream(typed_df, upsert_batch, output_dir, pace)
    return table.read()


def stream_seller_mode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the most frequent seller among each purchase's active lines.

    Each line counts as one vote. A batch retracts its lines' previous votes, adds the new ones and
    updates the counts of the affected purchases only, without reading their other lines.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    active_lines_table = ClusteredTable(
        spark,
        f"{output_dir}/live_lines",
        _BALLOT_SCHEMA,
        ["line_id"],
        keep_history=False,
    )
    seller_votes = SellerVotes(spark, f"{output_dir}/tallies")
    purchases_table = KeyedTable(
        spark,
        f"{output_dir}/purchases",
        _PURCHASE_SCHEMA,
        [PURCHASE_ID],
        keep_history=False,
    )

    def update_seller_modes(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(batch_df)
        previous_df = active_lines_table.rows_with(
            changes.select("line_id"), before=batch_id
        )
        modes_df = seller_votes.recount(
            changes.frame.where("NOT is_deleted"), previous_df, batch_id
        )
        active_lines_table.merge(
            changes.frame, batch_id, delete_where=col("is_deleted")
        )
        purchases_table.merge(modes_df, batch_id, delete_where=isnull("lines"))

    latest_df = get_latest_per_line(
        read_feed(spark, data_dir, pace), PURCHASE_ID, "vendedor"
    )
    run_stream(
        apply_to(latest_df, title_case, ["vendedor"]),
        update_seller_modes,
        output_dir,
        pace,
    )
    return purchases_table.read()
