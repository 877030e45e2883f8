"""Incremental computation of each purchase's most frequent seller from count deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from ledgerwash.operators.columns import union_all
from ledgerwash.operators.modes import group_mode
from ledgerwash.purchases import PURCHASE_ID
from ledgerwash.scratch import checkpoint, materialize
from ledgerwash.sources.clustered import ClusteredTable

_VOTE_KEY = (PURCHASE_ID, "vendedor")
_VOTE_COUNT_SCHEMA = "id_da_compra bigint, vendedor string, lines bigint"


class SellerVotes:
    """Persisted counts of active lines (votes) per purchase and seller."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tallies = ClusteredTable(
            spark, path, _VOTE_COUNT_SCHEMA, _VOTE_KEY, keep_history=False
        )

    def recount(
        self, added_df: DataFrame, retracted_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Increment the counts for added lines and decrement them for retracted lines.

        Returns one row per affected purchase with its most frequent seller (``vendedor``), that
        seller's ``votes``, its total ``lines`` (null if none remain) and its ``previous_seller``.
        The purchase's unchanged lines are never read.
        """
        deltas_df = added_df.selectExpr(*_VOTE_KEY, "1 AS lines").union(
            retracted_df.selectExpr(*_VOTE_KEY, "-1")
        )
        deltas_df = checkpoint(deltas_df.where(isnotnull(PURCHASE_ID)))
        affected_ids = materialize(deltas_df.select(PURCHASE_ID).distinct())
        previous_counts_df = self._tallies.rows_with(affected_ids, batch_id).withColumn(
            "before", col("lines")
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("lines", "before"))
        counts_df = checkpoint(
            union_all([deltas_df, previous_counts_df])
            .groupBy(*_VOTE_KEY)
            .agg(*sum_exprs)
        )
        self._tallies.merge(counts_df, batch_id, delete_where=col("lines") == 0)

        current_modes_df, previous_modes_df = (
            group_mode(
                counts_df.where(col(weight_column) > 0),
                [PURCHASE_ID],
                "vendedor",
                weight_column,
            )
            for weight_column in ("lines", "before")
        )
        sellers_df = current_modes_df.selectExpr(
            PURCHASE_ID, "mode AS vendedor", "votes", "members AS lines"
        )
        previous_sellers_df = previous_modes_df.selectExpr(
            PURCHASE_ID, "mode AS previous_seller"
        )
        return affected_ids.frame.join(sellers_df, PURCHASE_ID, "left").join(
            previous_sellers_df, PURCHASE_ID, "left"
        )
