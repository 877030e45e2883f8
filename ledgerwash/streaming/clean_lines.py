"""Incrementally maintain a table of cleaned lines, using a model fitted once on historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, xxhash64

from ledgerwash.feed import get_latest_per_line
from ledgerwash.functions.text import title_case
from ledgerwash.operators.canonical import replace_names
from ledgerwash.operators.columns import create_label_rows, union_all
from ledgerwash.operators.duplicates import drop_duplicates
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.similarity import with_best_match
from ledgerwash.overlap import run_concurrently
from ledgerwash.plans.cleaning import (
    CleaningModel,
    apply_cleaning_model,
    fit_cleaning_model,
)
from ledgerwash.plans.standardize import product_name, standardize
from ledgerwash.purchases import (
    CLEAN_LINE_SCHEMA,
    COLUMNS,
    PRODUCT_SIMILARITY_THRESHOLD,
    PURCHASE_ID,
)
from ledgerwash.scratch import Stored, checkpoint, resolve_output_dir, materialize
from ledgerwash.sources.batches import AppendTable, KeyedTable
from ledgerwash.sources.clustered import ClusteredTable
from ledgerwash.sources.tables import read_export
from ledgerwash.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    with_adaptive_execution,
    read_feed,
    run_stream,
)
from ledgerwash.streaming.votes import SellerVotes

_LESSON_SCHEMAS = {
    "names": "name string, canonical string",
    "prices": "produto string, marca string, median double, q1 double, q3 double",
    "brands": "produto string, mode string",
    "fee": "frete double",
}
_CLEAN_SCHEMA = f"line_id bigint, {CLEAN_LINE_SCHEMA}"
_PLACE_SCHEMA = "line_id bigint, id_da_compra bigint, content bigint, vendedor string"
# Lines can only be duplicates if they share a purchase ID and a content hash.
_GROUP = [PURCHASE_ID, "content"]
_MEMBER = [*_GROUP, "line_id"]


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the classic cleaning rules to the feed's live lines, using the export's statistics.

    Names, prices, fees and brands are fitted on the first run and persisted, so each line is
    cleaned once, on arrival. Only seller assignment and deduplication depend on other lines, so a
    batch fetches its candidate duplicates, and a whole purchase only if its majority seller
    changes. Deduplication keeps the cleaned line with the lowest line_id.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    model = _load_or_fit_cleaning_params(spark, data_dir, f"{output_dir}/lessons")
    votes = SellerVotes(spark, f"{output_dir}/tallies")
    live_table, usable_table = (
        ClusteredTable(spark, f"{output_dir}/{name}", schema, keys, keep_history=False)
        for name, schema, keys in (
            ("live_lines", _PLACE_SCHEMA, ["line_id"]),
            ("usable_lines", f"{_CLEAN_SCHEMA}, content bigint", _MEMBER),
        )
    )
    clean_table = KeyedTable(
        spark, f"{output_dir}/clean", _CLEAN_SCHEMA, ["line_id"], keep_history=False
    )
    is_deleted = isnull(PURCHASE_ID)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed = materialize(standardize(batch_df, produto=product_name))
        incoming = checkpoint(_clean_changed_lines(changed.frame, model))
        previous = checkpoint(
            live_table.rows_with(changed.select("line_id"), before=batch_id)
        )
        usable = incoming.where("is_usable")
        usable_updates = checkpoint(
            union_all([usable, previous.join(usable, _MEMBER, "left_anti")])
        )
        live_updates = changed.frame.select("line_id").join(incoming, "line_id", "left")
        sellers, dedup_keys, *_ = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(votes.recount(incoming, previous, batch_id)),
            lambda: materialize(usable_updates.select(*_GROUP).distinct()),
            lambda: live_table.merge(live_updates, batch_id, delete_where=is_deleted),
            lambda: usable_table.merge(
                usable_updates, batch_id, delete_where=isnull("is_usable")
            ),
        )

        reassigned_ids = sellers.where("NOT vendedor <=> previous_seller").select(
            PURCHASE_ID
        )
        # The current batch's lines are already available, so look up only earlier batches.
        fetched = union_all(
            usable_table.rows_with(keys, before=batch_id)
            for keys in (dedup_keys, reassigned_ids)
        )
        unchanged = checkpoint(fetched.join(usable_updates, "line_id", "left_anti"))
        lines = unchanged.unionByName(usable.drop("is_usable"))
        affected_ids = (
            unchanged.select("line_id")
            .union(usable_updates.select("line_id"))
            .distinct()
        )
        clean_updates = affected_ids.join(_settled(lines, sellers), "line_id", "left")
        clean_table.merge(clean_updates, batch_id, delete_where=is_deleted)

    messages = read_feed(spark, data_dir, pace)
    run_stream(
        get_latest_per_line(messages, *COLUMNS),
        with_adaptive_execution(spark, process_batch),
        output_dir,
        pace,
    )
    return clean_table.read()


def _load_or_fit_cleaning_params(
    spark: SparkSession, data_dir: str, folder: str
) -> CleaningModel:
    """Load the cleaning model, first fitting it on the export if it hasn't been saved yet."""
    names, prices, brands, fee = (
        AppendTable(spark, f"{folder}/{name}", schema)
        for name, schema in _LESSON_SCHEMAS.items()
    )
    if not fee.batches():
        model = fit_cleaning_model(read_export(spark, data_dir))
        names.write(model.names.frame, 0)
        prices.write(model.prices.frame, 0)
        brands.write(model.brands.frame, 0)
        fill_values = create_label_rows(spark, "frete", model.fills.values())
        fee.write(fill_values.select(col("frete").cast("double")), 0)
    fill_values = {"frete": row.frete for row in fee.read().collect()}
    return CleaningModel(
        materialize(names.read()),
        materialize(prices.read()),
        fill_values,
        materialize(brands.read()),
    )


def _clean_changed_lines(changed: DataFrame, model: CleaningModel) -> DataFrame:
    """Clean the live lines. Lines without a purchase ID have no seller and count as deleted."""
    live_lines = changed.where(~col("is_deleted") & isnotnull(PURCHASE_ID))
    lines = _canonicalize_products(live_lines.select("line_id", *COLUMNS), model.names)
    content_hash = xxhash64(*(name for name in COLUMNS if name != "vendedor"))
    return apply_cleaning_model(lines, model).withColumn("content", content_hash)


def _canonicalize_products(lines: DataFrame, known: Stored) -> DataFrame:
    """Canonicalize product names by exact match, then fuzzy match. Title-case unmatched names."""
    names = checkpoint(lines.selectExpr("produto AS name").dropna().distinct())
    candidates = known.frame.selectExpr("name", "name AS nearest", "canonical")
    unknown_names = join_lookup(names, known, ["name"], "left_anti")
    matched = with_best_match(
        unknown_names, candidates, PRODUCT_SIMILARITY_THRESHOLD
    ).select("name", coalesce("canonical", title_case(col("name"))).alias("canonical"))
    return replace_names(
        lines, "produto", matched.union(join_lookup(names, known, ["name"], "inner"))
    )


def _settled(lines: DataFrame, sellers: Stored) -> DataFrame:
    majority_sellers = sellers.where("vendedor IS NOT NULL").select(
        PURCHASE_ID, "vendedor"
    )
    with_seller = join_lookup(
        lines.drop("vendedor"),
        majority_sellers,
        [PURCHASE_ID],
        "inner",
        row_id="line_id",
    )
    return drop_duplicates(with_seller, "line_id")
