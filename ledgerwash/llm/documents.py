"""Document column definitions and join helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from ledgerwash.functions.columns import quoted
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored, materialize

ID, TEXT = "doc_id", "text"

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# With Spark's default limit, a batch of long texts and its copies can use hundreds of megabytes.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(TEXT), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, keeping the column name."""
    return text_or_empty().cast("binary").alias(TEXT)


def select_id_and_bytes(documents: DataFrame) -> DataFrame:
    """Select the 64-bit id and UTF-8 text, the input schema of the text-processing tasks."""
    return limit_arrow_batch_size(documents).select(
        col(ID).cast("bigint").alias(ID), text_bytes()
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless a size is already configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate documents so that operators can use ``doc_id`` as a unique key.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    Only the ids are shuffled unless there are duplicates.
    """
    valid_docs = documents.where(col(ID).isNotNull())
    dup_ids = materialize(
        valid_docs.select(ID).groupBy(ID).count().where("count > 1").select(ID)
    )
    if not dup_ids.rows:
        return valid_docs
    rows = valid_docs.select(ID, struct("*").alias("row"))
    max_row = max_by("row", struct(f"row.{TEXT}", to_json("row"))).alias("row")
    deduplicated = (
        join_lookup(rows, dup_ids, [ID], "left_semi").groupBy(ID).agg(max_row)
    )
    return (
        join_lookup(rows, dup_ids, [ID], "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def join_results(
    df: DataFrame,
    results: DataFrame | Stored,
    how: str = "left",
    key: Column | None = None,
) -> DataFrame:
    """Join ``results`` onto ``df``. The first column of ``results`` must be a unique join key.

    ``df`` is joined on ``doc_id`` unless a ``key`` expression is given. The other columns of
    ``results`` overwrite columns of the same name; the remaining columns of ``df`` pass through.
    """
    results = materialize(results)
    key_name, *result_cols = results.frame.columns
    left = df.drop(*result_cols)
    join_key = col(ID) if key is None else key
    packed = left.select(join_key.alias(key_name), struct("*").alias("_row"))
    # Select the id from the join key so Spark still knows the rows are partitioned by it.
    left_cols = (
        ID if name == key_name == ID else f"_row.{quoted(name)}"
        for name in left.columns
    )
    return join_lookup(packed, results, [key_name], how).select(
        *left_cols, *result_cols
    )
