"""Five-stage pipeline from raw documents to packed training sequences. Part of ``ledgerwash.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last return exactly their input columns,
so extra columns pass through regardless of name. Texts are never truncated, null text is treated
as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, struct, when

from ledgerwash.functions.columns import quoted
from ledgerwash.llm import jobs
from ledgerwash.llm.documents import ID, TEXT
from ledgerwash.llm.packing import pack_documents
from ledgerwash.llm.secret_ledger import SecretLedger, redact
from ledgerwash.llm.sharded import Sharding
from ledgerwash.llm.simhash import group_near_duplicates
from ledgerwash.scratch import resolve_output_dir, ensure_checkpoint_dir, workspace
from ledgerwash.settings import SHUFFLE_PARTITIONS
from ledgerwash.sources.files import TemporaryFolder
from ledgerwash.sources.tables import read_table, write_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting the documents labelled as good.

    Rows with no words or a null ID are dropped. Duplicate IDs are resolved by keeping the text
    that sorts last. Sampling ties are broken by the smaller ID.
    """
    labels = read_table(spark, sf_dir, jobs.LABELS)
    sampled = jobs.resample_like_labelled(_nest_extra_columns(docs), labels)
    return _unnest_extra_columns(sampled.where("kept"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group.

    All texts with no words form one group. Rows with a null ID are dropped. Duplicate IDs are
    resolved by keeping the text that sorts last, so there are no ties within a group.
    """
    grouped = group_near_duplicates(_nest_extra_columns(docs))
    # component_id is the minimum ID in the component, so <= is equivalent to ==. Spark would turn
    # an equality into a join key and shuffle the texts.
    return _unnest_extra_columns(grouped.where(col(ID) <= col("component_id")), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for changed texts.

    All rows are preserved, including duplicates and rows with nulls. Overlapping, adjacent and
    duplicate matches are merged into one placeholder.
    """
    ledger = SecretLedger(spark, f"{resolve_output_dir(spark)}/ledger")
    scanned = ledger.scan(_nest_extra_columns(docs)).withColumn(
        "changed", array_size("findings") > 0
    )
    redacted = redact(scanned)
    if "n_chars" in docs.columns:
        length = F.length(TEXT).cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("changed"), length).otherwise(col("rest.n_chars"))
        redacted = redacted.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _unnest_extra_columns(redacted, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with the standard curriculum and return one row per draw in training order.

    A null source is treated as its own source. Rows with a null ID or no words are never sampled,
    and the input is deduplicated by ID. Ties in position are broken by ID.
    """
    return jobs.plan_standard_curriculum(docs).in_training_order()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the chunks with their IDs.

    All rows are packed, including duplicates and rows with nulls. Chunks of equal length are
    placed in input row order.
    """
    return jobs.with_checksums(pack_documents(docs, jobs.packing_vocabulary()))


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to Parquet in shared storage.

    After a stage is written, its temporary files and the previous stage's output are deleted. The
    texts are shuffled twice regardless of data size: the first stage shards them by ID, so the next
    three can join their results without reshuffling them, and source mixing sorts them.
    """
    docs = read_table(spark, sf_dir, jobs.DOCUMENTS)
    previous_dir = None
    sharding = Sharding(
        docs.schema.toDDL(), SHUFFLE_PARTITIONS.of(spark), shard_by=ID, sort_by=ID
    )
    for name, stage_fn in STAGES:
        stage_dir = TemporaryFolder(spark, ensure_checkpoint_dir(spark))
        with workspace(spark):
            result, path = stage_fn(spark, docs, sf_dir), f"{stage_dir.path}/{name}"
            if stage_fn in (mix_sources, pack_sequences):
                docs = write_table(result, path)
            else:
                sharding.write(
                    result if previous_dir else result.repartition(sharding.shards, ID),
                    path,
                )
                docs = sharding.read(spark, path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting other columns in a struct so operators can't overwrite them."""
    extra_columns = struct(*map(quoted, docs.drop(TEXT).columns))
    return docs.select(ID, TEXT, extra_columns.alias("rest"))


def _unnest_extra_columns(rows: DataFrame, original_df: DataFrame) -> DataFrame:
    return rows.select(
        *(c if c in (ID, TEXT) else f"rest.{quoted(c)}" for c in original_df.columns)
    )
