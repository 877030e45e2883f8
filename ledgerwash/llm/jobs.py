"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``benchmark``. Each job runs
one operator over a full table and reports per-row counts and digests instead of the texts.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    sha2,
    sort_array,
    transform,
    xxhash64,
)

from ledgerwash.llm.curriculum import Curriculum, plan_curriculum
from ledgerwash.llm.decontamination import measure_contamination, count_covered_words
from ledgerwash.llm.documents import ID, TEXT, text_or_empty
from ledgerwash.llm.fill_in_middle import rearrange_for_infilling, restore_text
from ledgerwash.llm.importance import importance_resample
from ledgerwash.llm.manifest import POSITION_COLUMNS, write_manifest
from ledgerwash.llm.merkle_paths import compute_root
from ledgerwash.llm.packing import pack_documents
from ledgerwash.llm.positional_index import build_index
from ledgerwash.llm.rule_cascade import filter_by_rules, prose_rules
from ledgerwash.llm.secret_ledger import BASE_RULES, FORMAT_RULES, SecretLedger
from ledgerwash.llm.sentence_spans import remove_repeated_sentences
from ledgerwash.llm.simhash import group_near_duplicates
from ledgerwash.llm.suffix_index import remove_repeated_strings
from ledgerwash.llm.threshold_search import quantize, top_k_search
from ledgerwash.llm.token_store import write_token_store
from ledgerwash.llm.tokenizing import Vocabulary
from ledgerwash.scratch import resolve_output_dir, materialize
from ledgerwash.sources.tables import read_table, repartition_small_scan

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"
BENCHMARK = "benchmark"

# Weights at the start, middle and end of training, assigned to sources round-robin. The means are
# 5, 2 and 1: the largest decays, the second peaks halfway, and the smallest ramps up at the end.
SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 3.0, 1.0), (0.25, 0.75, 2.25))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Small enough to broadcast the labelled document ids, which avoids shuffling the texts in the join.
TARGET_EXAMPLES = 500_000

VECTOR_SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5


def resample_like_labelled(
    documents: DataFrame, labels: DataFrame, target_examples: int = TARGET_EXAMPLES
) -> DataFrame:
    """Resample towards documents that are labelled high quality and not labelled toxic.

    The target model is fitted on those documents, downsampled by id hash to about
    ``target_examples`` if there are more. The raw model and the weights cover all documents. The
    sample size maximises agreement with all quality labels. If there are no positive examples, the
    target is empty and every document with at least one word is kept.
    """
    quality_labels = labels.select(ID, (col("quality") == 1).alias("is_good"), "toxic")
    positive_ids = (
        quality_labels.where("is_good AND NOT toxic <=> 1").select(ID).distinct()
    )
    target_ids = materialize(
        positive_ids.join(documents.select(ID).distinct(), ID, "left_semi")
    )
    if target_ids.rows > target_examples:
        hash_bucket = pmod(xxhash64(ID), lit(target_ids.rows))
        target_ids = materialize(target_ids.frame.where(hash_bucket < target_examples))
    target = documents.select(ID, TEXT).join(
        broadcast(target_ids.frame), ID, "left_semi"
    )
    return importance_resample(
        documents, target, quality_labels if target_ids.rows else 1.0
    )


def plan_standard_curriculum(documents: DataFrame) -> Curriculum:
    """Plan the data mix, assigning ``SCHEDULES`` round-robin to sources in code point order."""
    schedules = array(*(lit(list(weights)) for weights in SCHEDULES))
    schedule_index = ((col("source_rank") - 1) % len(SCHEDULES)).cast("int")
    return plan_curriculum(documents, schedules[schedule_index], MIX_BUDGET, MAX_EPOCHS)


def packing_vocabulary() -> Vocabulary:
    """Load the byte-level tokenizer used to pack training sequences."""
    return Vocabulary.from_file("byte_bpe_50k.json", end_id=0, by_word=True)


def store_vocabulary() -> Vocabulary:
    """Load the word-level tokenizer used to write token stores."""
    return Vocabulary.from_file("word_bpe_49k.json", end_id=2, by_word=True)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the high-quality examples and sample which to keep."""
    labels = read_table(spark, data_dir, LABELS)
    sampled = resample_like_labelled(_documents(spark, data_dir), labels)
    return sampled.select(ID, "log_weight", "draw", "kept")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte strings and report removals per document."""
    deduplicated = remove_repeated_strings(
        read_table(spark, data_dir, DOCUMENTS).select(ID, TEXT)
    )
    return deduplicated.select(ID, *_removal_report_columns())


def threshold_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    vector = quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, EMBEDDINGS).select("vec_id", vector)
    return top_k_search(
        vectors.where(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prose rules. ``base_failed`` flags documents that are too short or repetitive."""
    rules = prose_rules()
    return filter_by_rules(_documents(spark, data_dir), rules).select(
        ID,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (rules["too_short"] | rules["repeated_words"]).alias("base_failed"),
        "kept",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the standard mix and report each document's sampled word count and first position."""
    curriculum = plan_standard_curriculum(_documents(spark, data_dir))
    draw_stats = curriculum.draws.groupBy(ID).agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.min("start").alias("first_start"),
    )
    return curriculum.supply.join(draw_stats, ID, "left").fillna({"taken": 0})


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans, keeping the first, and return each document's remaining text."""
    deduplicated = remove_repeated_sentences(_documents(spark, data_dir))
    return deduplicated.select(ID, *_removal_report_columns(), col("kept").alias(TEXT))


def tiered_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 256, 512 and 1024 tokens and return the pieces."""
    pieces = pack_documents(
        read_table(spark, data_dir, DOCUMENTS), packing_vocabulary()
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that readers can verify them."""
    return pieces.select(
        *(ID, "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "context", "step", "worker", "row_id", "ids"),
    )


def token_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tokenized documents to a token store and read each one back through its index."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    folder = f"{resolve_output_dir(spark, output_dir)}/tokens"
    stored = write_token_store(documents, store_vocabulary(), folder).read(documents)
    return stored.select(ID, "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    hex_hash = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return group_near_duplicates(_documents(spark, data_dir)).select(
        ID, hex_hash, "component_id"
    )


def secret_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan documents for secrets. A rerun with the same ``output_dir`` scans only new texts.

    Base rules report the span of the whole match, so an assignment's span starts at the name.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    ledger = SecretLedger(
        spark, f"{resolve_output_dir(spark, output_dir)}/ledger", rules
    )
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def format_findings(findings: Column) -> Column:
        labels = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(labels, ",")

    return ledger.scan(_documents(spark, data_dir)).select(
        ID,
        *(
            array_size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_findings(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange the documents for infilling and hash each output and its restored text."""
    output, form = col("output"), col("form")
    return rearrange_for_infilling(_documents(spark, data_dir)).select(
        *(ID, col("n_units").alias("n"), form),
        *(col(f"{part}_units").alias(f"{part}_chars") for part in ("prefix", "middle")),
        sha2(output, 256).alias("output_sha256"),
        sha2(restore_text(output, form), 256).alias("restored_sha256"),
    )


def audit_edits(
    documents: DataFrame, edits: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' manifest and verify each row against it with ``edits`` applied.

    ``edits`` must have leaf and new_leaf. folded_root is the new version's root for an edited row,
    and otherwise the root computed from the row's proof. A row is verified if folded_root matches
    the original root.
    """
    folder = f"{resolve_output_dir(documents.sparkSession, output_dir)}/manifest"
    manifest = write_manifest(documents, folder)
    versions = manifest.add_versions(edits).select(
        *POSITION_COLUMNS, col("root").alias("edited_root")
    )
    proof_roots = manifest.proofs().select(
        *(*POSITION_COLUMNS, ID, "leaf", "subroot", "root"),
        sha2(array_join("path.sibling", ""), 256).alias("proof_sha256"),
        compute_root(col("leaf"), col("path")).alias("folded_root"),
    )
    return (
        proof_roots.join(versions.hint("merge"), POSITION_COLUMNS, "left")
        .withColumn("folded_root", coalesce("edited_root", "folded_root"))
        .withColumn("verified", col("folded_root") == col("root"))
        .drop(*POSITION_COLUMNS, "edited_root")
    )


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the documents and count the words in each that are covered by benchmark matches.

    n_near_hit and n_near_items also include matches with a few extra words inserted.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/word_index"
    index = build_index(read_table(spark, data_dir, DOCUMENTS), folder)
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return measure_contamination(index, read_table(spark, data_dir, BENCHMARK)).select(
        *(ID, "n_words", count_covered_words(col("spans")).alias("n_hit")),
        array_size("items").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (array_size("spans") > 0).alias("contaminated"),
        count_covered_words(col("near_spans")).alias("n_near_hit"),
        array_size("near_items").cast("bigint").alias("n_near_items"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, DOCUMENTS), ID)


def _removal_report_columns() -> list[Column]:
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return [
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        array_size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
