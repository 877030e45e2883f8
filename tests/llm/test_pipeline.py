"""End-to-end tests for the corpus pipeline, checking each stage against the previous stage's output."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ledgerwash.llm import jobs
from ledgerwash.llm.sharded import Sharding
from ledgerwash.scratch import stage
from ledgerwash.settings import BROADCAST_BYTES
from ledgerwash.sources.tables import read_table
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tests.llm.test_packing import group_contiguous_pieces
from tests.llm.test_secret_ledger import find_expected_secrets
from tests.llm.test_simhash import brute_force_clusters as simhash_groups
from tests.llm.tokens import encode_reference_ids
from tests.support import measure_shuffle_sizes


def collect_stage_outputs(spark, documents, data_dir):
    """Run the pipeline stages in order and yield the collected rows after each one."""
    input_dtypes = documents.dtypes
    for stage_number, (_, transform) in enumerate(corpus_pipeline.STAGES, 1):
        documents = stage(transform(spark, documents, data_dir))
        assert documents.dtypes == input_dtypes or stage_number == len(
            corpus_pipeline.STAGES
        )
        yield documents.collect()


def assert_packed(pieces, rows):
    vocabulary = jobs.packing_vocabulary()
    restored = Counter(
        (group[0].doc_id, b"".join(piece.ids for piece in group))
        for group in group_contiguous_pieces(pieces, "row_id", "start").values()
    )
    encoded = (
        np.array(encode_reference_ids(vocabulary, row.text), "<u4").tobytes()
        for row in rows
    )
    assert restored == Counter(zip((row.doc_id for row in rows), encoded))


def test_each_stage_produces_expected_output(spark, small_shop, configure, monkeypatch):
    documents = read_table(spark, small_shop.folder, "documents")
    selected, deduped, redacted, mixed, pieces = collect_stage_outputs(
        spark, documents, small_shop.folder
    )

    selected_ids = {row.doc_id for row in selected}
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in selected_ids) for row in small_shop["labels"]
    )
    assert (
        confusion_matrix[1, False] <= 2
        and confusion_matrix[0, True] < confusion_matrix[0, False] / 2
    )

    clusters = simhash_groups([(row.doc_id, row.text, row.source) for row in selected])
    assert sorted(row.doc_id for row in deduped) == sorted(
        {canonical_id for *_, canonical_id in clusters}
    )

    clean_rows = {row for row in deduped if not find_expected_secrets(row.text)}
    assert clean_rows < set(redacted) and len(redacted) == len(deduped) < len(selected)
    assert not any(
        find_expected_secrets(row.text) or row.n_chars != len(row.text)
        for row in redacted
    )

    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    sampled_words, available_words = (
        sum(len(row.text.split()) for row in rows) for rows in (mixed, redacted)
    )
    assert sampled_words == pytest.approx(1.5 * available_words, rel=0.03)

    assert_packed(pieces, mixed)

    # With broadcasts disabled, a full run produces the same rows and shuffles the text twice.
    configure({BROADCAST_BYTES.name: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    shuffle_sizes = []
    write_shards = Sharding.write
    write_table = corpus_pipeline.write_table

    def record_shuffles(df):
        shuffle_sizes.extend(measure_shuffle_sizes(df) if "text" in df.columns else [])
        return df

    monkeypatch.setattr(
        Sharding,
        "write",
        lambda self, df, path: write_shards(self, record_shuffles(df), path),
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "write_table",
        lambda df, path: write_table(record_shuffles(df), path),
    )
    assert_packed(corpus_pipeline.run(spark, small_shop.folder).collect(), mixed)
    assert (
        sum(size > sum(len(row.text) for row in redacted) / 2 for size in shuffle_sizes)
        == 2
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_preserves_extra_columns_for_edge_case_and_empty_inputs(
    spark, small_shop, rows
):
    *_, mixed, pieces = collect_stage_outputs(
        spark, create_documents_df(spark, rows), small_shop.folder
    )
    assert bool(mixed) == bool(rows)
    assert all(row["kept"] == {"was": "kept"} and row["a.b c"] for row in mixed)
    assert_packed(pieces, mixed)


def test_redaction_preserves_nulls_and_duplicate_rows(spark, small_shop):
    documents = create_documents_df(spark, make_edge_case_documents())
    redacted = corpus_pipeline.redact_secrets(
        spark, documents, small_shop.folder
    ).collect()
    expected = [
        (n, "[REDACTED]" if find_expected_secrets(t) else t, s)
        for n, t, s in make_edge_case_documents()
    ]
    assert Counter(row[:3] for row in redacted) == Counter(expected)
