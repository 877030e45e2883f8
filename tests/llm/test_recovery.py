"""Tests that operators which write files or assign row numbers are idempotent under task retries."""

import pytest
from pyspark import TaskContext

from ledgerwash.llm import jobs, packing, suffix_index, token_store
from tests.llm.corpus import load_document_rows
from tests.llm.test_suffix_index import brute_force_substring_dedup
from tests.support import assert_rows, collect_rows


@pytest.fixture
def fail_once(monkeypatch, tmp_path):
    """Patch a batch function to fail after its first output batch on each task's first attempt."""

    def inject_failure(module, name):
        original = getattr(module, name)

        def fail_on_first_attempt(batches, **kwargs):
            for batch in original(batches, **kwargs):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    (tmp_path / "failed").touch()
                    raise OSError("made-up loss of a task")

        monkeypatch.setattr(module, name, fail_on_first_attempt)

    yield inject_failure
    assert (tmp_path / "failed").exists()


@pytest.mark.parametrize(
    ("job", "module", "name"),
    [
        pytest.param(jobs.tiered_packing, packing, "_pack_pools", id="packing"),
        pytest.param(jobs.token_store, token_store, "_write_shards", id="token_store"),
    ],
)
def test_task_retry_does_not_change_output(
    spark, small_shop, fail_once, job, module, name
):
    expected = collect_rows(job(spark, small_shop.folder))
    fail_once(module, name)
    assert_rows(job(spark, small_shop.folder), expected)


def test_task_retry_does_not_flag_text_as_its_own_duplicate(
    spark, small_shop, fail_once
):
    fail_once(suffix_index, "_sort_chunks")
    documents = spark.read.parquet(f"{small_shop.folder}/documents.parquet")
    deduped_df = suffix_index.remove_repeated_strings(documents, batches=1).select(
        "doc_id", "kept"
    )
    assert_rows(
        deduped_df,
        [
            (n, text)
            for n, *_, text in brute_force_substring_dedup(
                load_document_rows(small_shop), 200
            )
        ],
    )
