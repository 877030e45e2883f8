"""Test the token store's write/read round trip and its perfect hash index."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from ledgerwash.llm import jobs
from ledgerwash.llm.perfect_hash import PerfectHash
from ledgerwash.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    load_document_rows,
    texts_by_id,
)
from tests.llm.tokens import encode_reference_ids
from tests.support import assert_rows


def brute_force_token_store(rows, vocabulary):
    offset = 0
    for doc_id, text in texts_by_id(rows).items():
        token_ids = encode_reference_ids(vocabulary, text)
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.arange(size) * 3 - 10
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(size))
    assert 8 * len(serialized) < 3.5 * size + 1024


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([1, 1]))


def test_token_store_job_matches_reference_tokenizer(spark, small_shop):
    expected = brute_force_token_store(
        load_document_rows(small_shop), jobs.store_vocabulary()
    )
    rows = [
        (*index_entry, zlib.crc32(token_bytes))
        for *index_entry, token_bytes in expected
    ]
    assert_rows(jobs.token_store(spark, small_shop.folder), rows)


def test_edge_case_documents_round_trip_across_shards_and_index_partitions(
    spark, low_limits, tmp_path
):
    rows = make_edge_case_documents()
    vocabulary = jobs.store_vocabulary()
    store_dir = tmp_path / "a store"
    write_token_store(
        create_documents_df(spark, rows),
        vocabulary,
        str(store_dir),
        shard_tokens=900,
        part_keys=2,
    )
    expected = list(brute_force_token_store(rows, vocabulary))

    shards = sorted(store_dir.glob("shards/*"), key=lambda path: int(path.stem))
    payload = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 4
    assert payload.astype("<u4").tobytes() == b"".join(
        token_bytes for *_, token_bytes in expected
    )

    store = TokenStore.open(str(store_dir))
    assert all(
        store.get(doc_id).tobytes() == token_bytes
        for doc_id, *_, token_bytes in expected
    )
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1300))
    unmatched_rows = [(doc_id, None, None) for doc_id in range(1000, 1300)]
    assert_rows(store.read(create_documents_df(spark, rows + unmatched_rows)), expected)
    assert_rows(
        store.read(spark.range(1, 16, 14).toDF("doc_id")), [expected[4], expected[6]]
    )


def test_store_supports_32_bit_token_ids_and_rejects_overwrite(spark, tmp_path):
    vocabulary = replace(jobs.store_vocabulary(), end_id=70_000)
    documents_df = create_documents_df(spark, make_document_rows([None]))
    assert write_token_store(documents_df, vocabulary, str(tmp_path)).get(
        0
    ).tolist() == [70_000]
    with pytest.raises(FileExistsError):
        write_token_store(documents_df, vocabulary, str(tmp_path))


def test_shard_list_excludes_shards_from_failed_run(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "7.bin").write_bytes(b"made up, as if left by a failed run")
    write_token_store(
        create_documents_df(spark, make_document_rows([None])),
        jobs.store_vocabulary(),
        str(tmp_path),
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/shard_list"), [(0, 1, 0)])


def test_empty_store_returns_no_results(spark, tmp_path):
    store = write_token_store(
        create_documents_df(spark, []), jobs.store_vocabulary(), str(tmp_path)
    )
    assert store.get(0) is None and store.read(spark.range(5).toDF("doc_id")).isEmpty()
