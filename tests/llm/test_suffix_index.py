"""Test suffix-array deduplication against brute-force counts of fixed-length substrings."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwash.llm import jobs, repeat_check
from ledgerwash.llm.spans import remove_spans
from ledgerwash.llm.suffix_index import SuffixIndex, remove_repeated_strings
from ledgerwash.llm.suffix_sampling import SuffixSampling
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    load_document_rows,
    texts_by_id,
)
from tests.support import assert_rows


def brute_force_substring_dedup(rows, length):
    """Yield (doc_id, original bytes, count of maximal removed spans, remaining bytes)."""
    texts = {doc_id: text.encode() for doc_id, text in texts_by_id(rows).items()}

    def hash_substrings(data):
        return (
            hash(data[offset : offset + length])
            for offset in range(len(data) - length + 1)
        )

    counts = Counter(
        substring_hash
        for data in texts.values()
        for substring_hash in hash_substrings(data)
    )
    for doc_id, data in texts.items():
        removal_mask = bytearray(len(data))
        for offset, substring_hash in enumerate(hash_substrings(data)):
            if counts[substring_hash] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
        span_count = sum(flag for flag, _ in groupby(removal_mask))
        yield doc_id, data, span_count, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(deduplicated_df, rows, length):
    actual = {
        row.doc_id: (len(row.spans), bytes(row.kept))
        for row in deduplicated_df.collect()
    }
    assert actual == {
        doc_id: (span_count, remaining)
        for doc_id, _, span_count, remaining in brute_force_substring_dedup(
            rows, length
        )
    }


def generate_two_letter_texts(count):
    rng = Random(count)
    return ["".join(rng.choices("aé", k=rng.randrange(120))) for _ in range(count)]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.integers(1, 24))
def test_samples_one_content_defined_suffix_per_substring(texts, length):
    data = "".join(texts).encode()
    doc_offsets = np.cumsum([0, *map(len, texts)])
    suffixes = SuffixSampling(length).sample(np.frombuffer(data, np.uint8), doc_offsets)
    sampled_offsets, starts = {}, []
    for _, position, start, end in zip(*suffixes):
        for offset in range(start, end - length + 1):
            starts.append(offset)
            assert (
                sampled_offsets.setdefault(
                    data[offset : offset + length], position - offset
                )
                == position - offset
            )
    assert starts == [
        offset
        for a, b in zip(doc_offsets, doc_offsets[1:])
        for offset in range(a, b - length + 1)
    ]


def test_suffix_array_dedup_matches_brute_force(spark, small_shop):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(remaining),
            span_count,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, data, span_count, remaining in brute_force_substring_dedup(
            load_document_rows(small_shop), 200
        )
    ]
    assert_rows(jobs.suffix_array_dedup(spark, small_shop.folder), expected)


def test_handles_edge_case_documents_and_repeats_near_min_length(spark):
    letters = "".join(Random(0).choices("abcdefgh", k=900))
    edge_cases = [
        *(
            f"{delimiter}{letters[:199]}{delimiter}{letters[300:500]}{delimiter}"
            for delimiter in "12"
        ),
        # The first two concatenate to the third, but matches never cross document boundaries.
        *(letters[600:750], letters[750:], letters[600:]),
    ]
    rows = make_edge_case_documents() + [
        (1000 + n, text, None) for n, text in enumerate(edge_cases)
    ]
    assert_matches_brute_force(
        remove_repeated_strings(create_documents_df(spark, rows), batches=2), rows, 200
    )


def test_splitting_skewed_prefixes_across_tasks_preserves_result(spark, low_limits):
    rows = make_document_rows(generate_two_letter_texts(150))
    assert_matches_brute_force(
        remove_repeated_strings(create_documents_df(spark, rows), 24, batches=1),
        rows,
        24,
    )


def test_levels_merge_in_powers_of_two_and_survive_reopen_and_failure(spark, tmp_path):
    rows = make_document_rows(generate_two_letter_texts(50))
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(
            spark, str(tmp_path), min_length=20 + batch, shards=2 + batch
        )
        if batch == 3:
            with pytest.raises(Exception, match="made to fail"):
                index.add(
                    spark.sql(
                        "SELECT 1 AS doc_id, string(raise_error('made to fail')) text"
                    )
                )
        index.add(create_documents_df(spark, rows[batch::5]))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]

    documents_df = create_documents_df(spark, rows)
    assert_matches_brute_force(
        remove_spans(documents_df, index.repeated_spans()), rows, 20
    )
    assert "Exchange" not in get_physical_plan(
        index._merge_scan(index.levels[1], index.levels[:1])
    )
    assert not spark.catalog.listTables(pattern="sharded_*")
    active_levels = [level.name for level in index.levels]
    assert {path.name for path in tmp_path.glob("level-*")} == {
        *active_levels,
        *index.superseded,
    }


def test_incremental_batch_compares_only_its_candidate_matches(
    spark, tmp_path, monkeypatch
):
    def make_text_with_passage(seed, passage_id):
        return f"{generate_text(seed, 40)} {generate_text(f'passage {passage_id}', 60)} {generate_text(seed + 999, 40)}"

    rows = make_document_rows(
        [
            *(make_text_with_passage(n, n // 2) for n in range(200)),
            generate_text("lone", 99),
        ]
    )
    new_rows = [(500, make_text_with_passage(500, 7), None), (501, rows[200][1], None)]
    SuffixIndex(spark, str(tmp_path)).add(create_documents_df(spark, rows))
    fetched_ids = []
    original_fetch = repeat_check._with_bytes

    def record_and_fetch(contexts, texts):
        fetched_ids.extend(row.doc_id for row in contexts.collect())
        return original_fetch(contexts, texts)

    monkeypatch.setattr(repeat_check, "_with_bytes", record_and_fetch)
    index = SuffixIndex(spark, str(tmp_path))
    index.add(create_documents_df(spark, new_rows))
    assert set(fetched_ids) == {14, 15, 500}
    assert_matches_brute_force(
        remove_spans(index.documents(), index.repeated_spans()), rows + new_rows, 200
    )


def test_duplicates_add_no_entries_to_merged_level(spark, tmp_path):
    index = SuffixIndex(spark, str(tmp_path))
    rows = make_document_rows([generate_text(0, 200)] * 200)
    index.add(create_documents_df(spark, rows[:1]))
    entry_count = spark.read.parquet(f"{tmp_path}/{index.levels[0].name}").count()
    index.add(create_documents_df(spark, rows[1:]))
    assert [path.name for path in tmp_path.glob("level-*")] == [index.levels[0].name]
    assert (
        spark.read.parquet(f"{tmp_path}/{index.levels[0].name}").count() == entry_count
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(create_documents_df(spark, []), batches=2).isEmpty()
