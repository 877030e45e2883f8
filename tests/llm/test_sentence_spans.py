"""Tests for sentence-span deduplication against a single-pass reference that tracks seen spans."""

import re

import pytest

from ledgerwash.llm import jobs
from ledgerwash.llm.sentence_spans import SpanConfig, remove_repeated_sentences
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    load_document_rows,
    texts_by_id,
)
from tests.support import assert_rows

SENTENCE_PATTERN = re.compile(
    r"""(?=\S).*?(?:\n|[.!?]["')\]]*\s|[。！？]|\Z)\s*""", re.ASCII | re.DOTALL
)
THREE_SENTENCES = SpanConfig(3, min_words=1, enough_words=10**6)


def brute_force_sentence_spans(rows, shape):
    seen = set()
    for doc_id, text in texts_by_id(rows).items():
        sentences = SENTENCE_PATTERN.findall(text)
        words = [sentence.encode().split() for sentence in sentences]

        def find_shortest_span(candidates):
            for start, end in candidates:
                word_count = sum(map(len, words[start:end]))
                if word_count >= shape.enough_words or (
                    end - start >= shape.sentences and word_count >= shape.min_words
                ):
                    return {(start, end)}
            return set()

        spans, removed = set(), set()
        for boundary in range(len(words) + 1):
            spans |= find_shortest_span(
                (boundary, end) for end in range(boundary, len(words) + 1)
            )
            spans |= find_shortest_span(
                (start, boundary) for start in reversed(range(boundary))
            )
        for start, end in sorted(spans):
            span = tuple(word for sentence in words[start:end] for word in sentence)
            if span in seen:
                removed.update(range(start, end))
            seen.add(span)
        indent = re.match(r"\s*", text, re.ASCII)[0]
        yield doc_id, indent + "".join(
            s for n, s in enumerate(sentences) if n not in removed
        )


def test_removes_only_later_occurrences_of_complete_spans(spark):
    cases = {
        "A. B! C? D.": "A. B! C? D.",
        "X. A.  B!\nC? Y.": "X. Y.",
        "A. B! Z. C? D.": "A. B! Z. C? D.",
        " A. B! C? D.": " ",
        "P. Q. R. S. P. Q. R.": "P. Q. R. S. ",
    }
    deduped_df = remove_repeated_sentences(
        create_documents_df(spark, make_document_rows(cases)), THREE_SENTENCES
    )
    assert_rows(deduped_df.select("text", "kept"), cases.items())


def test_job_matches_brute_force(spark, shop):
    deduped_df = jobs.sentence_span_dedup(spark, shop.folder)
    assert_rows(
        deduped_df.select("doc_id", "text"),
        brute_force_sentence_spans(load_document_rows(shop), SpanConfig()),
    )


@pytest.mark.parametrize("shape", [SpanConfig(), THREE_SENTENCES])
def test_edge_cases_on_large_data_paths(spark, low_limits, shape):
    rows = make_edge_case_documents()
    deduped_df = remove_repeated_sentences(create_documents_df(spark, rows), shape)
    assert_rows(
        deduped_df.select("doc_id", "kept"), brute_force_sentence_spans(rows, shape)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_sentences(create_documents_df(spark, [])).isEmpty()
