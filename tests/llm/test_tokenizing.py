"""Test that per-word encoding produces the same token IDs as full-text encoding."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerwash.llm import jobs, tokenizing
from ledgerwash.llm.tokenizing import Encoder
from tests.llm.corpus import make_edge_case_documents, generate_text
from tests.llm.tokens import encode_reference_ids

EDGE_CASE_FRAGMENTS = [
    *"   ",
    ".\n",
    *"aB1.,!-'s\n\t\x1c\x00\x85\xa0  　́Σİ語😀",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), min_size=1)


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("load", [jobs.packing_vocabulary, jobs.store_vocabulary])
def test_encoder_matches_reference_tokenizer(load, by_word):
    vocabulary = replace(load(), by_word=by_word)
    encoder = Encoder(vocabulary)

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS)
    @example([text or "" for _, text, _ in make_edge_case_documents()])
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
        assert actual == [encode_reference_ids(vocabulary, text) for text in texts]

    assert_matches_reference()


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    vocabulary = jobs.packing_vocabulary()
    encoder = Encoder(vocabulary)
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_reference_ids(
            vocabulary, text
        )
