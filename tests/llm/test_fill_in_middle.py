"""Tests for fill-in-the-middle against a pure-Python reference, and for the learned index's bounds."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ledgerwash.llm import jobs
from ledgerwash.llm.fill_in_middle import (
    Sentinels,
    rearrange_for_infilling,
    restore_text,
)
from ledgerwash.llm.rank_index import RankIndex
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    load_document_rows,
)
from tests.support import assert_rows

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
RESULT_COLUMNS = ("n_units", "form", "prefix_units", "middle_units", "output")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_fill_in_middle(doc_id, text, unit="code_point", seed=1):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    draws = [
        int(digits, 16) for digits in re.findall("." * 8, sha256(f"{seed}:{doc_id}"))
    ]
    if doc_id is None or not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            start,
            end - start,
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return len(units), "psm", start, end - start, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_job_matches_brute_force(spark, shop):
    expected = []
    for doc_id, text, _ in load_document_rows(shop):
        *split_metadata, output = brute_force_fill_in_middle(doc_id, text)
        expected.append((doc_id, *split_metadata, sha256(output), sha256(text or "")))
    assert_rows(jobs.fill_in_middle(spark, shop.folder), expected)


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_cases_round_trip(spark, unit):
    edge_case_texts = [
        "<P>",
        "a <S> b",
        "<M",
        "<<P<S<M",
        "P>S>M>",
        "x",
        "😀",
        "\n\n",
        " a",
    ] * 30
    mixed_width_text = "a" * 70_000 + "語" * 400_000 + "é " * 30_000
    rows = make_edge_case_documents() + make_document_rows(
        [mixed_width_text, *edge_case_texts]
    )
    documents = create_documents_df(spark, rows).withColumns(
        {"form": lit(0), "cuts": lit("mine")}
    )
    fim_df = rearrange_for_infilling(documents, seed=7, unit=unit)
    assert fim_df.columns == [*documents.drop("form").columns, *RESULT_COLUMNS]
    assert "Exchange" not in get_physical_plan(fim_df)

    restored = restore_text(col("output"), col("form"))
    actual = Counter(
        map(
            tuple,
            fim_df.select(
                "doc_id", "text", "cuts", restored, *RESULT_COLUMNS
            ).collect(),
        )
    )
    expected = (
        (n, t, "mine", t or "", *brute_force_fill_in_middle(n, t, unit, seed=7))
        for n, t, _ in rows
    )
    assert actual == Counter(expected)
    assert {row[5] for row in actual} == {"plain", "psm", "spm"}


def test_custom_sentinels_and_rates(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "«mid»")
    documents = create_documents_df(
        spark, make_document_rows(["a <P> b"] * 20 + ["a «mid» b"])
    )
    fim_df = rearrange_for_infilling(
        documents, percent=100, spm_percent=100, sentinels=sentinels
    )
    assert_rows(fim_df.groupBy("form").count(), [("spm", 20), ("plain", 1)])
    assert (
        fim_df.where(
            restore_text(col("output"), col("form"), sentinels) == col("text")
        ).count()
        == 21
    )


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("||", "<s>", "<m>"), ("", "s", "m")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="told apart"):
        Sentinels(*marks)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2**31), st.integers(1, 700)), max_size=12),
    st.sampled_from([1, 2, 4, 8]),
)
def test_rank_index_error_is_bounded_and_offsets_are_exact(runs, bits):
    offsets = np.cumsum(
        [step for step, count in runs for _ in range(count)], dtype=np.int64
    )
    index = RankIndex(offsets, bits)
    ranks = np.arange(len(offsets))
    assert (np.abs(index.predict(ranks) - offsets) <= index.max_error).all()
    assert index.offsets(ranks).tolist() == offsets.tolist()


def test_rank_index_uses_under_one_byte_per_character_for_prose():
    offsets = np.cumsum(
        [len(character.encode()) for character in generate_text("index", 30_000)]
    )
    index = RankIndex(offsets)
    ranks = np.arange(len(offsets))
    assert index.size < 0.7 * len(offsets)
    assert (index.offsets(ranks) == offsets).all() and (
        index.predict(ranks) != offsets
    ).any()


def test_empty_input_returns_no_rows(spark):
    assert rearrange_for_infilling(create_documents_df(spark, [])).collect() == []
