"""Tests for index-based benchmark decontamination against a brute-force scan."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ledgerwash.llm import jobs, positional_index
from ledgerwash.llm.decontamination import find_benchmark_matches, measure_contamination
from ledgerwash.llm.positional_index import build_index, open_index, extract_terms
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    load_document_rows,
    texts_by_id,
)
from tests.support import assert_rows, collect_rows


def split_words(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_occurrences(texts, items, size=10, slop=2):
    """Yield (item_id, doc_id, start, end, gaps) for every match, using a brute-force scan."""
    windows = {}
    for item_id, text in items:
        words = split_words(text)
        for offset in range(max(len(words) - size + 1, min(1, len(words)))):
            windows.setdefault(words[offset], set()).add(
                (item_id, tuple(words[offset : offset + size]))
            )
    for doc_id, text in texts.items():
        words = split_words(text)
        for start, word in enumerate(words):
            for item_id, window in windows.get(word, ()):
                for gaps in range(slop + 1):
                    word_iter = iter(words[start : start + len(window) + gaps])
                    if all(term in word_iter for term in window):
                        yield item_id, doc_id, start, start + len(window) + gaps, gaps
                        break


def compute_coverage(matches, doc_id, max_gaps):
    """Return a document's matched word positions and item IDs, allowing up to ``max_gaps`` gaps."""
    doc_matches = [
        match for match in matches if match[1] == doc_id and match[4] <= max_gaps
    ]
    positions = {
        position for *_, start, end, _ in doc_matches for position in range(start, end)
    }
    return sorted(positions), sorted({match[0] for match in doc_matches} - {None})


def create_items_df(spark, items):
    clashing_columns = dict.fromkeys(
        ["terms", "phrase", "doc_id", "start"], lit("mine")
    )
    return spark.createDataFrame(items, "item_id bigint, text string").withColumns(
        clashing_columns
    )


def test_job_matches_brute_force_without_python_udfs(spark, shop):
    texts = texts_by_id(load_document_rows(shop))
    matches = list(
        find_occurrences(
            texts, [(row["item_id"], row["text"]) for row in shop["benchmark"]]
        )
    )
    expected = []
    for doc_id, text in texts.items():
        positions, items = compute_coverage(matches, doc_id, 0)
        items_hash = hashlib.sha256(
            ",".join(sorted(map(str, items))).encode()
        ).hexdigest()
        exact = (len(positions), len(items), items_hash, bool(positions))
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                *exact,
                *map(len, compute_coverage(matches, doc_id, 2)),
            )
        )
    report = jobs.benchmark_decontamination(spark, shop.folder)
    assert matches and not re.search("Python|Arrow|Pandas", get_physical_plan(report))
    assert_rows(report, expected)


def test_edge_case_documents_and_items_on_large_data_paths(spark, low_limits, tmp_path):
    passage = generate_text("passage", 70)
    gapped_passage = " ".join(
        word for n, word in enumerate(generate_text(5, 105).split()) if n % 7
    )
    items = [
        (1, passage),
        (1, passage),
        (1, "two WORDS"),
        (10, passage.upper()),
        (2, gapped_passage),
    ]
    items += [
        (None, "one"),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "ab " * 11),
        (7, "οδος"),
    ]
    items += [(8, "it-s 😀"), (9, "ΟΔΟΣ"), (11, generate_text("long", 30_000)[-150:])]
    rows = make_edge_case_documents()
    texts = texts_by_id(rows)
    index = build_index(create_documents_df(spark, rows), str(tmp_path))
    matches = list(find_occurrences(texts, items))
    assert {match[4] for match in matches} == {0, 1, 2}

    report = measure_contamination(index, create_items_df(spark, items)).collect()
    assert sorted(row.doc_id for row in report) == list(texts)
    for doc_id, n_words, exact_spans, exact_items, near_spans, near_items in report:
        assert n_words == len(split_words(texts[doc_id]))
        for spans, item_ids, gaps in (
            (exact_spans, exact_items, 0),
            (near_spans, near_items, 2),
        ):
            positions = [position for span in spans for position in range(*span)]
            assert (positions, item_ids) == compute_coverage(matches, doc_id, gaps)


@pytest.fixture(scope="module")
def babble(spark, tmp_path_factory):
    """Index random texts over a four-word vocabulary, so overlapping and near matches are common."""
    rng = Random(0)
    index_dir = str(tmp_path_factory.mktemp("index"))
    rows = make_document_rows(
        " ".join(rng.choices("abcd", [8, 4, 2, 1], k=n * 9)) for n in range(25)
    )
    build_index(create_documents_df(spark, rows), index_dir, shard_bytes=1000)
    return texts_by_id(rows), open_index(spark, index_dir)


@pytest.mark.parametrize(("slop", "rarest"), [(0, 2), (1, 1), (3, 2), (2, 9)])
def test_phrase_search_with_varying_slop_and_posting_list_count(
    spark, babble, slop, rarest
):
    texts, index = babble
    rng = Random(slop)
    items = [(n, " ".join(rng.choices("abcdd", k=n % 8))) for n in range(40)] + [
        (99, "a e")
    ]
    phrases = create_items_df(spark, items).select(
        "item_id", extract_terms(col("text"))
    )
    matches_df = index.search(phrases.toDF("phrase", "terms"), slop, rarest)
    assert_rows(matches_df, find_occurrences(texts, items, slop=slop))


def test_sliding_window_size_is_configurable(spark, babble):
    texts, index = babble
    items = [(1, "a b c d a b c d d"), (2, "b c d a")]
    matches_df = find_benchmark_matches(
        index, create_items_df(spark, items), window_words=4, slop=1
    )
    assert_rows(matches_df, find_occurrences(texts, items, size=4, slop=1))


def test_intersects_only_rarest_posting_lists_without_shuffle(
    spark, tmp_path, monkeypatch
):
    rows = make_document_rows(
        ["the of " * 500 + f"rare{n} word{n % 3}" for n in range(12)]
    )
    index = build_index(create_documents_df(spark, rows), str(tmp_path))
    staged_dfs = []
    monkeypatch.setattr(
        positional_index, "stage", lambda df: staged_dfs.append(df) or df
    )
    matches_df = find_benchmark_matches(
        index, create_items_df(spark, [(1, "the of the of rare4 word1")])
    )
    assert_rows(matches_df.where("gaps = 0"), [(1, 4, 996, 1002, 0)])
    (candidates,) = staged_dfs
    assert [row[1:] for row in collect_rows(candidates)] == [(4, 996)]
    assert "Exchange hashpartitioning" not in get_physical_plan(candidates)


def test_empty_tables(spark, babble, tmp_path):
    texts, index = babble
    report = measure_contamination(index, create_items_df(spark, []))
    assert report.where("spans = array() AND near_items = array()").count() == len(
        texts
    )
    with pytest.raises(FileNotFoundError):
        open_index(spark, str(tmp_path))
    empty_index = build_index(create_documents_df(spark, []), str(tmp_path))
    assert (
        measure_contamination(empty_index, create_items_df(spark, [(1, "a")])).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        build_index(create_documents_df(spark, []), str(tmp_path))
