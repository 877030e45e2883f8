"""Tests for sequence packing: each token is packed once, sequences are full, and steps are balanced."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from ledgerwash.llm import jobs
from ledgerwash.llm.packing import PackingConfig, pack_documents
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    load_document_rows,
)
from tests.llm.tokens import encode_reference_ids


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.packing_vocabulary()


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by ``key_col`` and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [p[offset_col] for p in group] == [
            0,
            *accumulate(p.length for p in group[:-1]),
        ]
    return groups


def count_unfilled_sequences(pieces):
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    assert sorted(sequences) == list(range(len(sequences)))
    padding = [
        group[0].context - sum(p.length for p in group) for group in sequences.values()
    ]
    assert min(padding) >= 0
    return sum(map(bool, padding))


def brute_force_packing(lengths, tiers=(256, 512, 1024)):
    """Yield (context, pieces) per sequence, using a linear best-fit search over (length, row, start)."""
    chunks = (
        (row, n, offset)
        for row, n in enumerate(lengths)
        for offset in range(0, n, tiers[-1])
    )
    pending = [(min(tiers[-1], n - offset), row, offset) for row, n, offset in chunks]
    while pending:
        context, pieces = min(tier for tier in tiers if tier >= max(pending)[0]), []
        while pending and (remaining := context - sum(piece[0] for piece in pieces)):
            best_fit = max(
                (piece for piece in pending if piece[0] <= remaining),
                default=min(pending),
            )
            pending.remove(best_fit)
            length, row, start = best_fit
            pieces.append((min(length, remaining), row, start))
            pending += (
                [(length - remaining, row, start + remaining)]
                if length > remaining
                else []
            )
        yield context, tuple(pieces)


def test_job_packs_each_token_exactly_once(spark, small_shop, vocabulary):
    pieces = jobs.tiered_packing(spark, small_shop.folder).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text, _ in load_document_rows(small_shop):
        token_ids = np.array(encode_reference_ids(vocabulary, text), "<u4")
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            assert piece.doc_tokens == len(token_ids)
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[piece.start : piece.start + piece.length]
            )
    assert count_unfilled_sequences(pieces) <= 1

    pieces_by_row = group_contiguous_pieces(pieces, "row_id", "start")
    row_index = {row_id: index for index, row_id in enumerate(sorted(pieces_by_row))}
    packed = {
        (
            group[0].context,
            tuple((p.length, row_index[p.row_id], p.start) for p in group),
        )
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    }
    assert packed == set(
        brute_force_packing(
            [pieces_by_row[row_id][0].doc_tokens for row_id in row_index]
        )
    )


def test_edge_cases_round_trip(spark, low_limits, vocabulary):
    rows = make_edge_case_documents()
    config = PackingConfig(
        (16, 64, 256), workers=2, worker_tokens=256, pool_tokens=3000
    )
    pieces = pack_documents(
        create_documents_df(spark, rows), vocabulary, config
    ).collect()
    restored = Counter(
        (
            group[0].doc_id,
            tuple(np.frombuffer(b"".join(p.ids for p in group), "<u4").tolist()),
        )
        for group in group_contiguous_pieces(pieces, "row_id", "start").values()
    )
    assert restored == Counter(
        (n, tuple(encode_reference_ids(vocabulary, text))) for n, text, _ in rows
    )
    assert count_unfilled_sequences(pieces) < 15


def test_steps_use_single_tier_and_balance_worker_load(spark, vocabulary):
    rng = Random(0)
    texts = [generate_text(n, int(rng.lognormvariate(3.5, 1)) + 1) for n in range(4000)]
    config = PackingConfig(workers=4)
    pieces = pack_documents(
        create_documents_df(spark, make_document_rows(texts), 1), vocabulary, config
    ).collect()
    assert {piece.context for piece in pieces} == set(config.tiers)
    assert any(p.context == 1024 and p.length == p.doc_tokens <= 256 for p in pieces)
    short_doc_pieces = [
        piece for piece in pieces if piece.start == 0 and piece.doc_tokens <= 1024
    ]
    assert sum(
        piece.length == piece.doc_tokens for piece in short_doc_pieces
    ) > 0.9 * len(short_doc_pieces)

    tiers = defaultdict(set)
    loads = defaultdict(lambda: np.zeros((2, config.workers)))
    for piece in pieces:
        tiers[piece.step].add(piece.context)
        loads[piece.step][:, piece.worker] += piece.length, piece.length**2
    assert sorted(tiers) == list(range(len(tiers))) and all(
        len(t) == 1 for t in tiers.values()
    )
    costs = [
        cost for tokens, cost in loads.values() if all(tokens == config.worker_tokens)
    ]
    assert len(costs) >= len(loads) - len(config.tiers) - 1
    assert sum(cost.max() for cost in costs) < 1.03 * sum(cost.mean() for cost in costs)


def test_sequences_follow_file_order_regardless_of_file_size(
    spark, tmp_path, vocabulary
):
    documents = create_documents_df(
        spark, make_document_rows(generate_text(n, 10 + 3 * n) for n in range(90))
    )
    documents.repartitionByRange(6, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(f"{tmp_path}/ordered")
    config = PackingConfig(pool_tokens=1)
    pieces = pack_documents(
        spark.read.parquet(f"{tmp_path}/ordered"), vocabulary, config
    )
    doc_ids = [piece.doc_id for piece in pieces.orderBy("sequence_id").collect()]
    assert doc_ids == sorted(doc_ids)


def test_packs_joined_dataframe(spark, vocabulary):
    documents = create_documents_df(spark, make_document_rows(["", None, ""]))
    joined_df = documents.join(
        create_documents_df(spark, make_document_rows("ab")), "doc_id", "left_semi"
    )
    assert sorted(
        piece.doc_id for piece in pack_documents(joined_df, vocabulary).collect()
    ) == [0, 1]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"tiers": (512, 256)}, {"tiers": ()}, {"worker_tokens": 100}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        PackingConfig(**settings)
