"""Tests for curriculum mixing: per-source targets, weight schedules and training order."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit

from ledgerwash.llm import jobs
from ledgerwash.llm.curriculum import plan_curriculum
from tests.llm.corpus import (
    create_documents_df,
    get_keyed_documents,
    make_edge_case_documents,
    load_document_rows,
)
from tests.support import assert_rows


def compute_capped_targets(sizes):
    """Allocate the budget by weight, capping each source at 2x its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2.0 * sizes[source]
            del weights[source]


def assert_standard_mix(supply_df, sampled_by_doc, rows):
    documents = {
        n: (source, len((text or "").encode().split())) for n, text, source in rows
    }
    sizes = Counter()
    max_doc_size = Counter()
    sampled_by_source = Counter()
    for doc_id, (source, size) in documents.items():
        assert sampled_by_doc.get(doc_id, 0) in (0, size, 2 * size)
        sizes[source] += size
        sampled_by_source[source] += sampled_by_doc.get(doc_id, 0)
        max_doc_size[source] = max(max_doc_size[source], size)
    targets = compute_capped_targets(sizes)
    expected = [(n, size, sizes[s], targets[s]) for n, (s, size) in documents.items()]
    assert_rows(supply_df.select("doc_id", "size", "source_size", "target"), expected)
    assert all(
        abs(sampled_by_source[source] - targets[source]) <= max_doc_size[source] / 2
        for source in sizes
    )


def test_job_meets_source_targets(spark, shop):
    mixed_df = jobs.curriculum_mix(spark, shop.folder)
    assert_standard_mix(
        mixed_df,
        dict(mixed_df.select("doc_id", "taken").collect()),
        load_document_rows(shop),
    )


def test_edge_cases_produce_same_mix_on_large_data_paths(spark, request):
    rows = [*make_edge_case_documents(), (5000, "", "only empty")]
    mix = jobs.plan_standard_curriculum(create_documents_df(spark, rows, 1))
    draws = mix.draws.orderBy("position", "doc_id").collect()
    sampled_by_doc = dict(mix.draws.groupBy("doc_id").sum("size").collect())
    assert_standard_mix(mix.supply, sampled_by_doc, get_keyed_documents(rows).values())
    assert [draw.start for draw in draws] == [
        0,
        *accumulate(draw.size for draw in draws[:-1]),
    ]

    request.getfixturevalue("low_limits")
    documents = create_documents_df(spark, rows[::-1], 4)
    ordered_df = jobs.plan_standard_curriculum(documents).in_training_order()
    assert ordered_df.columns == documents.columns
    assert [row[:3] for row in ordered_df.collect()] == [
        get_keyed_documents(rows)[draw.doc_id] for draw in draws
    ]


def test_cumulative_samples_follow_schedule_integral(spark):
    schedules = {"fading": [4, 0], "flat": [2], "late": [0, 0, 0, 6, 4]}
    schedules |= {"off": [-1, None], "none": []}
    rows = [(n, "four words are here", list(schedules)[n % 5]) for n in range(2000)]
    lookup = create_map(*(lit(part) for pair in schedules.items() for part in pair))
    mix = plan_curriculum(
        create_documents_df(spark, rows), lookup[col("source")], budget=0.6
    )

    positions = defaultdict(list)
    for draw in mix.draws.collect():
        positions[rows[draw.doc_id][2]].append(draw.position)
    assert {
        source: len(source_positions) for source, source_positions in positions.items()
    } == dict.fromkeys(("fading", "flat", "late"), 400)
    times = np.linspace(0, 1, 100_001)
    for source, source_positions in positions.items():
        weights = schedules[source]
        integral = np.cumsum(np.interp(times, np.linspace(0, 1, len(weights)), weights))
        assert (
            np.abs(
                np.searchsorted(sorted(source_positions), times)
                - 400 * integral / integral[-1]
            ).max()
            < 0.6
        )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    rows = [(1, "a b", "x"), (2, "c", "y")]
    mix = plan_curriculum(
        create_documents_df(spark, rows), lit([1]), budget=10, max_epochs=3
    )
    assert_rows(mix.draws.groupBy("doc_id").count(), [(1, 3), (2, 3)])


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    mix = jobs.plan_standard_curriculum(create_documents_df(spark, rows))
    assert mix.in_training_order().isEmpty()
    assert_rows(mix.supply, [(row[0], 0, 0, 0.0) for row in rows])
