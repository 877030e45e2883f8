"""Tests for similarity scores, similarity joins and canonicalization. All names are synthetic."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from ledgerwash.functions.similarity import similarity
from ledgerwash.operators import balls, candidates, canonical, seeds
from ledgerwash.operators import similarity as joins
from ledgerwash.operators.buckets import count_join_pairs, join_buckets
from ledgerwash.operators.candidates import index_names, join_on_length_bands
from ledgerwash.operators.duplicates import find_near_duplicates
from ledgerwash.operators.graphs import connected_components, greedy_independent_set
from ledgerwash.operators.similarity import (
    approx_similarity_join,
    similar_pairs,
    similarity_join,
    with_best_match,
)
from ledgerwash.plans import names as name_jobs
from ledgerwash.scratch import materialize
from ledgerwash.settings import NAMES_PER_CELL, MAX_UNINDEXED_NAMES, WAVE_PAIRS_PER_NAME
from tests.expected import names as expected
from tests.expected import values as v
from tests.support import assert_rows, collect_rows


def generate_misspellings(
    seed, originals, each, letters="aeioubcdrst éÃ9🔥語", lengths=(1, 3, 9, 20, 70)
):
    """Generate variants of random names by inserting, substituting or deleting characters."""
    rng = random.Random(seed)
    variants = []
    for _ in range(originals):
        original = rng.choices(letters, k=rng.choice(lengths))
        for _ in range(each):
            chars = list(original)
            for _ in range(rng.randrange(len(chars) // 4 + 2)):
                pos = rng.randrange(len(chars) + 1)
                chars[pos : pos + rng.randrange(2)] = rng.choices(
                    letters, k=rng.randrange(2)
                )
            variants.append("".join(chars))
    rng.shuffle(variants)
    return variants


def create_names_df(spark, names):
    return spark.createDataFrame([(name,) for name in set(names)], "name string")


def collect_canonical_names(spark, names, threshold=60):
    df = spark.createDataFrame(list(enumerate(names)), "place bigint, name string")
    result_df = canonical.fuzzy_canonicalize(df, "name", "place", threshold)
    return [name for _, name in sorted(collect_rows(result_df))]


def scored(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    return df.withColumn("score", similarity(col("a"), col("b")))


def test_similarity_matches_known_scores(spark):
    expected_rows = [
        ("Notebook", "Notebok", 93),
        ("Notebook", "NOTEBOOK", 12),
        ("aaaaa", "aaabb", 60),
        ("abcdefgh", "abcxxxxx", 38),
        ("", "", 100),
        ("", "a", 0),
        (None, "a", None),
    ]
    assert_rows(scored(spark, [row[:2] for row in expected_rows]), expected_rows)


def test_batch_scoring_of_long_strings_propagates_carry_across_machine_words(spark):
    texts = generate_misspellings(
        1, originals=8, each=3, letters="ab語", lengths=(100, 150)
    )
    texts += ["a" * length for length in (128, 129, 191, 192)] + [
        "a" * 64 + "b" * 64 + "a"
    ]
    pairs = list(product(texts, repeat=2))
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    result_df = df.withColumn("score", similarity(col("a"), col("b")))
    assert_rows(result_df, [(a, b, v.score(a, b)) for a, b in pairs])


def test_similarity_near_machine_word_boundary(spark):
    texts = generate_misspellings(
        0, originals=12, each=2, lengths=(0, 2, 63, 64, 65, 140)
    )
    pairs = list(product([*texts, "a" * 64, "a" * 65], repeat=2))
    assert_rows(scored(spark, pairs), [(a, b, v.score(a, b)) for a, b in pairs])


@pytest.mark.parametrize("threshold", [1, 38, 60, 85, 100])
def test_similarity_join_finds_all_matching_pairs(spark, threshold):
    names = [
        *generate_misspellings(threshold, originals=30, each=4),
        "",
        "x" * 200,
        "x" * 201,
    ]
    pairs_df = similarity_join(create_names_df(spark, names), threshold)
    assert_rows(pairs_df, expected.find_similar_pairs(names, threshold))


@pytest.mark.parametrize("threshold", [60, 84, 92, 100])
def test_similarity_join_on_large_vocabulary_finds_each_pair_once(
    spark, low_limits, threshold
):
    names = generate_misspellings(1, originals=16, each=8, lengths=(3, 9, 14, 20, 110))
    names += ["", "x" * 200, "x" * 201]
    pairs_df = similarity_join(create_names_df(spark, names), threshold)
    assert_rows(pairs_df, expected.find_similar_pairs(names, threshold))


def test_segment_join_of_two_large_vocabularies(spark, low_limits):
    names = generate_misspellings(
        5, originals=24, each=14, letters="abcdefgh", lengths=(4, 7, 13, 26, 60)
    )
    sides = [{"", *names[start::2]} for start in (0, 1)]
    left, right = (index_names(create_names_df(spark, side)) for side in sides)
    actual = similar_pairs(left, 85, others=right).selectExpr(
        "a.name AS x", "b.name AS y", "score"
    )
    scores = ((a, b, v.score(a, b)) for a, b in product(*sides))
    assert_rows(actual, [pair for pair in scores if pair[2] >= 85])


@pytest.mark.parametrize("threshold", [0, 101])
def test_similarity_join_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="between 1 and 100"):
        similarity_join(create_names_df(spark, ["a"]), threshold)


def test_best_match_breaks_score_ties_by_smallest_label(spark):
    candidate_rows = [
        ("abcx", "second"),
        ("abcy", "first"),
        ("abzz", "distant"),
        ("", "empty"),
    ]
    matched_df = with_best_match(
        create_names_df(spark, ["abcd", "qqqq", ""]),
        spark.createDataFrame(candidate_rows, "name string, label string"),
        threshold=50,
    )
    assert_rows(
        matched_df, [("abcd", "first", 75), ("qqqq", None, None), ("", "empty", 100)]
    )


def test_approx_join_has_high_recall_and_no_false_positives(spark, low_limits):
    names = generate_misspellings(
        2, originals=40, each=8, letters="aeioubcdfglmnprstv ", lengths=(14, 30)
    )
    true_pairs = {
        tuple(pair.values()) for pair in expected.find_similar_pairs(names, 92)
    }
    actual_pairs = collect_rows(
        approx_similarity_join(create_names_df(spark, names), 92)
    )
    assert len(true_pairs) > 100
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.9 * len(true_pairs)
    assert set(actual_pairs) <= true_pairs


def test_approx_join_on_customer_names(spark, small_shop):
    names = filter(
        None, (v.fold(row["cliente"]) for row in small_shop["purchase_export"])
    )
    true_pairs = {
        tuple(pair.values()) for pair in expected.find_similar_pairs(names, 92)
    }
    actual_pairs = set(
        collect_rows(name_jobs.approx_similarity_join(spark, small_shop.folder))
    )
    assert actual_pairs <= true_pairs
    assert len(actual_pairs) >= 0.9 * len(true_pairs) > 0


def test_approx_join_rejects_low_threshold(spark):
    with pytest.raises(ValueError, match="too low"):
        approx_similarity_join(create_names_df(spark, ["a"]), 60)


def test_approx_join_matches_are_stable_as_vocabulary_grows(spark):
    base, extra = (
        set(generate_misspellings(seed, 60, 6, lengths=(14, 30))) for seed in (6, 7)
    )
    base_pairs, combined_pairs = (
        collect_rows(
            approx_similarity_join(
                create_names_df(spark, names), 85, hashes_per_band=9, bands=3
            )
        )
        for names in (base, base | extra)
    )
    assert set(base_pairs) == {
        pair for pair in combined_pairs if base.issuperset(pair[:2])
    }
    assert 0 < len(base_pairs) < len(list(expected.find_similar_pairs(base, 85)))


def test_approx_join_derives_band_count_from_band_size(spark):
    pairs_df = approx_similarity_join(
        create_names_df(spark, ["abcdefgh", "abcdefgx"]), 85, 0.9, 8
    )
    assert_rows(pairs_df, [("abcdefgh", "abcdefgx", 88)])


def test_length_band_join_prunes_product_name_pairs(spark, shop):
    names = index_names(create_names_df(spark, v.drop_nulls(expected.products(shop))))
    assert (
        join_on_length_bands(names, None, 60, []).count()
        < names.rows * (names.rows - 1) / 2
    )


@pytest.fixture
def scored_pairs(monkeypatch):
    """Return a list that records the number of pairs scored by each similarity join."""
    counts, original_scored = [], joins.scored

    def count_and_score(pairs_df, threshold):
        materialized = materialize(pairs_df)
        counts.append(materialized.rows)
        return original_scored(materialized.frame, threshold)

    for module in (joins, seeds):
        monkeypatch.setattr(module, "scored", count_and_score)
    return counts


@pytest.fixture
def enumerated_pairs(monkeypatch):
    """Return a list that records each join's candidate pair count (names or metric balls)."""
    counts = []

    def count_and_join(left, right, keys, *args):
        counts.append(count_join_pairs(left, right, keys))
        return join_buckets(left, right, keys, *args)

    for module in (balls, candidates):
        monkeypatch.setattr(module, "join_buckets", count_and_join)
    return counts


def test_index_prunes_most_candidate_pairs_on_shop_data(
    spark, large_shop, configure, enumerated_pairs
):
    matches = collect_rows(name_jobs.similarity_join(spark, large_shop.folder))
    indexed_candidate_count = sum(enumerated_pairs)
    configure({MAX_UNINDEXED_NAMES.name: 10**9})
    assert_rows(name_jobs.similarity_join(spark, large_shop.folder), matches)
    assert len(matches) < indexed_candidate_count < enumerated_pairs[-1] / 6


@pytest.mark.parametrize(
    ("threshold", "by_segments"),
    [(20, False), (60, False), (75, False), (55, True), (78, True)],
)
def test_join_is_exact_with_large_radius_balls_and_short_segments(
    spark, configure, monkeypatch, threshold, by_segments
):
    configure(
        {MAX_UNINDEXED_NAMES.name: 1, NAMES_PER_CELL.name: 40 if by_segments else 4096}
    )
    monkeypatch.setattr(candidates, "_SELECTIVE_SHARE", float("inf"))
    monkeypatch.setattr(balls, "_LEAST_CLOSENESS", 0)
    names = [
        *generate_misspellings(9, 20, 14, letters="abcdé", lengths=(2, 6, 13, 40, 90)),
        "",
    ]
    pairs_df = similarity_join(create_names_df(spark, names), threshold)
    assert_rows(pairs_df, expected.find_similar_pairs(names, threshold))

    sides = [set(names[::3]), set(names[100:])]
    left, right = (index_names(create_names_df(spark, side)) for side in sides)
    actual = similar_pairs(left, threshold, others=right).select(
        "a.name", "b.name", "score"
    )
    scores = ((a, b, v.score(a, b)) for a, b in product(*sides))
    assert_rows(
        actual.toDF("x", "y", "score"),
        [pair for pair in scores if pair[2] >= threshold],
    )


def test_clustering_merges_variants_across_partitions(spark, configure):
    configure({NAMES_PER_CELL.name: 100})
    rng = random.Random(1)
    products = ["".join(rng.choices("aeioubcdfglmnprstv", k=24)) for _ in range(100)]
    names = [
        name[:pos] + "x" + name[pos + 1 :] for name in products for pos in range(24)
    ]
    clustered = balls.cluster_into_balls(
        index_names(create_names_df(spark, names + products)), 60
    )
    assignments = collect_rows(
        clustered.frame.select("name", "_centre.name", "_strays")
    )
    assert len({centre for _, centre, _ in assignments}) < 1.2 * len(products)
    assert all(
        round(100 - 100 * distance / 24) == v.score(a, b)
        for a, b, distance in assignments
    )


def create_dense_cluster_df(spark, unrelated, cluster_size=20_000):
    """Return a (place, name) DataFrame and its names: unrelated first, then mutually similar."""
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + n) for n in range(5000)]
    names = [
        "".join(rng.choices(alphabet, k=rng.randrange(7, 12))) for _ in range(unrelated)
    ]
    names += [f"notebook ultra slim silver edition {n:05}" for n in range(cluster_size)]
    return (
        spark.createDataFrame(list(enumerate(names)), "place bigint, name string"),
        names,
    )


@pytest.mark.parametrize(("unrelated", "threshold"), [(0, 60), (20_000, 80)])
def test_dense_cluster_is_canonicalized_without_all_pairs_comparison(
    spark, scored_pairs, enumerated_pairs, unrelated, threshold
):
    df, names = create_dense_cluster_df(spark, unrelated)
    result_df = canonical.fuzzy_canonicalize(df, "name", "place", threshold)
    assert_rows(
        result_df, [(pos, names[min(pos, unrelated)]) for pos in range(len(names))]
    )
    assert sum(scored_pairs) <= sum(enumerated_pairs) < 30 * len(names)


def test_dense_cluster_forms_one_component_without_all_pairs_comparison(
    spark, scored_pairs, enumerated_pairs
):
    df, names = create_dense_cluster_df(spark, unrelated=100)
    components_df = canonical.name_components(
        canonical.build_vocabulary(df, "name", "place"), 60
    )
    assert_rows(
        components_df.groupBy("component_names").count(), [(1, 100), (20_000, 20_000)]
    )
    assert sum(scored_pairs) <= sum(enumerated_pairs) < 30 * len(names)


def test_dense_cluster_duplicates_map_to_first_row_without_all_pairs_comparison(
    spark, scored_pairs, enumerated_pairs
):
    df, names = create_dense_cluster_df(spark, unrelated=100)
    duplicates_df = find_near_duplicates(
        df, "place", [col("place") >= 0], col("name"), 60
    )
    assert_rows(duplicates_df.groupBy("duplicate_of").count(), [(100, 19_999)])
    assert sum(scored_pairs) <= sum(enumerated_pairs) < 30 * len(names)


def test_overlapping_clusters_preserve_components_and_first_matches(spark, configure):
    configure({WAVE_PAIRS_PER_NAME.name: 1})
    names = list(
        dict.fromkeys(
            generate_misspellings(8, 14, 25, letters="abcdefg", lengths=(6, 9))
        )
    )
    df = spark.createDataFrame(list(enumerate(names)), "place bigint, name string")
    export = {"purchase_export": [{"produto": name} for name in names]}
    components_df = canonical.name_components(
        canonical.build_vocabulary(df, "name", "place"), 60
    )
    assert_rows(components_df, expected.similar_name_components(export))

    first_matches = (
        next(n for n, b in enumerate(names) if v.score(a, b) >= 70) for a in names
    )
    duplicates_df = find_near_duplicates(
        df, "place", [col("place") >= 0], col("name"), 70
    )
    expected_rows = [
        (pos, first) for pos, first in enumerate(first_matches) if first < pos
    ]
    assert_rows(duplicates_df.select("place", "duplicate_of"), expected_rows)


def test_canonicalization_uses_last_matching_seed(spark):
    names = ["aaaaa"] * 3 + ["aaabb", None] + ["abbbb"] * 2
    assert collect_canonical_names(spark, names) == ["aaaaa"] * 3 + [
        "abbbb",
        None,
        "abbbb",
        "abbbb",
    ]


def test_canonicalization_depends_on_row_order(spark):
    assert (
        collect_canonical_names(spark, ["aaabb"] + ["aaaaa"] * 3 + ["abbbb"] * 2)
        == ["aaaaa"] * 6
    )


def test_batched_canonicalization_within_blocks_matches_sequential_reference(
    spark, low_limits
):
    names = generate_misspellings(
        3, originals=24, each=6, letters="abcdef", lengths=(5, 9)
    )
    rows = [
        {"place": i, "block": min(i % 4, 1), "name": name}
        for i, name in enumerate(names)
    ]
    expected_rows = []
    for group in v.groups(rows, "block").values():
        expected_rows += v.rewritten(
            group, name=expected.merge(v.column(group, "name"), 70)[1].get
        )
    df = spark.createDataFrame(rows, "place bigint, block int, name string")
    assert_rows(
        canonical.fuzzy_canonicalize(df, "name", "place", 70, ["block"]), expected_rows
    )


def test_greedy_independent_set_handles_long_chain_without_pass_per_edge(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": 2})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges_df = spark.range(2999).selectExpr("id AS earlier", "id + 1 AS later")
    independent_set = greedy_independent_set(spark.range(3000).toDF("node"), edges_df)
    assert_rows(independent_set.frame, [(node,) for node in range(0, 3000, 2)])


def test_greedy_independent_set_handles_node_edges_spanning_arrow_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, expected_nodes = random.Random(2), set()
    edges = {tuple(sorted(rng.sample(range(-50, 50), 2))) for _ in range(300)}
    for node in range(-50, 50):
        if not any((earlier, node) in edges for earlier in expected_nodes):
            expected_nodes.add(node)
    edges_df = spark.createDataFrame(list(edges), "earlier bigint, later bigint")
    independent_set = greedy_independent_set(
        spark.range(-50, 50).toDF("node"), edges_df
    )
    assert_rows(independent_set.frame, [(node,) for node in expected_nodes])


def test_connected_components_handles_chains_of_any_length(spark):
    ids = random.Random(4).sample(range(2001), 2001)
    chains = [ids[:1500], ids[1500:2000], ids[2000:]]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint").repartition(
        4
    )
    components_df = connected_components(spark.range(2001).toDF("node"), edges_df)
    groups = v.groups(
        [row.asDict() for row in components_df.collect()], "component"
    ).values()
    assert {frozenset(v.column(group, "node")) for group in groups} == set(
        map(frozenset, chains)
    )
