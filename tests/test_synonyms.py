"""Tests for synonym rule proposals when placeholder purchase IDs contain every spelling variant."""

from random import Random

from ledgerwash.operators import synonyms
from ledgerwash.operators.buckets import count_join_pairs
from tests.expected.standardize import propose_column_synonyms
from tests.support import assert_rows


def assert_rules_match_reference(spark, lines):
    rows = [
        {"id_da_compra": purchase_id, "cidade": city} for purchase_id, city in lines
    ]
    df = spark.createDataFrame(rows, "id_da_compra bigint, cidade string")
    expected = list(propose_column_synonyms(rows, "cidade"))
    assert_rows(synonyms.propose_rules(df, "id_da_compra", ["cidade"]), expected)
    return expected


def test_placeholder_purchase_is_counted_without_join_explosion(spark, monkeypatch):
    pair_counts = []
    original_sparse_product = synonyms.sparse_product

    def count_and_multiply(left, right, keys, wanted):
        pair_counts.append(count_join_pairs(left, right, keys))
        return original_sparse_product(left, right, keys, wanted)

    monkeypatch.setattr(synonyms, "sparse_product", count_and_multiply)
    lines = [
        (purchase_id, f"{c} {n}")
        for n in range(500)
        for c in "Cc"
        for purchase_id in (0, n + 1, -n - 1)
    ]
    lines += [(1000 + n, f"C {n}") for n in range(500)] * 2
    assert (
        len(assert_rules_match_reference(spark, lines)) == 500
        and pair_counts[0] < 10 * 1000
    )


def test_proposes_rules_supported_only_by_high_cardinality_purchases(spark):
    rng = Random(0)
    lines = [
        (purchase_id, str(n))
        for purchase_id in range(7)
        for n in rng.sample(range(70), 40)
    ]
    lines += [(rng.randrange(7, 60), str(rng.randrange(70))) for _ in range(150)]
    assert len(assert_rules_match_reference(spark, lines)) > 10
