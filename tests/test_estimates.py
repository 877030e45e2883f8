"""Check estimates and samples against exact results, within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerwash.operators import sketches
from ledgerwash.plans import estimates, quality
from tests.expected import values as v
from tests.expected.prices import group_by_product_and_brand
from tests.expected.repairs import complete, load_marketplace_rows
from tests.odd_tables import write_tables
from tests.support import assert_rows, collect_rows


@pytest.fixture(params=["shop", "odd_shop", "empty_shop"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile, error, slack=0.0):
    sorted_values = sorted(values)
    last_index = len(values) - 1
    lower_bound = sorted_values[math.floor((quantile - error) * last_index)]
    upper_bound = sorted_values[math.ceil((quantile + error) * last_index)]
    assert lower_bound - slack <= estimate <= upper_bound + slack


def assert_set_sizes(actual, before, after):
    exact = {
        "before": before,
        "after": after,
        "common": before & after,
        "removed": before - after,
        "added": after - before,
    }
    tolerance = 0.005 * len(before | after) + 2
    assert sorted(measure for measure, _ in actual) == sorted(exact)
    for measure, estimate in actual:
        assert (
            abs(estimate - len(exact[measure]))
            <= 0.03 * len(exact[measure]) + tolerance
        )


def test_approx_price_fences_within_error_bounds(spark, tables):
    groups = group_by_product_and_brand(
        complete(load_marketplace_rows(tables), "valor")
    )
    rows = estimates.approx_price_fences(spark, tables.folder).collect()
    assert sorted((row.produto, row.marca) for row in rows) == sorted(groups)
    for row in rows:
        prices = v.column(groups[row.produto, row.marca], "valor")
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_rank(estimate, prices, quantile, error=0.01)
        assert row.prices == len(prices)
        assert row.lower_fence == row.q1 - 1.5 * (row.q3 - row.q1)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.outliers == sum(
            v.is_outlier(price, row.q1, row.q3) for price in prices
        )


def test_approx_mean_median_imputation_within_error_bounds(spark, tables):
    input_rows = load_marketplace_rows(tables)
    rows = sorted(estimates.approx_impute_mean_median(spark, tables.folder).collect())
    for name in ("valor", "frete"):
        non_null = v.drop_nulls(v.column(input_rows, name))
        assert v.column(rows, f"{name}_filled") == [
            row[name] is None for row in input_rows
        ]
        assert [row[name] for row in rows if not row[f"{name}_filled"]] == non_null
        if non_null:
            (imputed,) = {row[name] for row in rows if row[f"{name}_filled"]}
            median = 2 * imputed - math.fsum(non_null) / len(non_null)
            assert_near_rank(
                median, non_null, 0.5, error=0.001, slack=1e-6 + 1e-12 * abs(imputed)
            )


def test_approx_distinct_profile_within_error_bounds(spark, tables):
    groups = defaultdict(list)
    for row in v.rewritten(tables["purchase_export"], id_da_compra=v.null_safe(str)):
        for name in ("id_da_compra", "cliente", "produto", "vendedor", "cep"):
            if value := v.fold(row[name]):
                groups[v.month(v.day(row["data"])), name].append(value)
                groups["all", name].append(value)
    rows = collect_rows(estimates.approx_distinct_profile(spark, tables.folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for month, name, _, estimate in rows:
        assert estimate == pytest.approx(len(set(groups[month, name])), rel=0.05, abs=2)


def test_approx_frequent_values_within_error_bounds(spark, tables):
    rows = estimates.approx_frequent_values(spark, tables.folder).collect()
    for name in ("id_da_compra", "cliente", "produto", "vendedor", "cep", "cidade"):
        counts = Counter(
            map(str, v.drop_nulls(v.column(tables["purchase_export"], name)))
        )
        non_null_count = counts.total()
        reported = [row for row in rows if row.column_name == name]
        heavy_hitters = {
            value for value in counts if counts[value] >= 0.01 * non_null_count
        }
        assert heavy_hitters <= {row.spelling for row in reported}
        for row in reported:
            assert row.column_lines == non_null_count
            assert counts[row.spelling] >= 0.005 * non_null_count
            assert (
                abs(row.lines_estimate - counts[row.spelling])
                <= 0.0025 * non_null_count
            )


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "IF(id % 100 = 0, -1, IF(id % 250 = 1, -2, id)) AS key"
    )
    (actual,) = sketches.approx_frequent_values(
        df, ["key"], estimates.DOMINANT_SHARE
    ).collect()
    assert actual.spelling == "-1"
    assert actual.lines_estimate == pytest.approx(4000, abs=1000)


def test_approx_key_diff_within_error_bounds(spark, tables):
    sides = (
        v.groups(tables[t], "id_da_compra")
        for t in ("purchase_export", "purchase_reexport")
    )
    assert_set_sizes(
        collect_rows(estimates.approx_key_diff(spark, tables.folder)), *map(set, sides)
    )


def test_approx_key_diff_when_cardinality_exceeds_sketch_capacity(spark):
    key_ranges = [(0, 600_000), (50_000, 620_000)]
    key_sketches = [
        sketches.build_key_sketch(spark.range(*bounds), "id") for bounds in key_ranges
    ]
    assert len(key_sketches[0].first().sketch) < 2**20
    actual = collect_rows(sketches.compare_key_sketches(*key_sketches))
    assert_set_sizes(actual, *(set(range(*bounds)) for bounds in key_ranges))


def get_stratum(row):
    values = [
        v.money(row["valor"]),
        v.day(row["data"]),
        v.number(row["frete"]),
        row["vendedor"],
    ]
    return ["price", "date", "fee", "seller", "none"][[*values, None].index(None)]


def test_review_sample_is_stratified_and_weighted(spark, tables):
    export = [row | {"stratum": get_stratum(row)} for row in tables["purchase_export"]]
    strata = v.groups(export, "stratum")
    sample = v.groups(quality.review_sample(spark, tables.folder).collect(), "stratum")
    assert sample.keys() == strata.keys()
    for stratum, rows in sample.items():
        ids = v.column(strata[stratum], "line_id")
        sampled_ids = set(v.column(rows, "line_id"))
        assert sampled_ids <= set(ids)
        assert len(rows) == len(sampled_ids) == min(100, len(ids))
        assert {row.stratum_lines for row in rows} == {len(ids)}
        assert {row.weight for row in rows} == {len(ids) / len(rows)}
        if len(ids) > 100:
            assert 28 <= len(sampled_ids.intersection(ids[: len(ids) // 2])) <= 72


def test_review_sample_does_not_depend_on_row_order(spark, shop, tmp_path):
    reversed_folder = write_tables(
        tmp_path, purchase_export=shop["purchase_export"][::-1]
    )
    sample = collect_rows(quality.review_sample(spark, shop.folder))
    assert_rows(quality.review_sample(spark, reversed_folder), sample)
