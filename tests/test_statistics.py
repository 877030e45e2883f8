"""Tests for modes, imputation and outliers on small examples and groups that span partitions."""

import random

import pytest
from pyspark.sql.functions import col

from ledgerwash.operators import dependencies, missing, modes, outliers
from ledgerwash.operators.duplicates import drop_duplicates, later_copies
from ledgerwash.operators.ordering import with_row_number, with_lag
from ledgerwash.operators.quantiles import quartiles, value_counts
from tests.expected import prices as expected_prices
from tests.expected import values as v
from tests.support import assert_rows


def create_group_df(spark, *amounts):
    rows = [("g", None if amount is None else float(amount)) for amount in amounts]
    return spark.createDataFrame(rows, "key string, amount double")


def collect_amounts(df):
    return sorted(row.amount for row in df.collect())


@pytest.fixture
def sellers(spark):
    rows = [(1, "b"), (1, "a"), (1, None), (2, None), (3, "c"), (None, "z")]
    return spark.createDataFrame(rows, "key bigint, seller string")


@pytest.fixture
def skewed_prices(spark):
    """Heavy-tailed prices with many ties. About half of the rows share one hot product key."""
    rng = random.Random(1)
    rows = [
        {
            "entry_id": index,
            "produto": rng.choice(["hot", f"p{rng.randrange(25)}"]),
            "marca": "m",
            "valor": None if rng.random() < 0.2 else round(rng.lognormvariate(2, 1), 1),
        }
        for index in range(400)
    ]
    schema = "entry_id bigint, produto string, marca string, valor double"
    return rows, spark.createDataFrame(rows, schema)


def test_overwrite_with_mode_picks_smallest_on_tie_and_returns_null_for_null_keys(
    sellers,
):
    result_df = modes.overwrite_with_mode(sellers, ["key"], "seller")
    assert_rows(result_df, [(1, "a")] * 3 + [(2, None), (3, "c"), (None, None)])


def test_fill_with_mode_preserves_non_null_values(sellers):
    filled_df = modes.fill_with_mode(sellers, ["key"], "seller")
    assert_rows(
        filled_df, [(1, "b"), (1, "a"), (1, "a"), (2, None), (3, "c"), (None, "z")]
    )


def test_global_imputation_uses_midpoint_of_mean_and_median(spark):
    imputed_df = missing.impute_mean_median(
        create_group_df(spark, 1, 2, 9, None), ["amount"]
    )
    assert collect_amounts(imputed_df) == [1, 2, 3, 9]


def test_all_null_column_has_no_fill_value(spark):
    assert missing.mean_median_fills(create_group_df(spark, None), ["amount"]) == {}


def test_mean_handles_amounts_that_overflow_decimal(spark):
    fill_values = missing.mean_median_fills(
        create_group_df(spark, 0, 0, 6e300), ["amount"]
    )
    assert fill_values == pytest.approx({"amount": 1e300})


def test_mean_is_independent_of_partitioning(skewed_prices, low_limits, configure):
    fill_values = []
    for num_partitions in (1, 7):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        fill_values.append(
            missing.mean_median_fills(skewed_prices[1], ["valor"])["valor"]
        )
    assert (
        fill_values[0]
        == fill_values[1]
        == pytest.approx(v.midpoint(v.column(skewed_prices[0], "valor")))
    )


def test_median_imputation_averages_middle_values_for_even_count(spark):
    imputed_df = missing.impute_group_median(
        create_group_df(spark, 10, 20, None), ["key"], "amount"
    )
    assert collect_amounts(imputed_df) == [10, 15, 20]


def test_quartiles_interpolate(spark):
    filtered_df = outliers.iqr_filter(
        create_group_df(spark, 10, 11, 12, 100), ["key"], "amount"
    )
    assert_rows(filtered_df, [("g", amount, 10.75, 34.0) for amount in (10, 11, 12)])


def test_iqr_filter_keeps_only_mode_when_iqr_is_zero(spark):
    filtered_df = outliers.iqr_filter(
        create_group_df(spark, 5, 5, 5, 5, 6), ["key"], "amount"
    )
    assert collect_amounts(filtered_df) == [5] * 4


def test_iqr_filter_keeps_boundary_value_despite_rounding_error(spark):
    amounts = [0.1, 0.1, 0.2, 0.3, 0.6000001]
    assert (
        collect_amounts(
            outliers.iqr_filter(create_group_df(spark, *amounts), ["key"], "amount")
        )
        == amounts
    )


@pytest.mark.parametrize("fill_nulls", [False, True])
def test_quartiles_for_groups_spanning_partitions(
    skewed_prices, low_limits, fill_nulls
):
    rows, df = skewed_prices
    expected = []
    for product, group in v.groups(rows, "produto").items():
        prices = v.column(group, "valor")
        median, non_null_prices = v.median(prices), v.drop_nulls(prices)
        quartile_input = (
            [v.otherwise(price, median) for price in prices]
            if fill_nulls
            else non_null_prices
        )
        if non_null_prices:
            expected.append(
                (product, len(non_null_prices), median, *v.quartiles(quartile_input))
            )
    counts = value_counts(df, ["produto"], "valor")
    assert_rows(quartiles(counts, ["produto"], fill_nulls=fill_nulls), expected)


def test_iterative_outlier_flagging_for_groups_spanning_partitions(
    skewed_prices, low_limits
):
    rows, df = skewed_prices
    expected = list(
        expected_prices.iqr_filter_until_stable({"marketplace_lines": rows})
    )
    assert (
        max(row["dropped_in_round"] or 0 for row in expected if row["produto"] == "hot")
        > 1
    )
    flagged_df = outliers.flag_outliers_iteratively(
        df, ["produto", "marca"], "valor", "dropped_in_round"
    )
    assert_rows(flagged_df, expected)


def test_row_number_and_lag_continue_across_partitions(spark, low_limits):
    df = spark.range(100).select(
        (col("id") < 90).alias("key"), (-col("id")).alias("place")
    )
    numbered_df = with_row_number(df, ["key"], ["place"], "ordinal")
    expected = [(n < 90, -n, (90 if n < 90 else 100) - n) for n in range(100)]
    assert_rows(
        with_lag(numbered_df, ["key"], ["place"], "ordinal", "previous").select(
            "key", "place", "ordinal", "previous"
        ),
        [(*row, row[2] - 1 or None) for row in expected],
    )


def test_repair_dependency_skips_rows_with_nulls(spark):
    rows = [("P", "A"), ("P", "A"), ("P", "B"), ("P", None), (None, "C")]
    df = spark.createDataFrame(rows, "product string, brand string")
    repaired_df = dependencies.repair_dependency(df, "product", "brand")
    assert_rows(repaired_df, [("P", "A")] * 3 + rows[3:])
    assert dependencies.find_dependency_violations(
        repaired_df, "product", "brand"
    ).isEmpty()


def test_tied_modes_are_not_dependency_violations(spark):
    rows = [
        ("P", "A"),
        ("P", "A"),
        ("P", "AB"),
        ("P", "AB"),
        ("P", "B"),
        ("T", "C"),
        ("T", "D"),
    ]
    df = spark.createDataFrame(rows, "product string, brand string")
    violations_df = dependencies.find_dependency_violations(
        df, "product", "brand", list_ties=True
    )
    assert_rows(violations_df, [("P", "B", "A|AB")])


def test_deduplication_treats_nulls_as_equal_but_distinct_from_empty_strings(spark):
    df = spark.createDataFrame(
        [(3, None), (1, None), (2, "")], "place int, `a.b` string"
    )
    assert_rows(drop_duplicates(df, "place", "copies"), [(1, None, 2), (2, "", 1)])
    assert_rows(later_copies(df, "place"), [(3, None, 1)])
