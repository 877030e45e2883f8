"""Test every batch job with an exact result against its brute-force reference implementation."""

import pytest

from ledgerwash.catalog import BATCH_JOBS
from tests.expected import (
    accounting,
    analysis,
    deliveries,
    learned,
    ledger,
    names,
    prices,
    quality,
    repairs,
    sales,
    snapshots,
    standardize,
)
from tests.support import assert_rows, submit_jobs_concurrently

REFERENCE_MODULES = [
    sales,
    accounting,
    ledger,
    deliveries,
    standardize,
    repairs,
    prices,
    names,
    quality,
]
REFERENCE_MODULES += [snapshots, learned, analysis]
REFERENCE_JOBS = {
    name: vars(m)[name]
    for name in BATCH_JOBS
    for m in REFERENCE_MODULES
    if name in vars(m)
}

# These jobs are tested separately, using error bounds or accuracy on held-out rows.
INEXACT_JOB_PREFIXES = ("approx_", "learned_", "review_sample")


def assert_job_matches_reference(spark, job_name, tables):
    assert_rows(
        BATCH_JOBS[job_name](spark, tables.folder), REFERENCE_JOBS[job_name](tables)
    )


def test_every_exact_job_has_reference_implementation():
    assert set(REFERENCE_JOBS) == {
        name for name in BATCH_JOBS if not name.startswith(INEXACT_JOB_PREFIXES)
    }


@pytest.mark.parametrize("rows", [[], [(0.0,), (0.0,)], [(0.001,)], [(None,)]])
def test_assert_rows_raises_on_mismatch(spark, rows):
    with pytest.raises(AssertionError):
        assert_rows(spark.sql("SELECT 0D AS amount"), rows)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_shop):
    yield from submit_jobs_concurrently(
        request, test_on_odd_rows, lambda name: BATCH_JOBS[name](spark, odd_shop.folder)
    )


@pytest.mark.parametrize("name", REFERENCE_JOBS)
def test_on_odd_rows(odd_results, odd_shop, name):
    expected_rows = list(REFERENCE_JOBS[name](odd_shop))
    assert expected_rows
    assert_rows(odd_results[name].result(), expected_rows)


@pytest.mark.parametrize(
    "name",
    [
        "clean_sales",
        "clean_sales_corrected",
        "consolidate_purchases",
        "csv_file_validation",
        "monthly_drift",
        "similarity_join",
    ],
)
def test_job_matches_reference_on_shop_tables(spark, small_shop, name):
    assert_job_matches_reference(spark, name, small_shop)


@pytest.mark.parametrize(
    "name",
    [
        "clean_sales_report",
        "column_profile",
        "csv_sink",
        "dependency_strength",
        "discover_synonyms",
        "fuzzy_threshold_sweep",
        "imputation_backtest",
        "iqr_filter_until_stable",
        "learn_match_threshold",
        "monthly_drift",
        "similar_name_components",
        "standardize_lines",
    ],
)
def test_job_matches_reference_on_empty_tables(spark, empty_shop, name):
    assert_job_matches_reference(spark, name, empty_shop)


@pytest.mark.parametrize(
    "name",
    [
        "clean_sales",
        "clean_sales_corrected",
        "clean_sales_quarantine",
        "discover_synonyms",
        "near_duplicate_lines",
        "value_transitions",
    ],
)
def test_job_matches_reference_on_large_table_code_paths(
    spark, odd_shop, low_limits, name
):
    assert_job_matches_reference(spark, name, odd_shop)
