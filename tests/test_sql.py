"""Test jobs that have a SQL equivalent against DuckDB results on the shop tables."""

import duckdb
import pytest

from ledgerwash.catalog import JOBS
from ledgerwash.plans.sql import (
    ledger,
    names,
    prices,
    quality,
    repairs,
    snapshots,
    standardize,
)
from ledgerwash.streaming import sql as streams
from tests.odd_tables import SCHEMAS
from tests.support import assert_rows, submit_jobs_concurrently

STATEMENTS = {
    name: vars(module)[name.upper()]
    for module in (
        standardize,
        repairs,
        prices,
        snapshots,
        names,
        quality,
        ledger,
        streams,
    )
    for name in JOBS
    if name.upper() in vars(module)
}


@pytest.fixture(scope="module")
def database(shop):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{shop.folder}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, shop):
    yield from submit_jobs_concurrently(
        request,
        test_job_equals_its_statement,
        lambda name: JOBS[name](spark, shop.folder),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_equals_its_statement(results, database, name):
    expected = database.sql(STATEMENTS[name])
    actual_df = results[name].result()
    assert actual_df.columns == expected.columns
    assert_rows(actual_df, expected.fetchall())
