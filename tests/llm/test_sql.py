"""Test corpus jobs against their equivalent SQL queries in DuckDB."""

import duckdb
import pytest

from ledgerwash.llm import jobs, sql
from tests.support import assert_rows


@pytest.mark.parametrize("name", ["fill_in_middle", "benchmark_decontamination"])
def test_job_matches_reference_sql(spark, small_shop, name):
    with duckdb.connect() as connection:
        for table in (jobs.DOCUMENTS, jobs.BENCHMARK):
            connection.read_parquet(f"{small_shop.folder}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(sql, name.upper()))
        result_df = getattr(jobs, name)(spark, small_shop.folder)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
