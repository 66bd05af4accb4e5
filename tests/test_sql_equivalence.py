"""Every job stated in SQL returns the same rows as DuckDB running that SQL."""

import pytest

from nestframe import jobs
from nestframe.plans.sql import available, sql_text
from tests.compare import duckdb_rows, normalize, spark_rows


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    got_cols, got = spark_rows(getattr(jobs, name)(spark, base))
    want_cols, want = duckdb_rows(base, sql_text(name))
    assert got_cols == want_cols
    assert normalize(got) == normalize(want)
