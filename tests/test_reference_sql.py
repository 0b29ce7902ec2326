"""Every query with reference SQL returns the SQL's rows, on the sample tables and on the odd rows."""

from __future__ import annotations

import pytest

from retention_lake import jobs
from retention_lake.reference_sql import reference_sql

from .compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, SQL[name])
