"""Each query with reference SQL returns the same rows as DuckDB running that SQL.

Run on the small copy of the tables with nulls, repeated rows and repeated
keys, where the edge cases live.
"""

from __future__ import annotations

import os

import pytest
from compare import diff_rows, duck_for

from salesmart import queries
from salesmart.plans import reference_sql


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_matches_reference_sql(spark, odd_dir, duck_odd, name):
    got = [tuple(r) for r in getattr(queries, name)(spark, odd_dir).collect()]
    want = duck_odd.execute(reference_sql.BY_QUERY[name]).fetchall()
    assert diff_rows(got, want) == []
