"""Every query with a SQL statement returns exactly the rows DuckDB computes from the same tables."""

import pytest

from adfunnel.oracle import statements
from adfunnel.plans import runs
from tests.compare import assert_same

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(runs, name)(spark, folder)
    assert_same(df, folder, STATEMENTS[name])
