"""Jobs that write tables: their results equal DuckDB statements on every column they fix."""

from pathlib import Path

import pytest

import adfunnel
from adfunnel.plans import runs
from tests.compare import assert_same

PARTIAL = Path(adfunnel.__file__).parent / "plans" / "sql" / "partial"
OPEN = {"_ingest_seq", "id"}


@pytest.mark.parametrize("name", sorted(p.stem for p in PARTIAL.glob("*.sql")))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(runs, name)(spark, folder)
    assert_same(df, folder, (PARTIAL / f"{name}.sql").read_text(), ignore=tuple(OPEN))
