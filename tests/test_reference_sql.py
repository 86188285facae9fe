"""Every query with reference SQL matches it, on clean and on dirty inputs."""

from __future__ import annotations

import pytest

from strata.operators.reference_sql import reference_sql
from strata.plans import jobs
from tests.compare import diff, duckdb_for

REFERENCE = reference_sql()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    con = duckdb_for(path)
    problems = diff(getattr(jobs, name)(spark, path), con, REFERENCE[name])
    assert not problems, "\n".join(problems)
