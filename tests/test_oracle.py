"""Jobs whose result SQL can state, checked against DuckDB on real folders."""

from __future__ import annotations

import pytest

from claimguard.plans import audit, claims, modeling, quality, timeline
from claimguard.plans.oracle import oracle_queries

from compare import assert_same

MODULES = [claims, quality, modeling, audit, timeline]


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same(job(name)(spark, root), root, oracle_queries()[name])
