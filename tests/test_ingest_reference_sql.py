"""Ingest queries agree with their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_for
from wattframe.plans import ingest
from wattframe.plans.ingest_sql import QUERIES


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder, request):
    import os
    from tests.conftest import data_root
    root = os.path.join(data_root(), folder)
    expected = duckdb_for(root).sql(QUERIES[name]).df()
    got = getattr(ingest, name)(spark, root)
    assert_same(got, expected)
