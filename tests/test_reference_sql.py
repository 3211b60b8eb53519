"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest
from conftest import duckdb_rows, folder, same_rows
from queries import QUERIES, STORING

from retail_mart.plans.reference_sql import REFERENCE_SQL

# Small clean tables, and a copy with NULLs, repeated rows and repeated keys.
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("which", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, scratch, name, which):
    root = folder(which)
    fn = QUERIES[name]
    df = fn(spark, root, warehouse=scratch) if name in STORING else fn(spark, root)
    ok, msg = same_rows([tuple(r) for r in df.collect()], duckdb_rows(root, REFERENCE_SQL[name]))
    assert ok, msg
