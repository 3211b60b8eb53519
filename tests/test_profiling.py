"""Column profiles against plain Python over whole tables and over made-up odd values."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from conftest import folder

from retail_mart.plans import profiling
from retail_mart.sources.tables import SOURCE_FILES


def expected_profile(values: list) -> tuple:
    """Rows, missing, distinct, padded, longest, earliest, latest, lowest, highest of a column's Python values."""
    known = [v for v in values if v is not None]
    texts = [v for v in known if isinstance(v, str)]
    times = [v for v in known if isinstance(v, datetime)]
    numbers = [float(v) for v in known if isinstance(v, (int, float)) and not math.isnan(v)]
    return (len(values), len(values) - len(known), len(set(known)), sum(v != v.strip(" \t\r\n") for v in texts), max(map(len, texts), default=None),
            min(times, default=None), max(times, default=None), min(numbers, default=None), max(numbers, default=None))


def check(row, want):
    got = (row.rows, row.nulls, row.distinct_values, row.padded or 0, row.longest,
           *(t and t.astimezone(timezone.utc) for t in (row.earliest, row.latest)), row.lowest, row.highest)
    assert abs(got[2] - want[2]) <= max(1, want[2] / 10), row
    assert got[:2] + got[3:] == want[:2] + want[3:], row


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_source_profile_equals_plain_python(spark, which):
    found = {(r.table, r.column): r for r in profiling.source_profile(spark, folder(which)).collect()}
    columns = 0
    for stem in SOURCE_FILES.values():
        table = pq.read_table(f"{folder(which)}/{stem}.parquet")
        for name in table.column_names:
            columns += 1
            check(found[stem, name], expected_profile(table[name].to_pylist()))
    assert len(found) == columns


def test_odd_values_and_empty_tables(spark):
    """Made-up values: not-a-number, padding (a wide space isn't), characters beyond 16 bits, and a type without measures of its own."""
    rows = [(" a", 1.5, True, 3), ("a\n", float("nan"), None, None), ("\U0001F600é", None, False, -4), (None, None, None, 3), ("", 2.5, True, 3), ("\u2003b", 2.5, True, 3)]
    df = spark.createDataFrame(rows, "`a.b` string, x double, flag boolean, n int")
    found = {(r.table, r.column): r for r in profiling.profile_tables(spark, {"t": df, "none": df.where("false")}).collect()}
    assert found["t", "a.b"][2:7] == (6, 1, 5, 2, 2)
    assert found["t", "x"][2:6] == (6, 2, 3, None) and found["t", "x"][-2:] == (1.5, 2.5)
    assert found["t", "flag"][2:] == (6, 2, 2, None, None, None, None, None, None)
    assert found["t", "n"][-2:] == (-4.0, 3.0)
    assert found["none", "a.b"][2:7] == (0, 0, 0, 0, None) and found["none", "n"][2:6] == (0, 0, 0, None)
