"""Bounded ingestion slices.

Facts are cut at a cutoff instant; dimensions are copied whole. Order lines are cut by their parent
order's timestamp, not their own, so a line created just after midnight on the cutoff day for an
order placed before it is never brought in without its order (and vice versa).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart.settings import as_utc


def slice_since(df: DataFrame, ts_col: str, cutoff) -> DataFrame:
    """Rows with ``ts_col >= cutoff`` (inclusive); NULL timestamps are left out.

    The bare column is compared with a timestamp literal, so the predicate reaches the Parquet scan.
    """
    return df.where(F.col(ts_col) >= F.lit(as_utc(cutoff)))


def slice_by_parent(child: DataFrame, parent_slice: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Child rows with at least one parent in ``parent_slice`` (a semi-join).

    Keeps every child column in its source order and each child row as often as it occurs: a parent
    matched twice adds no copies, and children with a NULL key or no parent are left out.
    """
    keys = [on] if isinstance(on, str) else list(on)
    parents = parent_slice.select(*keys)
    return child.join(parents, keys, "left_semi").select(*child.columns)


def copy_dimension(df: DataFrame) -> DataFrame:
    """A dimension is copied whole and unchanged."""
    return df
