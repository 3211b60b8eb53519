"""Join helpers that keep shuffles balanced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of shuffle keys that rows with a NULL join key are spread over.
NULL_KEY_SPREAD = 1024


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str,
                              spread: int = NULL_KEY_SPREAD) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` that does not pile NULL keys into one shuffle partition.

    A NULL key never matches, but a hash shuffle still sends every such row to the same reducer. Here
    NULL keys are replaced, for partitioning only, by one of ``spread`` synthetic keys derived from a
    hash of the row, and an ``IS NOT NULL`` condition stops them from matching anything. Rows and
    columns are those of the plain left join (the right key column is not repeated).
    """
    lk, rk = "__left_key", "__right_key"
    salted = F.coalesce(
        F.col(key).cast("long"),
        # Spread NULLs over negative keys the right side is matched against only under the guard.
        -F.lit(1) - F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(spread)),
    )
    lhs = left.withColumn(lk, salted)
    rhs = right.withColumnRenamed(key, rk)
    cond = (F.col(lk) == F.col(rk)) & F.col(key).isNotNull()
    out = lhs.join(rhs, cond, "left")
    return out.drop(lk, rk)
