"""What the text operators share: reading the tables, word expressions and stored intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart import settings

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return. These are
# also the bytes at which ``bytes.split()`` splits, so Python and SQL stages see the same words.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = "_row_key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into a new folder of the cluster's shared storage and read it back.

    Cuts the lineage: if executors are lost later, their part is read again, not computed again.
    """
    spark = df.sparkSession
    folder = settings.run_scratch(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """A stored table as one side of a join: sent to all tasks if it has at most ``rows`` rows, else left to the planner."""
    return F.broadcast(df) if df.count() <= rows else df


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``ROW_KEY`` that tells all rows apart, whatever their ids; as it is if it has one.

    The keys are stored with the rows, so every later read finds the same ones.
    """
    return docs if ROW_KEY in docs.columns else store(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")


def row_key(docs: DataFrame) -> list[str]:
    """The column that operators pass on to their results if ``docs`` has it."""
    return [ROW_KEY] if ROW_KEY in docs.columns else []


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row key is in ``kept``."""
    return docs.join(kept.select(ROW_KEY), ROW_KEY, "left_semi").select(*docs.columns)
