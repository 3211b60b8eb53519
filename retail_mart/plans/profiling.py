"""A profile of every column of the source tables, to find gaps, future dates and stray white space before building on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_mart.sources.tables import SOURCE_FILES, read_sources

BLANKS = " \t\r\n"
LANES = 512  # partial results of many tasks are added up in this many groups before the last step
SKETCH = 14  # log2 of a sketch's registers: distinct counts are off by 0.7% as a rule, and exact while few

PARTIAL = ("rows long, nulls long, sketch binary, padded long, longest long, earliest timestamp, latest timestamp, "
           "lowest double, highest double")


def _measures(field: T.StructField) -> Column:
    """What one column says in a part of its table; measures that do not suit its type are NULL."""
    value = F.col("`" + field.name.replace("`", "``") + "`")
    text = isinstance(field.dataType, T.StringType)
    moment = isinstance(field.dataType, T.TimestampType)
    number = F.when(~F.isnan(value.cast("double")), value.cast("double")) if isinstance(field.dataType, T.NumericType) else F.lit(None)
    none = F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column"),
        F.struct(F.count(F.lit(1)), F.count_if(value.isNull()), F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(SKETCH)),
                 F.count_if(F.btrim(value, F.lit(BLANKS)) != value) if text else none, F.max(F.char_length(value)) if text else none,
                 F.min(value) if moment else none, F.max(value) if moment else none,
                 F.min(number), F.max(number)).cast(f"struct<{PARTIAL.replace(' ', ':').replace(',:', ',')}>").alias("part"))


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each table and column, empty tables included; repeated rows count each time.

    ``distinct_values`` comes from a sketch. ``padded`` counts texts that begin or end with a blank, tab or line break, ``longest`` is in
    code points. Every table is read once. Its tasks' results are merged in groups first, so no task gets those of all.
    """
    nothing = [(name, f.name, 0, 0, 0 if isinstance(f.dataType, T.StringType) else None) for name, df in tables.items() for f in df.schema]
    parts = [spark.createDataFrame(nothing, "table string, column string, rows long, nulls long, padded long")]
    for name, df in tables.items():
        lanes = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(LANES)).alias("lane")).agg(F.array(*map(_measures, df.schema)).alias("columns"))
        parts.append(lanes.select(F.lit(name).alias("table"), F.explode("columns").alias("c")).select("table", "c.column", "c.part.*"))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("table", "column")
    return merged.agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("long").alias("distinct_values"),
        F.sum("padded").alias("padded"), F.max("longest").alias("longest"), F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile of all seven source tables as they are, named by their files."""
    return profile_tables(spark, {SOURCE_FILES[name]: df for name, df in read_sources(spark, root).items()})
