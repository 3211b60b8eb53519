"""Exact deduplication by sorting contents.

Texts without their white space are dealt to partitions by ranges (Spark samples the splitters) and
sorted there, so equal texts become neighbours; comparing neighbours in full finds the groups. The order is that of a text's
first characters, then of its hash, then of the whole text, so that splitters are short and few comparisons
are long. A text with more than ``CROWD`` copies is dealt over several places of the order, whose few results are merged
afterwards, so no task gets a whole crowd of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_mart.llm.common import BLANKS, read_table, row_key, small_side, store, text_or_empty

CROWD = 256
FIRST = 32  # characters of a text that range partitioning looks at


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the member with the most code points, then
    the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.
    Missing and blank texts form one group. Of rows that repeat the kept id, one is kept. A missing id
    sorts before all others. Row keys are passed on. An empty table gives an empty result.
    """
    key = row_key(docs)
    text = text_or_empty()
    rows = docs.select("doc_id", *key, F.char_length(text).cast("long").alias("n_chars"),
                       F.regexp_replace(text, BLANKS, "").alias("body"))
    rows = rows.withColumn("hash", F.xxhash64("body"))
    crowds = store(rows.groupBy("hash").count().where(F.col("count") > CROWD), "crowded-texts")
    crowded = not crowds.isEmpty()
    if crowded:
        lane = F.pmod(F.xxhash64("doc_id", "hash", *key), F.ceil(F.col("count") / CROWD)).cast("int")
        rows = rows.join(small_side(crowds), "hash", "left").withColumn("lane", F.coalesce(lane, F.lit(-1)))
    else:
        rows = rows.withColumn("lane", F.lit(-1))
    place = ("start", "hash", "lane")
    dealt = rows.withColumn("start", F.substring("body", 1, FIRST)).repartitionByRange(*place)
    order = Window.partitionBy(*place, "body").orderBy(F.col("n_chars").desc(), "doc_id")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = dealt.select("doc_id", *key, "lane", F.row_number().over(order).alias("place"),
                        F.first(F.struct((-F.col("n_chars")).alias("less"), "doc_id")).over(whole).alias("best"),
                        F.count(F.lit(1)).over(whole).alias("size"), "body")
    runs = runs.withColumn("text_sha256", F.sha2("body", 256)).drop("body")
    if crowded:
        runs = store(runs, "content-runs")
        merged = store(runs.where("lane >= 0 AND place = 1").groupBy("text_sha256")
                       .agg(F.min("best").alias("all_best"), F.sum("size").alias("all_size")), "merged-runs")
        runs = (runs.join(small_side(merged), "text_sha256", "left")
                .withColumn("best", F.coalesce("all_best", "best"))
                .withColumn("size", F.coalesce("all_size", "size")))
    keep_id = F.col("best.doc_id")
    return runs.select("doc_id", keep_id.alias("keep_id"), F.col("size").alias("group_size"),
                       ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"), "text_sha256", *key)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
