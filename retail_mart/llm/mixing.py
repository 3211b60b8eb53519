"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it. Among all rates between 0 and ``MOST`` that
give each source its target number of words, the one with the greatest entropy relative to taking every
document once is ``min(MOST, exp(dual * size))`` with one dual value per source. Newton's method solves
for the duals on the distinct sizes of each source. Rates are then rounded to whole copies: documents
get their extra copy in the order of a stable random number over the fraction of their rate
(sequential Poisson sampling), up to the place where the source's words come closest to the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_mart import settings
from retail_mart.llm.common import ROW_KEY, WORD, read_table, row_key, small_side, store, text_or_empty, with_row_keys

MOST = 2  # copies of a document, and so times its source's size
WEIGHTS = (3.0, 1.0, 2.0)
GROWTH = 1.5  # size of the mix against the input
ROUNDS = 60
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words between white space."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source: ``GROWTH`` times all words, shared by weight, none above ``MOST`` times its size.

    ``sizes`` has ``source`` and ``source_size``. Sources take the weights in code point order, the missing
    source last. What a source can't take is shared again by weight among the others: the level all open
    sources reach follows from sorting them by how soon they are full.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    n = len(WEIGHTS)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(every) - 1) % n + 1)
    weighted = sizes.withColumn("weight", weight).withColumn("full_at", F.col("source_size") * MOST / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) * GROWTH - F.coalesce(F.sum("source_size").over(before) * MOST, F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    # Once a source isn't full at its level, that level holds for all others; levels counted later are lower.
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everywhere)
    return levels.select("source", "source_size", F.least(
        F.col("source_size") * float(MOST), F.coalesce(level, F.lit(math.inf)) * F.col("weight")).alias("target"))


def _duals(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """The dual value of each source, by Newton steps on the log of its words, halving a bracket if one leaves it."""
    unit = F.col("source_size") / F.col("docs")
    facts = histogram.groupBy("source").agg(F.sum("docs").alias("docs"), F.min("size").alias("least"))
    state = (facts.join(targets, facts["source"].eqNullSafe(targets["source"])).drop(facts["source"])
             .select("source", "target", unit.alias("unit"), F.lit(0.0).alias("dual"),
                     F.lit(-1e6).alias("low"), (unit * math.log(MOST) / F.col("least")).alias("high"),
                     F.lit(False).alias("done")))
    state = state.checkpoint()
    for _ in range(ROUNDS):
        joined = histogram.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        x = F.col("size") / F.col("unit")
        tilt = F.col("dual") * x
        rate = F.when(tilt >= math.log(MOST), F.lit(float(MOST))).otherwise(F.exp(tilt))
        slope = F.when(tilt >= math.log(MOST), F.lit(0.0)).otherwise(rate * x)
        sums = joined.groupBy("of").agg(
            *(F.first(c).alias(c) for c in ("target", "unit", "dual", "low", "high", "done")),
            F.sum(F.col("docs") * F.col("size") * rate).alias("words"),
            F.sum(F.col("docs") * F.col("size") * slope).alias("slope"))
        above = F.col("words") >= F.col("target")
        low, high = F.when(above, F.col("low")).otherwise(F.col("dual")), F.when(above, F.col("dual")).otherwise(F.col("high"))
        step = F.col("dual") - F.log(F.col("words") / F.col("target")) * F.col("words") / F.col("slope")
        inside = (F.col("slope") > 0) & (F.col("words") > 0) & (step > low) & (step < high)
        done = F.abs(F.col("words") - F.col("target")) <= F.col("target") * 1e-9 + 1e-6
        state = sums.select(F.col("of").alias("source"), "target", "unit",
                            F.when(done, F.col("dual")).when(inside, step).otherwise((low + high) / 2).alias("dual"),
                            low.alias("low"), high.alias("high"), done.alias("done")).checkpoint()
        if state.where(~F.col("done") & (F.col("high") - F.col("low") > 1e-12)).isEmpty():
            break
    return state.select("source", "unit", "dual")


def mix_documents(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted of the source), ``taken``
    (``copies`` times ``size``), ``rate`` and ``copies`` (0 to ``MOST``). Documents without words are taken
    once. The missing source is a source. Equal input gives equal output; repeated ids are decided alike
    only if their sizes are equal. Row keys are passed on. An empty table gives an empty result.
    """
    key = row_key(docs)
    settings.ensure_checkpoint_dir(docs.sparkSession)
    sized = store(docs.select("doc_id", *key, "source", word_count(text_or_empty()).alias("size")), "sizes")
    histogram = sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes).checkpoint()
    duals = _duals(histogram, targets.where("source_size > 0"))
    known = (targets.join(duals.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
             .drop("of").withColumnRenamed("source", "of").checkpoint())
    rate = F.least(F.exp(F.least(F.col("dual") * F.col("size") / F.col("unit"), F.lit(1.0))), F.lit(float(MOST)))
    full = F.col("target") >= F.col("source_size") * float(MOST)
    rated = (sized.join(small_side(known), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("rate", F.when(F.col("size") == 0, F.lit(1.0)).when(full, F.lit(float(MOST))).otherwise(rate)))
    chance = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    part = F.col("rate") - F.floor("rate")
    # 0 to 1; from one half on, the plain rule "random number below the fraction" would not give a copy.
    turn = F.when(part > 0, chance / (chance + part))
    rated = store(rated.withColumn("turn", turn), "rates")
    last = _last_turn(rated)
    joined = rated.join(small_side(last.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")), "left")
    copies = (F.floor("rate") + F.when(F.col("turn") < F.col("until"), 1).otherwise(0)).cast("int")
    return joined.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
                         "rate", copies.alias("copies"), "source", *key)


def _last_turn(rated: DataFrame) -> DataFrame:
    """Per source, the turn below which documents get an extra copy, found in histograms of ever narrower bins."""
    turns = rated.where("turn IS NOT NULL").select("source", "turn", "size")
    base = rated.groupBy("source").agg((F.first("target") - F.sum(F.floor("rate") * F.col("size"))).alias("open"))
    state = base.select(F.col("source").alias("of"), "open", F.lit(0.0).alias("start"), F.lit(1.0).alias("width")).checkpoint()
    place = F.floor((F.col("turn") - F.col("start")) / F.col("width") * BINS)
    for _ in range(3):
        counts = (turns.join(state, F.col("source").eqNullSafe(F.col("of")))
                  .where((F.col("turn") >= F.col("start")) & (place < BINS))
                  .groupBy("source", "open", place.alias("bin")).agg(F.sum("size").alias("words")))
        through = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        # The first bin that doesn't fit as a whole is looked into more closely.
        found = counts.withColumn("through", through).groupBy("source").agg(
            F.max(F.when(F.col("through") <= F.col("open"), F.col("through"))).alias("used"),
            F.min(F.when(F.col("through") > F.col("open"), F.col("bin"))).alias("bin"))
        first = F.coalesce("bin", F.lit(BINS))
        state = state.join(found, F.col("of").eqNullSafe(F.col("source")), "left").select(
            "of", (F.col("open") - F.coalesce("used", F.lit(0))).alias("open"),
            (F.col("start") + first * F.col("width") / BINS).alias("start"), (F.col("width") / BINS).alias("width")).checkpoint()
    # The last bin holds a document or a few: they get a copy if that comes closer to the target.
    within = (F.col("turn") >= F.col("start")) & (F.col("turn") < F.col("start") + F.col("width"))
    rest = (turns.join(state, F.col("source").eqNullSafe(F.col("of"))).where(within)
            .groupBy("source").agg(F.sum("size").alias("words")))
    return state.join(rest, F.col("of").eqNullSafe(F.col("source")), "left").select(F.col("of").alias("source"), F.when(
        F.coalesce("words", F.lit(0)) <= 2 * F.col("open"), F.col("start") + F.col("width")).otherwise(F.col("start")).alias("until")).checkpoint()


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as ``mix_documents`` takes it, with the columns of ``docs``.

    Row keys are left out, as copies would share them.
    """
    keyed = with_row_keys(docs)
    taken = keyed.join(mix_documents(keyed).select(ROW_KEY, F.col("copies").alias("_copies")), ROW_KEY)
    return taken.withColumn("_turn", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).drop(ROW_KEY, "_copies", "_turn")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document, by source weights."""
    return mix_documents(read_table(spark, folder, "documents"))
