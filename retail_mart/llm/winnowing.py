"""Document fingerprints by winnowing, in SQL expressions only.

Every run of ``GRAM`` words gets a hash; of every ``WINDOW`` neighbouring hashes the smallest one is chosen, the
rightmost of equal ones, and kept with its position. Two texts that share ``GRAM + WINDOW - 1`` words in a
row therefore share a chosen hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_mart.llm.common import BLANKS, text_or_empty

GRAM = 5
WINDOW = 8
PRIME = (1 << 31) - 1
BASE = 1_000_003
PLACES = 1 << 31


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]


def _grams(words: Column) -> Column:
    """Polynomial hash of the words at every position, as a rolling hash has it; a short text has one gram.

    Hashes of two words give those of four, and these those of all ``GRAM`` (five) words.
    """
    square = BASE * BASE % PRIME
    codes = F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(F.lit(PRIME - 1)) + 1)
    padded = F.concat(codes, F.array_repeat(F.lit(0).cast("long"), GRAM - 1))

    def fives(one: Column) -> Column:
        twos = F.transform(one, lambda x, i: (x * BASE + F.get(one, i + 1)) % PRIME)
        return _let(twos, lambda two: F.transform(two, lambda x, i: (
            (x * square + F.get(two, i + 2)) % PRIME * BASE + F.get(one, i + 4)) % PRIME * PLACES + (PLACES - 1 - i)))

    return F.slice(_let(padded, fives), 1, F.greatest(F.size(words) - GRAM + 1, F.least(F.size(words), F.lit(1))))


def chosen_grams(text: Column) -> Column:
    """Chosen hashes with their positions, each packed into one number, in order of position; none if no words."""
    split = F.filter(F.split(F.lower(text), BLANKS), lambda w: w != "")

    def smallest(grams: Column, width: int = 1) -> Column:
        """The least of ``WINDOW`` values from each on, by doubling the width."""
        if width == WINDOW:
            return grams
        return _let(grams, lambda g: smallest(F.transform(g, lambda x, i: F.least(x, F.get(g, i + width))), 2 * width))

    def windows(grams: Column) -> Column:
        return F.slice(smallest(grams), 1, F.greatest(F.size(grams) - WINDOW + 1, F.lit(1)))

    return F.array_distinct(_let(_let(split, _grams), windows))


def gram_hashes(chosen: Column) -> Column:
    """The set of chosen hashes without their positions."""
    return F.array_distinct(F.transform(chosen, lambda x: F.shiftright(x, 31).cast("int")))


def as_text(chosen: Column) -> Column:
    """Fingerprint as text: ``hash@position`` of every chosen gram, the hash in hexadecimal digits."""
    return F.array_join(F.transform(chosen, lambda x: F.concat(
        F.hex(F.shiftright(x, 31)), F.lit("@"), (F.lit(PLACES - 1) - x.bitwiseAND(F.lit(PLACES - 1))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared among all hashes of two fingerprints (Jaccard), 0 to 1; two empty fingerprints are alike."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``chosen`` (packed hashes with positions) and ``fingerprint`` of every whole text.

    One row per input row. Equal texts have equal fingerprints; a missing or blank text has an empty one.
    """
    chosen = docs.select("doc_id", chosen_grams(text_or_empty()).alias("chosen"))
    return chosen.withColumn("fingerprint", as_text(F.col("chosen")))
