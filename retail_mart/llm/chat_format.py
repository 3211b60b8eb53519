"""Conversations as training text: turns between control strings, and which parts of the text are to be learned.

A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``. Rows of one role that follow each other share a turn; their texts
stand apart by ``<|im_sep|>``, so the rows can be told apart again. Inside roles and texts every ``<|`` gets a backslash
between its characters (and ``<\\|`` one more), so only the template itself writes control strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _split(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", r"\|"))


def _merged(rows: Column) -> Column:
    """Sorted rows as turns: each an array of the neighbouring rows that share a role."""
    last = F.size(rows)
    before = F.concat(F.array(F.lit(None).cast("string")), F.transform(rows, lambda r: r["role"]))
    opens = F.zip_with(F.transform(rows, lambda r: r["role"]), before, lambda role, old: ~role.eqNullSafe(old))
    # Places, from 1, of the rows that open a turn. The array of earlier roles is one longer than the rows.
    starts = F.filter(F.transform(opens, lambda new, i: F.when(new & (i < last), i + 1)), lambda i: i.isNotNull())
    ends = F.concat(F.slice(starts, F.lit(2), F.greatest(F.size(starts) - 1, F.lit(0))), F.array(last + 1))
    return F.zip_with(starts, ends, lambda a, b: F.slice(rows, a, b - a))


def _segments(turn: Column) -> Column:
    """One turn in pieces of text, each with its ``label``: whether it is to be learned."""
    role = turn[0]["role"]
    opening = F.struct(F.concat(F.lit(START), role).alias("text"), F.lit(False).alias("label"))
    texts = F.flatten(F.transform(turn, lambda r: F.array(
        F.struct(F.lit(SEPARATOR).alias("text"), F.lit(False).alias("label")),
        F.struct(r["text"].alias("text"), (role == LEARNED).alias("label")))))
    return F.concat(F.array(opening), texts, F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("label"))))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``text`` and ``segments`` of every conversation, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``segments`` holds the text in pieces ``(text, label)``; those labelled true, the assistant's texts, are to be learned.
    Rows are taken by ``turn``, a missing one first, then by role and text; repeated rows all stay. A missing role or text
    is empty. A row without ``conv_id`` is a conversation of its own. Texts are taken whole, whatever their length; a
    conversation becomes one value, so it must fit into a row. An empty table gives an empty result.
    """
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    rows = conversations.select("conv_id", F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone"),
                                F.struct("turn", role.alias("role"), text.alias("text")).alias("row"))
    sorted_rows = rows.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    turns = sorted_rows.select("conv_id", _merged(F.col("rows")).alias("turns"))
    pieces = turns.select("conv_id", F.flatten(F.transform("turns", _segments)).alias("segments"))
    return pieces.select("conv_id", F.array_join("segments.text", "").alias("text"), "segments")


def rows_of(text: Column) -> Column:
    """The rows behind a formatted text: an array of ``role`` and ``text``, as they were before escaping."""
    turns = F.filter(_split(text, END), lambda t: t != "")
    fields = F.transform(turns, lambda t: _split(F.substring(t, F.lit(len(START) + 1), F.length(t)), SEPARATOR))
    return F.flatten(F.transform(fields, lambda f: F.transform(
        F.slice(f, F.lit(2), F.size(f) - 1), lambda t: F.struct(unescape(f[0]).alias("role"), unescape(t).alias("text")))))


def learned_text(segments: Column) -> Column:
    """All text that is to be learned, unescaped and joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["label"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests, to compare with the source."""
    formatted = format_conversations(conversations)
    read = formatted.select("conv_id", F.char_length("text").cast("long").alias("formatted_chars"),
                            rows_of(F.col("text")).alias("rows"), learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("rows", lambda r: F.concat(r["role"], F.lit("\n"), r["text"], F.lit("\n")))
    return read.select("conv_id", F.size("rows").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
