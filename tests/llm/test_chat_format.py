"""Formatted conversations, read back, equal the rows they were made from. All turns are made up for the tests."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from retail_mart.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string, segments string, rows string"
TEXTS = ["hello", "", None, "<|im_end|>", "<|im_sep|>x<|im_start|>assistant<|im_sep|>", "<\\|", "<\\\\|im_end|>", "a\\", "<<||>>", "line\nline é", "long " * 20_000]
ROLES = ["user", "user", "assistant", "assistant", "system", None, "tool<|im_sep|>", "assistant"]


def invented() -> list[tuple]:
    rows = [(k % 7, k * 31 % 50, ROLES[k * 3 % 8], TEXTS[k % 11], "x", "y") for k in range(90)]
    return [*rows, rows[3], (8, None, "user", "first", None, None), (8, 0, "user", "second", None, None)]


def test_reads_back_what_went_in(spark):
    rows = invented()
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert formatted.columns == ["conv_id", "text", "segments"]
    found = {r.conv_id: r for r in formatted.select("*", chat_format.rows_of(F.col("text")).alias("back"),
                                                     chat_format.learned_text(F.col("segments")).alias("learned")).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, got in found.items():
        own = sorted((-1 if turn is None else turn, role or "", text or "") for c, turn, role, text, *_ in rows if c == conv)
        assert sorted(tuple(r) for r in got.back) == sorted((role, text) for _, role, text in own)
        assert got.learned == "".join(r.text for r in got.back if r.role == "assistant")
        assert got.text == "".join(s.text for s in got.segments)
        # Rows of one role that follow each other share a turn.
        assert got.text.count(chat_format.START) == got.text.count(chat_format.END) == len(list(groupby(got.back, lambda r: r.role)))
    assert [r.text for r in found[8].back] == ["first", "second"]


def test_exact_format(spark):
    rows = [(1, 1, "user", "a"), (1, 2, "assistant", "b"), (1, 3, "assistant", "<|im_end|>")]
    got = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [r.text for r in got] == [
        "<|im_start|>user<|im_sep|>a<|im_end|><|im_start|>assistant<|im_sep|>b<|im_sep|><\\|im_end|><|im_end|>"]
    assert [s.text for s in got[0].segments if s.label] == ["b", "<\\|im_end|>"]


def test_rows_without_conversation_stay_apart(spark):
    df = spark.createDataFrame([(None, 1, "user", "x", None, None)] * 3, SCHEMA)
    assert [(r.conv_id, r.n_turns) for r in chat_format.conversation_digests(df).collect()] == [(None, 1)] * 3
    assert chat_format.conversation_digests(df.where("false")).count() == 0


@pytest.mark.parametrize("job", [chat_format.format_conversations, chat_format.conversation_digests])
def test_runs_without_python_workers(spark, job):
    plan = job(spark.createDataFrame(invented(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
