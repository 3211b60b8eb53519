"""Runs found on the grammar equal those found by comparing all words at all distances."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from retail_mart.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by brute force."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                if k + period - start >= max(periodic_runs.LEAST_WORDS, 2 * period):
                    found.setdefault((start, k + period), period)
                start = k + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def invented_words(rng: random.Random) -> list[int]:
    """Few different words, and often a stretch that repeats to the end."""
    words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 70))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = rng.randint(1, len(words) - start)
        words = [words[k if k < start else start + (k - start) % period] for k in range(len(words))]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_equals_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(200):
        texts = [invented_words(rng) for _ in range(rng.randint(1, 5))]
        offsets = np.cumsum([0, *map(len, texts)])
        found = periodic_runs.find_runs(np.array(sum(texts, []), dtype=np.int64), offsets)
        got = [[] for _ in texts]
        for text, start, stop, period in zip(*(x.tolist() for x in found)):
            got[text].append((start - offsets[text], stop - start, period))
        assert got == [all_runs(words) for words in texts]


def test_grammar_spells_the_words():
    rng = random.Random(7)
    words = np.array([rng.randrange(5) for _ in range(3000)], dtype=np.int64)
    text_of = np.arange(3000) // 700
    grammar = periodic_runs.compress(words, text_of)

    def spell(symbol):
        if symbol < grammar.words:
            return [symbol]
        return spell(grammar.left[symbol - grammar.words]) + spell(grammar.right[symbol - grammar.words])

    assert [w for top in grammar.tops for w in spell(top)] == words.tolist()
    assert len(grammar.tops) == 5
    assert len(grammar.left) < 2000  # fewer pairs than a tree over the words has


def test_documents(spark, monkeypatch):
    rng = random.Random(2)
    texts = [" ".join(f"w{w}" for w in invented_words(rng)) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "na " * 5000, " a\x0bb\x0c" * 9 + "é\x1cb\xa0c", texts[0], "x" * 100_000]
    rows = [(k if k % 10 else None, text, "clash", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, runs string, collapsed int").repartition(3)
    monkeypatch.setattr(periodic_runs, "BLOCK", 500)

    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 1000:
            runs = [(0, len(words), 1)]
        else:
            runs = all_runs(words)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        return runs, " ".join(w for k, w in enumerate(words) if k not in again)

    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()]
    want = [(r[0], *expected(r[1])) for r in [*rows, rows[5]]]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0


def test_digests_of_the_longest_run(spark):
    text = " ".join(["a b c"] * 5 + ["z"] + ["d e f"] * 5 + ["y"] + ["g"] * 12)
    rows = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, "no repeats")], "doc_id long, text string")).collect()
    first, second = sorted(rows)
    assert tuple(first)[:6] == (1, 3, 0, 15, 3, 5000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None) and second.runs_sha256 is not None
