"""Mined negatives equal those of a plain sort of all scores, and scores are exact."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from retail_mart.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, vector string, rank int"


@pytest.mark.parametrize("width, most", [(3, 2**29), (64, 256), (768, 2**20), (1, 1)])
def test_scores_are_exact(width, most):
    rng = np.random.default_rng(width)
    left, right = (rng.integers(-most, most, (9, width), endpoint=True) for _ in range(2))
    left[0] = most
    right[:2] = [[most], [-most]]
    primes = mining.moduli(width, width * most * most)
    assert all(all(p % k for k in range(2, p)) for p in primes) and len(set(primes)) == len(primes)
    got = mining.exact_products([mining.remainders(left, p) for p in primes], [mining.remainders(right, p) for p in primes], primes)
    assert got.tolist() == (left.astype(object) @ right.astype(object).T).tolist()


def invented_rows(seed: int) -> list[tuple]:
    """Few different vectors, so that many scores tie, and rows that can't be scored."""
    rng = random.Random(seed)
    pool = [[rng.choice([-0.5, 0.0, 0.25, 0.7, 1.0]) for _ in range(4)] for _ in range(12)]
    rows = [(k, rng.randrange(3), rng.choice(pool), "x", 0) for k in range(150)]
    rows += [(200, None, pool[0], None, None), (201, 1, None, None, None), (202, 1, [0.5, None], None, None), (203, 1, [], None, None),
             (204, 1, [math.nan, 1.0], None, None), (205, 1, [math.inf], None, None), (None, 1, pool[0], None, None), (206, 2, [1.0, 0.5], None, None)]
    return [*rows, rows[0], rows[7]]


def by_sorting(rows: list[tuple], every: int) -> list[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
              if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        order = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items())
        for less, positive in [(s, i) for s, i, other in order if other == label and i != anchor][:5]:
            near = [(s, i) for s, i, other in order if other != label and -50 * less <= -100 * s <= -95 * less]
            found += [(anchor, positive, rank, i, -less, -s) for rank, (s, i) in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("seed, row_block, anchor_block", [(1, 8192, 16384), (2, 40, 7)])
def test_equals_sorting_all_scores(spark, monkeypatch, seed, row_block, anchor_block):
    monkeypatch.setattr(mining, "ROW_BLOCK", row_block)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", anchor_block)
    monkeypatch.setattr(mining, "TILE", 3)
    rows = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v], *rest) for i, label, v, *rest in invented_rows(seed)]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), every=10)
    expected = by_sorting(rows, 10)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 20


def test_no_rows_and_too_large_numbers(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(0, 1, [3e30], None, None)], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        mining.hard_negatives(rows)
