"""Stretches of a text that repeat themselves, found on a grammar of its words.

The word numbers of a block of documents are compressed by Re-Pair: pairs of neighbours that occur more than once become new
symbols, the most frequent ones first, until no pair repeats. What is left of each document is paired up to a single
symbol. A run of repeats either lies within one half of a symbol or crosses its middle, so each symbol, however often it
occurs, is searched once, around its middle. What is found is then placed wherever the symbol occurs in the texts;
pieces that a symbol's ends cut short lie within the whole run, found at a larger symbol, and go.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
BLOCK = 4 << 20  # bytes of text that are compressed together; a longer text is a block of its own
PRIMES = (2_147_483_647, 2_147_483_629)  # moduli of the hashes that compare stretches of words
BASES = (1_103_515_245, 1_664_525_013)


class Grammar(NamedTuple):
    """Symbols below ``words`` are words; symbol ``words + k`` stands for ``left[k]`` and then ``right[k]``."""

    words: int
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray  # words that a symbol stands for, of words too
    first: np.ndarray  # where the k-th pair occurs first
    rounds: list[int]  # number of pairs known after each round
    tops: np.ndarray  # one symbol for each text that has words
    places: np.ndarray  # where those begin


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``counts`` numbers from ``starts``: the range's index and the number, for all numbers."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[which]


def compress(words: np.ndarray, text_of: np.ndarray) -> Grammar:
    """Re-Pair over numbered words. ``text_of`` tells the text of each word; symbols never reach over its end."""
    known = int(words.max(initial=-1)) + 1
    symbols, places, owner = words.astype(np.int64), np.arange(len(words)), text_of
    left, right, first, rounds = [], [], [], [0]
    length = np.ones(known, dtype=np.int64)

    def replace(picked: np.ndarray, pair_of: np.ndarray, at: np.ndarray) -> None:
        """Put a new symbol for each pair: ``at`` is a place of each, ``pair_of`` the pair at each picked place."""
        nonlocal symbols, places, owner, length
        left.append(symbols[at])
        right.append(symbols[at + 1])
        first.append(places[at])
        rounds.append(rounds[-1] + len(at))
        symbols[picked] = len(length) + pair_of
        length = np.concatenate([length, length[left[-1]] + length[right[-1]]])
        stay = np.ones(len(symbols), dtype=bool)
        stay[picked + 1] = False
        symbols, places, owner = symbols[stay], places[stay], owner[stay]

    live = np.flatnonzero(owner[1:] == owner[:-1])  # pairs that may occur more than once
    while len(live):
        pairs, pair, count = np.unique(symbols[live] * len(length) + symbols[live + 1], return_inverse=True, return_counts=True)
        repeats = count[pair] > 1
        live, pair = live[repeats], pair[repeats]
        if not len(live):
            break
        # A pair gives way to a more frequent neighbour, which shares a symbol with it.
        rank = np.zeros(len(symbols) + 1, dtype=np.int64)
        rank[live] = count[pair] * len(pairs) + pair + 1
        best = (rank[live] >= rank[live - 1]) & (rank[live] >= rank[live + 1])
        picked, pair = live[best], pair[best]
        # Equal neighbours are a symbol repeated: every other pair is taken.
        streak = np.maximum.accumulate(np.where(np.diff(picked, prepend=-2) > 1, np.arange(len(picked)), 0))
        taken = (np.arange(len(picked)) - streak) % 2 == 0
        picked, pair = picked[taken], pair[taken]
        _, at, pair_of = np.unique(pair, return_index=True, return_inverse=True)
        marks = np.zeros(len(symbols), dtype=bool)
        marks[live] = True
        marks[picked] = True
        marks[np.maximum(picked - 1, 0)] = True  # pairs with a new symbol are new
        stay = np.ones(len(symbols), dtype=bool)
        stay[picked + 1] = False
        marks[picked] |= marks[picked + 1]
        replace(picked, pair_of, picked[at])
        marks = marks[stay]
        live = np.flatnonzero(marks[:-1] & (owner[1:] == owner[:-1]))
    while True:  # no pair repeats any more: neighbours are joined two by two
        place = np.arange(len(owner))
        begins = np.maximum.accumulate(np.where(np.diff(owner, prepend=-1) != 0, place, 0))
        picked = np.flatnonzero(((place - begins) % 2 == 0)[:-1] & (owner[1:] == owner[:-1]))
        if not len(picked):
            break
        replace(picked, np.arange(len(picked)), picked)
    joined = [np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (left, right, first)]
    return Grammar(known, joined[0], joined[1], length, joined[2], rounds, symbols, places)


class Stretches:
    """Tells how far two places of a sequence go on alike, by hashes of 62 bits."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(PRIMES, BASES):
            power = np.ones(len(words) + 1, dtype=np.int64)
            done, factor = 1, base % prime
            while done < len(power):
                more = min(done, len(power) - done)
                power[done:done + more] = power[:more] * factor % prime
                done, factor = done + more, factor * factor % prime
            self.powers.append(power)
            self.sums.append(np.concatenate([[0], np.cumsum((words + 1) * power[:-1] % prime)]) % prime)

    def same(self, at: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``at`` equal those ``shift`` words later."""
        found = np.ones(len(at), dtype=bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            one = (sums[at + size] - sums[at]) % prime * powers[shift] % prime
            found &= one == (sums[at + shift + size] - sums[at + shift]) % prime
        return found

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on, or before it, equal those ``shift`` words later; ``most`` at most."""
        low, high = np.zeros_like(at), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.same(at - middle if back else at, shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _around_middles(words: np.ndarray, grammar: Grammar) -> tuple[np.ndarray, ...]:
    """Runs around the middle of each pair, within it: the pair, start and end from its first word, and period."""
    wide = np.flatnonzero(grammar.length[grammar.words:] >= LEAST_WORDS)
    begin, size = grammar.first[wide], grammar.length[grammar.words + wide]
    end, middle = begin + size, begin + grammar.length[grammar.left[wide]]
    # A run over the middle has the word there once more, one period away. All places of a word are neighbours in this order.
    scale = len(words) + 1
    order = np.sort(words * scale + np.arange(len(words)))
    low, high = (np.searchsorted(order, words[middle] * scale + x) for x in (begin, end))
    found = []
    cuts = np.searchsorted(np.cumsum(high - low), np.arange(0, int((high - low).sum()), 1 << 20), side="left")
    for a, b in zip(cuts, [*cuts[1:], len(size)]):  # a part of the pairs at a time, to bound memory
        pair, place = _spread(low[a:b], (high - low)[a:b])
        pair += a
        other = order[place] % scale
        at, period = np.minimum(other, middle[pair]), np.abs(other - middle[pair])
        # A run's words equal those one period on for six words or more, so one neighbour has to agree too.
        after, before = np.minimum(at + period + 1, len(words) - 1), np.maximum(at - 1, 0)
        agree = (words[np.minimum(at + 1, len(words) - 1)] == words[after]) | (words[before] == words[before + period])
        keep = (period > 0) & (2 * period <= size[pair]) & agree
        found.append((pair[keep], at[keep], period[keep]))
    pair, at, period = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3
    if not len(pair):
        return pair, pair, pair, pair
    stretches = Stretches(words)
    stop = at + period + stretches.reach(at, period, end[pair] - period - at, back=False)
    start = at - stretches.reach(at, period, at - begin[pair], back=True)
    runs = stop - start >= np.maximum(LEAST_WORDS, 2 * period)
    return wide[pair[runs]], (start - begin[pair])[runs], (stop - begin[pair])[runs], period[runs]


def _shortest_periods(where: np.ndarray, start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of equal stretches the one with the smallest period."""
    order = np.lexsort((period, stop, start, where))
    where, start, stop, period = (x[order] for x in (where, start, stop, period))
    new = np.ones(len(where), dtype=bool)
    new[1:] = (where[1:] != where[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return where[new], start[new], stop[new], period[new]


def _occurrences(grammar: Grammar, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the texts of the wanted pairs: the pair and where it begins."""
    inside = wanted.copy()  # pairs that are wanted or hold such a pair
    for a, b in zip(grammar.rounds, grammar.rounds[1:]):
        for half in (grammar.left[a:b], grammar.right[a:b]):
            pairs = half >= grammar.words
            inside[a:b][pairs] |= inside[half[pairs] - grammar.words]
    tops = grammar.tops >= grammar.words
    symbol, place = grammar.tops[tops] - grammar.words, grammar.places[tops]
    open_ = inside[symbol]
    symbol, place = symbol[open_], place[open_]
    found = []
    for a in reversed(grammar.rounds[:-1]):  # a pair's halves are from earlier rounds
        now = symbol >= a
        pair, at = symbol[now], place[now]
        found.append((pair[wanted[pair]], at[wanted[pair]]))
        halves = np.concatenate([grammar.left[pair], grammar.right[pair]]) - grammar.words
        starts = np.concatenate([at, at + grammar.length[grammar.left[pair]]])
        go_on = halves >= 0
        go_on[go_on] = inside[halves[go_on]]
        symbol, place = np.concatenate([symbol[~now], halves[go_on]]), np.concatenate([place[~now], starts[go_on]])
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2


def find_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs in texts of numbered words; text k has the words from ``offsets[k]`` to ``offsets[k + 1]``.

    Returns the text, start and end (in ``words``) and period of each run, by text, start and period.
    """
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    grammar = compress(words, text_of)
    pair, start, stop, period = _shortest_periods(*_around_middles(words, grammar))
    wanted = np.zeros(len(grammar.left), dtype=bool)
    wanted[pair] = True
    symbol, place = _occurrences(grammar, wanted)
    low, high = np.searchsorted(pair, symbol, side="left"), np.searchsorted(pair, symbol, side="right")
    which, run = _spread(low, high - low)
    start, stop, period = place[which] + start[run], place[which] + stop[run], period[run]
    text = text_of[start]
    opens, ends = start == offsets[text], stop == offsets[text + 1]
    whole = opens | (words[start - 1] != words[start - 1 + period])
    whole &= ends | (words[np.minimum(stop, len(words) - 1)] != words[stop - period])
    text, start, stop, period = _shortest_periods(*(x[whole] for x in (text, start, stop, period)))
    order = np.lexsort((period, start, text))
    return text[order], start[order], stop[order], period[order]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the texts with every run cut down to its first period."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    filled = pc.not_equal(split.flatten(), "").to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(filled)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    strings = split.flatten().filter(pa.array(filled))
    words = strings.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text, start, stop, period = find_runs(words, offsets)
    runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32()),
        pa.StructArray.from_arrays([pa.array(x) for x in (start - offsets[text], stop - start, period)], fields=list(RUN)))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, stop, -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = pa.array(np.concatenate([[0], np.cumsum(kept)])[offsets], pa.int32())
    return runs, pc.binary_join(pa.ListArray.from_arrays(ends, strings.filter(pa.array(kept))), " ")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    A run is a stretch of at least ``LEAST_WORDS`` words that repeats its first ``period`` words at least once in full, and
    that the words around it do not go on with; ``period`` is the smallest one. ``runs`` holds each one's ``start`` (the
    number of its first word, from 0), ``length`` and ``period``, by start and period. ``collapsed`` is the text without the words
    that repeat: of each run its first period stays; words are joined by one blank. Words stand between ASCII white space.
    Missing, empty and blank texts have no runs. Texts of any length are searched whole. There is one row for each input row, repeated
    rows and missing ids included; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(batch):
                so_far = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, so_far + BLOCK, side="right")))
                runs, collapsed = _search(batch["text"].slice(at, end - at))
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(at, end - at), "runs": runs, "collapsed": collapsed})
                at = end

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs in every document, its longest one (then the first, then that with the smallest period), and digests."""
    found = periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select("doc_id", "n_runs", "longest.start", length.alias("length"), "longest.period",
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
