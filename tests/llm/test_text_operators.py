"""Text operators on small invented rows: missing and empty texts, copies, repeated rows, other columns, empty tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from retail_mart.llm import (exact_dedup, language_model, mixing, packing, quality, repeated_passages, simhash, token_files,
                             url_filter, winnowing)
from retail_mart.llm.components import connected_components
from retail_mart.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, source string, key string, size string, total string, kept string"


def invented_rows() -> list[tuple]:
    """Texts made up for the tests: random words, copies with other white space, a shared passage, odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé ñ!T", k=rng.randint(2, 9))).replace(" ", "") or "x" for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    passage = " ".join(words[:90])
    texts += [texts[0] + "\n", texts[0].replace(" ", "\t"), texts[1], texts[2] + " " + passage, passage + texts[3], "", None, " \n", "a" * 900]
    rows = [(k, text, None if k % 9 == 0 else f"s{k % 4}", "x", "x", None, "x") for k, text in enumerate(texts)]
    return [*rows, rows[4]]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Stored, as operators that read their input twice need it."""
    folder = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(invented_rows(), SCHEMA).repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_duplicates(docs, nothing, monkeypatch):
    groups = defaultdict(list)
    for r in invented_rows():
        groups[plain(r[1])].append((-len(r[1] or ""), r[0]))
    expected = sorted((k, min(g)[1], len(g)) for g in groups.values() for _, k in g)
    for crowd in (256, 1):  # a crowd of one: every group of two or more is dealt over lanes and merged
        monkeypatch.setattr(exact_dedup, "CROWD", crowd)
        found = exact_dedup.exact_duplicates(docs).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)
        assert {r.doc_id: r.text_sha256 for r in found} == {r[0]: hashlib.sha256(plain(r[1]).encode()).hexdigest() for r in invented_rows()}
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates_match_all_pairs(spark, nothing):
    rng = random.Random(1)
    codes = [rng.getrandbits(64) for _ in range(40)]
    for code in codes[:12]:
        for _ in range(12):
            code ^= sum(1 << k for k in rng.sample(range(64), rng.randint(1, 5)))
            codes.append(code)
    signed = [c - (1 << 64) if c >> 63 else c for c in set(codes)]
    links = simhash.links_within(spark.createDataFrame([(c,) for c in signed], "code long"))
    label = {r.node: r.component for r in connected_components(links).collect()}
    group = {c: c for c in signed}

    def top(c):
        return c if group[c] == c else top(group[c])

    for a in signed:
        for b in signed:
            if (a ^ b).bit_count() <= 4 if a ^ b >= 0 else ((a ^ b) + (1 << 64)).bit_count() <= 4:
                group[max(top(a), top(b))] = min(top(a), top(b))
    assert {c: label.get(c, c) for c in signed} == {c: top(c) for c in signed}
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_duplicates_of_odd_rows(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[60].component_id == 0 and found[61].fingerprint == found[0].fingerprint
    assert {found[k].fingerprint for k in (65, 66, 67)} == {"0" * 16}


def test_mix_reaches_targets(docs, nothing):
    rows = mixing.mix_documents(docs).collect()
    by = defaultdict(list)
    for r in rows:
        assert r.size == len((dict((x[0], x[1]) for x in invented_rows())[r.doc_id] or "").encode().split()) and r.taken <= 2 * r.size
        by[r.source].append(r)
    for part in by.values():
        assert sum(r.size for r in part) == part[0].source_size
        assert abs(sum(r.taken for r in part) - part[0].target) <= max(r.size for r in part)
    total = sum(p[0].source_size for p in by.values())
    assert math.isclose(sum(p[0].target for p in by.values()), 1.5 * total)
    assert sorted(rows) == sorted(mixing.mix_documents(docs).collect())
    assert mixing.mix_documents(nothing).count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_dedup_keeps_different_texts_that_share_an_id_or_have_none(spark, stage):
    # Texts made up for the test: random words.
    rng = random.Random(11)
    a, b, c, d, e, f = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)) for n in (90, 40, 70, 60, 50, 80))
    rows = [(3, a), (7, a), (7, b), (None, c), (None, d), (None, c), (9, e), (9, f), (9, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    once = stage(spark, docs, "")
    expected = Counter([(3, a), (7, b), (None, c), (None, d), (9, e), (9, f)])
    assert Counter((r.doc_id, r.text) for r in once.collect()) == expected
    assert Counter((r.doc_id, r.text) for r in stage(spark, once, "").collect()) == expected


def test_mix_repeats_each_row_by_its_own_copies(docs):
    unnamed = docs.selectExpr("nullif(doc_id, doc_id) AS doc_id", "text", "source")
    mixed = mixing.repeat_documents(unnamed)
    assert mixed.columns == unnamed.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in mixing.mix_documents(unnamed).collect())


def test_packing_round_trip(docs, nothing):
    tokenizer, expected = Tokenizer.from_file(tokenizer_path()), Counter()
    for r in invented_rows():
        expected[(r[0], tuple([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]))] += 1
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_path(), length=64, windows=8, least=4).collect():
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for (doc_id, ids), times in expected.items():
        assert sorted(x for start, part in pieces[doc_id] for x in enumerate(part, start)) == sorted(list(enumerate(ids)) * times)
    for number, parts in sequences.items():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at == 64 or number == max(sequences)
    assert packing.pack_documents(nothing, tokenizer_path()).count() == 0


def test_token_counts(docs, nothing):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = sorted((r[0], len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in invented_rows())
    assert sorted(map(tuple, token_files.token_counts(docs, tokenizer_path()).collect())) == expected
    assert token_files.token_counts(nothing, tokenizer_path()).count() == 0


def test_token_counts_stay_with_their_documents_when_scans_are_split_anew(spark, docs, monkeypatch):
    tokenizer, write = Tokenizer.from_file(tokenizer_path()), token_files.write_token_files
    rows = docs.selectExpr("nullif(doc_id, 5) AS doc_id", "text")
    expected = Counter((None if r[0] == 5 else r[0], len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in invented_rows())

    def write_then_split_anew(*args, **more):
        write(*args, **more)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the cluster had lost cores since

    monkeypatch.setattr(token_files, "write_token_files", write_then_split_anew)
    try:
        assert Counter(map(tuple, token_files.token_counts(rows, tokenizer_path()).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_language_model_counts(spark, docs, nothing):
    rows = docs.withColumn("learn", docs["doc_id"] % 3 != 0)
    counts = Counter(w for r in invented_rows() if r[0] % 3 for w in [*(r[1] or "").encode().lower().split(), b"\n"])
    n, types = sum(counts.values()), len(counts)
    texts = {r[0]: [*(r[1] or "").encode().lower().split(), b"\n"] for r in invented_rows()}
    for r in language_model.score_texts(rows, block=4000).collect():
        assert r.train_tokens == n and r.n_known == sum(w in counts for w in texts[r.doc_id])
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + types + 1)) for w in texts[r.doc_id]), rel_tol=1e-9)
    small = spark.createDataFrame([(1, "a b", True), (2, "a a", True), (3, "a", False), (4, "a a", False), (5, "a b", False), (6, "a zz", False), (7, "", False)],
                                  "doc_id long, text string, learn boolean")
    score = {r.doc_id: r.score for r in language_model.score_texts(small).collect()}
    assert score[4] < score[3] < 0 and all(x < 0 for x in score.values())
    assert language_model.score_texts(nothing.selectExpr("*", "true AS learn")).count() == 0


def test_repeated_passages_to_the_byte(docs, nothing):
    texts, seen = [(r[0], (r[1] or "").encode()) for r in invented_rows()], Counter()
    for _, text in texts:
        seen.update(text[k:k + 40] for k in range(len(text) - 39))
    expected = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 39):
            if seen[text[k:k + 40]] > 1:
                gone[k:k + 40] = b"\1" * 40
        expected.append((doc_id, bytes(b for b, x in zip(text, gone) if not x), len(bytes(gone).replace(b"\0", b" ").split())))
    found = [(r.doc_id, bytes(r.kept), len(r.removed)) for r in repeated_passages.remove_repeats(docs, 40).collect()]
    assert sorted(found) == sorted(expected)
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_crowded_anchors_give_the_same_repeats(spark):
    """Made-up texts with one phrase in many contexts, some of which repeat: where strings are compared changes nothing."""
    rng = random.Random(5)
    phrase, places = "the phrase that everybody uses", [f"{rng.getrandbits(90):025x}" for _ in range(60)]
    texts = spark.createDataFrame([(k, f"{rng.choice(places)} {phrase} {rng.choice(places)}" * rng.randint(1, 2)) for k in range(400)], "doc_id long, text string")
    found = [sorted((r.doc_id, bytes(r.kept), str(r.removed)) for r in repeated_passages.remove_repeats(texts, 40, crowd).collect()) for crowd in (0, 1 << 40)]
    assert found[0] == found[1] and any(r[1] for r in found[0])


def test_fingerprints_choose_the_rightmost_least_hash(spark, docs, nothing):
    def one(text: str) -> str:
        codes = [r.h for r in spark.createDataFrame([(k, w) for k, w in enumerate(text.lower().split())], "k int, w string")
                 .selectExpr("k", f"(xxhash64(w) & {winnowing.PRIME - 1}) + 1 AS h").orderBy("k").collect()]
        grams = []
        for k in range(max(len(codes) - winnowing.GRAM + 1, 1)):
            value = 0
            for code in [*codes[k:k + winnowing.GRAM], *[0] * winnowing.GRAM][:winnowing.GRAM]:
                value = (value * winnowing.BASE + code) % winnowing.PRIME if value else code
            grams.append((value, -k))
        windows = range(max(len(grams) - winnowing.WINDOW + 1, 1))
        chosen = dict.fromkeys(min(grams[k:k + winnowing.WINDOW]) for k in windows)
        return " ".join(f"{h:X}@{-k}" for h, k in chosen)

    found = {r.doc_id: r.fingerprint for r in winnowing.fingerprints(docs).collect()}
    texts = {r[0]: r[1] for r in invented_rows()}
    assert found[65] == found[66] == found[67] == "" and found[1] == found[62]
    assert all(found[k] == one(texts[k]) for k in (0, 1, 2, 5, 68))
    assert winnowing.fingerprints(nothing).count() == 0


def test_url_rules_reach_aliases(spark):
    # Pages made up for the test: a chain of a canonical link and a redirect to a blocked address, and odd URLs.
    pages = spark.createDataFrame([
        (1, "http://a.net/x", '<link href="/y" rel="canonical">', "x"), (2, "http://a.net/y", '<meta http-equiv="refresh" content="0; url=http://b.com/de/1">', "x"),
        (3, "http://c.net/", '<link rel=canonical href="http://b.com/de/1"><meta http-equiv=refresh content="1;url=http://c.org/">', "x"),
        (4, None, None, None), (5, "nowhere", "", "x"), (6, "HTTP://Www.Example.ORG/es/1?a#b", None, "x")], "page_id long, url string, html string, node string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages).collect()}
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert {found[k][3] for k in (1, 2, 3)} == {"allow"}  # one alias is allowed by a rule
    assert {r.verdict for r in url_filter.judge_pages(pages.where("page_id < 3")).collect()} == {"block"}
    assert url_filter.judge_pages(pages.where("page_id > 9")).count() == 0


def test_page_links_resolve_relative_targets_and_ignore_the_case_of_hosts(spark):
    # Pages made up for the test.
    pages = spark.createDataFrame([
        ("http://a.net/en/x.html?q", '<link rel="canonical" href="b.html">'), ("http://a.net/en/y", '<meta http-equiv="refresh" content="0; url=../fr/">'),
        ("http://a.net", '<link rel="canonical" href="c">'), ("http://Shop.net/A", None), ("http://a.net/z", '<link rel="canonical" href="mailto:x">')], "url string, html string")
    links = {tuple(r) for r in url_filter.page_links(pages).collect()}
    assert {("http://a.net/en/x.html?q", "http://a.net/en/b.html"), ("http://a.net/en/y", "http://a.net/fr/"),
            ("http://a.net", "http://a.net/c"), ("http://Shop.net/A", "https://shop.net/A")} <= links
    assert {b for a, b in links if a == "http://a.net/z"} == {"https://a.net/z"}


def test_line_field_separates_held_out_documents(spark, nothing):
    # Good texts are sentences, bad ones the same words with symbols; both are made up.
    rng = random.Random(3)
    sentence = lambda end: " ".join("".join(rng.choices("abcdefgh", k=5)) + end for _ in range(12))
    rows = [(k, "\n".join(sentence("###" if k % 3 == 0 else "") for _ in range(1 + k % 5)), int(k % 3 > 0)) for k in range(120)]
    docs = spark.createDataFrame([(k, text) for k, text, _ in rows] + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows if k < 80], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in quality.score_documents(docs, quality.train(docs, labels)).collect()}
    assert all((score[k] > 0.5) == (q == 1) for k, _, q in rows) and 0 <= score[500] == score[501] <= 1
    unlearned = quality.train(nothing, labels)
    assert {r.score for r in quality.score_documents(docs, unlearned).collect()} == {0.5}


def test_folds_follow_the_checksum(spark):
    rows = spark.range(50).select("id", quality.remainder(quality.F.col("id"), 7).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 7 for r in rows) and os.environ["TOKENIZER_DIR"]


def test_sources_keep_their_shares_and_documents_stay_whole():
    """In any run of sequences a source is off its share by no more than two of its documents."""
    rng = random.Random(3)
    length, queues = 200, [[(k, rng.randint(1, 150)) for k in range(n)] for n in (400, 90, 7)] + [[(0, 1000), (1, 30)]]
    totals = [sum(n for _, n in queue) for queue in queues]
    served = list(packing.serve(queues, [0.0] * 4, length, length))
    order = [k for k, _, _, n in served for _ in range(n)]
    assert [order.count(k) for k in range(4)] == totals
    for start in range(0, len(order), length):
        for width in (10, 40):
            part = order[start:start + width * length]
            for k, total in enumerate(totals):
                assert abs(part.count(k) - len(part) * total / len(order)) <= 2 * length
    # Only the document that is longer than a sequence is served in pieces.
    assert sorted((k, entry) for k, entry, _, _ in served if (k, entry) != (3, 0)) == sorted(
        (k, entry) for k, queue in enumerate(queues) for entry, _ in queue if (k, entry) != (3, 0))
    assert [(used, n) for k, entry, used, n in served if (k, entry) == (3, 0)] == [(at, 200) for at in range(0, 1000, 200)]
