"""Source divergence, resampling and quality scores against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import quality_classifier, resampling, source_divergence

WORDS = "the of and tea milk sugar bread river stone cloud über été naïve x1 9 42 don't".split()


def _text(draw: random.Random, words: list[str], n: int) -> str:
    return " ".join(draw.choices(words, weights=range(len(words), 0, -1), k=n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    rows = []
    for k in range(150):
        words = WORDS[k % 4 :] if k % 3 else WORDS[: 8 + k % 5]
        text = _text(draw, words, draw.choice([0, 1, 3, 18, 19, 20, 21, 22, 60, 200]))
        rows.append((k, text.upper() if k % 10 == 0 else text, ("en", "de", None)[k % 3], f"s{k % 5}" if k % 7 else None, "x"))
    rows += [(150, None, "en", "s0", "x"), (151, "alone", "xx", "s0", "x"), (152, None, "xx", "s1", "x"), (153, "İ Ⅷ K tea", "en", "new", "x")]
    return rows + [rows[59], (None, _text(draw, WORDS, 50), "en", "s1", "x"), (None, _text(draw, WORDS, 50), "en", "s1", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string").repartition(3)


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _audit(rows, top):
    pattern = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, holders = {}, {}
    for _, text, lang, source, _ in rows:
        terms = [_lower(t) for t in pattern.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        holders.setdefault(lang or "", Counter()).update(set(terms))
    found = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]

        def shares(n, kept=kept):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 1) // (total + len(kept)) for t in kept}

        p = shares(own)
        q = shares(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        others = {s: shares(c) for (x, s), c in counts.items() if x == lang and s != source}
        pair = [(s, sum((p[t] - r[t]) ** 2 // r[t] for t in kept)) for s, r in others.items()]
        term = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if own[t] and p[t] > q[t]]
        for part, items in (("pair", pair), ("term", term)):
            order = sorted(items, key=lambda x: (-x[1], x[0].encode()))
            found |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(order, 1) if part == "pair" or k <= top}
    return found


@pytest.mark.parametrize(("block", "top", "held"), [(512, 200, 500_000), (4, 2, 5)])
def test_source_distances_match_a_term_by_term_sum(docs, rows, monkeypatch, block, top, held):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(source_divergence, "TOP_TERMS", top)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    got = [tuple(r) for r in source_divergence.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == _audit(rows, top)


def test_term_sets_beyond_one_word_of_bits(spark):
    draw = random.Random(8)
    names = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(k, _text(draw, names[k % 3 * 40 :], 400), "en", f"s{k % 4}", "x") for k in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string")
    assert {tuple(r) for r in source_divergence.source_divergence(docs).collect()} == _audit(rows, 200)


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    return [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


@pytest.mark.parametrize(("percent", "pivots"), [(25, 16), (60, 2), (100, 3), (0, 16)])
def test_resampling_matches_a_full_sort(spark, docs, rows, monkeypatch, percent, pivots):
    monkeypatch.setattr(resampling, "PIVOTS", pivots)
    target = ["tea and milk and sugar", "bread, tea", None]
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    corpus, wanted = (Counter(f for t in texts for f in _features(t)) for texts in ([r[1] for r in rows], target))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    want = []
    for name, text, *_ in rows:
        found = _features(text)
        gains = [math.floor(1000 * math.log((wanted[f] + 1) * (s_all + 10000) / ((corpus[f] + 1) * (t_all + 10000)))) for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        want.append((name, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in want if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = len(able) * percent // 100
    assert Counter(tuple(r)[:4] for r in got) == Counter(want)
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [(r["rank"], r["doc_id"], r["score"]) for r in ranked] == [(k, r[0], r[3]) for k, r in enumerate(able[:drawn], 1)]


def _labelled(spark, n):
    """Good texts are plain sentences; poor ones shout, repeat or are full of marks."""
    draw, rows, labels = random.Random(3), [], []
    for k in range(n):
        text = _text(draw, WORDS[:12], draw.randint(5, 120)) + "."
        good = k % 4 != 0
        if not good:
            text = [text.upper() + "!!", "tea " * 60, text.replace(" ", "## ")][k // 4 % 3]
        rows.append((k, text, "q"))
        labels.append((k, int(good), 0))
    return spark.createDataFrame(rows, "doc_id long, text string, quality string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_is_told_on_held_out_documents(spark):
    docs, labels = _labelled(spark, 800)
    odd = spark.createDataFrame([(None, "tea", "q"), (5000, None, "q"), (5001, "", "q"), (5002, "tea " * 50_000, "q")], docs.schema)
    lies = labels.withColumn("quality", F.when(quality_classifier.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    got = quality_classifier.score_quality(docs.unionByName(odd), lies.unionByName(spark.createDataFrame([(1, None, 0), (9999, 1, 0)], labels.schema)))
    rows = got.collect()
    assert len(rows) == 804 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert all((zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) == r["held_out"] for r in rows if r["doc_id"] is not None)
    assert sum(r["predicted"] == (r["doc_id"] % 4 != 0) for r in held if r["doc_id"] < 800) >= 0.95 * len(held)


def test_cosines_approximate_a_gaussian_kernel():
    rows = np.random.default_rng(1).normal(size=(40, 18))
    mapped = quality_classifier.cosines(rows)[:, :-1]
    exact = np.exp(-((rows[:, None] - rows[None]) ** 2).sum(axis=2) / (2 * 18))
    assert np.abs(mapped @ mapped.T - exact).max() < 0.3 and np.abs(mapped @ mapped.T - exact).mean() < 0.06


def test_empty_tables_and_missing_labels(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert source_divergence.source_divergence(none).count() == 0
    assert resampling.resample(none, docs).count() == 0 and resampling.resample(docs, none).where("rank = 1").count() == 1
    assert quality_classifier.score_quality(none, labels).count() == 0
    assert {r["score"] for r in quality_classifier.score_quality(docs, labels).collect()} == {0.5}
