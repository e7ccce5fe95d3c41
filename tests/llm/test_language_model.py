"""Language-model scores: exact counts, and probabilities that add up to one."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktally.llm import language_model as lm
from clicktally.llm.queries import language_model_scores
from clicktally.sources.tables import read_table


def test_base_scores_are_exact_and_the_model_is_better(spark, medium):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, medium, "documents").collect()}
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)), "\n"]
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in texts}
    counts = Counter(w for d, t in texts.items() if not held[d] for w in words(t))
    total = counts.total()
    rows = {r.doc_id: r for r in language_model_scores(spark, medium).collect()}
    assert set(rows) == set(texts)
    for d, r in rows.items():
        own = words(texts[d])
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[d], len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(want)
    unseen = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_each_state_shares_out_one():
    rng = np.random.default_rng(0)
    texts = [[*rng.choice(list("abcd"), 12, p=[0.4, 0.3, 0.2, 0.1]), "end"] for _ in range(6)]
    counts = Counter(tuple(t[i : i + k]) for t in texts for k in (1, 2, 3) for i in range(len(t) - k + 1))
    total, different = sum(map(len, texts)), sum(len(g) == 1 for g in counts)

    def weight(words):
        found = [np.array([counts[tuple(words[i - k : i + 1])] if i >= k else 0 for i in range(len(words))]) for k in range(lm.LONGEST)]
        arcs, failures = lm.automaton(found, total, different)
        return lm.walk(zip(*arcs, strict=True), zip(*failures, strict=True))

    for history in ("", "a", "b", "c", "d", "?", "a?", "?a", *(a + b for a in "abcd" for b in "abcd")):
        before = weight([*history]) if history else 0
        assert sum(10 ** (weight([*history, w]) - before) for w in [*"abcd", "end", "unseen"]) == pytest.approx(1)


def test_scores_equal_a_plain_model(spark, medium, monkeypatch):
    """Groups of few words and many ranges of hashes change no score; every n-gram of the training texts counts, also those seen once."""
    docs = read_table(spark, medium, "documents").select("doc_id", "text").where("doc_id % 4 = 0")
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    counts = Counter(tuple(t[i : i + k]) for d, t in texts.items() if d % 8 for k in (1, 2, 3) for i in range(len(t) - k + 1))
    different, total = sum(len(g) == 1 for g in counts), sum(n for g, n in counts.items() if len(g) == 1)

    def chance(g):
        if len(g) == 1:
            return (counts[g] + 1) / (total + different + 1)
        return (counts[g] + lm.PRIOR * chance(g[1:])) / (counts[g[:-1]] + lm.PRIOR)

    for size in (lm.GROUP_WORDS, 5000):
        monkeypatch.setattr(lm, "GROUP_WORDS", size)
        monkeypatch.setattr(lm, "RANGE_WORDS", size)
        rows = lm.score_texts(docs, F.col("doc_id") % 8 != 0).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        for r in rows:
            t = texts[r.doc_id]
            assert r.score == pytest.approx(sum(math.log10(chance(tuple(t[max(0, i - 2) : i + 1]))) for i in range(len(t))))


def test_odd_texts(spark, documents):
    docs = documents((1, None), (2, ""), (3, "a b a"), (3, "a b a"), (None, "zzz"))
    rows = sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in lm.score_texts(docs, F.col("doc_id") < 4).collect())
    assert rows == [(0, 2, 1), (1, 1, 1), (2, 1, 1), (3, 4, 4), (3, 4, 4)]
    assert lm.score_texts(docs, F.lit(False)).where("score > -1e9").count() == 5
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
