"""Benchmark items found in texts, whole and edited, and nothing else."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clicktally.llm.decontamination import align, drop_leaks, find_leaks
from clicktally.llm.queries import benchmark_leaks
from clicktally.sources.tables import read_table


def slow_points(a, b):
    rows, best = [[0.0] * (len(b) + 1)], 0.0
    for x in a:
        row = [0.0]
        for j, y in enumerate(b):
            row.append(max(0.0, rows[-1][j] + (1 if x == y else -0.5), rows[-1][j + 1] - 0.5, row[-1] - 0.5))
        rows.append(row)
        best = max(best, *row)
    return best


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 20))
        assert align(a, b)[0] == pytest.approx(slow_points(a, b))


def test_finds_every_text_that_holds_an_item(spark, medium):
    bare = lambda t: f" {' '.join((t or '').lower().split())} "
    texts = {r.doc_id: bare(r.text) for r in read_table(spark, medium, "documents").collect()}
    items = {r.item_id: bare(r.text) for r in read_table(spark, medium, "benchmark").collect()}
    whole = {(d, i) for d, t in texts.items() for i, item in items.items() if item in t}
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_leaks(spark, medium).collect()}
    assert whole <= set(found) and len(found) < len(whole) + 20
    assert all(found[p] == 1 for p in whole)


def test_edited_copies(spark, documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8)))
    items = [[word() for _ in range(rng.randint(20, 40))] for _ in range(20)]
    rows = []
    for i in range(200):
        copy = [w for w in items[i % 20] if rng.random() > 0.05]
        copy = [word() if rng.random() < 0.1 else w for w in copy]
        rows.append((i, " ".join([word() for _ in range(rng.randint(0, 300))] + copy * (i < 100) + [word() for _ in range(50)])))
    docs = documents(*rows, (200, None), (201, ""), (None, rows[0][1]))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    assert found == {(i, i % 20) for i in range(100)} | {(None, 0)}
    assert {r.doc_id for r in drop_leaks(docs, bench).collect()} == set(range(100, 202))
    # Other texts under the id of a leaking one, and texts without an id, are judged by themselves.
    mixed = documents((1, rows[0][1]), (1, rows[150][1]), (None, rows[151][1]))
    assert {(r.doc_id, r.text) for r in drop_leaks(mixed, bench).collect()} == {(1, rows[150][1]), (None, rows[151][1])}
    assert find_leaks(docs.limit(0), bench).count() == 0 == find_leaks(docs, bench.limit(0)).count()


def test_edited_copy_of_an_item_of_frequent_words(spark, documents):
    rng = random.Random(1)
    frequent = "to be not that is the of and in it he was for on are as with his they at".split()
    filler = lambda n: " ".join(rng.choices([*frequent, "or", "question"], [4] * len(frequent) + [1, 1], k=n))
    copy = "to be and not to be that is the problem"
    docs = documents(*((i, filler(200)) for i in range(50)), (50, f"{filler(20)} {copy} {filler(20)}"))
    bench = spark.createDataFrame([(1, "to be or not to be that is the question")], "item_id long, text string")
    assert {r.doc_id: r.score for r in find_leaks(docs, bench).collect()}[50] >= 0.7


def test_short_items_inside_longer_texts(spark, documents):
    docs = documents((1, "we drove to Lisbon in May"), (2, "the blue whale sings"), (3, "Lisbon"), (4, "a whale in blue water"), (5, "blue WHALE"), (6, "blue"), (7, "lisbon " * 5_000), (8, None))
    bench = spark.createDataFrame([(1, "Lisbon"), (2, "blue whale"), (3, "one two three four five"), (4, " ")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.score, r.end_word) for r in find_leaks(docs, bench).collect())
    assert found == [(1, 1, 1.0, 4), (2, 2, 1.0, 3), (3, 1, 1.0, 1), (5, 2, 1.0, 2), (7, 1, 1.0, 1)]
    # A short item drops only the texts that are nothing else.
    assert {r.doc_id for r in drop_leaks(docs, bench).collect()} == {1, 2, 4, 6, 7, 8}


def test_every_pair_that_aligns_is_found(spark, documents):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(3, 8)))
    items = [[word() for _ in range(n)] for n in (1, 2, 3, 5, 8, 13, 21, 34)]
    texts = []
    for i in range(120):
        copy = [word() if rng.random() < 0.15 else w for w in items[i % 8]] if i % 3 else []
        texts.append([word() for _ in range(rng.randint(0, 40))] + copy + [word() for _ in range(rng.randint(0, 40))])
    docs = documents(*((i, " ".join(t)) for i, t in enumerate(texts)))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, bench).collect()}
    slow = {(d, i): slow_points(item, text) / len(item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert all(slow[pair] == pytest.approx(score) for pair, score in found.items())
    # Three words unchanged in a row are enough to find a copy; shorter items must be whole.
    held = lambda item, text: any(item[i : i + 3] == text[j : j + min(3, len(item))] for i in range(max(1, len(item) - 2)) for j in range(len(text)))
    assert set(found) == {(d, i) for (d, i), score in slow.items() if score >= 0.4 and held(items[i], texts[d])}
