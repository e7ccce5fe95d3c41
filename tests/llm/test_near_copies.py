"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from clicktally.llm.near_copies import components, drop_near_copies, find_groups
from clicktally.llm.queries import near_copies
from clicktally.sources.tables import read_table


def by_hand(texts: dict) -> set:
    """(doc_id, size, smallest reachable id) from every pair of documents that share a shingle."""
    sets, at = {}, {}
    for d, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[d] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for s in sets[d]:
            at.setdefault(s, []).append(d)
    root = {d: d for d in texts}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for d, own in sets.items():
        for other in {o for s in own for o in at[s] if o < d}:
            both = len(own & sets[other])
            if 100 * both >= 80 * (len(own) + len(sets[other]) - both):
                low, high = sorted((top(d), top(other)))
                root[high] = low
    return {(d, len(own), top(d)) for d, own in sets.items()}


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_all_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in near_copies(spark, folder).collect()} == by_hand(texts)


def test_edited_copies_short_texts_and_odd_rows(spark, documents):
    rng = random.Random(2)
    texts, base = {}, [str(rng.random()) for _ in range(120)]
    for d in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = str(rng.random())
        texts[d] = " ".join(copy)
    texts |= {200: None, 201: "", 202: " \n", 203: "One two", 204: "one\ttwo ", 205: "one two three", 206: "a " * 5000, 207: "a " * 6000, 208: "x" * 100_000}
    docs = documents(*texts.items(), (204, texts[204]), (None, "one two"), (None, "alone"))
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in find_groups(docs).collect()}
    assert found == by_hand(texts) | {(None, 1, 203), (None, 1, None)}
    kept = [r.doc_id for r in drop_near_copies(docs).collect()]
    assert sorted(d for d in kept if d is not None) == sorted({c for _, _, c in by_hand(texts)}) and kept.count(None) == 1
    # Unlike texts under one id are documents of their own.
    same = documents((1, texts[0]), (1, "quite another text of more than five words"), (1, texts[205]), (2, texts[0] + " "))
    assert sorted(r.text for r in drop_near_copies(same).collect()) == sorted([texts[0], "quite another text of more than five words", texts[205]])
    assert find_groups(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.range(300).selectExpr("id a", "id + 1 b").union(spark.range(1000, 1002).selectExpr("id a", "1005 b"))
    assert {(r.id, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 301)} | {(1001, 1000), (1005, 1000)}
