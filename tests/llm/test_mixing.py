"""The mix against targets worked out by repeated sharing, and positions against the schedule."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from clicktally.llm.mixing import mix, mixed_documents
from clicktally.llm.queries import mixed_sources
from clicktally.sources.tables import read_table


def targets_by_hand(sizes: dict, most: int = 3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, rest = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while rest > 1e-6 and open_:
        share = rest / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += share * weight[s]
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_sources_take_their_targets(spark, request, tables):
    folder = request.getfixturevalue(tables)
    size, sizes = {}, defaultdict(int)
    for r in read_table(spark, folder, "documents").collect():
        size[r.doc_id] = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += size[r.doc_id]
    want, taken, rows = targets_by_hand(sizes), defaultdict(int), mixed_sources(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == size
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        assert all(0 <= p.position <= 1 for p in r.placements)
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert abs(words - want[source]) <= 1
    assert rows == mixed_sources(spark, folder).collect()


def test_heavy_sources_come_early(spark, documents):
    docs = documents(*((i, "w " * 10, None, "ab"[i % 2]) for i in range(2000)))
    early = defaultdict(int)
    for r in mix(docs).collect():
        for p in r.placements:
            early[r.source, p.position < 0.5] += p.words
    share = early["a", True] / (early["a", True] + early["a", False])
    assert share == pytest.approx(0.5 * (1.5 + 1.0) / 2, abs=0.01)


def test_odd_rows(spark, documents):
    docs = documents((1, None, None, "a"), (2, "", None, None), (3, "one two", None, None), (3, "one two", None, None))
    rows = {(r.doc_id, r["size"], r.taken) for r in mix(docs).collect()}
    assert {(1, 0, 0), (2, 0, 0), (3, 2, 2)} == rows
    assert mix(docs.limit(0)).count() == 0
    assert [(r.doc_id, r.mix.words) for r in mixed_documents(docs).collect()] == [(3, 2), (3, 2)]
    assert mix(documents((1, None), (2, ""))).agg({"taken": "sum"}).first()[0] == 0
