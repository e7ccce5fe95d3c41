"""Exact duplicates against plain Python, and over several loads."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict

import pytest

from clicktally.llm.exact_dedup import DigestIndex, drop_copies, find_copies
from clicktally.llm.queries import exact_copies
from clicktally.session import scratch_dir
from clicktally.sources.tables import read_table


@pytest.fixture
def index(spark):
    return DigestIndex(spark, scratch_dir(spark, "index"), f"index_{uuid.uuid4().hex}", buckets=4)


def by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    out = []
    for bare, members in groups.items():
        keep = min(members)[1]
        out += [(d, keep, len(members), d == keep, hashlib.sha256(bare.encode()).hexdigest()) for _, d in members]
    return sorted(out)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_every_document_gets_the_row_that_stays(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    assert sorted(map(tuple, exact_copies(spark, folder).collect())) == by_hand(rows)


def test_spaces_nulls_and_repeated_rows(spark, documents, index):
    docs = documents((1, "a b"), (2, "a  b"), (3, "ab\n"), (4, None), (5, ""), (6, "a\u00a0b"), (7, "x"), (7, "x"), (None, "ab"))
    found = find_copies(docs, index).collect()
    kept = sorted((r.keep_id, r.group_size) for r in found if r.kept)
    assert kept == [(2, 4), (4, 2), (6, 1), (7, 2)]
    assert find_copies(docs.limit(0), index).count() == 0


def test_later_loads_keep_only_what_the_index_lacks(spark, documents, index):
    first = documents((1, "one"), (2, "two"), (3, "o ne"))
    assert sorted(r.doc_id for r in drop_copies(first, index).collect()) == [2, 3]
    second = documents((10, "one"), (11, "three"), (12, "t w o"), (13, "three"), (13, "three"))
    assert sorted(r.doc_id for r in drop_copies(second, index).collect()) == [11, 12]
    size = index.entries(spark).count()
    assert sorted(r.doc_id for r in drop_copies(second, index).collect()) == [11, 12]
    assert index.entries(spark).count() == size == 4


def test_columns_named_like_results_stay(spark, documents, index):
    docs = documents((1, "a", "mine", 5), (2, "b", None, 6), schema="doc_id long, text string, kept string, digest int")
    assert sorted(map(tuple, drop_copies(docs, index).collect())) == [(1, "a", "mine", 5), (2, "b", None, 6)]
