"""Differences between sources against the same table in SQL."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from clicktally.llm import source_divergence
from clicktally.llm.source_divergence import SOURCE_DIVERGENCE_SQL, compare_sources, shares
from clicktally.sources.tables import read_table


def in_sql(documents) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_all_sources(spark, request, tables, monkeypatch):
    monkeypatch.setattr(source_divergence, "GATHERED", 5000)
    docs = read_table(spark, request.getfixturevalue(tables), "documents").select("doc_id", "text", "lang", "source")
    got = sorted(map(tuple, compare_sources(docs).collect()))
    assert got == in_sql(docs.toArrow()) and len(got) > 1000


def test_terms_and_documents(spark, documents):
    """Terms spread over different chunks, groups without terms, texts that repeat, nulls, and columns named like those of the result."""
    rows = [(1, "The the-THE, the.", "en", "a"), (2, "(the) x1x é", "en", "b"), (3, "THE é É", "en", "b"), (4, "é é", "en", None), (5, "12 34", "en", "c"), (6, None, "en", "d")]
    rows += [(7, "solo solo", "de", "a"), (7, "solo solo", "de", "a"), (8, "duo", None, None), (9, "x" * 200_000, "en", "a"), (None, "é", "en", "a"), (10, "", "fr", "a"), (11, "", "fr", "b")]
    docs = documents(*rows)
    got = sorted(map(tuple, compare_sources(docs.withColumnRenamed("n_chars", "term")).collect()))
    assert got == in_sql(docs.toArrow())
    assert {r[3] for r in got if r[2] == "term"} == {"the", "é"} and ("fr", "a", "pair", "b", 0, 1) in got
    assert compare_sources(docs.limit(0)).count() == 0


def test_shares_of_huge_counts():
    counts, whole = [0, 5, 10**12, 3 * 10**14], [7, 10**13, 10**12 + 1, 9 * 10**14]
    assert shares(np.array(counts), np.array(whole)).tolist() == [1 + 10**9 * (c + 1) // w for c, w in zip(counts, whole, strict=True)]
