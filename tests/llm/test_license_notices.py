"""License phrases against a plain count of words, and notices with planted errors."""

from __future__ import annotations

import random
import re

import pytest

from clicktally.llm.license_notices import CHARS_PER_ERROR, NOTICES, PHRASES, NoticeSearch, find_notices
from clicktally.llm.queries import license_labels
from clicktally.sources.tables import read_table


def by_hand(doc_id, text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = sorted((i, label) for i in range(len(words)) for phrase, label in PHRASES if words[i : i + len(phrase.split())] == phrase.split())
    return doc_id, len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({label for _, label in at}))


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_all_phrases(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = [by_hand(r.doc_id, r.text) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    got = license_labels(spark, folder)
    assert sorted(map(str, map(tuple, got.drop("labels", "score", "notices").collect()))) == sorted(map(str, docs))
    for row in got.collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(filter(None, row.labels.split(","))) and 0 <= row.score <= 1
        assert row.labels or row.score == 0


def test_phrases_side_by_side(documents):
    docs = documents((1, "MIT-License mit license,MIT\nLicense! cc by cc by-nc Émit license"), (2, "submit license; mitlicense"))
    places = {r.doc_id: [tuple(p) for p in r.phrases] for r in find_notices(docs).collect()}
    assert places == {1: [("mit", 0), ("mit", 2), ("mit", 4), ("cc-by", 6), ("cc-by", 8)], 2: []}


def test_every_notice_with_as_many_errors_as_allowed():
    search, rng = NoticeSearch(NOTICES), random.Random(3)
    for text, label in NOTICES:
        for _ in range(30):
            letters = list(text)
            for i in sorted(rng.sample(range(1, len(text) - 1), len(text) // CHARS_PER_ERROR), reverse=True):
                letters[i : i + 1] = rng.choice([[], ["q"], [letters[i], "q"]])
            found = search.find("some words before " + "".join(letters) + " and after")
            assert label in [f[0] for f in found], "".join(letters)


def test_spans_and_unlike_texts(documents):
    # Made up for the test: a misspelled notice between other words, with marks and line ends inside.
    notice = "Permision is hereby granted, free of charge,\n to any persn obtaining a copy of this software"
    docs = documents((1, f"Ünï: {notice}. More."), (2, "The apache helicopter needs a license; permission is granted for a free copy."), (3, None), (4, ""), (5, "licensed" * 100_000), (1, notice))
    rows = find_notices(docs.withColumnsRenamed({"lang": "notices", "source": "phrases"})).collect()
    found = {(r.doc_id, len(r.notices), r.n_words) for r in rows}
    assert found == {(1, 1, 18), (1, 1, 16), (2, 0, 13), (3, 0, 0), (4, 0, 0), (5, 0, 1)}
    one = next(r.notices[0] for r in rows if r.n_words == 18)
    assert f"Ünï: {notice}. More."[one.start : one.end] == notice and one.label == "mit" and one.errors == 2
    assert find_notices(docs.limit(0)).count() == 0
