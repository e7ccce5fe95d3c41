"""Fixed patterns against plain regular expressions, and what weak supervision finds besides."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from clicktally.llm import personal_data as pii
from clicktally.llm.queries import personal_data
from clicktally.sources.tables import read_table


def by_hand(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else (2 * int(c) - 9 * (int(c) > 4)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m[0]))


# Made up for the test: no real address, number or card.
TRICKY = [
    "a@b", "a@b.c", "@a@b.c.d@e.f", "x@@y.z", "a@b.c@d.e", "é.a@b.c-.d..", "1.2.3.4.5.6.7.8", "1.2.3.4444", "999.1.1.1.2", "0001.2.3.4", "+1 (988) 555-2485", "+1+1 234 567 8901",
    "4111 1111 1111 1111", "4111-1111-1111-1111 5", "41111111111111111111", "+4111111111111111", "+1 2", "+12345678901 ", "1" * 500 + ".", "😀 4111111111111111 b@c.de", "", "a@b.c a@b.c",
]


def test_fixed_patterns_on_tricky_texts():
    for text in TRICKY + [" ".join(TRICKY), "".join(TRICKY)]:
        assert pii.base_spans(text) == by_hand(text), text


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_every_document(spark, request, tables):
    folder = request.getfixturevalue(tables)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    rows = personal_data(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        want = by_hand(texts[r.doc_id])
        told = [f"{pii.BASE_KINDS[k]}:{s}:{e}" for s, k, e in want]
        assert r.base_sha256 == sha256(",".join(told).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in want) for n in range(4)]
        assert set(told) <= set(r.spans.split(",")) | {""}


def test_names_and_secrets_are_found_without_labels(spark, documents):
    # Made-up people and keys, among sentences that only look like names.
    names = ["Anna Berger", "Thomas Vex", "Maria Lund", "Peter Quill"]
    rows = []
    for i in range(400):
        name, key = names[i % 4], f"{i * 7919 + 10**15:x}9f{i:04d}c1d2e3"
        extra = (f"write to Mr {name} soon", f'token = "{key}" ok', "The Apache License holds", "see Under Water now")[i % 4]
        rows.append((i, f"some words here, {extra}"))
    docs = documents(*rows, (400, None), (401, ""))
    found = {r.doc_id: r.spans for r in pii.find_personal_data(docs, pii.learn(pii.vote_patterns(docs))).collect()}
    assert len(found) == 402
    for i, text in rows:
        got = [(s.kind, text[s.start : s.end]) for s in found[i]]
        assert [k for k, _ in got] == [["name"], ["secret"], [], []][i % 4], (text, got)
    assert found[400] == found[401] == []
    assert pii.find_personal_data(docs.limit(0), {}).count() == 0 and pii.learn(pii.vote_patterns(docs.limit(0))) == {}


def test_names_with_accents(spark, documents):
    # Made-up people.
    names = ["José García", "María López", "François Müller", "Łukasz Żak", "Zoë Öberg", "José García", "Anna Berger"]
    docs = documents(*((i, f"write to Mr {names[i % 7]} soon") for i in range(210)))
    found = {r.doc_id: r.spans for r in pii.find_personal_data(docs, pii.learn(pii.vote_patterns(docs))).collect()}
    for i, spans in found.items():
        assert [(s.kind, s.start, s.end) for s in spans] == [("name", 12, 12 + len(names[i % 7]))], names[i % 7]
