"""Toxicity and language on texts held out from training."""

from __future__ import annotations

import math
import os
import zlib
from itertools import combinations

import numpy as np
import pytest

from clicktally.llm import language_cnn, toxicity
from clicktally.llm.queries import document_languages, toxic_documents
from clicktally.sources.tables import read_table


def test_languages_of_held_out_documents(spark, medium):
    docs = {r.doc_id: r for r in read_table(spark, medium, "documents").collect()}
    rows = document_languages(spark, medium).collect()
    assert {r.doc_id for r in rows} == set(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r.lang_pred == docs[r.doc_id].lang for r in rows if r.held_out]
    assert sum(held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark, documents):
    network = language_cnn.train([("en", "the house and the tree " * 9), ("de", "der große Baum und das Haus " * 9)] * 5, steps=60)
    docs = documents((1, None), (2, ""), (3, "12 !!"), (4, "und das Haus"), (5, "the tree " * 50_000))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_cnn.predict_languages(docs, network).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] == "de" and got[5][0] == "en"
    assert language_cnn.predict_languages(docs.limit(0), network).count() == 0
    untrained = language_cnn.train([])
    assert {r.lang_pred for r in language_cnn.predict_languages(docs, untrained).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, medium):
    labels = {r.doc_id: r.toxic for r in read_table(spark, medium, "labels").collect()}
    rows = toxic_documents(spark, medium).collect()
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in rows)
    held = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_share_of_toxic_texts_caught_and_clean_ones_flagged(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    held = [(labels.get(r.doc_id), r.predicted) for r in toxic_documents(spark, folder).where("held_out").collect()]
    share = lambda label: sum(p for t, p in held if t == label) / sum(t == label for t, _ in held)
    assert share(1) >= 0.9 and share(0) <= 0.03


def test_string_kernel_equals_a_slow_one():
    def features(word):
        word, found = f"<{word}>", {}
        spread = [t for t in combinations(range(len(word)), 3) if t[2] - t[0] <= 4]
        for a, b, c in spread:
            found.setdefault(word[a] + word[b] + word[c], []).append(toxicity.DECAY ** (c - a + 1))
        norm = math.sqrt(sum(w * w for ws in found.values() for w in ws))
        return {t: sum(ws) / norm for t, ws in found.items()}

    words = ["grumblock", "grumxblocks", "g", "aa", "river", "banana", "ananas"]
    ids, weights = toxicity.triples(words)
    for i, a in enumerate(map(features, words)):
        table = np.zeros(1 << 15)
        np.add.at(table, ids[i], weights[i])
        for j, b in enumerate(map(features, words)):
            assert (table[ids[j]] * weights[j]).sum() == pytest.approx(sum(w * b.get(t, 0) for t, w in a.items()), rel=1e-4, abs=1e-6)


def test_insults_with_letters_put_in_between(spark, documents):
    # Made-up insults in made-up sentences.
    plain = ["table", "window", "garden", "letter", "summer", "river", "button", "yellow", "moment", "silver", "answer", "doctor"]
    texts = [(i % 3 == 0, [plain[i % 12], plain[i % 7], plain[i % 5]] + (["grumblock", "snotwhistle"][i % 2 : i % 2 + 1] if i % 3 == 0 else [])) for i in range(200)]
    model = toxicity.train(texts)
    docs = documents((1, "table and GRUMBLOCK!"), (2, "a g.r.u.m.b.l.o.c.k"), (3, "grumxblocks"), (4, "summer garden"), (5, None), (6, ""), (7, "snot-whistle"), (8, "river" * 9000), (9, "you are a g r u m b l o c k !"), (10, "gr um bl oc k"), (11, "it is on a s u m m e r"))
    assert [r.doc_id for r in toxicity.score_texts(docs, model).orderBy("doc_id").collect() if r.score >= 0.5] == [1, 2, 3, 7, 9, 10]
    assert toxicity.score_texts(docs, toxicity.train([])).where("score >= 0.5").count() == 0
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_signs_are_no_letters(spark, documents):
    docs = documents((1, "½ ² 12 _"), (2, "é"), (3, None))
    network = language_cnn.train([("en", "the and of " * 30), ("fr", "é è ê ça " * 30)], steps=5)
    found = {r.doc_id: r.lang_pred for r in language_cnn.predict_languages(docs, network).collect()}
    assert found[1] == found[3] == "und" and found[2] in ("en", "fr")
