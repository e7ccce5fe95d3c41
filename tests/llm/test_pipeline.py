"""All stages on documents whose ids repeat or are missing: every row is accounted for."""

from __future__ import annotations

import random

import corpus_pipeline
from clicktally.llm.frames import saved
from clicktally.session import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position string, mix long"


def prose(rng: random.Random, n: int = 60) -> str:
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_every_row_is_accounted_for(spark):
    # Made up for the test: invented prose, and an invented insult that marks toxic texts.
    rng = random.Random(11)
    clean = [prose(rng) for _ in range(120)]
    toxic = [" ".join([prose(rng), "zwurxqk", prose(rng)]) for _ in range(30)]
    item = prose(rng, 20)
    leaks = [f"{prose(rng)} {item} {prose(rng)}" for _ in range(3)]
    words = clean[0].split()
    near = " ".join([*words[:-1], "changed"])
    rows = [(i if i < 60 else 5 if i < 90 else None, text) for i, text in enumerate(clean)]
    rows += [(1000 + i, text) for i, text in enumerate(toxic)] + [(7, clean[1] + " "), (5, near)] + [(5, text) for text in leaks] + [(9, ""), (None, None)]
    docs = saved(spark.createDataFrame([(i, t, "en", f"s{k % 2}", 1, "own", 3) for k, (i, t) in enumerate(rows)], SCHEMA), "pipeline-documents")
    folder = scratch_dir(spark, "pipeline-tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 1000)) for i in [*range(60), *range(1000, 1030)] if i not in (5, 7, 9)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
        kept[name] = [r.text for r in docs.collect()]
    want = [*clean, clean[1] + " ", near, *leaks]
    held = lambda name: sorted(t for t in kept[name] if t)
    assert held("toxicity") == sorted(want)
    want = [t for t in want if t != clean[1]]
    assert held("exact duplicates") == sorted(want)
    assert held("near duplicates") in (sorted(t for t in want if t != near), sorted(t for t in want if t != clean[0]))
    assert held("benchmark decontamination") == [t for t in held("near duplicates") if t not in leaks]
    assert set(held("source mix")) <= set(held("benchmark decontamination")) and len(held("source mix")) >= 100
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")] + ["position_", "words"]
    assert {(r.position, r.mix) for r in docs.collect()} == {("own", 3)}

    report = corpus_pipeline.source_report(spark, folder).collect()
    assert sorted((r.source, r.step) for r in report) == [(s, i) for s in ("s0", "s1") for i in range(1, 6)]
    sizes = [len(rows), *(len(kept[name]) for name, _ in corpus_pipeline.STAGES[:4])]
    assert [sum(r.documents for r in report if r.step == i) for i in range(1, 6)] == sizes
    dropped = {r.reason: sum(q.dropped for q in report if q.reason == r.reason) for r in report}
    assert (dropped["toxic"], dropped["holds a benchmark item"]) == (30, 3)
    assert sizes[-1] - dropped["beyond the target of its source"] == len({(r.doc_id, r.text) for r in docs.collect()})


def test_report_writes_no_texts_of_the_last_stage(spark, monkeypatch):
    folder = scratch_dir(spark, "report-tables")
    rows = [(1, "one text", "a"), (2, "another", "a"), (3, "a third", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    keep = lambda spark, docs, folder: docs
    repeat = lambda spark, docs, folder: docs.where("doc_id < 3").unionByName(docs.where("doc_id = 1"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*((f"stage {i}", keep) for i in range(1, 5)), ("mix", repeat)])
    written = []
    monkeypatch.setattr(corpus_pipeline, "saved", lambda df, name: written.append(df.columns) or saved(df, name))
    report = {(r.source, r.step): (r.documents, r.dropped) for r in corpus_pipeline.source_report(spark, folder).collect()}
    assert ["text" in columns for columns in written] == [True] * 4 + [False]
    assert (report["a", 5], report[None, 5]) == ((2, 0), (1, 1))
