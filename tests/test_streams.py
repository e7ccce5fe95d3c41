"""Streams over small folders of made-up lines and records, some of which come late or twice."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from clicktally.session import scratch_dir
from clicktally.sources.lines import stream_line_log
from clicktally.streaming import lines as LN

START = datetime(2021, 6, 1, 12)


def finish(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture
def replay(spark):
    """Writes each list of rows as one file, in this order."""

    def write(schema, *files) -> str:
        out = scratch_dir(spark, "replay")
        for rows in files:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(out)
        return out

    return write


def line(seconds: float, text: str) -> tuple:
    return START + timedelta(seconds=seconds), text


def test_a_line_an_hour_late_is_counted(spark, replay):
    log = replay("arrival_ts timestamp, line string", [line(0, "ann 3"), line(1, "bob")], [line(3600, "cid 4")], [line(2, "dot 5"), line(6, "eve 6")])
    out = scratch_dir(spark, "counts")
    for query in LN.start_batch_counts(stream_line_log(spark, log), out, scratch_dir(spark, "counts-ck"), available_now=True):
        finish(query)
    counts = {(r.batch_start - START).total_seconds(): r.cnt for r in LN.batch_counts(spark, out).collect()}
    assert len(counts) == 721 and {s: n for s, n in counts.items() if n} == {0: 2, 5: 1, 3600: 1}


def test_preview_prints_ten_lines_of_every_batch(spark, replay, monkeypatch):
    batches = [[line(5 * b + i / 10, f"line {b} {i}") for b in range(30) for i in some] for some in (range(7), range(7, 14))]
    log, out, printed = replay("arrival_ts timestamp, line string", *batches), scratch_dir(spark, "preview"), []
    monkeypatch.setattr("builtins.print", lambda *values, **_: printed.append(values[1:]))
    finish(LN.start_console_preview(stream_line_log(spark, log), out, scratch_dir(spark, "preview-ck"), available_now=True))
    monkeypatch.undo()
    assert len(printed) == len(set(printed)) == 300 and set(printed) <= {row for rows in batches for row in rows}
    assert {int(text.split()[1]) for _, text in printed} == set(range(30))
