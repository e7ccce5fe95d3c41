"""Repaired conversations against a search over all ways to edit them."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clicktally.llm import turn_repair
from clicktally.llm.queries import repaired_chats
from clicktally.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    found, seen = [], set()
    for role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired lines: the first complete conversation among partial ones taken by cost, then by their edits."""
    found, heap, seen = faults(turns), [(0, "", 0, ())], set()
    whole = lambda lines: re.fullmatch("(s?(ua)+)?", "".join(line[:1] or "?" for line in lines))
    while True:
        cost, edits, at, lines = heapq.heappop(heap)
        if at > len(turns):
            return cost, edits, list(lines)
        if (edits, lines) in seen or not any(whole((*lines, *more)) for more in ((), ("a",), ("u", "a"))):
            continue
        seen.add((edits, lines))
        if at == len(turns):
            if whole(lines):
                heapq.heappush(heap, (cost, edits, at + 1, lines))
        else:
            role, text = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, lines))
            if found[at] not in ("blank", "duplicate"):
                more = 3 if found[at] else 0
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, edits + "R", at + 1, (*lines, f"{new}:{text}")))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, edits + "I", at, (*lines, f"{new}:")))


def by_hand(rows):
    chats = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        chats.setdefault(conv, []).append((turn, role or "", text or ""))
    for conv, turns in chats.items():
        numbers = {t for t, _, _ in turns if t is not None}
        found = faults([t[1:] for t in turns])
        cost, edits, lines = cheapest([t[1:] for t in turns])
        initials = [t[1][:1] for t in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        yield conv, gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, sha256("\n".join(lines).encode()).hexdigest()


def test_all_conversations(spark, medium):
    turns = read_table(spark, medium, "conversations").select("conv_id", "turn", "role", "text")
    assert set(map(tuple, turn_repair.repair_report(turns).collect())) == set(by_hand(map(tuple, turns.collect())))


def test_random_damage(spark):
    # Made up for the test: short turns in any order, with every kind of fault.
    rng, rows = random.Random(5), []
    for conv in [*range(300), None]:
        for turn in sorted(rng.sample([None, *range(-3, 9)], rng.randint(1, 6)), key=lambda t: (t is not None, t)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "user", "assistant", "tool", " ", None]), rng.choice(["One.", "Two!", "Three", " \t", "", None, "Four?\n", "é"])))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert set(map(tuple, turn_repair.repair_report(turns).collect())) == set(by_hand(rows))


@pytest.mark.parametrize("batch", [3, 10_000])
def test_conversations_of_many_pieces(spark, batch):
    """A conversation cut into pieces of a few turns is repaired like a whole one."""
    rng = random.Random(7)
    rows = [(1 + i // 900, i, rng.choice(["user", "assistant", "user", "assistant", "system"]), f"{i % 800}" + rng.choice([".", ".", ".", ""])) for i in range(1800)]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    for row in got:
        turns = [(r[2], r[3]) for r in rows if r[0] == row.conv_id]
        codes = "".join(chr(65 + 4 * turn_repair.FAULTS.index(f) + "sua".index(t[0][0])) for f, t in zip(faults(turns), turns, strict=True))
        steps = [turn_repair.turn_table(c) for c in codes]
        end, tail = turn_repair.last_state(turn_repair.forward(steps, turn_repair.START))
        edits = turn_repair.piece_edits(codes, turn_repair.START, end)
        assert row.audit == "".join(edits) + "I" * tail
        lines = turn_repair.apply_edits(edits, tail, [r for r, _ in turns], [t for _, t in turns], turn_repair.START)
        assert row.repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in zip(*lines, strict=True)).encode()).hexdigest()


def test_odd_tables(spark, odd):
    turns = read_table(spark, odd, "conversations").withColumn("cost", F.lit("clash")).withColumn("piece", F.lit(None))
    got = repaired_chats(turns.where("conv_id % 3 > 0"), turns).collect()
    assert {r.conv_id for r in got} == {r.conv_id for r in turns.select("conv_id").collect()} and len(got) == len({r.conv_id for r in got})
    assert {(r.cost, r.audit, r.repaired_sha256) for r in got if r.conv_id % 3 == 0} == {(0, "", sha256(b"").hexdigest())}
    assert turn_repair.repair_report(turns.limit(0)).count() == 0
    far = spark.createDataFrame([(1, -(1 << 63), "user", "Hi."), (1, (1 << 63) - 1, "assistant", "x" * 3_000_000 + ".")], SCHEMA)
    assert turn_repair.repair_report(far).first().gaps == (1 << 63) - 1
