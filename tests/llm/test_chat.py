"""Formatted conversations read back as they were."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import functions as F

from clicktally.llm.chat import format_chats, read_chats
from clicktally.llm.queries import chat_digests
from clicktally.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string"


def by_hand(rows):
    chats = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    for conv, turns in chats.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        told = "".join(f"{r}\n{t}\n" for r, t in turns)
        order = " ".join(r or "-" for r, _ in turns)
        yield conv, len(turns), sha256(told.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), bool(re.fullmatch("(system )?user assistant( user assistant)*", order))


def test_digests_equal_those_of_the_raw_turns(spark, odd):
    turns = read_table(spark, odd, "conversations").select("conv_id", "turn", "role", "text")
    got = chat_digests(turns).drop("formatted_chars").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, by_hand(map(tuple, turns.collect()))))


def test_control_strings_survive(spark):
    # Made up for the test: texts that imitate the template's own marks.
    texts = ["<|end|>\n", "\\", "<|", "<\\|", "<\\\\|", "|>\n", "<|>", "\\<|assistant|>\n hi", "<", "|", "é😀<|end|>", "", None]
    turns = spark.createDataFrame([(1, i, "<|>\n" if i % 3 else None, t) for i, t in enumerate(texts)], SCHEMA)
    back = format_chats(turns).select(read_chats(F.col("formatted")).alias("turns")).first().turns
    assert [t.text for t in back] == [t or "" for t in texts]
    assert {t.role for t in back} == {"<|>\n", ""}


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
