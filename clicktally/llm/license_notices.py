"""License notices in texts, also slightly edited ones.

A notice may differ from its model by a few characters, in proportion to its length. Cut into one more piece than that, at
least one piece of it is unchanged. An Aho-Corasick automaton finds such pieces of all notices in one pass; only around them is
the whole notice compared, by a regular expression that allows a number of errors.

Texts are compared by their words: letters, digits and characters beyond ASCII in lower case (A-Z alone), with one space between.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clicktally.llm.tokens import slices

#: Words that name a license wherever they stand together.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: Short notices, as they open or close a file or a page.
NOTICES = (
    ("licensed under the gnu general public license", "gpl"),
    ("under the terms of the gnu general public license as published by the free software foundation", "gpl"),
    ("under the terms of the gnu lesser general public license", "lgpl"),
    ("under the terms of the gnu affero general public license", "agpl"),
    ("licensed under the apache license version 2 0", "apache"),
    ("licensed under cc by", "cc-by"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)
#: A notice may have one error for so many characters.
CHARS_PER_ERROR = 12

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<label:string,word:long>>, "
    "notices array<struct<label:string,start:long,end:long,errors:long,similarity:double>>"
)
_TYPES = [
    pa.int64(),
    pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])),
    pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64()), ("similarity", pa.float64())])),
]


class NoticeSearch:
    def __init__(self, notices: Iterable[tuple[str, str]]):
        """``notices``: text in lower-case words and single spaces, and label."""
        self.seeds, self.notices = ahocorasick.Automaton(), []
        places: dict[str, list[tuple[int, int]]] = {}
        for text, label in notices:
            errors = len(text) // CHARS_PER_ERROR
            pattern = regex.compile(f"(?<![^ ])(?:{regex.escape(text)}){{e<={errors}}}(?![^ ])", regex.BESTMATCH)
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                places.setdefault(text[a:b], []).append((len(self.notices), a))
            self.notices.append((label, len(text), errors, pattern))
        for seed, at in places.items():
            self.seeds.add_word(seed, (len(seed), at))
        self.seeds.make_automaton()

    def find(self, words: str) -> list[tuple[str, int, int, int, float]]:
        """Label, start, end, errors and similarity of each notice, in order. Of notices that overlap, the most similar stays, then the longest."""
        windows: dict[int, list[list[int]]] = {}
        for end, (length, places) in self.seeds.iter(words) if len(self.seeds) else ():
            for notice, offset in places:
                _, whole, errors, _ = self.notices[notice]
                start = end + 1 - length - offset
                low, high = max(0, start - 2 * errors), start + whole + 2 * errors
                runs = windows.setdefault(notice, [])
                if runs and low <= runs[-1][1]:
                    runs[-1] = [min(low, runs[-1][0]), max(high, runs[-1][1])]
                else:
                    runs.append([low, high])
        found = []
        for notice, runs in windows.items():
            label, whole, _, pattern = self.notices[notice]
            for low, high in runs:
                for match in pattern.finditer(words, low, min(high, len(words))):
                    errors = sum(match.fuzzy_counts)
                    begin, end = match.start() + match[0].startswith(" "), match.end() - match[0].endswith(" ")
                    found.append((label, begin, end, errors, 1 - errors / whole))
        kept: list[tuple[str, int, int, int, float]] = []
        for one in sorted(found, key=lambda f: (-f[4], f[1] - f[2], f[1], f[0])):
            if all(one[2] <= other[1] or one[1] >= other[2] for other in kept):
                kept.append(one)
        return sorted(kept, key=lambda f: f[1])


def phrase_places(words: bytes, phrases: Iterable[tuple[bytes, str]]) -> list[tuple[str, int]]:
    """Label and number of the first word of each place where a phrase stands, in order; ``words`` begin and end with a space."""
    found = []
    for phrase, label in phrases:
        at, before, word = words.find(phrase), 0, 0
        while at >= 0:
            word += words.count(b" ", before, at)
            found.append((label, word))
            before, at = at, words.find(phrase, at + 1)
    return sorted(found, key=lambda f: (f[1], f[0]))


def find_notices(docs: DataFrame, phrases: Iterable[tuple[str, str]] = PHRASES, notices: Iterable[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, the ``phrases`` found (label and number of the first word) and the ``notices``.

    Each notice has its label, its span in the text (code points, end exclusive), the errors in it and its similarity to the model, 1 for an exact one.
    Needs ``doc_id`` and ``text``. Null and empty texts have no words; repeated rows stay. Texts of any length are searched whole.
    """
    phrases, notices = [(f" {text} ".encode(), label) for text, label in phrases], list(notices)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        for batch in batches:
            for piece in slices(batch, size=8 << 20):
                counts, places, spans = [], [], []
                for text in piece["text"]:
                    data = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(_WORDS).split()
                    words = b" ".join(data)
                    counts.append(len(data))
                    places.append(phrase_places(b" " + words + b" ", phrases))
                    hits = search.find(words.decode())
                    if hits:
                        bounds, words = [m.span() for m in _WORD.finditer(text.as_py())], words.decode()
                        hits = [(label, bounds[words.count(" ", 0, a)][0], bounds[words.count(" ", 0, b)][1], *rest) for label, a, b, *rest in hits]
                    spans.append(hits)
                columns = [pa.array(c, t) for c, t in zip((counts, places, spans), _TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *columns], ["doc_id", "n_words", "phrases", "notices"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(found, SCHEMA)
