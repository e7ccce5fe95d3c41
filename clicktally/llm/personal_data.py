"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers are matched exactly. Names and secrets (keys, passwords, tokens)
have no exact pattern. Candidates for them are judged by three labelers that may also abstain: one by shape, one by word lists,
one by the word before. Nobody labels anything by hand: expectation-maximisation estimates how reliable each labeler
is from how they agree over the whole corpus, and its beliefs train the classifier that decides.

Candidates with the same votes and shape are alike to all of this, so the corpus is reduced to counts of a few hundred
patterns before anything is estimated.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.tokens import slices

BASE_KINDS = ("email", "ip", "card", "phone")
FOUND_KINDS = ("name", "secret")
KINDS = BASE_KINDS + FOUND_KINDS
#: start, kind, end, in code points
Span = tuple[int, int, int]
#: kind, votes of the labelers, length class, class of the share of digits
Pattern = tuple[int, int, int, int, int, int]
YES, NO, ABSTAIN = 1, 0, 2

GIVEN_NAMES = frozenset(
    "Alice Anna Antonio Carlos Carmen Charles Claire Daniel David Elena Emily Emma Eva François George Hans Isabel James Jean Jennifer John "
    "José Juan Julia Karl Laura Linda Louis Lucas Luis Maria Marie Mark Martin Mary Michael Miguel Mohammed Patricia Paul Peter Pierre "
    "Robert Sarah Sofia Sophie Susan Thomas Ursula William Wolfgang".split()
)
NO_NAMES = frozenset(
    "A Also An And April Apache As At August But By Das De Dear December Del Den Der Des Die Dr El Er Es February For Free Friday From General He "
    "I If In Is It January July June Jr La Las Le Les License Los March May Monday Mr Mrs Ms New North November October Of On Or Our "
    "Public Saturday September She South Street Sunday That The These They This Thursday To Tuesday Un Und Une United University Was We "
    "Wednesday West With You Your".split()
)
NAME_CUES = frozenset("by contact dear dr from herr frau madame monsieur mr mrs ms name prof señor señora signed sir".split())
SECRET_CUES = frozenset("auth bearer credential key passwd password pin pwd secret token".split())

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9][0-9 ().-]*")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LATIN = [c for c in map(chr, range(0x10000)) if unicodedata.name(c, "").startswith("LATIN ")]
#: Accents may also follow their letter as characters of their own.
_UPPER, _LOWER = "".join(filter(str.isupper, _LATIN)), "".join(filter(str.islower, _LATIN)) + "\u0300-\u036f"
_TWO_NAMES = re.compile(rf"[{_UPPER}][{_LOWER}]+ [{_UPPER}][{_LOWER}]+(?!\w)")
_TOKEN = re.compile(r"[A-Za-z0-9_+/-]+")
_KEY = re.compile(r"(?:[A-Z]{4}[0-9A-Z]{16}|[0-9a-f]{16,}|[A-Za-z0-9_-]{32,})\Z")
_LAST_WORD = re.compile(r"([^\W\d_]+)\W*\Z")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns, in order of start, then kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    for run in _NUMBERS.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        if text.count(".", start, end) >= 3:
            found += [(m.start(), 1, m.end()) for m in _IP.finditer(text, start, end) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text, start, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if start and text[start - 1] == "+" and (m := _PHONE.match(text, start - 1, end)) and 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _cue(text: str, start: int, cues: frozenset[str]) -> int:
    """Whether the word before calls for the kind; secrets and names also stand without such a word, so others say nothing."""
    before = _LAST_WORD.search(text[max(0, start - 24) : start])
    return YES if before and before[1].lower() in cues else ABSTAIN


def candidates(text: str) -> Iterator[tuple[Span, Pattern]]:
    """Spans that may be names or secrets, with what the labelers say of them."""
    m = _TWO_NAMES.search(text)
    while m:
        first, last = unicodedata.normalize("NFC", m[0]).split(" ")
        shape = NO if first == last or len(last) < 3 else ABSTAIN
        listed = NO if first in NO_NAMES or last in NO_NAMES else YES if first in GIVEN_NAMES else ABSTAIN
        yield (m.start(), 4, m.end()), (4, shape, listed, _cue(text, m.start(), NAME_CUES), min(3, len(m[0]) // 8), 0)
        m = _TWO_NAMES.search(text, m.start() + m[0].index(" ") + 1 if first in NO_NAMES else m.end())
    done = 0
    for run in _NUMBERS.finditer(text):
        start = run.start()
        if start < done:
            continue
        while start > done and text[start - 1] in _LOCAL and text[start - 1] != ".":
            start -= 1
        token = _TOKEN.match(text, start)
        if not token:
            continue
        done, word = token.end(), token[0]
        if len(word) < 10 or not any(map(str.isalpha, word)):
            continue
        digits = sum(map(str.isdigit, word)) / len(word)
        shape = YES if _KEY.match(word) else NO if digits < 0.1 else ABSTAIN
        mixed = NO if "/" in word or word.count("-") > 2 else YES if digits > 0.2 else ABSTAIN
        yield (start, 5, done), (5, shape, mixed, _cue(text, start, SECRET_CUES), min(3, len(word) // 10), int(digits * 2.99))


def learn(patterns: dict[Pattern, int], rounds: int = 30) -> dict[Pattern, float]:
    """The probability of each pattern to be personal data, from the labelers' votes alone.

    The expectation step weighs the votes by how reliable their labelers seem, the maximisation step estimates that from the
    beliefs; a tenth of a labeler's votes is assumed to be right to begin with. A logistic regression on votes and shape then learns the beliefs.
    """
    chance = {}
    for kind in {p[0] for p in patterns}:
        rows = [p for p in patterns if p[0] == kind]
        count, votes = np.array([patterns[p] for p in rows], float), np.array([p[1:4] for p in rows])
        yes, no = (votes == YES).sum(1), (votes == NO).sum(1)
        belief = np.where(yes > no, 0.9, np.where(no > 0, 0.02, 0.05))
        for _ in range(rounds):
            odds = np.log((count @ belief + 1) / (count @ (1 - belief) + 1)) * np.ones(len(rows))
            for labeler in range(3):
                says = np.eye(3)[votes[:, labeler]]
                trust = 0.1 * count.sum() / 3 + 1
                right = np.array([[0.05, 0.6, 0.35], [0.6, 0.02, 0.38]]) * trust
                table = np.array([(count * belief) @ says, (count * (1 - belief)) @ says]) + right
                table /= table.sum(1, keepdims=True)
                odds += np.log(table[0] / table[1])[votes[:, labeler]]
            belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        x = np.hstack([np.eye(n)[[p[i] for p in rows]] for i, n in ((1, 3), (2, 3), (3, 3), (4, 4), (5, 3))] + [np.ones((len(rows), 1))])
        weight = np.sqrt(count)
        w = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
            w += np.clip(np.linalg.solve(curve, x.T @ (weight * (belief - p)) - 0.05 * w), -2, 2)
        chance |= dict(zip(rows, (1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))).tolist(), strict=True))
    return chance


def vote_patterns(docs: DataFrame) -> dict[Pattern, int]:
    """How often each pattern occurs among the candidates of all texts; there are a few hundred patterns at most."""
    names = ["kind", "shape", "listed", "cue", "length", "digits"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[Pattern] = Counter()
        for batch in batches:
            for piece in slices(batch, size=8 << 20):
                for text in piece["text"].to_pylist():
                    counts.update(pattern for _, pattern in candidates(text or ""))
        rows = [(*p, n) for p, n in counts.items()]
        yield pa.RecordBatch.from_pylist([dict(zip([*names, "n"], r, strict=True)) for r in rows], pa.schema([(c, pa.int64()) for c in [*names, "n"]]))

    rows = docs.selectExpr("cast(text as string) text").mapInArrow(counted, ", ".join(f"{c} long" for c in [*names, "n"]))
    return {tuple(r)[:-1]: r.n for r in rows.groupBy(*names).agg(F.sum("n").alias("n")).collect()}


def find_personal_data(docs: DataFrame, chance: dict[Pattern, float], least: float = 0.5) -> DataFrame:
    """One row per document with all spans: ``doc_id`` and ``spans``, an array of ``start``, ``kind`` and ``end``, in that order.

    Offsets count code points, with the end exclusive. Null and empty texts have none. A candidate counts from probability ``least`` on and
    never overlaps a span of a fixed pattern.
    """
    personal = {p for p, c in chance.items() if c >= least}
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def spans(text: str) -> list[dict]:
        base = base_spans(text)
        more = [s for s, pattern in candidates(text) if pattern in personal and not any(s[0] < b[2] and b[0] < s[2] for b in base)]
        return [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in sorted(base + more)]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, size=8 << 20):
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array([spans(t or "") for t in piece["text"].to_pylist()], kind)], ["doc_id", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(found, "doc_id long, spans array<struct<start: long, kind: string, end: long>>")
