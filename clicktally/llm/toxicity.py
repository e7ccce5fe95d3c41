"""Toxic texts found by a support vector machine over a string kernel.

The kernel compares two words by the letter triples they share, in order but not necessarily next to one another: each
triple counts less the wider it is spread. An insult with letters put in between, or with a new ending, so stays close to
the plain one. Training sees only how a word compares with a few hundred landmark words (Nyström's approximation), which
turns the kernel machine into a linear one. A text is toxic for one clearly toxic word, also one spelled with spaces, or for
several that are less clear.

The labels say which texts are toxic, not which words. Training starts from words that occur in toxic texts alone, and too
often for that to be chance, with copies of a text counting once. It then takes in words that score like them. Where the borders
lie is learned from whole labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.tokens import slices

#: Labelled texts of either kind that training sees at most: those with the smallest hash of their id.
TOXIC_TEXTS, CLEAN_TEXTS = 2_000, 4_000
LANDMARKS = 256
#: Letters of a word compared at once; longer ones are cut into overlapping parts.
WIDTH, DECAY = 20, 0.6
#: A triple starts at a letter and goes on at these distances.
_SPREADS = [(a, b) for b in range(2, 5) for a in range(1, b)]
#: Three or more words in a row of one or two characters: a longer word may be spelled with them.
_SPACED = re.compile(r"(?<!\S)\S{1,2}(?:\s+\S{1,2}){2,}(?!\S)")
#: So many words with different scores together can make a text toxic.
SEVERAL = 3
#: Words whose scores a task remembers.
REMEMBERED = 400_000


def _letter_codes() -> np.ndarray:
    """A code below 32 for each character up to U+024F: 0 for none, 1-26 for plain letters, 27 for others, also those with accents."""
    codes = np.full(0x250, 27, np.int64)
    codes[0] = 0
    for c in range(26):
        codes[[65 + c, 97 + c]] = c + 1
    codes[ord("<")], codes[ord(">")] = 30, 31
    return codes


_CODES = _letter_codes()


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The triples of each word, with its ends as letters, and their weights, scaled so that words of all lengths compare."""
    points = np.array([f"<{w}>" for w in words], f"U{WIDTH + 2}").view(np.uint32).reshape(len(words), WIDTH + 2).astype(np.int64)
    codes = np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], 28 + points % 2)
    codes = np.pad(codes, ((0, 0), (0, 4)))
    at = np.arange(WIDTH)
    ids = np.concatenate([(codes[:, at] << 10) | (codes[:, at + a] << 5) | codes[:, at + b] for a, b in _SPREADS], 1)
    weights = np.repeat(np.array([DECAY ** (b + 1) for _, b in _SPREADS], np.float32), WIDTH) * np.concatenate([codes[:, at + b] > 0 for _, b in _SPREADS], 1)
    return ids, weights / np.maximum(np.sqrt((weights**2).sum(1, keepdims=True)), 1e-6)


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def parts(word: str) -> list[str]:
    """A word, or the overlapping parts of one that is too long to compare whole."""
    return [word] if len(word) <= WIDTH else [word[i : i + WIDTH] for i in range(0, len(word) - WIDTH // 2, WIDTH // 2)]


def spaced_words(text: str) -> set[str]:
    """What three or more very short words in a row spell when joined, from each of them on, up to the letters compared at once."""
    found = set()
    for run in _SPACED.finditer(text):
        pieces = [p for p in map(letters, run[0].split()) if p]
        for i in range(len(pieces) - 2):
            word = pieces[i] + pieces[i + 1]
            for piece in pieces[i + 2 : i + WIDTH]:
                word += piece
                if len(word) > WIDTH:
                    break
                found.add(word)
    return found


@dataclass
class ToxicWords:
    """Weight of each triple; the borders between clean and toxic for the highest score of a text and for the mean of several, and how sharp they are."""

    weights: np.ndarray
    border: float = 1.0
    border_of_several: float = np.inf
    slope: float = 10.0

    def score(self, words: list[str]) -> np.ndarray:
        """How toxic each word is; the border is the same for all."""
        out = np.empty(len(words), np.float32)
        for i in range(0, len(words), 4096):
            ids, weights = triples(words[i : i + 4096])
            out[i : i + 4096] = (self.weights[ids] * weights).sum(1)
        return out

    def probability(self, highest: np.ndarray) -> np.ndarray:
        """For texts, given by their highest score and the mean of their several highest."""
        over = (highest - [self.border, self.border_of_several]).max(1)
        return 1 / (1 + np.exp(-np.clip(self.slope * over, -30, 30)))


def highest_scores(scores: np.ndarray) -> tuple[float, float]:
    """The highest score of a text's words and the mean of the ``SEVERAL`` highest different ones; -9 where there are too few."""
    top = np.unique(scores)[-SEVERAL:]
    return (top[-1] if len(top) else -9.0), (top.mean() if len(top) == SEVERAL else -9.0)


def _best_border(highest: np.ndarray, toxic: np.ndarray, caught: np.ndarray) -> float:
    """The border that tells labelled texts apart best, beside those ``caught`` anyway; a clean text flagged weighs as much as five toxic ones missed."""
    tries = np.unique(highest)
    tries = (tries[1:] + tries[:-1]) / 2 if len(tries) > 1 else tries
    flagged = [caught | (highest >= t) for t in tries]
    wrong = np.array([(~f[toxic]).mean() + 5 * f[~toxic].mean() for f in flagged])
    return float(np.median(tries[wrong == wrong.min()]))


def _train_words(toxic: list[str], clean: list[str], rng: np.random.Generator) -> np.ndarray:
    """Weights of all triples for telling the toxic words from the clean ones."""
    mark = lambda words, n: [words[i] for i in rng.permutation(len(words))[:n]]
    landmarks = mark(toxic, LANDMARKS // 2) + mark(clean, LANDMARKS // 2)
    ids, weights = triples(landmarks)
    table = np.zeros((1 << 15, len(landmarks)), np.float32)
    np.add.at(table, (ids, np.arange(len(landmarks))[:, None]), weights)

    def kernel(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(landmarks)))
        for i in range(0, len(words), 256):
            ids, weights = triples(words[i : i + 256])
            out[i : i + 256] = np.einsum("nk,nkm->nm", weights, table[ids])
        return out

    values, vectors = np.linalg.eigh(kernel(landmarks))
    root = vectors * (1 / np.sqrt(np.maximum(values, 1e-3)))
    x = np.hstack([kernel(toxic + clean) @ root, np.ones((len(toxic) + len(clean), 1))])
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    cost = np.where(y > 0, len(y) / 2 / len(toxic), len(y) / 2 / len(clean))
    w = np.zeros(x.shape[1])
    for _ in range(20):  # Newton steps on the squared hinge loss: each solves for the points inside the margin
        inside = y * (x @ w) < 1
        xi = x[inside] * cost[inside, None]
        new = np.linalg.solve(xi.T @ x[inside] + 0.5 * np.eye(len(w)), xi.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return (table @ (root @ w[:-1])).astype(np.float32)


def _without_copies(texts: list[np.ndarray], rare: np.ndarray) -> list[np.ndarray]:
    """The texts, less those that share most of their rare words with one before."""
    owner, kept = np.full(len(rare), -1), []
    for i, text in enumerate(texts):
        own = text[rare[text]]
        before = owner[own][owner[own] >= 0]
        if len(own) < 4 or np.bincount(before, minlength=1).max() <= len(own) / 2:
            kept.append(text)
            owner[own] = i
    return kept


def train(texts: list[tuple[bool, list[str]]], rounds: int = 4, seed: int = 0) -> ToxicWords:
    """Learn from (toxic, words) of labelled texts. Nothing counts as toxic without texts of both kinds, or a word that several toxic ones share."""
    rng, index = np.random.default_rng(seed), {}
    sets = {True: [], False: []}
    for toxic, words in sorted((bool(toxic), sorted(words)) for toxic, words in texts):
        found = {p for w in words if w for p in parts(letters(w.lower())) if p}
        sets[toxic].append(np.array([index.setdefault(w, len(index)) for w in sorted(found)], np.int64))
    vocabulary = list(index)
    sets = {kind: [t for t in rows if len(t)] for kind, rows in sets.items()}
    if not sets[True] or not sets[False]:
        return ToxicWords(np.zeros(1 << 15, np.float32))
    in_clean = np.zeros(len(vocabulary), bool)
    in_clean[np.concatenate(sets[False])] = True
    support = np.bincount(np.concatenate(_without_copies(sets[True], ~in_clean)), minlength=len(vocabulary)) * ~in_clean
    clean = np.flatnonzero(in_clean)
    enough = np.log(len(vocabulary)) / np.log(1 + len(sets[False]) / len(sets[True]))
    toxic = set(np.flatnonzero(support > max(1.0, min(enough, support.max() - 1))).tolist())
    if not toxic:
        return ToxicWords(np.zeros(1 << 15, np.float32))
    hard = set(rng.permutation(clean)[:3000].tolist())
    for _ in range(rounds):
        model = ToxicWords(_train_words([vocabulary[i] for i in sorted(toxic)], [vocabulary[i] for i in sorted(hard)], rng))
        scores = model.score(vocabulary)
        hard |= set(clean[np.argsort(-scores[clean])[:500]].tolist())
        border = max(0.0, float(scores[clean].max()))
        toxic |= set(np.flatnonzero((scores > border) & (support > 1)).tolist())
    highest = np.array([highest_scores(scores[t]) for kind in (True, False) for t in sets[kind]])
    is_toxic = np.arange(len(highest)) < len(sets[True])
    model.border = _best_border(highest[:, 0], is_toxic, np.zeros(len(highest), bool))
    model.border_of_several = _best_border(highest[:, 1], is_toxic, highest[:, 0] >= model.border)
    return model


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``toxic`` and the different ``words`` of a bounded number of labelled texts: of each kind, those with the smallest hash of their id."""
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic")).dropDuplicates(["doc_id"])
    chosen = chosen.withColumn("hash", F.xxhash64("doc_id"))
    most = {True: TOXIC_TEXTS, False: CLEAN_TEXTS}
    # Of a large class, only the hashes among which twice as many are expected are ranked.
    found = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    limit = {toxic: min((1 << 63) - 1, int(2 * most[toxic] / n * (1 << 64)) - (1 << 63)) for toxic, n in found.items()}
    chosen = chosen.where(F.col("hash") <= F.when(F.col("toxic"), limit.get(True, 0)).otherwise(limit.get(False, 0)))
    chosen = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("toxic").orderBy("hash", "doc_id")))
    chosen = chosen.where(F.col("rank") <= F.when(F.col("toxic"), TOXIC_TEXTS).otherwise(CLEAN_TEXTS))
    words = F.array_distinct(F.split(F.lower("text"), "\\s+"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").select("toxic", words.alias("words"))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicWords:
    """Train on labelled texts. The bounded sample is gathered in one task, and only the model comes to the driver."""

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same: dict[str, str] = {}
        texts = []
        for batch in batches:
            for at in range(0, len(batch), 100):
                texts += [(r["toxic"], [same.setdefault(w, w) for w in r["words"]]) for r in batch.slice(at, 100).to_pylist() if r["words"]]
        model = train(texts)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.border]), pa.array([model.border_of_several])], ["weights", "border", "several"])

    row = labelled_words(docs, labels).repartition(1).mapInArrow(trained, "weights binary, border double, several double").first()
    return ToxicWords(np.frombuffer(row.weights, np.float32), row.border, row.several)


def scorer(model: ToxicWords) -> Callable[[pa.Array], np.ndarray]:
    """Scores batches of texts, remembering the words it has met."""
    known: dict[str, float] = {}

    def score(column: pa.Array) -> np.ndarray:
        nonlocal known
        texts = [set(t.split()) | spaced_words(t) for t in ((t or "").lower() for t in column.to_pylist())]
        new = list(set().union(*texts).difference(known))
        if len(known) + len(new) > REMEMBERED:
            known, new = {}, list(set().union(*texts))
        pieces = [(i, p) for i, w in enumerate(new) for p in parts(letters(w)) if p]
        worst = np.full(len(new), -9.0)
        np.maximum.at(worst, np.array([i for i, _ in pieces], int), model.score([p for _, p in pieces]))
        known.update(zip(new, worst.tolist(), strict=True))
        return model.probability(np.array([highest_scores(np.fromiter(map(known.__getitem__, t), float, len(t))) for t in texts]).reshape(-1, 2))

    return score


def score_texts(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` between 0 and 1. Null and empty texts score as texts without toxic words."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(model)
        for batch in batches:
            for piece in slices(batch, size=8 << 20):
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(score(piece["text"]))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicWords, least: float = 0.5) -> DataFrame:
    """The documents that score below ``least``, with all their columns, in one pass without a shuffle."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(model)
        for batch in batches:
            for piece in slices(batch, size=8 << 20):
                yield piece.filter(pa.array(score(piece["text"]) < least))

    return docs.mapInArrow(kept, docs.schema)
