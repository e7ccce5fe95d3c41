"""Language identification by a small convolutional network over bytes.

Filters two to four bytes wide slide over windows of fixed length; the strongest answer of each filter goes into a
softmax over the languages. A text's prediction is the mean over its windows. The network is trained here, in numpy, on a
bounded sample of labelled text. For scoring, the filters' first two bytes are looked up together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.tokens import slices, text_bytes

#: Labelled snippets per language that training sees at most, and their length.
SNIPPETS, SNIPPET_CHARS = 500, 600
WINDOW, FILTERS, WIDTHS = 256, 12, (2, 3, 4)
#: Classes of bytes: 0 for all that is not a letter, the letters without case, and each byte of other characters.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
CLASSES = 155
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; signs such as ``½`` are none."""
    return any(found[0].isalpha() for found in _MAYBE_LETTER.finditer(text or ""))


@dataclass
class ByteNetwork:
    """``filters[w]``: a weight for each place, byte class and filter; ``out`` and ``bias`` of the softmax."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def lookup(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The filters' answers to pairs of bytes at their start, and to what follows in the wider ones."""
        w2, w3, w4 = (self.filters[w] for w in WIDTHS)
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, a.shape[1])
        first = np.hstack([pair(w[0], w[1]) for w in (w2, w3, w4)])
        return first.astype(np.float32), w3[2].astype(np.float32), pair(w4[2], w4[3]).astype(np.float32)


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all texts in windows that overlap by the width of a filter, and the text each window is from."""
    lengths = np.diff(bounds)
    counts = -(-lengths // WINDOW)
    owners = np.repeat(np.arange(len(lengths)), counts)
    begin = (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW + bounds[:-1][owners]
    places = begin[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    inside = places < bounds[1:][owners][:, None]
    return np.where(inside, _CLASS[data[np.minimum(places, len(data) - 1)]], 0), owners


def predict(network: ByteNetwork, tables: tuple[np.ndarray, ...], texts: pa.Array) -> np.ndarray:
    """Probability of each language for each text; all 0 for texts without bytes."""
    first, third, last = tables
    data, bounds = text_bytes(texts)
    total = np.zeros((len(texts), len(network.languages)))
    for begin in range(0, len(texts), 64):
        end = min(begin + 64, len(texts))
        codes, owners = windows(data, bounds[begin : end + 1]) if len(data) else (np.zeros((0, WINDOW + 3), np.int64), np.zeros(0, int))
        for i in range(0, len(codes), 512):
            c, own = codes[i : i + 512], owners[i : i + 512]
            pairs = c[:, :-1] * CLASSES + c[:, 1:]
            answers = first[pairs[:, :WINDOW]]
            answers[..., FILTERS : 2 * FILTERS] += third[c[:, 2 : WINDOW + 2]]
            answers[..., 2 * FILTERS :] += last[pairs[:, 2 : WINDOW + 2]]
            logits = np.maximum(answers.max(1), 0) @ network.out + network.bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            np.add.at(total, begin + own, odds / odds.sum(1, keepdims=True))
    return total / np.maximum(total.sum(1, keepdims=True), 1e-12)


def train(texts: list[tuple[str, str]], steps: int = 500, batch: int = 96, seed: int = 0) -> ByteNetwork:
    """Fit a network to (language, text) by Adam on random windows, with as many of each language."""
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in texts})
    codes, owners = windows(*text_bytes(pa.array([t for _, t in texts], pa.string()))) if texts else (np.zeros((0, WINDOW + 3), int), [])
    labels = np.array([languages.index(lang) for lang, _ in texts], int)[owners]
    p = {w: rng.normal(0, 0.3, (w, CLASSES, FILTERS)) for w in WIDTHS}
    p |= {"out": rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), "bias": np.zeros(len(languages))}
    network = lambda: ByteNetwork(languages, {w: p[w] for w in WIDTHS}, p["out"], p["bias"])
    present = [np.flatnonzero(labels == k) for k in range(len(languages))]
    if len(languages) < 2 or not all(map(len, present)):
        return network()
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    rows, cols = np.arange(batch)[:, None], np.arange(FILTERS)
    for step in range(1, steps + 1):
        y = rng.integers(0, len(languages), batch)
        x = codes[[rng.choice(present[k]) for k in y]]
        peaks, at = [], {}
        for w in WIDTHS:
            answer = sum(p[w][k][x[:, k : k + WINDOW]] for k in range(w))
            at[w] = answer.argmax(1)
            peaks.append(np.take_along_axis(answer, at[w][:, None], 1)[:, 0])
        hidden = np.maximum(np.hstack(peaks), 0)
        logits = hidden @ p["out"] + p["bias"]
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(batch), y] -= 1
        error /= batch
        slope = {"out": hidden.T @ error, "bias": error.sum(0)}
        back = (error @ p["out"].T) * (hidden > 0)
        for i, w in enumerate(WIDTHS):
            slope[w] = np.zeros_like(p[w])
            for k in range(w):
                np.add.at(slope[w][k], (x[rows, at[w] + k], cols), back[:, i * FILTERS : (i + 1) * FILTERS])
        for k, g in slope.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p[k] = p[k] - 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return network()


def labelled_snippets(docs: DataFrame) -> list[tuple[str, str]]:
    """For each language, text from a random place of a bounded number of documents, brought to the driver."""
    chars = F.char_length("text")
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), chars - SNIPPET_CHARS)).cast("int") + 1
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.xxhash64("doc_id").alias("key"), F.col("text").substr(start, F.lit(SNIPPET_CHARS)).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key", "text"))
    return [(r["lang"], r["text"]) for r in rows.withColumn("rank", rank).where(F.col("rank") <= SNIPPETS).select("lang", "text").toArrow().to_pylist()]


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and its ``score``; ``und`` with score 0 for null texts and texts without a letter."""

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.lookup()
        for batch in batches:
            for piece in slices(batch, size=4 << 20):
                odds = predict(network, tables, piece["text"]) if network.languages else np.zeros((len(piece), 1))
                has = np.array([bool(network.languages) and has_letter(t) for t in piece["text"].to_pylist()], bool)
                best = [network.languages[k] if ok else "und" for k, ok in zip(odds.argmax(1), has, strict=True)]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(best, pa.string()), pa.array(np.where(has, odds.max(1), 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")
