"""Scoring texts with a smoothed n-gram model that runs as a weighted backoff automaton.

A state is a history of up to two words. It has an arc for each word that training texts show after it, and a failure arc, taken at a
cost, to the state with the shorter history. One pass over a text from left to right carries the state and adds up the weights.

The automaton of a whole corpus fits in no task, and no text needs it all. So texts are gathered in groups of about a million words.
Each group asks once for every n-gram it holds, and builds the part of the automaton that its texts can reach from the counts it gets
back. N-grams are asked for by ranges of their hashes, so a frequent one costs a number for each group and no more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.frames import saved
from clicktally.llm.tokens import mix, slices, word_hashes

#: Words in the longest n-gram.
LONGEST = 3
#: How many occurrences of a history the shorter history counts for (smoothing with a Dirichlet prior).
PRIOR = 20.0
#: Stands for the end of a text among the hashes of words.
END = 1
#: Words of a group of texts (more only where one text has more), and of all texts for each range of hashes.
GROUP_WORDS = RANGE_WORDS = 1 << 20
#: Bits of the hashes of pairs and triples beyond those that number all words: one in 65,000 is taken for another one, at any size of the corpus.
SPARE_BITS, LEAST_BITS = 16, 40
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes: how many each takes, then those of the same weight side by side, which compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, : len(planes)] = planes.T
    return whole.view("<u8").ravel()


def steps(values: np.ndarray) -> np.ndarray:
    """The differences between neighbours, which are small where the values are sorted; ``np.cumsum`` brings the values back."""
    return np.diff(values, prepend=np.uint64(0))


def grouped_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Texts as word numbers, about a million words to a row: ``group``, ``doc_ids``, ``sizes`` (words and the end), ``learned``, ``vocabulary`` (hashes) and ``words``."""
    schema = "group long, doc_ids array<long>, sizes array<long>, learned array<boolean>, vocabulary binary, words binary"

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            ids, learned, words, sizes = zip(*held, strict=True)
            vocabulary, words, times = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
            # Frequent words get small numbers; those about as frequent stay in the order of their hashes.
            order = np.lexsort((vocabulary, -np.log2(times).astype(int)))
            number = np.empty_like(order)
            number[order] = np.arange(len(order))
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (pa.concat_arrays(ids), pa.array(np.concatenate(sizes)), pa.concat_arrays(learned))]
            data = [pa.array([packed(x)]) for x in (steps(vocabulary[order]), number[words])]
            return pa.RecordBatch.from_arrays([pa.array([group]), *lists, *data], ["group", "doc_ids", "sizes", "learned", "vocabulary", "words"])

        for batch in batches:
            for piece in slices(batch):
                words, firsts = word_hashes(piece["text"])
                held.append((piece["doc_id"], piece["learned"], np.insert(words, firsts[1:], np.uint64(END)), np.diff(firsts) + 1))
                size += len(held[-1][2])
                if size >= GROUP_WORDS:
                    yield row()
                    group, held, size = group + 1, [], 0
        if held:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    return rows.mapInArrow(gathered, schema)


def ngrams(vocabulary: bytes, words: bytes, sizes: np.ndarray, bits: int) -> list[np.ndarray]:
    """For each length from 1, the hash of the n-gram that ends at each word; 0 where the text has too few words before it.

    Words have whole hashes, longer n-grams the first ``bits`` of theirs.
    """
    grams = [np.cumsum(unpacked(vocabulary))[unpacked(words)]]
    place = np.arange(len(grams[0])) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for length in range(2, LONGEST + 1):
        longer = np.zeros_like(grams[0])
        longer[1:] = mix(grams[-1][:-1] * _FACTOR + grams[-1][1:])
        grams.append(np.where(place >= length - 1, longer, np.uint64(0)))
    return [grams[0], *(g >> np.uint64(64 - bits) for g in grams[1:])]


def count_ngrams(texts: DataFrame, ranges: int, bits: int) -> DataFrame:
    """How often training texts hold the n-grams of each group.

    One row for each ``group``, ``length`` and range of hashes (``part``), with ``counts`` in the order of the hashes. ``different`` adds up to
    the number of different n-grams in training.
    """
    range_bits = (ranges - 1).bit_length()

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"])
                learned = np.repeat(np.array(row["learned"], float), sizes)
                for length, grams in enumerate(ngrams(row["vocabulary"], row["words"], sizes, bits), 1):
                    found, at = np.unique(grams, return_inverse=True)
                    own = np.bincount(at, learned).astype(np.int64)
                    size = np.uint64(1 << (64 if length == 1 else bits) - range_bits)
                    parts, first = np.unique(found // size, return_index=True)
                    cut = lambda values, first=first: np.split(values, first[1:])
                    data = [[packed(steps(v)) for v in cut(found % size)], [packed(v) for v in cut(own)]]
                    same = [pa.array(np.full(len(parts), x)) for x in (row["group"], length)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(parts.astype(np.int64)), *(pa.array(x, pa.binary()) for x in data)], ["group", "length", "part", "grams", "own"])

    def answered(table: pa.Table) -> pa.Table:
        grams, own = ([unpacked(b.as_py()) for b in table[c]] for c in ("grams", "own"))
        _, at = np.unique(np.concatenate([np.cumsum(g) for g in grams]), return_inverse=True)
        totals = np.bincount(at, np.concatenate(own)).astype(np.int64)
        counts = pa.array([packed(c) for c in np.split(totals[at], np.cumsum([len(g) for g in grams])[:-1])], pa.binary())
        different = np.r_[np.count_nonzero(totals), np.zeros(len(grams) - 1, np.int64)]
        return pa.table([table["group"], table["length"], table["part"], counts, pa.array(different)], ["group", "length", "part", "counts", "different"])

    rows = texts.mapInArrow(asked, "group long, length long, part long, grams binary, own binary")
    return rows.groupBy("length", "part").applyInArrow(answered, "group long, length long, part long, counts binary, different long")


def automaton(counts: list[np.ndarray], total: int, different: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Log10 weights along the texts of a group, from the counts of the n-grams that end at each word.

    First, for histories of no word, one word and so on, the arc by which the word leaves that history; 0 where it has none. Then the failure
    arcs of the histories that end at the word; 0 where training lacks the history.
    """
    chance = (counts[0] + 1) / (total + different + 1)
    arcs, failures = [np.log10(chance)], [np.zeros(len(chance))]
    for shorter, longer in zip(counts, counts[1:], strict=False):
        history = np.r_[0, shorter[:-1]]
        # Across the border of two texts ``longer`` is 0, and no path gets there: each text starts without a history.
        chance = (longer + PRIOR * chance) / (history + PRIOR)
        arcs.append(np.where(longer > 0, np.log10(chance), 0.0))
        failures.append(np.log10(PRIOR / (shorter + PRIOR)))
    return arcs, failures


def walk(arcs: Iterator[tuple[float, ...]], failures: Iterator[tuple[float, ...]]) -> float:
    """The weight of a text's path. The state is how many words of history it has; where the next word has no arc there, failure arcs shorten it."""
    score, state, shorten = 0.0, 0, ()
    for out, fail in zip(arcs, failures, strict=True):
        while state and not out[state]:
            score += shorten[state]
            state -= 1
        score += out[state]
        state, shorten = min(state + 1, LONGEST - 1), fail
    return score


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score all texts with a model of those for which ``learn`` is true.

    One row per document: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (single words with one added to each count) and ``score``, both log10 probabilities. Null texts count as empty: an end alone.
    Ids may repeat or be null; each row is scored by itself.
    """
    texts = saved(grouped_texts(docs, learn), "grouped-texts", compression="zstd")
    sizes = F.arrays_zip("sizes", "learned")
    add = lambda rows: F.aggregate(rows, F.lit(0).cast("long"), lambda n, x: n + x.sizes)
    words, total = texts.agg(F.coalesce(F.sum(add(sizes)), F.lit(0)), F.coalesce(F.sum(add(F.filter(sizes, lambda x: x.learned))), F.lit(0))).first()
    bits = min(64, max(LEAST_BITS, words.bit_length() + SPARE_BITS))
    counts = saved(count_ngrams(texts, max(2, words // RANGE_WORDS), bits), "ngram-counts", compression="zstd")
    different = counts.where("length = 1").agg(F.coalesce(F.sum("different"), F.lit(0))).first()[0]

    def scored(group: pa.Table, answers: pa.Table) -> pa.Table:
        row, sizes = group.to_pylist()[0], group["sizes"][0].values.to_numpy()
        parts = sorted(answers.select(["length", "part", "counts"]).to_pylist(), key=lambda a: (a["length"], a["part"]))
        found = []
        for length, grams in enumerate(ngrams(row["vocabulary"], row["words"], sizes, bits), 1):
            totals = np.concatenate([unpacked(a["counts"]) for a in parts if a["length"] == length]).astype(np.int64)
            found.append(np.where(grams > 0, totals[np.unique(grams, return_inverse=True)[1]], 0))
        arcs, failures = automaton(found, total, different)
        ends = np.cumsum(sizes)
        along = lambda weights, start, end: zip(*(w[start:end].tolist() for w in weights), strict=True)
        scores = [walk(along(arcs, s, e), along(failures, s, e)) for s, e in zip(ends - sizes, ends, strict=True)]
        known, base = np.add.reduceat(found[0] > 0, ends - sizes, dtype=np.int64), np.add.reduceat(arcs[0], ends - sizes)
        columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(sizes), pa.array(known), pa.array(np.full(len(sizes), total)), pa.array(base), pa.array(scores, pa.float64())]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("group").cogroup(counts.groupBy("group")).applyInArrow(scored, schema)
