"""Training texts that hold benchmark items, also edited ones.

Runs of a few words that are rare in the corpus seed the search. Where a text has such a run of an item, the two are
aligned word by word (Smith and Waterman), which scores copies with words changed, put in or left out.

An item of fewer words than a seed is a seed itself, and is found wherever it stands.

How rare a run is follows from how frequent its words are, not from how often it occurs: a leaked item may stand in
thousands of texts. A Bloom filter of fixed size keeps runs without a match out of the join between texts and items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.frames import row_key, saved, word_count
from clicktally.llm.tokens import mix, shingle_hashes, slices, word_hashes

#: Words of a seed; its expected occurrences in a million words at most.
SEED_WORDS, RARE = 3, 0.05
#: Words of a text looked at on both sides of a seed, besides the length of the longest item.
MARGIN = 10
#: Points for the same word, for another word in its place, and for a word left out or put in.
SAME, OTHER, GAP = 1.0, -0.5, -0.5
FILTER_BITS = 24


def bloom(hashes: np.ndarray) -> np.ndarray:
    """A filter of 2 MB that holds the hashes; with more than a few million, more others pass, none is lost."""
    bits = np.zeros(1 << FILTER_BITS, bool)
    for seed in (1, 2, 3):
        bits[mix(hashes + np.uint64(seed)) >> np.uint64(64 - FILTER_BITS)] = True
    return np.packbits(bits)


def maybe_in(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the hashes that the filter may hold."""
    left = np.arange(len(hashes))
    for seed in (1, 2, 3):
        at = mix(hashes[left] + np.uint64(seed)) >> np.uint64(64 - FILTER_BITS)
        left = left[(packed[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1]
    return left


def filter_of(df: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of hashes, built where the rows are and joined as bits."""

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        for batch in batches:
            bits |= bloom(np.asarray(batch[column]).view(np.uint64))
        parts = bits.reshape(64, -1)
        used = [i for i in range(64) if parts[i].any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["part", "bits"])

    def joined(key: tuple, table: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in table["bits"].to_pylist()])
        return pa.table({"part": pa.array([key[0].as_py()]), "bits": pa.array([bits.tobytes()], pa.binary())})

    parts = df.select(column).mapInArrow(built, "part long, bits binary").groupBy("part").applyInArrow(joined, "part long, bits binary")
    whole = np.zeros((64, (1 << FILTER_BITS - 3) // 64), np.uint8)
    for row in parts.collect():
        whole[row.part] = np.frombuffer(row.bits, np.uint8)
    return whole.ravel()


def item_words(items: DataFrame) -> DataFrame:
    """For each item its words as hashes and its seeds, as arrays ``words`` and ``seeds``; items without words are left out."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, firsts = word_hashes(batch["text"])
            runs = [shingle_hashes(words, firsts, n) for n in range(1, SEED_WORDS + 1)]
            own = [np.minimum(np.diff(firsts), SEED_WORDS)[owners] == n for n, (_, owners) in enumerate(runs, 1)]
            seeds, owners = (np.concatenate([run[k][mine] for run, mine in zip(runs, own, strict=True)]) for k in (0, 1))
            order = np.argsort(owners, kind="stable")
            seeds, owners = seeds[order], owners[order]
            cut = lambda values, ends: pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))
            lists = [cut(words, firsts), cut(seeds, np.searchsorted(owners, np.arange(len(batch) + 1)))]
            yield pa.RecordBatch.from_arrays([batch["item_id"], *lists], ["item_id", "words", "seeds"])

    rows = items.selectExpr("cast(item_id as long) item_id", "cast(text as string) text")
    return rows.mapInArrow(hashed, "item_id long, words array<long>, seeds array<long>").where(F.size("words") > 0)


def word_rates(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Occurrences in all texts of the words in the filter ``wanted``: ``word``, ``n``; under word 0 the number of all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words, _ = word_hashes(piece["text"])
                found, n = np.unique(words[maybe_in(wanted, words)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.r_[0, found.view(np.int64)]), pa.array(np.r_[len(words), n])], ["word", "n"])

    return docs.selectExpr("cast(text as string) text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rare_seeds(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The seeds of each item (``seed``, ``item_id``): those made of rare words, and always the rarest three.

    An item gives all its seeds if at most half of its stretches of a few words have a rare one: else a few edits could remove them all.
    """
    places = items.select("item_id", "words", F.posexplode("seeds").alias("at", "seed"))
    words = places.select("item_id", "seed", "at", F.explode(F.slice("words", F.col("at") + 1, SEED_WORDS)).alias("word"))
    rates = saved(word_rates(docs, filter_of(words, "word")), "word-rates")
    total = max(1, (rates.where("word = 0").agg(F.sum("n")).first()[0] or 0))
    rarity = words.join(rates, "word", "left").groupBy("item_id", "seed", "at").agg(F.sum(F.log((F.coalesce("n", F.lit(0)) + 1) / total)).alias("rate"))
    rank = F.expr("row_number() OVER (PARTITION BY item_id ORDER BY rate, at)")
    item, stretch, rare = Window.partitionBy("item_id"), F.floor(F.col("at") / SEED_WORDS), F.col("rate") + np.log(1e6) <= np.log(RARE)
    few = 2 * F.size(F.collect_set(F.when(rare, stretch)).over(item)) <= F.max(stretch).over(item) + 1
    return rarity.withColumns({"rank": rank, "few": few}).where((F.col("rank") <= 3) | rare | F.col("few")).select("seed", "item_id").distinct()


def seeded_passages(docs: DataFrame, seeds: np.ndarray, reach: int, lengths: tuple[int, ...] = (SEED_WORDS,)) -> DataFrame:
    """Passages around possible seeds of these ``lengths``: ``doc_id``, number of the first word ``start``, ``words`` and ``seeds`` as hashes."""
    schema = "doc_id long, start long, words array<long>, seeds array<long>"
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words, firsts = word_hashes(piece["text"])
                rows = []
                for n in lengths:
                    grams, owners = shingle_hashes(words, firsts, n)
                    hits = maybe_in(seeds, grams)
                    if not len(hits):
                        continue
                    at = hits - np.searchsorted(owners, owners[hits])
                    breaks = np.flatnonzero((np.diff(owners[hits]) > 0) | (np.diff(at) > reach)) + 1
                    for group in np.split(np.arange(len(hits)), breaks):
                        doc = owners[hits[group[0]]]
                        low = max(0, at[group[0]] - reach)
                        high = min(firsts[doc + 1] - firsts[doc], at[group[-1]] + reach)
                        rows.append((piece["doc_id"][int(doc)].as_py(), int(low), words[firsts[doc] + low : firsts[doc] + high].view(np.int64), np.unique(grams[hits[group]]).view(np.int64)))
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "words", "seeds"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(found, schema)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Points of the best local alignment, and the number of words of the passage up to its end."""
    step, best, end = -GAP * np.arange(len(passage) + 1), 0.0, 0
    row = np.zeros(len(passage) + 1)
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, SAME, OTHER))
        row = np.maximum.accumulate(new + step) - step
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.4) -> DataFrame:
    """Which document holds which item: ``doc_id``, ``item_id``, ``score``, ``end_word``, ``item_words``.

    ``score`` is 1 for an exact copy and less for each word changed; pairs below ``least`` are left out. ``end_word`` says where in the text
    the best copy ends. Null and empty texts and items match nothing. An item shorter than a seed (three words) is found only unchanged.
    ``item_words`` is the length of the item.
    """
    items = saved(item_words(benchmark), "items")
    sizes = sorted(r.n for r in items.select(F.least(F.size("words"), F.lit(SEED_WORDS)).alias("n")).distinct().collect())
    longest = items.agg(F.max(F.size("words"))).first()[0]
    seeds = saved(rare_seeds(docs, items), "seeds")
    passages = saved(seeded_passages(docs, filter_of(seeds, "seed"), (longest or 0) + MARGIN, tuple(sizes)), "passages")
    pairs = passages.select("doc_id", "start", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "start", "item_id").distinct()
    texts = passages.select(F.col("doc_id").alias("of"), F.col("start").alias("from"), F.col("words").alias("passage"))
    pairs = pairs.join(texts, pairs.doc_id.eqNullSafe(texts.of) & (pairs.start == texts["from"])).join(items.select("item_id", "words"), "item_id")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, ends, sizes = [], [], []
            for item, passage, start in zip(batch["words"], batch["passage"], batch["start"].to_pylist(), strict=True):
                points, end = align(item.values.to_numpy(), passage.values.to_numpy())
                scores.append(points / len(item))
                ends.append(start + end)
                sizes.append(len(item))
            columns = [pa.array(scores, pa.float64()), pa.array(ends, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], *columns], ["doc_id", "item_id", "score", "end_word", "item_words"])

    found = pairs.mapInArrow(scored, "doc_id long, item_id long, score double, end_word long, item_words long").where(F.col("score") >= least)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", (-F.col("end_word")).alias("end"), "item_words")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", (-F.col("best.end")).alias("end_word"), "best.item_words")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.4) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Each text is judged on its own, also where others share its ``doc_id`` or it has none. An item of one or two words, such as a short
    answer, says too little about a longer text: it drops only texts that are nothing else.
    """
    leaks = find_leaks(docs.select(row_key().alias("doc_id"), "text"), benchmark, least)
    leaks = leaks.groupBy(F.col("doc_id").alias("__leak")).agg(F.max("item_words").alias("__longest"))
    telling = F.col("__longest") >= F.least(F.lit(SEED_WORDS), word_count(docs["text"]))
    return docs.join(leaks, (row_key() == F.col("__leak")) & telling, "left_anti")
