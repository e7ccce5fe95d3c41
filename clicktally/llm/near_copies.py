"""Groups of documents that share most of their word shingles, found by an exact similarity join.

Two sets can only be similar if they share shingles among their rarest: a prefix of each set, sorted by how frequent
shingles are. Where the shingles of a prefix are frequent, so that many candidates are to be expected, the prefix is made longer and
as many more of its shingles must be shared. The frequencies are estimates from a table of fixed size; they steer the work, not the result.

Groups of copies do not become pairs. Documents with the same set count as one. Each set is first compared to the most
typical set it shares shingles with, the one that holds most shingles of others; sets linked that way need no comparing among themselves. Only what is left is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.decontamination import filter_of, maybe_in
from clicktally.llm.frames import row_key, saved
from clicktally.llm.tokens import mix, shingle_hashes, shingle_sets, slices, word_hashes

SHINGLE_WORDS, PERCENT = 5, 80
#: Shingles are counted in so many places, by the leading bits of their hash.
COUNT_BITS = 20
#: A set's sketch has so many 64-bit numbers.
SKETCH = 8
#: Stands for a missing ``doc_id`` in the filter of documents.
NO_ID = -(1 << 62)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall into each place of the table, relative to the mean."""
    size, parts = 1 << COUNT_BITS, 64

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for piece in slices(batch):
                hashes, _ = shingle_hashes(*word_hashes(piece["text"]), SHINGLE_WORDS)
                counts += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int64()), pa.array([c.astype(np.float32).tobytes() for c in np.split(counts, parts)], pa.binary())], ["part", "counts"])

    def added(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size // parts, np.float32)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    rows = docs.selectExpr("cast(text as string) text").mapInArrow(counted, "part long, counts binary").groupBy("part").applyInArrow(added, "part long, counts binary")
    table = np.zeros((parts, size // parts), np.float32)
    for row in rows.collect():
        table[row.part] = np.frombuffer(row.counts, np.float32)
    return table.ravel() / max(table.mean(), 1e-9)


def _set_ids(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A number for each set, the same for equal sets; 0 for empty ones."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)]
    return np.where(np.diff(firsts) > 0, mix(sums[firsts[1:]] - sums[firsts[:-1]]), np.uint64(0))


def _sketches(shingles: np.ndarray, owners: np.ndarray, sets: int) -> np.ndarray:
    """A row of bits for each set; every shingle flips one, so two sets differ by at least as many shingles as their sketches do by bits."""
    bits, spread = np.zeros(sets * SKETCH, np.uint64), mix(shingles + np.uint64(2))
    np.bitwise_xor.at(bits, owners * SKETCH + (spread >> np.uint64(6)).astype(np.int64) % SKETCH, np.uint64(1) << (spread & np.uint64(63)))
    return bits


def prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """For each document its set and prefix: ``doc_id``, ``id``, ``size``, ``more`` (shingles to be shared), ``prefix``, ``sketch``."""
    schema = "doc_id long, id long, size long, more long, prefix array<long>, sketch array<long>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                shingles, firsts = shingle_sets(piece["text"], SHINGLE_WORDS)
                sizes = np.diff(firsts)
                owners = np.repeat(np.arange(len(sizes)), sizes)
                often = counts[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                rank = np.minimum(np.rint(2 * np.log2(often + 1)), 62).astype(np.uint64) << np.uint64(57) | mix(shingles) >> np.uint64(7)
                order = np.lexsort((rank, owners))
                place, enough = np.arange(len(owners)) - firsts[:-1][owners], -(-PERCENT * sizes // 100)
                short = place <= (sizes - enough)[owners]
                cost = np.bincount(owners[short], np.maximum(often[order][short] - 2, 0), len(sizes))
                more = np.minimum(1 + np.log2(1 + cost).astype(np.int64), np.maximum(enough, 1))
                use = place < (sizes - enough + more)[owners]
                ends = np.searchsorted(owners[use], np.arange(len(sizes) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rank[order][use].view(np.int64)))
                sketches = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * SKETCH), pa.array(_sketches(shingles, owners, len(sizes)).view(np.int64)))
                columns = [piece["doc_id"], pa.array(_set_ids(shingles, firsts).view(np.int64)), pa.array(sizes), pa.array(more), lists, sketches]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(cut, schema)


def wanted_sets(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The whole sets of the documents in the filter: ``id`` and ``shingles``, their hashes in rising order, at most once from each task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            found = maybe_in(wanted, np.asarray(pc.fill_null(batch["doc_id"], NO_ID)).view(np.uint64))
            for piece in slices(batch.take(pa.array(found))):
                shingles, firsts = shingle_sets(piece["text"], SHINGLE_WORDS)
                ids = _set_ids(shingles, firsts).view(np.int64)
                new = [i for i in np.sort(np.unique(ids, return_index=True)[1]) if int(ids[i]) not in sent]
                sent.update(ids[new].tolist())
                yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array([shingles[firsts[i] : firsts[i + 1]].tobytes() for i in new], pa.binary())], ["id", "shingles"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(cut, "id long, shingles binary")


def similar(pairs: DataFrame, docs: DataFrame, known: DataFrame) -> DataFrame:
    """Those of the pairs of ids (``a``, ``b``) whose whole sets are similar, some perhaps repeated. ``known`` names a document, ``first``, for each id."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    pairs = saved(pairs.select("a", "b"), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = saved(wanted_sets(docs, filter_of(known.join(ids, "id").select(F.coalesce("first", F.lit(NO_ID)).alias("first")), "first")), "sets")
    of = lambda pair, name: sets.select(F.col("id").alias(pair), F.col("shingles").alias(name))
    return pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(compared, "a long, b long")


def _needed(size_a: Column, size_b: Column, more_a: Column, more_b: Column) -> Column:
    """How many shingles two similar sets of these sizes must share within their prefixes.

    Together they share at least ``PERCENT / (100 + PERCENT)`` of their sizes; what follows the longer rest can't hold more than its length.
    """
    overlap = F.ceil(PERCENT * (size_a + size_b) / (100 + PERCENT))
    rest = lambda size, more: F.ceil(PERCENT * size / 100) - more
    return F.greatest(F.least(more_a, more_b), overlap - F.greatest(rest(size_a, more_a), rest(size_b, more_b)))


def _fit(size_a: Column, size_b: Column) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return 100 * F.least(size_a, size_b) >= PERCENT * F.greatest(size_a, size_b)


def _close(size_a: Column, size_b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Whether the sketches leave room for similar sets: those differ by no more than what they needn't share."""
    differing = sum((F.bit_count(F.get(sketch_a, F.lit(i)).bitwiseXOR(F.get(sketch_b, F.lit(i)))) for i in range(SKETCH)), F.lit(0))
    return differing <= size_a + size_b - 2 * F.ceil(PERCENT * (size_a + size_b) / (100 + PERCENT))


def possible() -> tuple[Column, Column]:
    """How many shingles two sets must share, and whether they can be similar at all, from columns ``size_a``, ``size_b`` and so on."""
    of = lambda name: (F.col(f"{name}_a"), F.col(f"{name}_b"))
    return _needed(*of("size"), *of("more")), _fit(*of("size")) & _close(*of("size"), *of("sketch"))


def holders(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Which sets hold shingles that sets of other labels hold too: ``holders``, ``id``, ``shingles`` and ``after``.

    The shingles of a passage are mostly held by the same sets. Such shingles count as one, named by a 128-bit digest of the ids
    that hold them; ``shingles`` says how many they are, and ``after`` how many the set has from there on, from the least to the most held.
    """
    digest = F.struct(*(F.bit_xor(F.xxhash64("id", F.lit(seed))) for seed in (1, 2)))
    lists = shared.join(labels, "id").groupBy("shingle").agg(digest.alias("holders"), F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("sets"))
    held = shared.join(lists.where("low != high").select("shingle", "holders", "sets"), "shingle").groupBy("id", "sets", "holders").agg(F.count("*").alias("shingles"))
    return held.withColumn("after", F.sum("shingles").over(Window.partitionBy("id").orderBy(F.desc("sets"), F.desc("holders")))).drop("sets")


def candidates(left: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ids (``a``, ``b``) with different labels that share as many shingles of their prefixes as similar sets must.

    The least held shingles that two similar sets share come before all others they share. Sets therefore only meet where both still have enough
    shingles to come; what they share in all is then counted once for each pair.
    """
    info = left.select("id", "label", "holders", "after").join(known.drop("first"), "id")
    a, b = (info.select("holders", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "size", "more", "label", "sketch", "after"))) for side in "ab")
    apart = (F.col("id_a") < F.col("id_b")) & (F.col("label_a") != F.col("label_b"))
    needed, fit = possible()
    enough = F.least("after_a", "after_b") >= needed
    pairs = a.join(b, (a.holders == b.holders) & apart & enough & fit).groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b")).agg(F.first(needed).alias("needed"))
    lists = left.groupBy("id").agg(F.collect_list(F.struct(F.xxhash64("holders").alias("key"), "shingles")).alias("held"))
    of = lambda side: lists.select(F.col("id").alias(side), F.col("held.key").alias(f"keys_{side}"), F.col("held.shingles").alias(f"shingles_{side}"))

    def shared_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, shingles, needed in zip(batch["keys_a"], batch["keys_b"], batch["shingles_a"], batch["needed"].to_pylist(), strict=True):
                keep.append(shingles.values.to_numpy()[np.isin(a.values.to_numpy(), b.values.to_numpy())].sum() >= needed)
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(shared_enough, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``root``.

    Ids are tied to the smallest neighbour in turn by their larger and their smaller neighbours, which halves the
    distances each time, until nothing changes.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(tied.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        seen = state


def find_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over similar documents.

    Null and empty texts have no shingles and are alone. Repeated rows are in one group. Rows without ``doc_id`` get the smallest id of their group,
    null where it has none.
    """
    texts = saved(prefixes(docs, shingle_counts(docs)), "prefixes")
    sized = texts.where("size > 0")
    known = saved(sized.groupBy("id").agg(F.min("doc_id").alias("first"), F.max("size").alias("size"), F.max("more").alias("more"), F.max("sketch").alias("sketch")), "known-sets")
    one = known.select(F.col("id").alias("of"), "first")
    rows = sized.join(one, (sized.id == one.of) & sized.doc_id.eqNullSafe(one["first"])).select(F.explode("prefix").alias("shingle"), "id")
    inside = Window.partitionBy("shingle").orderBy("id")
    rows = rows.withColumns({"before": F.lag("id").over(inside), "after": F.lead("id").over(inside)})
    shared = saved(rows.where("before != id OR after != id").select("shingle", "id").distinct(), "shared-shingles")
    held = saved(shared.groupBy("id").agg(F.count("*").alias("held")), "held")
    leaders = shared.join(held, "id").groupBy("shingle").agg(F.max_by("id", F.struct("held", "id")).alias("leader"))

    info = lambda side: known.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("size", "more", "sketch")))
    best = shared.join(leaders, "shingle").where("leader != id").groupBy(F.col("id").alias("a"), F.col("leader").alias("b")).count().join(info("a"), "a").join(info("b"), "b")
    needed, fit = possible()
    best = best.where(fit & (2 * F.col("count") >= needed)).groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    near = saved(similar(best, docs, known), "leader-links")
    step = near.select(F.col("a").alias("from"), F.col("b").alias("to"))
    label = near.select(F.col("a").alias("id"), F.col("b").alias("label"))
    for _ in range(3):  # a leader may have a leader
        label = label.join(step, label.label == step["from"], "left").select("id", F.coalesce("to", "label").alias("label"))

    held = held.join(saved(label, "labels"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    left = saved(holders(shared, held.select("id", "label")).join(held.select("id", "label"), "id"), "open-shingles")
    pairs = candidates(left, known)
    links = near.unionByName(similar(pairs, docs, known))

    groups = known.join(components(links), "id", "left")
    groups = saved(groups.select("id", F.coalesce("root", "id").alias("root"), "first"), "groups")
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = saved(groups.join(smallest, "root").select(F.col("id").alias("of"), "component_id"), "named-groups")
    found = texts.select("doc_id", "id", F.col("size").alias("n_shingles")).join(named, F.col("id") == F.col("of"), "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all its columns.

    Texts without words stay. Unlike texts under one ``doc_id`` are documents of their own, as are those without one; rows that repeat both id and text stay or go together.
    """
    keyed = docs.select(row_key().alias("doc_id"), "text")
    groups = saved(find_groups(keyed).select(F.col("doc_id").alias("key"), "component_id"), "near-groups")
    ids = docs.select(row_key().alias("key"), F.struct(F.col("doc_id").isNull(), "doc_id", row_key().alias("key")).alias("rank"))
    first = groups.join(ids, "key").groupBy("component_id").agg(F.min("rank").alias("rank"))
    gone = groups.join(first, "component_id").where("key != rank.key").select(F.col("key").alias("__gone")).distinct()
    return docs.join(gone, row_key() == F.col("__gone"), "left_anti")
