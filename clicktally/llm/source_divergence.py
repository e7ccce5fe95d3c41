"""How far the sources of a language differ in their words, from exact counts over all documents.

Most text repeats: a corpus has far fewer different runs between white space ("chunks") than words. Tasks first count the
chunks of each document and add them up; each chunk is then split into its terms once, however often it occurs, and the terms
take over its counts.

A term's share of a group is a whole number of billionths, with one added to each count. Two groups differ by the sum over
all terms of ``(p - q)^2 / q``. A term counts only if three documents of its language hold it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.frames import saved

#: Bytes of a term in UTF-8: lower-case ASCII letters and all beyond ASCII.
TERM = re.compile(rb"[^\x00-\x60\x7B-\x7F]+")
#: Different chunks or terms that a task gathers before it passes their counts on.
GATHERED = 1_000_000


def chunk_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each chunk in each group, in as many rows as tasks met it: ``lang``, ``source``, ``chunk``, ``n``, and the number of ``docs`` that hold it. One or two documents are also named by number, ``low`` and ``low + span``."""
    schema = "lang string, source string, chunk string, n long, docs long, low long, span long"

    def sent(held: dict[tuple[str, str], dict[bytes, list]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), chunks in held.items():
            if chunks:
                n, docs, low, high = (np.array(c) for c in zip(*chunks.values(), strict=True))
                columns = [pa.array(c) for c in (n, docs, np.where(docs < 3, low, 0), np.where(docs < 3, high - low, 0))]
                yield from named(schema, [pa.repeat(lang, len(chunks)), pa.repeat(source, len(chunks)), pa.array(list(chunks), pa.binary()).cast(pa.string()), *columns])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], dict[bytes, list]] = {}
        size, row = 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text")), strict=True):
                group, row = held.setdefault((lang.as_py(), source.as_py()), {}), row + 1
                size -= len(group)
                for chunk, n in Counter(text.as_buffer().to_pybytes().split()).items():
                    known = group.get(chunk)
                    if known is None:
                        group[chunk] = [n, 1, row, row]
                    else:
                        known[0] += n
                        known[1] += 1
                        known[3] = row
                size += len(group)
                if size > GATHERED:
                    yield from sent(held)
                    held, size = {}, 0
        yield from sent(held)

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return docs.select(text("lang"), text("source"), text("text")).mapInArrow(counted, schema)


def named(schema: str, columns: list[pa.Array]) -> Iterator[pa.RecordBatch]:
    return iter(pa.Table.from_arrays(columns, [c.split()[0] for c in schema.split(", ")]).to_batches(10_000))


def chunk_terms(chunks: DataFrame) -> DataFrame:
    """Occurrences of the terms of all chunks: ``lang``, ``source``, ``term``, ``n`` and ``docs``, up to three numbers that stand for different documents.

    The rows of a chunk lie together, so it is split once. Tasks add up what they meet, as a term may stand in any number of chunks.
    """
    schema = "lang string, source string, term string, n long, docs array<long>"

    def sent(held: dict[tuple[str, str], dict[bytes, tuple]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in held.items():
            n, docs = zip(*terms.values(), strict=True)
            yield from named(schema, [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.list_(pa.int64()))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], dict[bytes, tuple]] = {}
        last, terms, size = None, [], 0
        for batch in batches:
            for chunk, lang, source, n, docs, low, high in zip(*(batch[c].to_pylist() for c in ("chunk", "lang", "source", "n", "docs", "low", "high")), strict=True):
                if chunk != last:
                    last, terms = chunk, TERM.findall(chunk.encode().lower())
                if not terms:
                    continue
                group = held.setdefault((lang, source), {})
                size -= len(group)
                own = (low,) if docs == 1 else (low, high) if docs == 2 else (-1, -2, -3)
                for term in terms:
                    before = group.get(term)
                    if before is None:
                        group[term] = n, own
                    else:
                        group[term] = before[0] + n, before[1] if len(before[1]) > 2 else tuple({*before[1], *own})[:3]
                size += len(group)
            if size > GATHERED:
                yield from sent(held)
                held, size = {}, 0
        yield from sent(held)

    return chunks.mapInArrow(split, schema)


def term_counts(docs: DataFrame) -> DataFrame:
    """The terms that three documents of their language hold: ``lang``, ``term`` and ``held``, an array of each ``source`` with the term and its occurrences ``n``."""
    chunks = chunk_counts(docs).repartition("chunk").groupBy("chunk", "lang", "source")
    # A document is counted whole in one task, so numbers of documents add up.
    chunks = chunks.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("low").alias("low"), F.max(F.col("low") + F.col("span")).alias("high")).sortWithinPartitions("chunk")
    some = F.slice(F.array_distinct(F.flatten(F.collect_list("docs"))), 1, 3).alias("docs")
    terms = chunk_terms(chunks).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), some)
    terms = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("held"), some)
    return terms.where(F.size("docs") > 2).drop("docs")


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (counts + 1) / whole)`` without ever leaving 64 bits, by long division in three steps of a thousand."""
    result, rest = np.divmod(counts + 1, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + more
    return result + 1


def compare_sources(docs: DataFrame, most: int = 200) -> DataFrame:
    """How each source of each language differs from the other sources, and by which terms from the whole language.

    Needs ``text``, ``lang`` and ``source``; null counts as empty in all of them, and repeated rows as documents of their own. Returns ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank``: for part ``pair`` each other source and the difference to it, for part ``term`` the ``most`` terms that stand out. A source
    without any term is compared as well. The groups of a language and source are gathered on the driver; the result has a row for each pair of them.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    found = docs.select(text("lang"), text("source")).distinct()
    terms = saved(term_counts(docs), "terms")
    sizes = terms.select("lang", F.explode("held").alias("of")).groupBy("lang", "of.source").agg(F.sum("of.n").alias("size"))
    groups = saved(found.join(sizes, ["lang", "source"], "left").select("lang", "source", F.coalesce("size", F.lit(0)).alias("size")), "groups")
    kept = {r["lang"]: r["n"] for r in terms.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    sources: dict[str, list[tuple[str, int]]] = {}
    for r in groups.orderBy("lang", "source").toLocalIterator():
        sources.setdefault(r["lang"], []).append((r["source"], r["size"]))
    schema = "lang string, source string, part string, item string, value long"
    names = [c.split()[0] for c in schema.split(", ")]

    def rows(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.repeat(lang, len(value)), source, pa.repeat(part, len(value)), item, pa.array(value)], names)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(of), len(of)), np.int64) for lang, of in sources.items()}
        best = {lang: [np.zeros(0, np.int64)] * len(of) for lang, of in sources.items()}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch.filter(pc.equal(batch["lang"], lang))
                held, owner = own["held"].flatten(), np.asarray(pc.list_parent_indices(own["held"]))
                labels, sizes = pa.array([s for s, _ in sources[lang]], pa.string()), np.array([n for _, n in sources[lang]])
                at, n = np.asarray(pc.index_in(held.field("source"), labels)), np.asarray(held.field("n"))
                counts = np.zeros((len(own), len(labels)), np.int64)
                counts[owner, at] = n
                p = shares(counts, sizes + kept[lang])
                for i in range(len(labels)):
                    sums[lang][i] += ((p[:, i : i + 1] - p) ** 2 // p).sum(0)
                q = shares(counts.sum(1), sizes.sum() + kept[lang])
                mine = p[owner, at]
                value = (mine - q[owner]) ** 2 // q[owner]
                more = mine > q[owner]
                for i in range(len(labels)):  # what can't be among the first of its source any more stays here
                    best[lang][i] = np.sort(np.r_[best[lang][i], value[more & (at == i)]])[-most:]
                    if len(best[lang][i]) == most:
                        more &= (at != i) | (value >= best[lang][i][0])
                more = np.flatnonzero(more)
                yield rows(lang, labels.take(pa.array(at[more])), "term", own["term"].take(pa.array(owner[more])), value[more])
        for lang, total in sums.items():
            labels = pa.array([s for s, _ in sources[lang]], pa.string())
            a, b = np.nonzero(total)
            yield rows(lang, labels.take(pa.array(a)), "pair", labels.take(pa.array(b)), total[a, b])

    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(other, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    found = saved(terms.mapInArrow(compared, schema), "compared")
    pairs = pairs.unionByName(found.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)


#: The same table in DuckDB SQL.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
             regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
w AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM w GROUP BY lang, term HAVING count(DISTINCT id) >= 3),
langs AS (SELECT lang, count(*) AS v, sum(n) AS size FROM kept GROUP BY lang),
held AS (SELECT lang, source, term, count(*) AS n FROM w GROUP BY ALL),
cells AS (SELECT g.lang, g.source, k.term, coalesce(h.n, 0) AS n, k.n AS total, l.v, l.size, sum(coalesce(h.n, 0)) OVER (PARTITION BY g.lang, g.source) AS own
          FROM (SELECT DISTINCT lang, source FROM d) g JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN held h USING (lang, source, term)),
p AS (SELECT lang, source, term, n, (1 + 1000000000::HUGEINT * (n + 1) // (own + v))::HUGEINT AS p, (1 + 1000000000::HUGEINT * (total + 1) // (size + v))::HUGEINT AS q FROM cells),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
          FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM d),
all_pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(pairs.value, 0) AS value
              FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
              LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value FROM p WHERE n > 0 AND p > q),
both_parts AS (SELECT * FROM all_pairs UNION ALL SELECT * FROM terms),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM both_parts)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""
