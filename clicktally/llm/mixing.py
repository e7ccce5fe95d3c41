"""Mixing sources to target weights along a curriculum.

Each source has a target number of words and a schedule of how strongly it is drawn on over the course of training.
The schedule's integral up to a point of training, scaled to the target, is the source's demand up to there. A document
that begins after so many words of its source is needed when demand reaches them: inverting the demand gives its
position between 0 and 1, and sorting all documents by position gives the order of training.

Runs on DataFrame functions alone. A source's documents follow one another by a hash of their id, so reruns agree and
any prefix of a source is a fair sample. Running word counts are built from blocks of each source, never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.frames import row_key, saved, word_count

#: Blocks that the documents of one source fall into for running sums, by the leading bits of their hash.
BLOCK_BITS = 12


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Share the words of all sources out by weight, none getting more than ``most_repeats`` times its own.

    ``sources``: one row per source with ``source_size`` and ``weight`` above 0. Adds ``target``. What a source can't take
    goes to the others by weight, until none is above its limit: the targets are ``min(limit, level * weight)`` for one
    level, found by running sums over the sources in the order in which they reach their limits.
    """
    limit = most_repeats * F.col("source_size").cast("double")
    order = Window.orderBy(limit / F.col("weight"), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    fits = F.when(level * F.col("weight") <= limit, level)
    leveled = sources.withColumn("level", fits)
    first = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return leveled.withColumn("target", F.coalesce(F.least(limit, first * F.col("weight")), limit)).drop("level")


def weigh_by_rank(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources the weights in turn, in the order of their names by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))


def scheduled_position(demand: Column, start: Column, end: Column) -> Column:
    """When a source whose weight moves evenly from ``start`` to ``end`` has met this share of its whole demand.

    Solves ``start * t + (end - start) * t^2 / 2 = demand * (start + end) / 2`` for t in 0 to 1.
    """
    need = demand * (start + end)
    return F.least(F.lit(1.0), need / (start + F.sqrt(F.greatest(F.lit(0.0), start * start + (end - start) * need))))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), fade: float = 0.5, most_repeats: int = 3) -> DataFrame:
    """Say of each document how many of its words the mix takes, and when.

    Needs ``doc_id``, ``text`` and ``source``. The heaviest sources begin at ``1 + fade`` times their weight and end at
    ``1 - fade`` times, the others the other way round. A source with a target above its size is repeated whole, then once more
    in part. The document in which the target is reached is taken in part, so each source takes its target to the word.

    Returns one row per document, by first position: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``
    and ``placements``, an array of ``position`` and ``words``, empty where nothing is taken. Null and empty texts have
    size 0; a null source is a source of its own; repeated rows count as different documents.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"), F.lit(7))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))
    sized = saved(sized.withColumn("block", F.shiftright("key", 64 - BLOCK_BITS)), "sizes")
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("source").alias("of"), F.col("block").alias("at"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    sources = source_targets(weigh_by_rank(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), most_repeats)
    sources = sources.withColumnRenamed("source", "name")

    running = Window.partitionBy("source", "block").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("begin", F.sum("size").over(running) - F.col("size"))
    placed = placed.join(blocks, placed.source.eqNullSafe(blocks.of) & (placed.block == blocks["at"])).withColumn("begin", F.col("begin") + F.col("ahead"))
    placed = placed.join(sources, placed.source.eqNullSafe(sources.name))
    heavy = F.col("weight") == max(weights)
    start, end = F.when(heavy, 1 + fade).otherwise(1 - fade), F.when(heavy, 1 - fade).otherwise(1 + fade)

    def placement(repeat: Column) -> Column:
        begin = repeat * F.col("source_size") + F.col("begin")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - begin)).cast("long")
        return F.struct(scheduled_position(F.try_divide(begin, "target"), start, end).alias("position"), words.alias("words"))

    placements = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), placement), lambda p: p.words > 0)
    placed = placed.withColumn("placements", F.when(F.col("size") > 0, placements).otherwise(F.filter(placements, lambda p: F.lit(False))))
    taken = F.aggregate("placements", F.lit(0).cast("long"), lambda total, p: total + p.words)
    result = placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "placements")
    return result.orderBy(F.get("placements", F.lit(0)).position.asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, name: str = "mix", **options) -> DataFrame:
    """The documents in the order of training, one row each time one is taken.

    Adds to the columns of ``docs`` the struct ``name`` with ``position``, ``words`` (how many words of the text to use) and ``repeat``.
    Every row is placed by itself, also those that repeat others or lack a ``doc_id``.
    """
    key = F.xxhash64(row_key(), F.col("source").cast("string"))
    copies = Window.partitionBy("__key").orderBy("__key")
    numbered = docs.withColumn("__key", key).withColumn("__key", F.struct("__key", F.row_number().over(copies).alias("copy")))
    plan = mix(numbered.select(F.xxhash64("__key").alias("doc_id"), "text", "source"), **options)
    taken = plan.select(F.col("doc_id").alias("__id"), F.posexplode("placements").alias("__repeat", "__at"))
    placed = numbered.join(taken, F.xxhash64("__key") == F.col("__id"))
    placement = F.struct("__at.position", "__at.words", F.col("__repeat").alias("repeat"))
    return placed.select(*docs.columns, placement.alias(name), "__id").orderBy(f"{name}.position", "__id").drop("__id")
