"""Preparing a documents table for training, in five stages.

Toxic documents go; of exact copies one stays; of near copies one stays; documents that hold benchmark items go; the rest is
mixed to the sources' target weights and put in the order of training. Each stage works on all that the one before kept and is
written as Parquet in the shared scratch folder, so a lost executor repeats no earlier stage. All stages but the last return the columns of
their input. Ids may repeat or be missing: every text is judged as a document of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm import decontamination, exact_dedup, mixing, near_copies, toxicity
from clicktally.llm.frames import free_name, saved
from clicktally.llm.queries import new_index
from clicktally.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learns from all labels and drops the documents that score 0.5 or more."""
    return toxicity.drop_toxic(docs, toxicity.learn(docs, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs, new_index(spark))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each time the mix takes a document; ``position`` and ``words`` say when, and how much of it. Where documents have such columns, theirs keep the names."""
    mix = free_name(docs, "mix")
    placed = mixing.mixed_documents(docs, mix)
    return placed.select(*docs.columns, *(F.col(f"{mix}.{c}").alias(free_name(docs, c)) for c in ("position", "words")))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", in_training_order),
]


#: What a document that each stage drops is, in the stages' order.
REASONS = ("toxic", "exact copy", "near copy", "holds a benchmark item", "beyond the target of its source")


def stage_results(spark: SparkSession, docs: DataFrame, sf_dir: str, last_columns: tuple[str, ...] = ("*",)) -> Iterator[DataFrame]:
    """The table that each stage leaves, written before the next stage begins; of the last stage's table only ``last_columns``, as no stage reads it."""
    for i, (name, stage) in enumerate(STAGES, 1):
        left = stage(spark, docs, sf_dir)
        docs = saved(left.select(*last_columns) if i == len(STAGES) else left, name.replace(" ", "-"))
        yield docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    for docs in stage_results(spark, read_table(spark, sf_dir, "documents"), sf_dir):
        result = docs
    return result


def source_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each stage drops of each source, to see which source goes bad and why.

    Returns five rows per source: ``source``, ``step`` from 1, ``reason``, ``documents`` that reached the stage, ``dropped`` by it, and ``share``, the
    dropped part of those that reached it (null if none did). A null source is a source of its own; a document that the mix repeats counts once.
    """
    docs = read_table(spark, sf_dir, "documents")
    row = free_name(docs, "row")
    docs = docs.withColumn(row, F.monotonically_increasing_id())  # the first stage's table keeps these numbers
    tables = [docs, *stage_results(spark, docs, sf_dir, ("source", row))]
    tables[-1] = tables[-1].distinct()
    counts = [t.groupBy("source").agg(F.count("*").alias("n")).withColumn("step", F.lit(i)) for i, t in enumerate(tables)]
    left = lambda i: F.coalesce(F.sum(F.when(F.col("step") == i, F.col("n"))), F.lit(0))
    steps = [F.struct(F.lit(i).alias("step"), F.lit(why).alias("reason"), left(i - 1).alias("documents"), (left(i - 1) - left(i)).alias("dropped")) for i, why in enumerate(REASONS, 1)]
    report = reduce(DataFrame.unionByName, counts).groupBy("source").agg(F.array(*steps).alias("steps")).select("source", F.inline("steps"))
    return report.withColumn("share", F.try_divide("dropped", "documents"))
