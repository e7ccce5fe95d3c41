"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A load of documents is first reduced to one best row per
text, then joined to the index by a sort-merge anti-join that leaves only texts the index lacks, or holds with a
worse row; those are appended. Index buckets are read where they lie: only the load is shuffled.

Texts are equal when they are the same without spaces, tabs and line ends. Of equal texts the longest stays, then the
one with the smallest ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.llm.frames import saved, without_spaces

#: The best row of each text.
_RANK = "min(struct(-__chars AS shorter, __id IS NULL AS unnamed, __id AS id))"


class DigestIndex:
    """Digests of all texts seen so far, kept in a folder that later sessions can open again."""

    def __init__(self, spark: SparkSession, path: str, name: str, buckets: int = 64):
        """Open the index in ``path`` as table ``name``, or start one. ``buckets`` stays as it was at the start."""
        self.name, self.buckets = name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, shorter BIGINT, unnamed BOOLEAN, id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def add(self, groups: DataFrame) -> None:
        """Append the texts (digest, best) that the index lacks, or holds only with a worse row. Repeating it adds nothing."""
        spark = groups.sparkSession
        old = self.entries(spark).select("digest", F.struct("shorter", "unnamed", "id").alias("held"))
        new = groups.repartition(self.buckets, "digest").join(old.hint("merge"), (groups.digest == old.digest) & (old.held <= groups.best), "left_anti")
        new.select("digest", "best.*").sortWithinPartitions("digest").write.insertInto(self.name)


def _digested(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"__id": F.col("doc_id").cast("long"), "__chars": F.char_length(text).cast("long"), "__digest": F.unhex(F.sha2(without_spaces(F.col("text")), 256))})


def find_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the documents to the index and say of each which row of its text stays.

    Needs ``doc_id`` and ``text``. Returns for every row ``doc_id``, ``keep_id``, ``group_size`` (rows of this load with
    the text), ``kept`` and ``text_sha256``. Null texts count as empty, and empty texts as equal. Of rows that repeat the same
    ``doc_id`` with the same text, one is kept. A row without ``doc_id`` stays only if all its copies lack one too.
    """
    rows = saved(_digested(docs.select("doc_id", "text")).select("doc_id", "__id", "__chars", "__digest"), "digests")
    groups = saved(rows.groupBy(F.col("__digest").alias("digest")).agg(F.expr(_RANK).alias("best"), F.count("*").alias("group_size")), "texts")
    index.add(groups.drop("group_size"))
    held = index.entries(docs.sparkSession).groupBy("digest").agg(F.min(F.struct("shorter", "unnamed", "id")).alias("held"))
    groups = saved(groups.join(held, "digest", "left").select("digest", "group_size", F.least("best", "held").alias("best")), "kept-texts")
    first = F.row_number().over(Window.partitionBy("__id", "__digest").orderBy(F.desc("__chars"))) == 1
    marked = rows.withColumn("first", first).join(groups, rows["__digest"] == groups.digest)
    stays = F.col("first") & F.col("best.id").eqNullSafe(F.col("__id")) & (F.col("best.shorter") == -F.col("__chars"))
    return marked.select("doc_id", F.col("best.id").alias("keep_id"), "group_size", stays.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with all their columns, after adding the load to the index; one row of each text.

    Texts that an earlier load brought with a better row are dropped whole.
    """
    digested = _digested(docs)
    groups = saved(digested.groupBy(F.col("__digest").alias("digest")).agg(F.expr(_RANK).alias("best")), "texts")
    index.add(groups)
    held = index.entries(docs.sparkSession).select("digest", F.struct("shorter", "unnamed", "id").alias("held"))
    stale = groups.join(held, (groups.digest == held.digest) & (held.held < groups.best), "left_anti")
    best = stale.select(F.col("digest").alias("__of"), F.col("best.id").alias("__best"), F.col("best.shorter").alias("__shorter"))
    match = (F.col("__digest") == F.col("__of")) & F.col("__id").eqNullSafe(F.col("__best")) & (F.col("__chars") == -F.col("__shorter"))
    one = Window.partitionBy("__digest", "__id").orderBy("__chars")
    return digested.join(best, match).withColumn("__row", F.row_number().over(one)).where("__row = 1").select(*docs.columns)
