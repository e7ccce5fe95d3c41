"""Small helpers shared by the operators of this subpackage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.session import scratch_dir


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so that a lost executor repeats no earlier work."""
    path = scratch_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_spaces(text: Column) -> Column:
    """The text (null: empty) without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    text = F.coalesce(text, F.lit(""))
    for space in " \t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def word_count(text: Column) -> Column:
    """How many runs of other characters than those six the text holds; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]+")), F.lit(0)).cast("long")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text; null ids belong to none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key() -> Column:
    """Names a row by its ``doc_id`` and text, where merged corpora repeat ids or lack them. Only copies of a row share a key."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.col("doc_id").isNull(), F.col("text"))


def free_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores behind it as the table's own columns require."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
