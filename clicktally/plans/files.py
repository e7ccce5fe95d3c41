"""Jobs that load folders of text, JSON Lines and CSV files.

Each takes the folder to read and, where the job writes, the folder to write
to. Malformed or unconvertible records go to a quarantine folder as Parquet
instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import words as W
from clicktally.sources import files as FS


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every text file in ``folder``: ``value``."""
    return FS.read_lines(spark, folder)


def word_count_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Counts each space-separated word of the files in ``folder`` and writes (word, cnt) to ``out_dir``."""
    counts = W.word_counts(FS.read_lines(spark, folder), "value")
    counts.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def load_people_json(spark: SparkSession, folder: str, quarantine_dir: str) -> DataFrame:
    """(name, age) of every JSON object line; malformed lines go to ``quarantine_dir`` with file and line."""
    people, malformed = FS.load_json_people(FS.numbered_lines(spark, folder))
    malformed.write.parquet(quarantine_dir)
    return people


def infer_people_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON Lines files with the schema Spark infers from them."""
    return FS.read_json_inferred(spark, folder)


def load_users_csv(spark: SparkSession, folder: str) -> DataFrame:
    """(name, age) text columns of the headed CSV files."""
    return FS.read_headed_csv(spark, folder)


def users_csv_typed(spark: SparkSession, folder: str, quarantine_dir: str) -> DataFrame:
    """CSV users whose age converts to INT; the others go to ``quarantine_dir``."""
    kept, dropped = FS.typed_users(FS.read_headed_csv(spark, folder), "int")
    dropped.write.parquet(quarantine_dir)
    return kept


def people_all_sources(spark: SparkSession, json_dir: str, csv_dir: str, people: DataFrame) -> DataFrame:
    """People from JSON files, CSV files and a typed table, with their source."""
    from_json, _ = FS.load_json_people(FS.numbered_lines(spark, json_dir))
    csv = FS.read_headed_csv(spark, csv_dir)
    from_csv = csv.select("name", F.when(F.col("age").rlike(r"\A[+-]?[0-9]+\z"), F.col("age").try_cast("bigint")).alias("age"))
    parts = [
        from_json.select(F.lit("json").alias("source"), "name", "age"),
        from_csv.select(F.lit("csv").alias("source"), "name", "age"),
        people.select(F.lit("table").alias("source"), F.col("name").cast("string"), F.col("age").cast("bigint")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
