"""Folders of text, JSON Lines and headed CSV files as tables.

Files are read split by split, so a large file is spread over many tasks.
Lines end at ``\\n`` only: a carriage return or tab inside a line is data.

``numbered_lines`` recovers each line's 1-based number within its file without
reading a file whole: a split's rows keep their order inside the task, so the
row position inside the split plus the lines of the file's earlier splits
gives the number. Only one small row per split is aggregated to do so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.functions.text import parse_signed
from clicktally.session import scratch_dir

LINE_SEP = "\n"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file under ``folder``: ``value``."""
    return spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(folder)


# Most split rows to broadcast when numbering lines (one small row per file split).
MAX_BROADCAST_SPLITS = 1_000_000


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, line) for every line of every file under ``folder``.

    The per-split table has at most one row per file plus one per read
    partition, a bound known before anything runs; below
    ``MAX_BROADCAST_SPLITS`` it is broadcast so the lines are never shuffled.
    """
    lines = read_lines(spark, folder)
    bound = len(lines.inputFiles()) + lines.rdd.getNumPartitions()
    raw = lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = raw.groupBy("source_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if bound <= MAX_BROADCAST_SPLITS:
        blocks = F.broadcast(blocks)
    joined = raw.join(blocks, ["source_file", "_block"])
    line_no = F.col("_before") + (F.col("_id") - F.col("_first")) + F.lit(1)
    return joined.select("source_file", line_no.cast("bigint").alias("line_no"), "line")


# JSON ---------------------------------------------------------------------

PERSON_FIELDS = (("name", "string"), ("age", "bigint"))


def parse_json_objects(lines: DataFrame, fields=PERSON_FIELDS, line_col: str = "line") -> DataFrame:
    """Parses each non-blank line as one JSON object and extracts typed fields.

    Adds ``_ok`` (the line is exactly one JSON object) and one column per
    field: the value of that key when its JSON type is the field's (a string
    for STRING; an integer without fraction or exponent that fits for BIGINT),
    else null. Keys match exactly. Blank lines are removed.
    """
    text = F.col(line_col)
    kept = lines.where(F.trim(text) != F.lit(""))
    # Wrapping in brackets makes a line with trailing text after the object invalid,
    # and a line holding two comma-separated values an array of two.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    obj = F.try_variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "variant")
    ok = F.coalesce(obj.isNotNull() & second.isNull() & F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False))
    cols = [F.col(c) for c in lines.columns]
    out = kept.select(*cols, ok.alias("_ok"), obj.alias("_obj"))
    picks = []
    for name, typ in fields:
        v = F.try_variant_get(F.col("_obj"), f"$.{name}", "variant")
        want = {"string": "STRING", "bigint": "BIGINT"}[typ]
        picks.append(F.when(F.schema_of_variant(v) == F.lit(want), F.try_variant_get(v, "$", typ)).alias(name))
    return out.select(*cols, "_ok", *picks)


def load_json_people(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(people, malformed) from numbered JSON Lines: (name, age) rows and the
    (source_file, line_no, line) of lines that are not one JSON object."""
    parsed = parse_json_objects(lines)
    people = parsed.where("_ok").select("name", "age")
    malformed = parsed.where(~F.col("_ok")).select("source_file", "line_no", "line")
    return people, malformed


def read_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """JSON Lines under ``folder`` with the schema Spark infers from the data.

    JSON keys are exact, but Spark columns resolve without case. Of keys that
    differ only by case (``Age`` beside ``age``), the lower-case spelling (or
    else the first) keeps its name and the others get a number (``Age_2``), so
    every key is a column that holds exactly its own values. Such files are
    parsed once into a Parquet table in the scratch folder, because Spark has to
    tell case apart while it parses; the setting is restored afterwards. Lines
    that are not JSON land in ``_corrupt_record``.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", LINE_SEP)
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        found = reader.json(folder)
        names = distinct_names(found.columns)
        if names == found.columns:
            return reader.schema(found.schema).json(folder)
        parsed = scratch_dir(spark, "inferred-json")
        found.toDF(*names).write.parquet(parsed)
        return spark.read.parquet(parsed)
    finally:
        spark.conf.set(key, before)


def distinct_names(names: list[str]) -> list[str]:
    """The names, with a number behind those that differ from another one only by case."""
    keeper = {n.lower(): n for n in reversed(names)} | {n: n for n in names if n == n.lower()}
    taken, out = {n.lower() for n in names}, []
    for name in names:
        new, number = name, 2
        while keeper[name.lower()] != name and new.lower() in taken:
            new, number = f"{name}_{number}", number + 1
        taken.add(new.lower())
        out.append(new)
    return out


# CSV ----------------------------------------------------------------------

USER_TEXT = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.StringType())])


def read_headed_csv(spark: SparkSession, folder: str, schema: T.StructType = USER_TEXT) -> DataFrame:
    """Headed CSV files under ``folder`` as text columns named by ``schema``.

    The first line of every file is its header and is skipped (a byte-order
    mark before it does not matter, since the declared schema names the
    columns). Double quotes protect commas and a doubled quote stands for
    one; spaces around fields are kept; an empty or missing field is null and
    extra fields are ignored.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .option("lineSep", LINE_SEP)
        .csv(folder)
    )


def typed_users(users: DataFrame, age_type: str = "int") -> tuple[DataFrame, DataFrame]:
    """(kept, dropped): users whose age is a sign and digits fitting ``age_type``, typed; the rest."""
    age = parse_signed(F.col("age"), age_type)
    kept = users.where(age.isNotNull()).select("name", age.alias("age"))
    dropped = users.where(age.isNull())
    return kept, dropped
