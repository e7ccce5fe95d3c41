"""Streams of text lines: landing, per-batch counts, console previews and running word counts.

Batches are the 5-second spans ``[s, s + 5 s)`` of arrival time, so the
results do not depend on how the stream happens to be cut into micro-batches.
No job waits for a watermark, so a line or record counts however late it comes.
Sinks that Spark does not make exactly-once themselves are written per
micro-batch id and replaced when a micro-batch is retried.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.functions.text import space_tokens
from clicktally.operators.records import user_line_quarantine
from clicktally.operators.words import word_counts
from clicktally.streaming.offsets import each_record_once

BATCH = "5 seconds"
BATCH_US = 5_000_000


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or BATCH)


def _written(df: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Writes a micro-batch's rows under its id (replaced on retry) and reads them back."""
    path = os.path.join(out_dir, f"batch={batch_id}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _print_rows(rows: DataFrame) -> None:
    """Prints every row, holding one partition at a time."""
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def start_console(stream: DataFrame, rows: int = 10, trigger: str = BATCH, output_mode: str = "append") -> StreamingQuery:
    """Prints the first ``rows`` rows of every micro-batch with Spark's console sink (for watching a job)."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", "false").outputMode(output_mode)
    return writer.trigger(processingTime=trigger).start()


def land(stream: DataFrame, path: str, checkpoint: str, trigger: str = BATCH, available_now: bool = False) -> StreamingQuery:
    """Appends every row of ``stream`` to a Parquet folder, exactly once across restarts."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger, available_now).start()


def land_records_once(records: DataFrame, path: str, checkpoint: str, trigger: str = BATCH, available_now: bool = False) -> StreamingQuery:
    """Lands topic records, each (topic, partition, offset) once, also when redelivered, late or after a restart."""

    def write(new: DataFrame, batch_id: int) -> None:
        new.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_record_once(write, checkpoint + "-offsets"))
    return _trigger(writer, trigger, available_now).start()


def start_batch_counts(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    quarantine_dir: str | None = None,
    trigger: str = BATCH,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Counts valid ``name age`` lines per 5-second batch of arrival time.

    A line is valid with at least two space-separated tokens. Each micro-batch
    writes and prints what it adds to the count of each batch; ``batch_counts``
    adds these up. Invalid lines go to ``quarantine_dir`` when given.
    """
    valid = F.coalesce(F.size(space_tokens("line")), F.lit(0)) >= 2

    def write(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy(F.window("arrival_ts", BATCH).start.alias("batch_start")).agg(F.count(F.when(valid, F.lit(1))).alias("cnt"))
        _print_rows(_written(counts, out_dir, batch_id).orderBy("batch_start"))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    queries = [_trigger(writer, trigger, available_now).start()]
    if quarantine_dir:
        bad = user_line_quarantine(lines)
        qw = bad.writeStream.format("parquet").option("path", quarantine_dir).option("checkpointLocation", checkpoint + "-quarantine")
        queries.append(_trigger(qw, trigger, available_now).start())
    return queries


def batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count of every batch with lines, and 0 for each empty batch between the first and the last."""
    added = spark.read.option("recursiveFileLookup", "true").parquet(out_dir)
    counts = added.groupBy("batch_start").agg(F.sum("cnt").alias("cnt"))
    bounds = counts.agg(F.min(F.unix_micros("batch_start")), F.max(F.unix_micros("batch_start"))).first()
    if bounds is None or bounds[0] is None:
        return counts.select("batch_start", (F.col("batch_start") + F.expr(f"INTERVAL {BATCH}")).alias("batch_end"), "cnt")
    ticks = spark.range(bounds[0], bounds[1] + 1, BATCH_US).select(F.timestamp_micros("id").alias("batch_start"))
    filled = ticks.join(counts, "batch_start", "left")
    return filled.select(
        "batch_start",
        (F.col("batch_start") + F.expr(f"INTERVAL {BATCH}")).alias("batch_end"),
        F.coalesce(F.col("cnt"), F.lit(0).cast("bigint")).alias("cnt"),
    )


def start_console_preview(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    rows: int = 10,
    trigger: str = BATCH,
    available_now: bool = False,
) -> StreamingQuery:
    """Prints up to ``rows`` lines of each 5-second batch once, as a console sink does, and keeps them in ``out_dir``.

    A batch whose lines come in several micro-batches is filled up from each of them; what it already shows is counted from ``out_dir``.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        keyed = df.select(F.window("arrival_ts", BATCH).start.alias("batch_start"), "arrival_ts", "line")
        first = Window.partitionBy("batch_start").orderBy("arrival_ts")
        few = keyed.withColumn("place", F.row_number().over(first)).where(F.col("place") <= rows)
        if batch_id:
            earlier = df.sparkSession.read.schema("batch_start timestamp, batch bigint").parquet(out_dir).where(F.col("batch") < batch_id)
            few = few.join(earlier.groupBy("batch_start").agg(F.count("*").alias("shown")), "batch_start", "left")
            few = few.where(F.col("place") + F.coalesce("shown", F.lit(0)) <= rows)
        _print_rows(_written(few.select(keyed.columns), out_dir, batch_id).orderBy("batch_start", "arrival_ts"))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger, available_now).start()


def start_word_counts(lines: DataFrame, out_dir: str, checkpoint: str, line_col: str = "line", trigger: str = BATCH, available_now: bool = False) -> StreamingQuery:
    """Running word counts: each micro-batch writes the words whose count changed, with the new count."""
    counts = word_counts(lines, line_col)

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"batch={batch_id}")
        )

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger, available_now).start()


def latest_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count of each word: its value from the latest micro-batch that changed it."""
    changes = spark.read.option("recursiveFileLookup", "true").parquet(out_dir)
    return changes.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))
