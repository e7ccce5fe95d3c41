"""Text lines received over the network, as a stream with their arrival time.

``stream_socket`` reads a TCP peer (Spark's socket source: one receiver, no
replay, for demos and tests against a live peer). ``stream_line_log`` replays a
folder of (arrival_ts, line) records in arrival order, a file at a time, which
is the parallel, restartable way to run the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("arrival_ts", T.TimestampType()), T.StructField("line", T.StringType())])


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP peer with the time each was received."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).option("includeTimestamp", True).load()
    return raw.select(F.col("timestamp").alias("arrival_ts"), F.col("value").alias("line"))


def stream_line_log(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A folder of received lines (Parquet, arrival_ts and line) replayed as a stream."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
