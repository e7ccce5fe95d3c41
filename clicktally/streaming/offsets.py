"""Taking each record of a topic once, however late it comes.

Offsets rise within a topic partition. A stream therefore only has to remember the last offset it took from each partition and
to skip what lies at or below it: redelivered records are dropped, and a partition that lags hours behind the others loses nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION = ["topic", "topic_partition"]
RECORD = [*PARTITION, "record_offset"]
TAKEN_SCHEMA = "topic string, topic_partition int, last_offset bigint"


def each_record_once(
    apply: Callable[[DataFrame, int], None], taken_dir: str, wanted: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch body that hands ``apply`` the records not taken by earlier micro-batches, each once.

    ``wanted`` turns records into what ``apply`` needs of them, and must keep the columns of ``RECORD``. It runs before copies are
    looked for, so that only this is shuffled.

    ``taken_dir`` gets one row per topic partition for each micro-batch, after ``apply`` is done. A retried micro-batch starts
    from the offsets before it and so sees the same records again: ``apply`` must replace what it wrote under that batch id.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        new, taken = df, None
        if batch_id:
            taken = spark.read.schema(TAKEN_SCHEMA).parquet(os.path.join(taken_dir, f"batch={batch_id - 1}"))
            new = df.join(taken, PARTITION, "left").where("last_offset IS NULL OR record_offset > last_offset").select(df.columns)
        apply((wanted(new) if wanted else new).distinct(), batch_id)
        # Reading the offsets again costs less than keeping the records of a large micro-batch.
        seen = df.select(*PARTITION, F.col("record_offset").alias("last_offset"))
        last = (seen.unionByName(taken) if taken else seen).groupBy(PARTITION).agg(F.max("last_offset").alias("last_offset"))
        last.coalesce(1).write.mode("overwrite").parquet(os.path.join(taken_dir, f"batch={batch_id}"))

    return batch
