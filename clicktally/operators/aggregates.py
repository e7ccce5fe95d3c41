"""A custom mean aggregate and the routes that run it.

``MeanAggregator`` is defined by its buffer (a total and a count of non-null
64-bit values), a zero buffer, ``reduce`` (add a batch of values), ``merge``
(add two buffers) and ``finish`` (total / count as a double, null when the
count is 0). It runs three ways:

* ``mean_columns``: the buffer fields as Spark's own ``sum`` and ``count``
  plus a finishing expression, so Spark merges partial buffers across tasks.
  This is the route for grouped means at any scale.
* ``typed_mean``: the aggregator's own ``reduce`` on Arrow batches in each
  partition (``mapInPandas``), one buffer row per partition, then ``merge``
  and ``finish`` over those few rows. An empty input still gives one row.
* ``register_sql_mean``: SQL functions by name. ``<name>(value)`` is a pandas
  aggregate; Spark does not merge partial results of Python aggregates, so it
  reduces each group in one Python worker and suits groups that fit a worker.
  For whole tables, ``<name>_partial(TABLE(...))`` reduces each Arrow batch of
  the table's first column to one buffer row where the data lies, and
  ``<name>_merge(total, cnt)`` merges those buffers and finishes:
  ``SELECT my_avg_merge(total, cnt) FROM my_avg_partial(TABLE(SELECT age FROM person))``.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUFFER_SCHEMA = "total decimal(38,0), cnt bigint"


@dataclass(frozen=True)
class MeanBuffer:
    total: int
    cnt: int


class MeanAggregator:
    """Mean of 64-bit values with an exact integer total."""

    @staticmethod
    def zero() -> MeanBuffer:
        return MeanBuffer(0, 0)

    @staticmethod
    def reduce_array(buf: MeanBuffer, v: np.ndarray) -> MeanBuffer:
        """Adds non-null int64 values."""
        # Exact total without int64 overflow: sum the high and low 32 bits apart.
        high = int((v >> 32).sum())
        low = int((v & 0xFFFFFFFF).sum())
        return MeanBuffer(buf.total + (high << 32) + low, buf.cnt + int(v.size))

    @staticmethod
    def reduce(buf: MeanBuffer, values: pd.Series) -> MeanBuffer:
        return MeanAggregator.reduce_array(buf, values.dropna().to_numpy(dtype=np.int64))

    @staticmethod
    def merge(a: MeanBuffer, b: MeanBuffer) -> MeanBuffer:
        return MeanBuffer(a.total + b.total, a.cnt + b.cnt)

    @staticmethod
    def finish(buf: MeanBuffer) -> float | None:
        return None if buf.cnt == 0 else buf.total / buf.cnt


def mean_columns(value: Column | str) -> tuple[Column, Column, Column]:
    """(total, count, mean) aggregate columns for ``value``, merged partially by Spark."""
    v = F.col(value) if isinstance(value, str) else value
    total = F.sum(v.cast("decimal(38,0)"))
    cnt = F.count(v)
    mean = F.when(cnt > 0, total.cast("double") / cnt.cast("double"))
    return total, cnt, mean


def typed_mean(df: DataFrame, value: str, out: str = "avg") -> DataFrame:
    """The ungrouped mean of ``value`` through the aggregator's reduce, merge and finish."""
    agg = MeanAggregator

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buf = agg.zero()
        for pdf in batches:
            buf = agg.reduce(buf, pdf[value])
        yield pd.DataFrame({"total": [decimal.Decimal(buf.total)], "cnt": [buf.cnt]})

    # Without nulls the ages reach pandas as integers, not as rounded floats.
    buffers = df.select(value).where(F.col(value).isNotNull()).mapInPandas(partial, BUFFER_SCHEMA)
    zero = df.sparkSession.range(1).select(F.lit(0).cast("decimal(38,0)").alias("total"), F.lit(0).cast("bigint").alias("cnt"))

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        buf = agg.zero()
        for total, cnt in zip(pdf["total"], pdf["cnt"]):
            buf = agg.merge(buf, MeanBuffer(int(total), int(cnt)))
        return pd.DataFrame({out: [agg.finish(buf)]}, dtype="float64")

    return buffers.unionByName(zero).groupBy().applyInPandas(final, f"{out} double")


def register_sql_mean(spark: SparkSession, name: str = "my_avg"):
    """Registers ``name``, ``name_partial`` and ``name_merge`` for SQL; returns the first."""
    import pyarrow as pa
    import pyarrow.compute as pc

    agg = MeanAggregator

    @F.pandas_udf("double")
    def mean_udaf(values: pd.Series) -> float:
        return agg.finish(agg.reduce(agg.zero(), values))

    @F.arrow_udtf(returnType=BUFFER_SCHEMA)
    class MeanPartial:
        def eval(self, batch: pa.RecordBatch):
            values = pc.drop_null(batch.column(0)).cast(pa.int64()).to_numpy(zero_copy_only=False)
            buf = agg.reduce_array(agg.zero(), values)
            yield pa.table(
                {
                    "total": pa.array([decimal.Decimal(buf.total)], pa.decimal128(38, 0)),
                    "cnt": pa.array([buf.cnt], pa.int64()),
                }
            )

    @F.pandas_udf("double")
    def mean_merge(total: pd.Series, cnt: pd.Series) -> float:
        buf = agg.zero()
        for t, c in zip(total, cnt):
            buf = agg.merge(buf, MeanBuffer(int(t), int(c)))
        return agg.finish(buf)

    registered = spark.udf.register(name, mean_udaf)
    spark.udtf.register(f"{name}_partial", MeanPartial)
    spark.udf.register(f"{name}_merge", mean_merge)
    return registered
