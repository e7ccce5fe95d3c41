"""Exact medians of groups of any size.

A mergeable quantile sketch first brackets the middle of each group. What lies below the bracket is only counted; the values inside,
a few hundredths of the group, are counted by value and added up in order until the middle is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The bracket around the middle, in shares of a group, and the sketch's accuracy, which must be finer.
BRACKET, ACCURACY = (0.48, 0.52), 1000


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` of each group: the middle value, or the mean of the two middle ones.

    Null and NaN take no part, and groups without other values give no row. ``keys`` must not be null.
    """
    rows = rows.select(*keys, F.col(value).cast("double").alias("v")).where("v IS NOT NULL AND NOT isnan(v)")
    marks = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile_approx("v", list(BRACKET), ACCURACY).alias("bracket"))
    low = rows.join(marks, keys).where("v <= bracket[1]")
    counted = low.groupBy(*keys, "n", F.expr("if(v >= bracket[0], v, null)").alias("v")).agg(F.count("*").alias("times"))
    upto = F.sum("times").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("v")))
    reached = lambda rank: F.min(F.when(F.col("upto") >= F.expr(rank), F.col("v")))
    middle = (reached("(n + 1) div 2") + reached("n div 2 + 1")) / 2
    return counted.withColumn("upto", upto).groupBy(*keys).agg(middle.alias("median"))
