"""Clicks made shortly before or after the same user's click on another ad.

Time is cut into spans as long as the limit, and these into blocks of ten minutes. A block also gets the clicks of the span before and after it, so each
block is worked out on its own, in one pass along its clicks. No user's clicks are sorted in one task, and no clicks are paired with one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.operators.visits import with_latest_clicks

SWITCH_US = 10_000_000
#: Spans in a block: one click in thirty is near its edge and lies in two blocks.
BLOCK_SPANS = 60


def in_blocks(clicks: DataFrame) -> DataFrame:
    """The clicks with each ``block`` that has a span no more than one away from their own ``span``."""
    blocks = F.array(*(F.expr(f"(span {side} 1) div {BLOCK_SPANS}") for side in "-+"))
    return clicks.withColumn("block", F.explode(F.array_distinct(blocks)))


def fast_clicks(clicks: DataFrame, new: Column | None = None) -> DataFrame:
    """Per user, ad and span: ``clicks`` and ``fast_clicks``, those within ten seconds of one on another ad.

    Needs ``user_id``, ``ad_id``, the time ``us`` in microseconds, its ``span`` (``us div SWITCH_US``), ``n``, the number of clicks a row stands for, and the
    ``block`` from ``in_blocks``. Where ``new`` marks some clicks, only rows that have a click within ten seconds of a marked one are returned.

    Up to ten seconds after a click, either the latest click is on another ad, or the latest on another ad than that one is the nearest that counts.
    """
    keys = ["user_id", "block"]
    rows = clicks.withColumns({"new_us": F.when(F.lit(True) if new is None else new, F.col("us")), "latest": F.struct("us", F.col("ad_id").alias("ad"))})
    rows = with_latest_clicks(rows.withColumn("other", F.lit(None).cast(rows.schema["latest"].dataType)), keys, "us", SWITCH_US)
    upto = Window.partitionBy(*keys).orderBy("us").rangeBetween(Window.unboundedPreceding, SWITCH_US)
    rows = rows.withColumn("new_us", F.max("new_us").over(upto)).where(F.expr(f"block = span div {BLOCK_SPANS}"))

    since = F.col("us") - SWITCH_US
    fast = (F.col("seen.ad") != F.col("ad_id")) | F.coalesce(F.col("seen_other.us") >= since, F.lit(False))
    found = rows.groupBy(*keys, "ad_id", "span").agg(
        F.sum(F.when(fast, F.col("n")).otherwise(0)).alias("fast_clicks"), F.sum("n").alias("clicks"), F.bool_or(F.col("new_us") >= since).alias("changed")
    )
    return found.where("changed").select("user_id", "ad_id", "span", "fast_clicks", "clicks")
