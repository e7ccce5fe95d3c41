"""Live reports over the click stream that later clicks can change: hourly trends, fast switches between ads, the heaviest pairs.

A late click changes rows that were already reported. Each micro-batch therefore adds its counts to a table of
facts, works out anew the spans of time that they can have changed, and writes those rows under its own number; readers take the latest
row of each key. Nothing waits for a watermark, so the result is the same however the stream is cut, stopped or delayed, and a
retried micro-batch replaces what it wrote. Facts lie in folders by day, so that a micro-batch reads only the days around its clicks, and works
only on the spans near them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.records import decode_clicks
from clicktally.operators.switches import SWITCH_US, fast_clicks, in_blocks
from clicktally.streaming.offsets import RECORD, each_record_once

MINUTE_US, DAY_US = 60_000_000, 86_400_000_000


def _started(records: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str, trigger: str, available_now: bool) -> StreamingQuery:
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def _with_facts(rows: DataFrame, length_us: int, reach: int, out_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame] | None:
    """Adds a micro-batch's counts per ``span`` of ``length_us`` to the facts. Returns them and all facts no more than ``reach`` spans, at most a day,
    before the first or after the last of them."""
    path = os.path.join(out_dir, "facts")
    rows = rows.withColumns({"day": F.expr(f"span * {length_us} div {DAY_US}"), "batch": F.lit(batch_id).cast("long")})
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(path)
    facts = rows.sparkSession.read.schema(rows.schema).parquet(path)
    added = facts.where(F.col("batch") == batch_id)
    first, last, start, end = added.agg(F.min("day"), F.max("day"), F.min("span"), F.max("span")).first()
    if first is None:
        return None
    return added, facts.where(F.col("day").between(first - 1, last + 1) & F.col("span").between(start - reach, end + reach))


def _changed(added: DataFrame) -> DataFrame:
    """The users of the added rows with the blocks of time in which these can change something."""
    return in_blocks(added).select("user_id", "block").distinct()


def _put(rows: DataFrame, out_dir: str, batch_id: int) -> None:
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(os.path.join(out_dir, "report", f"batch={batch_id}"))


def _latest(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    rows = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out_dir, "report"))
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest")).select(*keys, "latest.*")


def _hours(minutes: DataFrame) -> DataFrame:
    """The minutes that ``added`` ones can have changed, with the clicks of the hour that ends with each and of the hour before.

    All are differences of running sums, so a minute costs the same however many others lie near it.
    """
    by_ad = Window.partitionBy("ad_id").orderBy("span")
    until = lambda name, back: F.coalesce(F.sum(name).over(by_ad.rangeBetween(Window.unboundedPreceding, -back)), F.lit(0))
    sums = minutes.withColumns({"now": until("clicks", 0), "hour_ago": until("clicks", 60), "two_ago": until("clicks", 120), "near": until("added", 0) - until("added", 120)})
    hours = (F.col("now") - F.col("hour_ago")).alias("last_hour"), (F.col("hour_ago") - F.col("two_ago")).alias("hour_before")
    return sums.where("near > 0").select("ad_id", "span", "clicks", *hours)


def start_hourly_trend(records: DataFrame, out_dir: str, checkpoint: str, trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Keeps, for each ad and minute with clicks, the clicks of the hour that ends with it and of the hour before in ``out_dir``."""

    def minutes_of(records: DataFrame) -> DataFrame:
        span = F.expr(f"unix_micros(arrival_ts) div {MINUTE_US}").alias("span")
        return decode_clicks(records, keep=(*RECORD, "arrival_ts")).select(*RECORD, "ad_id", span)

    def update(new: DataFrame, batch_id: int) -> None:
        found = _with_facts(new.groupBy("ad_id", "span").agg(F.count("*").alias("clicks")), MINUTE_US, 119, out_dir, batch_id)
        if found is None:
            return
        added, facts = found
        minutes = facts.join(added.select("ad_id").distinct(), "ad_id", "left_semi").groupBy("ad_id", "span")
        minutes = minutes.agg(F.sum("clicks").alias("clicks"), F.count_if(F.col("batch") == batch_id).alias("added"))
        _put(_hours(minutes), out_dir, batch_id)

    return _started(records, each_record_once(update, checkpoint + "-offsets", minutes_of), checkpoint, trigger, available_now)


def hourly_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = _latest(spark, out_dir, ["ad_id", "span"], ["clicks", "last_hour", "hour_before"])
    return rows.select("ad_id", F.timestamp_micros(F.col("span") * MINUTE_US).alias("minute"), "clicks", "last_hour", "hour_before")


def start_fast_switches(records: DataFrame, out_dir: str, checkpoint: str, trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Keeps the clicks of each user and ad, and how many of them were made within ten seconds of a click on another ad, in ``out_dir``."""

    def clicks_of(records: DataFrame) -> DataFrame:
        us, span = F.unix_micros("arrival_ts").alias("us"), F.expr(f"unix_micros(arrival_ts) div {SWITCH_US}").alias("span")
        return decode_clicks(records, keep=(*RECORD, "arrival_ts")).select(*RECORD, F.col("user_id").cast("long"), "ad_id", us, span)

    def update(new: DataFrame, batch_id: int) -> None:
        found = _with_facts(new.groupBy("user_id", "ad_id", "us", "span").agg(F.count("*").alias("n")), SWITCH_US, 2, out_dir, batch_id)
        if found is None:
            return
        added, facts = found
        near = in_blocks(facts).join(_changed(added), ["user_id", "block"], "left_semi")
        _put(fast_clicks(near, new=F.col("batch") == batch_id), out_dir, batch_id)

    return _started(records, each_record_once(update, checkpoint + "-offsets", clicks_of), checkpoint, trigger, available_now)


def fast_switches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pairs with at least one fast click."""
    rows = _latest(spark, out_dir, ["user_id", "ad_id", "span"], ["fast_clicks", "clicks"])
    return rows.groupBy("user_id", "ad_id").agg(F.sum("fast_clicks").alias("fast_clicks"), F.sum("clicks").alias("clicks")).where("fast_clicks > 0")


def _count_at(pairs: DataFrame, place: int) -> int:
    """The ``clicks`` of the pair at this place from the most clicks down, 0 if there are fewer pairs.

    Only different counts are put in order, and N clicks make no more than the square root of 2 N of them.
    """
    sizes = pairs.groupBy("clicks").agg(F.count("*").alias("pairs"))
    upto = F.sum("pairs").over(Window.orderBy(F.desc("clicks")))
    return sizes.select("clicks", upto.alias("upto")).where(F.col("upto") >= place).agg(F.coalesce(F.max("clicks"), F.lit(0))).first()[0]


def start_heaviest_pairs(records: DataFrame, out_dir: str, checkpoint: str, counters: int = 20_000, trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Keeps counts of the (user, ad) pairs with most clicks in ``out_dir``, never more than ``counters`` of them.

    Where more pairs have clicks, the count of the first pair beyond is taken off all counts and those without any left go. Each time, more than ``counters`` times as many
    clicks are taken off in all, so no count falls short by more than the number of all clicks divided by ``counters``. The row without a pair holds what was taken off
    (``clicks``) and all clicks (``seen``). Records delivered twice count twice.
    """
    schema = "user_id long, ad_id int, clicks long, seen long"

    def update(new: DataFrame, batch_id: int) -> None:
        spark = new.sparkSession
        counts = decode_clicks(new).groupBy(F.col("user_id").cast("long"), "ad_id").agg(F.count("*").alias("clicks")).withColumn("seen", F.col("clicks"))
        if batch_id:
            counts = counts.unionByName(spark.read.schema(schema).parquet(os.path.join(out_dir, f"batch={batch_id - 1}")))
        counts = counts.groupBy("user_id", "ad_id").agg(F.sum("clicks").alias("clicks"), F.sum("seen").alias("seen")).persist()
        try:
            pairs = counts.where("user_id IS NOT NULL")
            off = _count_at(pairs, counters + 1)
            kept = pairs.where(F.col("clicks") > off).select("user_id", "ad_id", (F.col("clicks") - off).alias("clicks"), F.lit(0).cast("long").alias("seen"))
            none = [F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("int").alias("ad_id")]
            taken = F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("clicks"))), F.lit(0)) + off
            whole = counts.agg(taken.alias("clicks"), F.coalesce(F.sum("seen"), F.lit(0)).alias("seen")).select(*none, "clicks", "seen")
            kept.unionByName(whole).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))
        finally:
            counts.unpersist()

    return _started(records, update, checkpoint, trigger, available_now)


def heaviest_pairs(spark: SparkSession, out_dir: str, share: float = 0.001) -> DataFrame:
    """The pairs that may have this ``share`` of all clicks; every pair that has it is listed."""
    rows = spark.read.parquet(out_dir)
    last = rows.agg(F.max("batch")).first()[0]
    rows = rows.where(F.col("batch") == last)
    taken, seen = rows.where("user_id IS NULL").select("clicks", "seen").first()
    return rows.where(F.col("user_id").isNotNull() & (F.col("clicks") + taken >= share * seen)).select("user_id", "ad_id", "clicks")
