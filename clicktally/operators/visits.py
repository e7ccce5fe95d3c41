"""What a user clicks one after the other: visits, and the ad clicked before.

A user can make a large part of all clicks, so no user's clicks are ever sorted in one task. Clicks are first reduced within
short spans of time, which spread over all tasks; only one row per user and span is ordered by user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALF_HOUR_MS = 30 * 60 * 1000
HOUR_MS = 60 * 60 * 1000


def span_of(time_col: str, length: int) -> Column:
    """The number of the span of ``length`` that a time lies in, also for times before 0."""
    return F.expr(f"{time_col} div {length} - if({time_col} % {length} < 0, 1, 0)")


def sessions(clicks: DataFrame, gap_ms: int = HALF_HOUR_MS, tasks: int | None = None) -> DataFrame:
    """Each user's visits: clicks no more than ``gap_ms`` apart.

    Needs ``user_id``, ``ad_id`` and ``event_ms``, one row per click; clicks without a user or time are left out. Clicks in the same span of ``gap_ms`` always
    share a visit, so visits are put together from the first and last click of each span.

    Clicks are dealt out once to ``tasks`` tasks by user and span, where they also get the start of their visit.
    """
    tasks = tasks or clicks.sparkSession.sparkContext.defaultParallelism
    clicks = clicks.where("user_id IS NOT NULL AND event_ms IS NOT NULL").select("user_id", span_of("event_ms", gap_ms).alias("span"), "ad_id", "event_ms")
    clicks = clicks.repartition(tasks, "user_id", "span")
    # The first click of each span, with the time of the last. The order by ad makes it one row, and needs the columns that the join below needs: Spark then
    # shuffles the clicks once for both.
    by_span = Window.partitionBy("user_id", "span")
    spans = clicks.withColumns({"place": F.row_number().over(by_span.orderBy("event_ms", "ad_id")), "last": F.max("event_ms").over(by_span)})
    spans = spans.where("place = 1").select("user_id", "span", F.col("event_ms").alias("first"), "last")
    by_user = Window.partitionBy("user_id").orderBy("span")
    # No earlier span, or one so far back that the difference leaves 64 bits: a new visit.
    starts = F.coalesce(F.try_subtract("first", F.lag("last").over(by_user)) > gap_ms, F.lit(True))
    spans = spans.withColumn("starts", starts)
    spans = spans.select("user_id", "span", F.max(F.when(F.col("starts"), F.col("first"))).over(by_user).alias("start_ms")).repartition(tasks, "user_id", "span")
    # Every span has its row; an outer join adds no null checks to one side, which would keep the sides from sharing that shuffle.
    visits = clicks.join(spans, ["user_id", "span"], "left").groupBy("user_id", "start_ms")
    return visits.agg(F.max("event_ms").alias("end_ms"), F.count("*").alias("clicks"), F.count_distinct("ad_id").alias("ads"))


def with_latest_clicks(rows: DataFrame, keys: list[str], time: str, until: int = -1) -> DataFrame:
    """Adds the latest click (``seen``) of the rows with the same ``keys`` up to ``until`` after a row's own time, and the latest on another ad than that
    one (``seen_other``).

    Rows have the same pair for themselves: ``latest``, a time and an ``ad``, and ``other`` or null. ``other`` is completed from the row before.
    """
    by_keys = Window.partitionBy(*keys)
    before = F.lag("latest").over(by_keys.orderBy(time, "latest"))
    rows = rows.withColumn("before", before).withColumn("other", F.expr("coalesce(other, if(before.ad != latest.ad, before, null))"))
    upto = by_keys.orderBy(time).rangeBetween(Window.unboundedPreceding, until)
    return rows.withColumns({"seen": F.max("latest").over(upto), "seen_other": F.max("other").over(upto)})


def previous_on_other_ad(clicks: DataFrame, span_ms: int = HOUR_MS, tasks: int | None = None) -> DataFrame:
    """Adds to each click the same user's latest earlier click on another ad: ``prev_ad_id`` and ``prev_event_ms``, null if there is none.

    Needs ``user_id``, ``ad_id`` and ``event_ms``; clicks without a user or time are left out. Of several ads at that time, the smallest counts; clicks at
    the same time are not earlier.

    Whatever ad a click is on, one of two earlier clicks answers it: the latest one, or the latest on another ad than that. Each span of time is looked
    through on its own, and the two clicks that it leaves behind are passed on to the later ones.

    Clicks are dealt out to ``tasks`` tasks by user and span, and get their answer there.
    """
    tasks = tasks or clicks.sparkSession.sparkContext.defaultParallelism
    # Ads are negated, so that the largest of several clicks at one time is on the smallest ad.
    click = F.struct("event_ms", (-F.col("ad_id").cast("long")).alias("ad"))
    none = F.lit(None).cast("struct<event_ms: bigint, ad: bigint>")
    rows = clicks.where("user_id IS NOT NULL AND event_ms IS NOT NULL").withColumn("span", span_of("event_ms", span_ms)).repartition(tasks, "user_id", "span")
    rows = rows.withColumns({"place": F.pmod("event_ms", F.lit(span_ms)), "latest": click, "other": none})
    rows = with_latest_clicks(rows, ["user_id", "span"], "place")

    spans = rows.groupBy("user_id", "span").agg(F.max("latest").alias("latest"), F.max("other").alias("other"))
    spans = with_latest_clicks(spans.repartition(tasks, "user_id"), ["user_id"], "span")
    spans = spans.select("user_id", "span", F.col("seen").alias("carried"), F.col("seen_other").alias("carried_other")).repartition(tasks, "user_id", "span")

    # Every span has its row; an outer join adds no null checks to one side, so both sides read the clicks from the same shuffle.
    joined = rows.join(spans, ["user_id", "span"], "left")
    found = F.coalesce(*(F.when(F.col(c).getField("ad") != -F.col("ad_id").cast("long"), F.col(c)) for c in ("seen", "seen_other", "carried", "carried_other")))
    joined = joined.withColumn("found", found)
    return joined.select(*clicks.columns, (-F.col("found.ad")).cast("int").alias("prev_ad_id"), F.col("found.event_ms").alias("prev_event_ms"))
