"""Ad-click counting and the blacklist threshold fold.

The blacklist rule: clicks are counted per (user, ad) in windows; taking a
key's windows with at least one click in end order, each window's count ``n``
is added to the key's stored total unless that total has already reached the
threshold. So ``run = prior + running sum of n`` and a window applies when
``run - n < threshold``; the new total is the largest applied ``run``, or the
prior when no window applies. A total can overshoot the threshold once and
then freezes.

Because every window holds at least one click, the applied windows of a key
are a prefix of its windows no longer than ``threshold - prior``. The fold
therefore keeps only the first ``threshold - min(prior)`` windows of each key.

The batch jobs fold counts that ``pair_slots`` has dealt out by pair: every later step
finds the rows of a pair together, so nothing is shuffled again, and a task gets the same
number of rows however large the table is. A hot (user, ad) pair has one row per slot
of time there, not one per click.

Redelivered topic records share (topic, topic_partition, record_offset) and
count once. Deduplication shuffles on those offsets, which spread evenly
whatever the skew of users and ads; the window counts that follow aggregate
partially before their own shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.operators.records import decode_clicks

KEYS = ["user_id", "ad_id"]
RECORD_KEY = ["topic", "topic_partition", "record_offset"]
THRESHOLD = 20
#: Records that one task deduplicates and counts at a time.
TASK_RECORDS = 250_000


def task_count(records: DataFrame) -> int:
    """How many tasks get ``TASK_RECORDS`` of these records each; at least one for each core."""
    return max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // TASK_RECORDS))


def distinct_valid_clicks(records: DataFrame, columns: tuple[str, ...] = ("arrival_ts", "user_id", "ad_id")) -> DataFrame:
    """One row per distinct (topic, partition, offset) among records that decode.

    ``columns`` picks the decoded or record columns to keep; user_id becomes BIGINT. Rows of one offset are
    copies, so whole rows are compared: Spark then aggregates by hash and sorts nothing. Few rows have copies, so they are
    dealt out by offset first, ``TASK_RECORDS`` to a task: the memory of a task stays the same however large the table is.
    """
    clicks = decode_clicks(records, keep=(*RECORD_KEY, "arrival_ts"))
    out = []
    for c in dict.fromkeys(RECORD_KEY + list(columns)):
        out.append(F.col(c).cast("bigint").alias(c) if c == "user_id" else F.col(c))
    return clicks.select(*out).repartition(task_count(records), *RECORD_KEY).distinct()


def window_counts(clicks: DataFrame, length: str = "10 seconds", slide: str | None = "5 seconds", time_col: str = "arrival_ts") -> DataFrame:
    """Clicks per (window, user, ad) over windows of ``time_col``; windows start at multiples of the slide."""
    w = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    counted = clicks.groupBy(w.alias("w"), *KEYS).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("ad_id").cast("int").alias("ad_id"),
        "cnt",
    )


def slot_counts(clicks: DataFrame, tasks: int, slot: str = "5 seconds", time_col: str = "arrival_ts") -> DataFrame:
    """Clicks per (user, ad, slot start) in tumbling slots, which are dealt out to ``tasks`` tasks. A hot pair spreads over them by its slots."""
    slots = clicks.select(*KEYS, F.window(time_col, slot).start.alias("slot_start")).repartition(tasks, *KEYS, "slot_start")
    return slots.groupBy(*KEYS, "slot_start").agg(F.count(F.lit(1)).alias("cnt"))


def pair_slots(clicks: DataFrame, tasks: int, slot: str = "5 seconds", time_col: str = "arrival_ts") -> DataFrame:
    """``slot_counts`` with all slots of a (user, ad) in the same one of ``tasks`` tasks."""
    return slot_counts(clicks, tasks, slot, time_col).repartition(tasks, *KEYS)


def slot_window_counts(slots: DataFrame, slot_seconds: int = 5, slots_per_window: int = 2) -> DataFrame:
    """Clicks per (window end, user, ad) from the counts of slots, for windows of some slots that slide by one. Rows stay in their tasks."""
    ends = F.array(*[F.expr(f"slot_start + INTERVAL {slot_seconds * k} SECONDS") for k in range(1, slots_per_window + 1)])
    return slots.select(*KEYS, F.explode(ends).alias("window_end"), "cnt").groupBy(*KEYS, "window_end").agg(F.sum("cnt").alias("cnt"))


def numeric_window_counts(clicks: DataFrame, time_col: str, length: int, slide: int) -> DataFrame:
    """Like ``window_counts`` on an integer time column (for example epoch milliseconds).

    ``window_end`` counts slides since time 0, so that the windows of the smallest and largest times fit too.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    slot = F.expr(f"{time_col} div {slide} - if({time_col} % {slide} < 0, 1, 0)")
    ends = F.array(*[slot + F.lit(k + 1) for k in range(length // slide)])
    exploded = clicks.select(F.explode(ends).alias("window_end"), *KEYS)
    counted = exploded.groupBy("window_end", *KEYS).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select("window_end", F.col("user_id").cast("bigint").alias("user_id"), F.col("ad_id").cast("int").alias("ad_id"), "cnt")


def prior_totals(totals: DataFrame, count_col: str = "click_count") -> DataFrame:
    """Stored totals as (user_id BIGINT, ad_id INT, prior BIGINT), a null count read as 0."""
    return totals.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("ad_id").cast("int").alias("ad_id"),
        F.coalesce(F.col(count_col).cast("bigint"), F.lit(0).cast("bigint")).alias("prior"),
    )


def fold_limit(priors: DataFrame, threshold: int) -> int:
    """How many leading windows of a key can apply at most, over all keys.

    A window applies only while ``prior + (sum of earlier n) < threshold`` and
    every n is at least 1, so a key applies at most ``threshold - prior``
    windows. One small aggregate over the stored totals finds the lowest prior.
    """
    lowest = priors.agg(F.min("prior")).first()[0]
    lowest = 0 if lowest is None else min(int(lowest), 0)
    return max(threshold - lowest, 1)


def _leading_windows(windows: DataFrame, limit: int) -> DataFrame:
    by_key = Window.partitionBy(*KEYS).orderBy("window_end")
    ranked = windows.select(*KEYS, "window_end", F.col("cnt").alias("n"), F.row_number().over(by_key).alias("_rn"))
    return ranked.where(F.col("_rn") <= F.lit(limit)).drop("_rn")


def fold_steps(windows: DataFrame, priors: DataFrame, threshold: int = THRESHOLD, limit: int | None = None) -> DataFrame:
    """The leading windows of each key with ``prior``, ``run`` and ``applied``.

    ``windows`` has (user_id, ad_id, window_end, cnt); ``priors`` has
    (user_id, ad_id, prior). Windows past the limit never apply and are left out.
    """
    if limit is None:
        limit = fold_limit(priors, threshold)
    lead = _leading_windows(windows, limit)
    rows = lead.join(priors, KEYS, "left").withColumn("prior", F.coalesce(F.col("prior"), F.lit(0).cast("bigint")))
    upto = Window.partitionBy(*KEYS).orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("run", F.col("prior") + F.sum("n").over(upto))
    return rows.withColumn("applied", (F.col("run") - F.col("n")) < F.lit(threshold))


def totals_from_steps(steps: DataFrame, priors: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per-key totals from ``fold_steps`` output, with the keys of ``priors`` that have no window."""
    applied = F.col("applied")
    per_key = steps.groupBy(*KEYS).agg(
        F.first("prior").alias("_prior"),
        F.max(F.when(applied, F.col("run"))).alias("_cnt"),
        F.max(F.when(applied, F.col("window_end"))).alias("last_window_end"),
        F.min(F.when(applied & (F.col("run") >= F.lit(threshold)), F.col("window_end"))).alias("blacklisted_at"),
    )
    out = per_key.join(priors, KEYS, "full")
    prior = F.coalesce(F.col("prior"), F.col("_prior"), F.lit(0).cast("bigint"))
    return out.select(
        *KEYS,
        prior.alias("prior_cnt"),
        F.coalesce(F.col("_cnt"), prior).alias("cnt"),
        "last_window_end",
        "blacklisted_at",
    )


def fold_totals(windows: DataFrame, priors: DataFrame, threshold: int = THRESHOLD, limit: int | None = None) -> DataFrame:
    """Totals per key of the stored table or the windows after the threshold fold.

    Columns: user_id, ad_id, prior_cnt, cnt, last_window_end (end of the latest
    applied window, null if none) and blacklisted_at (end of the applied window
    whose run first reached the threshold, null if none).
    """
    return totals_from_steps(fold_steps(windows, priors, threshold, limit), priors, threshold)


def fold_trace(windows: DataFrame, priors: DataFrame, threshold: int = THRESHOLD, limit: int | None = None) -> DataFrame:
    """Every window of every key with n, whether it applied, and the total after it.

    The applied windows of a key are its first ones and come straight from the
    fold. Only the later windows, which keep the frozen total, are joined to
    their key's total; the adaptive planner broadcasts the per-key table when it
    is small and splits a skewed key.
    """
    steps = fold_steps(windows, priors, threshold, limit)
    applied = steps.where("applied").select(*KEYS, "window_end", "n", F.lit(True).alias("applied"), F.col("run").alias("total_after"))
    totals = totals_from_steps(steps, priors, threshold).select(*KEYS, F.col("cnt").alias("_final"), F.col("last_window_end").alias("_last"))
    later = windows.join(totals, KEYS).where(F.col("_last").isNull() | (F.col("window_end") > F.col("_last")))
    return applied.union(later.select(*KEYS, "window_end", F.col("cnt").alias("n"), F.lit(False), "_final"))


def split_by_blacklist(clicks: DataFrame, priors: DataFrame, threshold: int = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """(kept, blacklisted): clicks whose (user, ad) is below the threshold in ``priors``, and the others.

    Both sides are key-only semi and anti joins against the blacklisted keys,
    which the planner broadcasts when they are few.
    """
    black = blacklisted(priors, threshold, "prior").select(*KEYS)
    return clicks.join(black, KEYS, "left_anti"), clicks.join(black, KEYS, "left_semi")


def clicks_after(totals: DataFrame, slots: DataFrame) -> DataFrame:
    """Per key newly blacklisted during the run, the clicks arriving at or after that moment.

    The moment is a window end, hence a multiple of the slide, so the counts of
    slide-long slots are enough.
    """
    hit = totals.where(F.col("blacklisted_at").isNotNull()).select(*KEYS, "blacklisted_at")
    after = slots.join(hit, KEYS, "inner").where(F.col("slot_start") >= F.col("blacklisted_at"))
    counted = after.groupBy(*KEYS).agg(F.sum("cnt").alias("ignored_clicks"))
    return hit.join(counted, KEYS, "left").select(
        *KEYS, "blacklisted_at", F.coalesce(F.col("ignored_clicks"), F.lit(0).cast("bigint")).alias("ignored_clicks")
    )


def blacklisted(totals: DataFrame, threshold: int = THRESHOLD, count_col: str = "cnt") -> DataFrame:
    """Rows whose total is at least the threshold; a null total counts as 0."""
    return totals.where(F.coalesce(F.col(count_col), F.lit(0)) >= F.lit(threshold))


def mark_late(clicks: DataFrame, lateness_ms: int, time_col: str = "event_ms", order_col: str = "arrival_ts") -> DataFrame:
    """Adds ``late``: the event time is more than ``lateness_ms`` before the largest
    event time among clicks that arrived strictly earlier.

    That largest earlier event time is a running maximum over the global
    arrival order, built in levels: within a click's own second a window
    ordered by arrival (rows of the same instant excluded), earlier seconds of
    the same hour from a window over one row per second, and earlier hours from
    one row per hour, the only level ordered in a single task. The clicks are
    shuffled once, by second.
    """
    before = Window.unboundedPreceding, -1
    us = F.unix_micros(F.col(order_col))
    base = clicks.withColumn("_us", us).withColumn("_sec", F.expr("_us div 1000000"))
    in_sec = F.max(time_col).over(Window.partitionBy("_sec").orderBy("_us").rangeBetween(*before))
    c = base.withColumn("_in_sec", in_sec)
    # One row per second, aggregated before its (small) shuffle.
    secs = base.groupBy("_sec").agg(F.max(time_col).alias("_m1")).withColumn("_hour", F.expr("_sec div 3600"))
    secs = secs.withColumn("_in_hour", F.max("_m1").over(Window.partitionBy("_hour").orderBy("_sec").rowsBetween(*before)))
    hours = secs.groupBy("_hour").agg(F.max("_m1").alias("_m2"))
    hours = hours.withColumn("_earlier_hours", F.max("_m2").over(Window.orderBy("_hour").rowsBetween(*before)))
    prefix = secs.join(hours.select("_hour", "_earlier_hours"), "_hour").select(
        "_sec", F.greatest("_in_hour", "_earlier_hours").alias("_before_sec")
    )
    marked = c.join(prefix, "_sec", "left")
    earlier = F.greatest(F.col("_in_sec"), F.col("_before_sec"))
    late = F.coalesce(F.col(time_col) < F.try_subtract(earlier, F.lit(lateness_ms)), F.lit(False))
    return marked.withColumn("late", late).drop("_us", "_sec", "_in_sec", "_before_sec")
