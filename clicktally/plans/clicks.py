"""Batch jobs over the ad-click tables of a tables folder.

``ad_click_records`` is the click topic's log (topic, partition, offset,
arrival time, key, value text) and ``ad_click_totals`` the stored click total
of each (user, ad). Every job reads them whole. The ``*_SQL`` constants state
the same results in DuckDB SQL over tables of the same names; the tests
compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import clicks as C
from clicktally.operators.records import click_quarantine, decode_clicks, encode_clicks
from clicktally.session import saved, scratch_dir
from clicktally.sources.tables import read_table
from clicktally.sources.topic import publish_to_log, read_topic_log

THRESHOLD = 20
LATE_LIMIT_MS = 10 * 60 * 1000


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_click_records")


def _priors(spark: SparkSession, folder: str) -> DataFrame:
    return C.prior_totals(read_table(spark, folder, "ad_click_totals"))


def _windows(counts: DataFrame, start: str, end: str) -> DataFrame:
    return counts.select(F.expr(start).alias("window_start"), F.expr(end).alias("window_end"), *C.KEYS, "cnt")


def _pair_slots(spark: SparkSession, folder: str, slot: str = "5 seconds") -> DataFrame:
    records = _records(spark, folder)
    return C.pair_slots(C.distinct_valid_clicks(records), C.task_count(records), slot)


def _sliding_totals(spark: SparkSession, folder: str) -> DataFrame:
    return C.fold_totals(C.slot_window_counts(_pair_slots(spark, folder)), _priors(spark, folder), THRESHOLD)


def decode_click_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks of every record that decodes, repeats included."""
    return decode_clicks(_records(spark, folder))


def click_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records that do not decode, with the reason, written to a table of their own in the shared scratch folder."""
    return saved(click_quarantine(_records(spark, folder)), "click-quarantine")


def dedup_click_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (topic, partition, offset), valid or not."""
    return _records(spark, folder).select(*C.RECORD_KEY, "arrival_ts", "record_key", "record_value").distinct()


def inspect_click_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the topic log once, with partition, offset, key and value text."""
    records = _records(spark, folder).select(*C.RECORD_KEY, "record_key", "record_value").distinct()
    return records.drop("topic")


def topic_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing offsets, last arrival."""
    agg = _records(spark, folder).groupBy("topic", "topic_partition").agg(
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
        F.count_distinct("record_offset").alias("records"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    gaps = F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("records")
    return agg.select("topic", "topic_partition", "min_offset", "max_offset", "records", gaps.alias("gaps"), "last_arrival")


def sliding_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (user, ad) in 10 s windows sliding every 5 s of arrival time."""
    return _windows(C.slot_window_counts(_pair_slots(spark, folder)), "window_end - INTERVAL 10 SECONDS", "window_end")


def tumbling_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (user, ad) in 5 s tumbling windows of arrival time."""
    records = _records(spark, folder)
    slots = C.slot_counts(C.distinct_valid_clicks(records), C.task_count(records))
    return _windows(slots, "slot_start", "slot_start + INTERVAL 5 SECONDS")


def pair_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid clicks per (user, ad) over the whole table."""
    clicks = C.distinct_valid_clicks(_records(spark, folder))
    return clicks.groupBy(*C.KEYS).agg(F.count(F.lit(1)).alias("cnt"))


def click_blacklist_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The stored totals the streaming blacklist job leaves after replaying the whole table."""
    return _sliding_totals(spark, folder).select(*C.KEYS, "cnt")


def click_blacklist_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Blacklist totals over 10 s windows without overlap, so each click counts once."""
    windows = C.slot_window_counts(_pair_slots(spark, folder, "10 seconds"), 10, 1)
    return C.fold_totals(windows, _priors(spark, folder), THRESHOLD).select(*C.KEYS, "cnt")


def threshold_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each sliding window of each key, whether it was added, and the total after it."""
    return C.fold_trace(C.slot_window_counts(_pair_slots(spark, folder)), _priors(spark, folder), THRESHOLD)


def newly_blacklisted_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Keys the click table pushes from below the threshold to at or above it."""
    totals = _sliding_totals(spark, folder)
    hit = totals.where((F.col("prior_cnt") < THRESHOLD) & (F.col("cnt") >= THRESHOLD))
    return hit.select(*C.KEYS, "prior_cnt", "cnt", "blacklisted_at")


def clicks_after_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Per newly blacklisted key, the valid clicks arriving from that moment on."""
    slots = _pair_slots(spark, folder)
    totals = C.fold_totals(C.slot_window_counts(slots), _priors(spark, folder), THRESHOLD)
    return C.clicks_after(totals.where(F.col("prior_cnt") < THRESHOLD), slots)


def blacklisted_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose total has reached the threshold."""
    totals = read_table(spark, folder, "ad_click_totals")
    return C.blacklisted(totals, THRESHOLD, "click_count").select(
        F.col("user_id").cast("bigint").alias("user_id"), "ad_id", F.col("click_count").cast("bigint").alias("cnt")
    )


def blacklisted_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with a blacklisted row: blacklisted ads, their clicks, and all stored ads."""
    totals = read_table(spark, folder, "ad_click_totals")
    hit = F.coalesce(F.col("click_count"), F.lit(0)) >= F.lit(THRESHOLD)
    agg = totals.groupBy(F.col("user_id").cast("bigint").alias("user_id")).agg(
        F.count(F.when(hit, F.lit(1))).alias("blacklisted_ads"),
        F.sum(F.when(hit, F.col("click_count").cast("bigint"))).alias("blacklisted_clicks"),
        F.count(F.lit(1)).alias("all_ads"),
    )
    return agg.where(F.col("blacklisted_ads") > 0)


def lookup_click_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid click with the stored total of its (user, ad), 0 when absent."""
    clicks = C.distinct_valid_clicks(_records(spark, folder), ("user_id", "ad_id"))
    joined = clicks.join(_priors(spark, folder), C.KEYS, "left")
    return joined.select(
        "topic_partition", "record_offset", *C.KEYS, F.coalesce(F.col("prior"), F.lit(0).cast("bigint")).alias("stored_cnt")
    )


def drop_blacklisted_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid clicks whose (user, ad) is not blacklisted in the stored totals."""
    clicks = C.distinct_valid_clicks(_records(spark, folder), ("event_ms", "city", "area", "user_id", "ad_id"))
    black = C.blacklisted(_priors(spark, folder), THRESHOLD, "prior").select(*C.KEYS)
    kept = clicks.join(black, C.KEYS, "left_anti")
    return kept.select("topic_partition", "record_offset", "event_ms", "city", "area", *C.KEYS)


def late_click_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid clicks arriving more than ten minutes after their event time."""
    clicks = C.distinct_valid_clicks(_records(spark, folder), ("arrival_ts", "event_ms", "user_id", "ad_id"))
    lag = F.try_subtract(F.unix_millis("arrival_ts"), F.col("event_ms"))
    late = clicks.withColumn("lag_ms", lag).where(F.col("lag_ms") > F.lit(LATE_LIMIT_MS))
    return late.select("topic_partition", "record_offset", *C.KEYS, "arrival_ts", "lag_ms")


def click_blacklist_event_time(
    spark: SparkSession, folder: str, lateness_ms: int = LATE_LIMIT_MS, late: Observation | None = None
) -> DataFrame:
    """Blacklist totals over sliding windows of event time, dropping records that arrive too late.

    The number of late records dropped is ``late.get["dropped"]`` once the result is computed; without ``late``,
    query listeners find it under the name ``late_clicks``.
    """
    clicks = C.distinct_valid_clicks(_records(spark, folder), ("arrival_ts", "event_ms", "user_id", "ad_id"))
    marked = C.mark_late(clicks, lateness_ms).observe(late or "late_clicks", F.count_if("late").alias("dropped"))
    windows = C.numeric_window_counts(marked.where(~F.col("late")), "event_ms", 10_000, 5_000)
    return C.fold_totals(windows, _priors(spark, folder), THRESHOLD).select(*C.KEYS, "cnt")


def encode_click_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record text of every decoded click, repeats included."""
    return encode_clicks(decode_clicks(_records(spark, folder)))


def publish_click_records(
    spark: SparkSession, folder: str, topic: str = "ad-clicks", log_dir: str | None = None, run_id: str = "clicks"
) -> DataFrame:
    """Re-encodes each distinct valid click and publishes it as a keyless record of ``topic``.

    ``log_dir`` holds a folder for each topic; without it, a new one is made in the shared scratch folder.
    Returns the records the topic holds afterwards. A retried run with
    the same ``run_id`` replaces its records instead of adding them again.
    """
    topic_dir = os.path.join(log_dir or scratch_dir(spark, "topics"), topic)
    clicks = C.distinct_valid_clicks(_records(spark, folder), ("event_ms", "city", "area", "user_id", "ad_id"))
    publish_to_log(encode_clicks(clicks, keep=()), topic_dir, run_id)
    return read_topic_log(spark, topic_dir)


def area_city_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid clicks per area, city and UTC event day, with distinct users and ads."""
    clicks = C.distinct_valid_clicks(_records(spark, folder), ("event_ms", "city", "area", "user_id", "ad_id"))
    days = F.expr("event_ms div 86400000 - if(event_ms % 86400000 < 0, 1, 0)")
    day = F.date_from_unix_date(days.try_cast("int"))
    pairs = clicks.groupBy("area", "city", day.alias("event_day"), "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return pairs.groupBy("area", "city", "event_day").agg(
        F.sum("clicks").alias("clicks"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ad_id").alias("ads"),
    )


def approx_distinct_users_per_ad(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per ad from mergeable HLL sketches (exact for small counts).

    Repeated records cannot change a distinct count, so no deduplication runs.
    """
    clicks = decode_clicks(_records(spark, folder), keep=())
    sketch = F.hll_sketch_agg(F.col("user_id").cast("bigint"), lg_k)
    return clicks.groupBy("ad_id").agg(F.hll_sketch_estimate(sketch).alias("users"))


# DuckDB: distinct valid clicks of ad_click_records, shared by the SQL below.
_VALID_CLICKS = """
WITH _rec AS (
  SELECT *, regexp_replace(record_value, ',+$', '') AS _t FROM ad_click_records),
_parts AS (
  SELECT *, CASE WHEN record_value <> '' AND _t = '' THEN []::VARCHAR[] ELSE string_split(_t, ',') END AS _f FROM _rec),
_dec AS (
  SELECT topic, topic_partition, record_offset, arrival_ts, record_key, record_value, len(_f) AS _nf,
         CASE WHEN regexp_full_match(_f[1], '[+-]?[0-9]+') THEN try_cast(_f[1] AS BIGINT) END AS event_ms,
         _f[2] AS city, _f[3] AS area,
         CASE WHEN regexp_full_match(_f[4], '[+-]?[0-9]+') THEN try_cast(_f[4] AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(_f[5], '[+-]?[0-9]+') THEN try_cast(_f[5] AS INTEGER) END AS ad_id
  FROM _parts),
_valid AS (
  SELECT * FROM _dec WHERE _nf >= 5 AND event_ms IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL),
clicks AS (
  SELECT DISTINCT topic, topic_partition, record_offset, arrival_ts, event_ms, city, area,
         user_id::BIGINT AS user_id, ad_id
  FROM _valid),
pri AS (
  SELECT user_id::BIGINT AS user_id, ad_id, coalesce(click_count, 0)::BIGINT AS prior FROM ad_click_totals)
"""

# DuckDB: sliding 10 s / 5 s window counts of arrival time, as epoch microseconds.
_SLIDING = """,
wc AS (
  SELECT user_id, ad_id, (epoch_us(arrival_ts) // 5000000 - d) * 5000000 AS ws, count(*) AS n
  FROM clicks, range(2) r(d) GROUP BY ALL),
w AS (SELECT user_id, ad_id, ws, ws + 10000000 AS we, n FROM wc)
"""

# DuckDB: the threshold fold over w and pri, per key (t) and per window (s).
_FOLD = """,
s AS (
  SELECT w.user_id, w.ad_id, we, n, coalesce(p.prior, 0) AS prior,
         coalesce(p.prior, 0) + sum(n) OVER (PARTITION BY w.user_id, w.ad_id ORDER BY we) AS run
  FROM w LEFT JOIN pri p ON w.user_id = p.user_id AND w.ad_id = p.ad_id),
k AS (
  SELECT user_id, ad_id, max(run) FILTER (WHERE run - n < 20) AS cnt,
         min(we) FILTER (WHERE run - n < 20 AND run >= 20) AS hit_we,
         max(we) FILTER (WHERE run - n < 20) AS last_we
  FROM s GROUP BY user_id, ad_id),
t AS (
  SELECT coalesce(k.user_id, p.user_id) AS user_id, coalesce(k.ad_id, p.ad_id) AS ad_id,
         coalesce(p.prior, 0)::BIGINT AS prior_cnt, coalesce(k.cnt, p.prior, 0)::BIGINT AS cnt, k.hit_we, k.last_we
  FROM k FULL JOIN pri p ON k.user_id = p.user_id AND k.ad_id = p.ad_id)
"""

DECODE_CLICK_RECORDS_SQL = _VALID_CLICKS + """
SELECT topic_partition, record_offset, arrival_ts, event_ms, city, area, user_id, ad_id FROM _valid
"""

CLICK_RECORD_QUARANTINE_SQL = _VALID_CLICKS + """
SELECT topic_partition, record_offset, record_value,
       CASE WHEN _nf < 5 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM _dec WHERE _nf < 5 OR event_ms IS NULL OR user_id IS NULL OR ad_id IS NULL
"""

DEDUP_CLICK_RECORDS_SQL = """
SELECT DISTINCT topic, topic_partition, record_offset, arrival_ts, record_key, record_value FROM ad_click_records
"""

INSPECT_CLICK_TOPIC_SQL = """
SELECT DISTINCT topic_partition, record_offset, record_key, record_value FROM ad_click_records
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, topic_partition, min(record_offset) AS min_offset, max(record_offset) AS max_offset,
       count(DISTINCT record_offset) AS records,
       max(record_offset) - min(record_offset) + 1 - count(DISTINCT record_offset) AS gaps,
       max(arrival_ts) AS last_arrival
FROM ad_click_records GROUP BY topic, topic_partition
"""

SLIDING_PAIR_COUNTS_SQL = _VALID_CLICKS + _SLIDING + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, user_id, ad_id, n::BIGINT AS cnt FROM w
"""

TUMBLING_PAIR_COUNTS_SQL = _VALID_CLICKS + """
SELECT make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000 + 5000000) AS window_end,
       user_id, ad_id, count(*)::BIGINT AS cnt
FROM clicks GROUP BY ALL
"""

PAIR_CLICK_COUNTS_SQL = _VALID_CLICKS + """
SELECT user_id, ad_id, count(*)::BIGINT AS cnt FROM clicks GROUP BY ALL
"""

CLICK_BLACKLIST_BATCH_SQL = _VALID_CLICKS + _SLIDING + _FOLD + """
SELECT user_id, ad_id, cnt FROM t
"""

CLICK_BLACKLIST_STREAM_SQL = _VALID_CLICKS + _SLIDING + _FOLD + """
SELECT user_id, ad_id, cnt, make_timestamp(last_we) AS last_window_end FROM t
"""

CLICK_BLACKLIST_TUMBLING_SQL = _VALID_CLICKS + """,
w AS (
  SELECT user_id, ad_id, (epoch_us(arrival_ts) // 10000000) * 10000000 + 10000000 AS we, count(*) AS n
  FROM clicks GROUP BY ALL)
""" + _FOLD + """
SELECT user_id, ad_id, cnt FROM t
"""

THRESHOLD_TOTALS_SQL = _VALID_CLICKS + _SLIDING + _FOLD + """
SELECT s.user_id, s.ad_id, make_timestamp(s.we) AS window_end, s.n::BIGINT AS n, (s.run - s.n < 20) AS applied,
       (CASE WHEN s.run - s.n < 20 THEN s.run ELSE t.cnt END)::BIGINT AS total_after
FROM s JOIN t ON s.user_id = t.user_id AND s.ad_id = t.ad_id
"""

NEWLY_BLACKLISTED_PAIRS_SQL = _VALID_CLICKS + _SLIDING + _FOLD + """
SELECT user_id, ad_id, prior_cnt, cnt, make_timestamp(hit_we) AS blacklisted_at FROM t
WHERE prior_cnt < 20 AND cnt >= 20
"""

CLICKS_AFTER_BLACKLIST_SQL = _VALID_CLICKS + _SLIDING + _FOLD + """
SELECT t.user_id, t.ad_id, make_timestamp(t.hit_we) AS blacklisted_at,
       count(c.record_offset) FILTER (WHERE epoch_us(c.arrival_ts) >= t.hit_we)::BIGINT AS ignored_clicks
FROM t LEFT JOIN clicks c ON c.user_id = t.user_id AND c.ad_id = t.ad_id
WHERE t.prior_cnt < 20 AND t.hit_we IS NOT NULL
GROUP BY t.user_id, t.ad_id, t.hit_we
"""

BLACKLISTED_PAIRS_SQL = """
SELECT user_id::BIGINT AS user_id, ad_id, click_count::BIGINT AS cnt FROM ad_click_totals
WHERE coalesce(click_count, 0) >= 20
"""

BLACKLISTED_USER_SUMMARY_SQL = """
SELECT user_id::BIGINT AS user_id,
       count(*) FILTER (WHERE coalesce(click_count, 0) >= 20) AS blacklisted_ads,
       sum(click_count) FILTER (WHERE coalesce(click_count, 0) >= 20)::BIGINT AS blacklisted_clicks,
       count(*) AS all_ads
FROM ad_click_totals GROUP BY 1
HAVING count(*) FILTER (WHERE coalesce(click_count, 0) >= 20) > 0
"""

LOOKUP_CLICK_TOTALS_SQL = _VALID_CLICKS + """
SELECT c.topic_partition, c.record_offset, c.user_id, c.ad_id, coalesce(p.prior, 0)::BIGINT AS stored_cnt
FROM clicks c LEFT JOIN pri p ON c.user_id = p.user_id AND c.ad_id = p.ad_id
"""

DROP_BLACKLISTED_CLICKS_SQL = _VALID_CLICKS + """
SELECT c.topic_partition, c.record_offset, c.event_ms, c.city, c.area, c.user_id, c.ad_id
FROM clicks c WHERE NOT EXISTS (
  SELECT 1 FROM pri p WHERE p.user_id = c.user_id AND p.ad_id = c.ad_id AND p.prior >= 20)
"""

LATE_CLICK_RECORDS_SQL = _VALID_CLICKS + """
SELECT topic_partition, record_offset, user_id, ad_id, arrival_ts,
       (epoch_ms(arrival_ts) - event_ms)::BIGINT AS lag_ms
FROM clicks WHERE epoch_ms(arrival_ts) - event_ms > 600000
"""

CLICK_BLACKLIST_EVENT_TIME_SQL = _VALID_CLICKS + """,
inst AS (SELECT arrival_ts, max(event_ms) AS m FROM clicks GROUP BY arrival_ts),
pre AS (SELECT arrival_ts, max(m) OVER (ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS em FROM inst),
kept AS (
  SELECT c.* FROM clicks c JOIN pre USING (arrival_ts)
  WHERE pre.em IS NULL OR NOT (c.event_ms < pre.em - 600000)),
wc AS (
  SELECT user_id, ad_id, event_ms - ((event_ms % 5000) + 5000) % 5000 - d * 5000 AS ws, count(*) AS n
  FROM kept, range(2) r(d) GROUP BY ALL),
w AS (SELECT user_id, ad_id, ws, ws + 10000 AS we, n FROM wc)
""" + _FOLD + """
SELECT user_id, ad_id, cnt FROM t
"""

ENCODE_CLICK_RECORDS_SQL = _VALID_CLICKS + """
SELECT topic_partition, record_offset,
       event_ms::VARCHAR || ',' || city || ',' || area || ',' || user_id::VARCHAR || ',' || ad_id::VARCHAR AS value
FROM _valid
"""

PUBLISH_CLICK_RECORDS_SQL = _VALID_CLICKS + """
SELECT NULL::VARCHAR AS record_key,
       event_ms::VARCHAR || ',' || city || ',' || area || ',' || user_id::VARCHAR || ',' || ad_id::VARCHAR AS record_value
FROM clicks
"""

AREA_CITY_DAILY_CLICKS_SQL = _VALID_CLICKS + """
SELECT area, city,
       (DATE '1970-01-01' + to_days(((event_ms - ((event_ms % 86400000) + 86400000) % 86400000) // 86400000)::INTEGER))::DATE AS event_day,
       count(*) AS clicks, count(DISTINCT user_id) AS users, count(DISTINCT ad_id) AS ads
FROM clicks GROUP BY ALL
"""


def topic_hourly_quality(spark: SparkSession, folder: str, late_ms: int = LATE_LIMIT_MS) -> DataFrame:
    """Per topic partition and arrival hour: records held, distinct records, redelivered
    copies, undecodable records and valid records arriving more than ``late_ms`` late.

    Records are first collapsed to one row per offset with their number of
    copies, so each later count is a plain partial aggregate.
    """
    from clicktally.operators.records import click_parts

    p = click_parts(F.col("record_value"))
    lag = F.try_subtract(F.unix_millis("arrival_ts"), p["event_ms"])
    per_record = _records(spark, folder).groupBy(*C.RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("arrival_ts").alias("arrival_ts"),
        F.first(~p["valid"]).alias("bad"),
        F.first(p["valid"] & (lag > F.lit(late_ms))).alias("late"),
    )
    # Hours since the epoch, whatever the session time zone.
    hour = F.timestamp_micros(F.expr("unix_micros(arrival_ts) - pmod(unix_micros(arrival_ts), 3600000000)")).alias("hour_start")
    agg = per_record.groupBy("topic", "topic_partition", hour).agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count(F.when(F.col("bad"), F.lit(1))).alias("undecodable"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late"),
    )
    return agg.select(
        "topic", "topic_partition", "hour_start", "records", "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("redelivered"), "undecodable", "late",
    )


TOPIC_HOURLY_QUALITY_SQL = _VALID_CLICKS + """,
per AS (
  SELECT d.topic, d.topic_partition, d.record_offset, count(*) AS copies, any_value(d.arrival_ts) AS arrival_ts,
         bool_or(v.record_offset IS NULL) AS bad,
         bool_or(v.record_offset IS NOT NULL AND epoch_ms(d.arrival_ts) - v.event_ms > 600000) AS late
  FROM _dec d LEFT JOIN (SELECT DISTINCT topic, topic_partition, record_offset, event_ms FROM _valid) v
    ON d.topic = v.topic AND d.topic_partition = v.topic_partition AND d.record_offset = v.record_offset
  GROUP BY d.topic, d.topic_partition, d.record_offset)
SELECT topic, topic_partition, date_trunc('hour', arrival_ts)::TIMESTAMP AS hour_start,
       sum(copies)::BIGINT AS records, count(*) AS distinct_records, (sum(copies) - count(*))::BIGINT AS redelivered,
       count(*) FILTER (WHERE bad) AS undecodable, count(*) FILTER (WHERE late) AS late
FROM per GROUP BY ALL
"""
