"""Batch jobs on how users move between ads, over the click table ``ad_click_records`` of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import clicks as C
from clicktally.operators import audiences, visits
from clicktally.operators.records import decode_clicks
from clicktally.plans.clicks import _FOLD, _SLIDING, _VALID_CLICKS, _pair_slots
from clicktally.sources.tables import read_table

#: Size of the sketches of distinct users: about 0.8 % error, and exact up to 16,384 users.
SKETCH_LG_K = 14


def _clicks(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return C.distinct_valid_clicks(read_table(spark, folder, "ad_click_records"), columns)


def user_click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits, separated by more than half an hour without a click."""
    tasks = C.task_count(read_table(spark, folder, "ad_click_records"))
    found = visits.sessions(_clicks(spark, folder, "event_ms", "user_id", "ad_id"), tasks=tasks)
    return found.select("user_id", "start_ms", "end_ms", "clicks", "ads")


def previous_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid click with the same user's latest earlier click on another ad."""
    tasks = C.task_count(read_table(spark, folder, "ad_click_records"))
    return visits.previous_on_other_ad(_clicks(spark, folder, "user_id", "ad_id", "event_ms"), tasks=tasks)


def ad_audience_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and estimated distinct users by ad, area, city and day, and for every choice of fewer of these; a column left out is null.

    Clicks are reduced to one sketch for each finest group; all totals merge those sketches, so users are never counted again.
    """
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(arrival_ts) / 86400000000D) as int))")
    keys = ["ad_id", "area", "city", "day"]
    clicks = _clicks(spark, folder, "arrival_ts", "ad_id", "area", "city", "user_id").withColumn("day", day)
    finest = clicks.groupBy(*keys).agg(F.count("*").alias("clicks"), F.theta_sketch_agg("user_id", SKETCH_LG_K).alias("sketch"))
    users = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_LG_K))
    return finest.cube(*keys).agg(F.sum("clicks").alias("clicks"), users.cast("long").alias("users"))


def ad_daily_billable_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and UTC day: clicks that can be billed, clicks blocked because their (user, ad) was blacklisted when they came, and users with billable clicks."""
    slots = _pair_slots(spark, folder)
    priors = C.prior_totals(read_table(spark, folder, "ad_click_totals"))
    totals = C.fold_totals(C.slot_window_counts(slots), priors).select(*C.KEYS, "prior_cnt", "blacklisted_at")
    # A pair is blacklisted at the end of a window, which is the start of a slot.
    blocked = (F.col("prior_cnt") >= C.THRESHOLD) | F.coalesce(F.col("slot_start") >= F.col("blacklisted_at"), F.lit(False))
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(slot_start) / 86400000000D) as int))").alias("day")
    marked = slots.join(totals, C.KEYS).select("ad_id", day, "user_id", "cnt", blocked.alias("blocked"))
    clicks = lambda which: F.sum(F.when(which, F.col("cnt")).otherwise(0))
    per_user = marked.groupBy("ad_id", "day", "user_id").agg(clicks(~F.col("blocked")).alias("billable"), clicks(F.col("blocked")).alias("blocked"))
    return per_user.groupBy("ad_id", "day").agg(
        F.sum("billable").alias("billable_clicks"), F.sum("blocked").alias("blocked_clicks"), F.count_if(F.col("billable") > 0).alias("billable_users")
    )


def related_ads(spark: SparkSession, folder: str) -> DataFrame:
    """For each ad the ten others whose users overlap most with its own, to recommend ads and plan campaigns."""
    tasks = C.task_count(read_table(spark, folder, "ad_click_records"))
    return audiences.related_ads(_clicks(spark, folder, "user_id", "ad_id"), tasks=tasks)


def blacklist_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and UTC day, how many (user, ad) pairs were newly blacklisted, to see where repeated clicks concentrate.

    A pair counts where its last click before that moment came from, within the window that took its total to the threshold.
    """
    clicks = _clicks(spark, folder, "arrival_ts", "user_id", "ad_id", "area")
    priors = C.prior_totals(read_table(spark, folder, "ad_click_totals"))
    totals = C.fold_totals(C.slot_window_counts(_pair_slots(spark, folder)), priors).where((F.col("prior_cnt") < C.THRESHOLD) & F.col("blacklisted_at").isNotNull())
    seconds = F.col("blacklisted_at") - F.expr("INTERVAL 10 SECONDS")
    last = clicks.join(totals.select(*C.KEYS, "blacklisted_at"), C.KEYS).where((F.col("arrival_ts") >= seconds) & (F.col("arrival_ts") < F.col("blacklisted_at")))
    pairs = last.groupBy(*C.KEYS, "blacklisted_at").agg(F.max(F.struct("arrival_ts", "topic_partition", "record_offset", "area")).alias("last"))
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(blacklisted_at) / 86400000000D) as int))").alias("day")
    return pairs.groupBy("last.area", day).agg(F.count("*").alias("pairs"))


def dedup_resent_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each click of a topic whose producer sends again once, with its first record and how many records carried it."""
    records = decode_clicks(read_table(spark, folder, "ad_click_resends"), keep=(*C.RECORD_KEY, "arrival_ts", "record_value"))
    records = records.select(*C.RECORD_KEY, "arrival_ts", "record_value").distinct()
    first = F.min(F.struct("arrival_ts", "topic_partition", "record_offset")).alias("first")
    sent = records.groupBy("topic", "record_value").agg(first, F.count("*").alias("sends"))
    partition = F.col("first.topic_partition").cast("long").alias("topic_partition")
    return sent.select("topic", partition, "first.record_offset", "first.arrival_ts", "record_value", "sends")


USER_CLICK_SESSIONS_SQL = _VALID_CLICKS + """,
marked AS (
  SELECT *, CASE WHEN event_ms::HUGEINT - lag(event_ms) OVER u <= 1800000 THEN 0 ELSE 1 END AS starts
  FROM clicks WINDOW u AS (PARTITION BY user_id ORDER BY event_ms, topic, topic_partition, record_offset)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ms, topic, topic_partition, record_offset) AS visit FROM marked)
SELECT user_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS clicks, count(DISTINCT ad_id) AS ads
FROM numbered GROUP BY user_id, visit
"""

PREVIOUS_AD_CLICKS_SQL = _VALID_CLICKS + """,
p AS (SELECT DISTINCT user_id, ad_id, event_ms FROM clicks),
b AS (
  SELECT a.user_id, a.ad_id, a.event_ms, max({'ms': o.event_ms, 'ad': -o.ad_id::BIGINT}) AS prev
  FROM p a JOIN p o ON a.user_id = o.user_id AND a.ad_id <> o.ad_id AND o.event_ms < a.event_ms GROUP BY ALL)
SELECT topic, topic_partition, record_offset, user_id, ad_id, event_ms, (-prev.ad)::INTEGER AS prev_ad_id, prev.ms AS prev_event_ms
FROM clicks LEFT JOIN b USING (user_id, ad_id, event_ms)
"""

# DuckDB: exact distinct users, which the estimates approximate.
AD_AUDIENCE_REACH_SQL = _VALID_CLICKS + """
SELECT ad_id, area, city, arrival_ts::DATE AS day, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM clicks GROUP BY CUBE (ad_id, area, city, arrival_ts::DATE)
HAVING count(*) > 0
"""

# DuckDB: what the streams over the click topic leave behind.
AD_HOURLY_TREND_SQL = _VALID_CLICKS + """,
m AS (SELECT ad_id, date_trunc('minute', arrival_ts) AS minute, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT ad_id, minute, clicks,
  (sum(clicks) OVER (PARTITION BY ad_id ORDER BY minute RANGE BETWEEN INTERVAL 59 MINUTE PRECEDING AND CURRENT ROW))::BIGINT AS last_hour,
  coalesce(sum(clicks) OVER (PARTITION BY ad_id ORDER BY minute RANGE BETWEEN INTERVAL 119 MINUTE PRECEDING AND INTERVAL 60 MINUTE PRECEDING), 0)::BIGINT AS hour_before
FROM m
"""

FAST_AD_SWITCHES_SQL = _VALID_CLICKS + """,
w AS (
  SELECT user_id, ad_id, min(ad_id) OVER near <> ad_id OR max(ad_id) OVER near <> ad_id AS fast FROM clicks
  WINDOW near AS (PARTITION BY user_id ORDER BY arrival_ts RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND INTERVAL 10 SECOND FOLLOWING))
SELECT user_id, ad_id, count(*) FILTER (WHERE fast) AS fast_clicks, count(*) AS clicks FROM w GROUP BY ALL HAVING count(*) FILTER (WHERE fast) > 0
"""

AD_DAILY_BILLABLE_CLICKS_SQL = _VALID_CLICKS + _SLIDING + _FOLD + """,
b AS (
  SELECT c.ad_id, c.arrival_ts::DATE AS day, c.user_id, t.prior_cnt >= 20 OR coalesce(epoch_us(c.arrival_ts) >= t.hit_we, false) AS blocked
  FROM clicks c JOIN t ON c.user_id = t.user_id AND c.ad_id = t.ad_id)
SELECT ad_id, day, count(*) FILTER (WHERE NOT blocked) AS billable_clicks, count(*) FILTER (WHERE blocked) AS blocked_clicks,
  count(DISTINCT user_id) FILTER (WHERE NOT blocked) AS billable_users FROM b GROUP BY ad_id, day
"""

DEDUP_RESENT_CLICKS_SQL = _VALID_CLICKS.replace("record_key, ", "").replace("FROM ad_click_records", "FROM ad_click_resends") + """,
r AS (SELECT DISTINCT topic, topic_partition, record_offset, arrival_ts, record_value FROM _valid),
n AS (SELECT *, row_number() OVER s AS place, count(*) OVER (PARTITION BY topic, record_value) AS sends FROM r
      WINDOW s AS (PARTITION BY topic, record_value ORDER BY arrival_ts, topic_partition, record_offset))
SELECT topic, topic_partition::BIGINT AS topic_partition, record_offset, arrival_ts, record_value, sends FROM n WHERE place = 1
"""

RELATED_ADS_SQL = _VALID_CLICKS + """,
r AS (SELECT DISTINCT user_id, ad_id FROM clicks),
n AS (SELECT ad_id, count(*) AS users FROM r GROUP BY ad_id),
c AS (SELECT a.ad_id, b.ad_id AS related_ad_id, count(*) AS common_users FROM r a JOIN r b ON a.user_id = b.user_id AND a.ad_id <> b.ad_id GROUP BY ALL),
s AS (SELECT c.*, common_users / (n.users + o.users - common_users) AS similarity FROM c JOIN n USING (ad_id) JOIN n o ON o.ad_id = c.related_ad_id)
SELECT ad_id, (row_number() OVER best)::INTEGER AS rank, related_ad_id, common_users, similarity FROM s
WINDOW best AS (PARTITION BY ad_id ORDER BY similarity DESC, related_ad_id) QUALIFY rank <= 10
"""

BLACKLIST_BY_AREA_SQL = _VALID_CLICKS + _SLIDING + _FOLD + """,
h AS (
  SELECT c.area, t.hit_we, row_number() OVER (PARTITION BY t.user_id, t.ad_id ORDER BY c.arrival_ts DESC, c.topic_partition DESC, c.record_offset DESC) AS place
  FROM t JOIN clicks c ON c.user_id = t.user_id AND c.ad_id = t.ad_id AND epoch_us(c.arrival_ts) >= t.hit_we - 10000000 AND epoch_us(c.arrival_ts) < t.hit_we
  WHERE t.prior_cnt < 20)
SELECT area, make_timestamp(hit_we)::DATE AS day, count(*) AS pairs FROM h WHERE place = 1 GROUP BY ALL
"""
