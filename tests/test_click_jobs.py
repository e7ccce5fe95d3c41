"""The click jobs equal their DuckDB statements on the small, medium and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktally.plans import clicks as P
from tests.conftest import assert_same

JOBS = [
    ("decode_click_records", P.DECODE_CLICK_RECORDS_SQL),
    ("click_record_quarantine", P.CLICK_RECORD_QUARANTINE_SQL),
    ("dedup_click_records", P.DEDUP_CLICK_RECORDS_SQL),
    ("inspect_click_topic", P.INSPECT_CLICK_TOPIC_SQL),
    ("topic_offset_ranges", P.TOPIC_OFFSET_RANGES_SQL),
    ("sliding_pair_counts", P.SLIDING_PAIR_COUNTS_SQL),
    ("tumbling_pair_counts", P.TUMBLING_PAIR_COUNTS_SQL),
    ("pair_click_counts", P.PAIR_CLICK_COUNTS_SQL),
    ("click_blacklist_batch", P.CLICK_BLACKLIST_BATCH_SQL),
    ("click_blacklist_tumbling", P.CLICK_BLACKLIST_TUMBLING_SQL),
    ("threshold_totals", P.THRESHOLD_TOTALS_SQL),
    ("newly_blacklisted_pairs", P.NEWLY_BLACKLISTED_PAIRS_SQL),
    ("clicks_after_blacklist", P.CLICKS_AFTER_BLACKLIST_SQL),
    ("blacklisted_pairs", P.BLACKLISTED_PAIRS_SQL),
    ("blacklisted_user_summary", P.BLACKLISTED_USER_SUMMARY_SQL),
    ("lookup_click_totals", P.LOOKUP_CLICK_TOTALS_SQL),
    ("drop_blacklisted_clicks", P.DROP_BLACKLISTED_CLICKS_SQL),
    ("late_click_records", P.LATE_CLICK_RECORDS_SQL),
    ("click_blacklist_event_time", P.CLICK_BLACKLIST_EVENT_TIME_SQL),
    ("encode_click_records", P.ENCODE_CLICK_RECORDS_SQL),
    ("area_city_daily_clicks", P.AREA_CITY_DAILY_CLICKS_SQL),
    ("publish_click_records", P.PUBLISH_CLICK_RECORDS_SQL),
    ("topic_hourly_quality", P.TOPIC_HOURLY_QUALITY_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_results_do_not_depend_on_the_session_time_zone(spark, odd, zone):
    from clicktally.plans import people as PP

    jobs = [
        (P.topic_hourly_quality, P.TOPIC_HOURLY_QUALITY_SQL),
        (P.area_city_daily_clicks, P.AREA_CITY_DAILY_CLICKS_SQL),
        (PP.sensor_time_parsed, PP.SENSOR_TIME_PARSED_SQL),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        frames = [(job(spark, odd), sql) for job, sql in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for df, sql in frames:
        assert_same(df, odd, sql)


def test_no_task_deduplicates_many_more_records_than_its_share(spark, medium, monkeypatch):
    monkeypatch.setattr(P.C, "TASK_RECORDS", 500)
    clicks = P.C.distinct_valid_clicks(P._records(spark, medium))
    tasks = clicks.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert tasks[0] < 1000 < tasks[1]


def test_no_task_folds_many_more_pairs_than_its_share(spark, medium, monkeypatch):
    monkeypatch.setattr(P.C, "TASK_RECORDS", 500)
    windows = P.C.slot_window_counts(P._pair_slots(spark, medium))
    steps = P.C.fold_steps(windows, P._priors(spark, medium))
    tasks = steps.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert tasks[0] < 2500 < tasks[1] / 10


@pytest.mark.parametrize("job", [P.tumbling_pair_counts, P.sliding_pair_counts])
def test_no_task_counts_many_more_windows_than_its_share(spark, medium, monkeypatch, job):
    monkeypatch.setattr(P.C, "TASK_RECORDS", 500)
    tasks = job(spark, medium).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert tasks[0] < 2500 < tasks[1] / 10
