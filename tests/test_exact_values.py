"""Means, distinct counts and days on values that floats and sketches get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation

from clicktally.operators.aggregates import typed_mean
from clicktally.operators.words import approx_distinct_tokens
from clicktally.plans import clicks, people

AGES = [2**62 + 1, -(2**62), None]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(str(i), a) for i, a in enumerate(AGES)], "name string, age long").write.parquet(f"{tmp_path}/people.parquet")
    rows = [("t", 0, i, f"{ms},c,a,1,2") for i, ms in enumerate([-(2**63), 2**63 - 1, -1, 0])]
    records = spark.createDataFrame(rows, "topic string, topic_partition int, record_offset long, record_value string")
    records.selectExpr("*", "timestamp'2021-06-01 00:00:00' arrival_ts", "cast(null as string) record_key").write.parquet(f"{tmp_path}/ad_click_records.parquet")
    return str(tmp_path)


def test_means_are_exact_on_large_ages(spark, folder):
    for job in (people.global_average_age, people.people_average_udaf, people.people_average_typed):
        assert job(spark, folder).first()[0] == 0.5
    assert typed_mean(spark.createDataFrame([(None,)], "age long"), "age").first()[0] is None


def test_one_more_than_the_largest_age(spark, tmp_path):
    spark.createDataFrame([("a", 2**63 - 1), ("b", 1)], "name string, age long").write.parquet(f"{tmp_path}/people.parquet")
    for job in (people.sql_age_plus_one, people.column_age_plus_one):
        assert {tuple(r) for r in job(spark, str(tmp_path)).collect()} == {("a", None), ("b", 2)}


def test_the_empty_token_counts_as_a_word(spark):
    lines = spark.createDataFrame([("f", "a  b"), ("g", "")], "file string, line string")
    assert {tuple(r) for r in approx_distinct_tokens(lines, "file").collect()} == {("f", 3), ("g", 1), (None, 3)}


def test_days_of_extreme_event_times(spark, folder):
    rows = clicks.area_city_daily_clicks(spark, folder).collect()
    assert sum(r.clicks for r in rows) == 4
    assert {"1969-12-31", "1970-01-01"} <= {str(r.event_day) for r in rows if r.event_day and r.event_day.year in (1969, 1970)}


def test_windows_of_extreme_event_times(spark, folder):
    spark.createDataFrame([(1, 2, 3)], "user_id int, ad_id int, click_count int").write.parquet(f"{folder}/ad_click_totals.parquet")
    late = Observation("late")
    rows = clicks.click_blacklist_event_time(spark, folder, late=late).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3 + 2 * 4)]  # each click is in two windows
    assert late.get["dropped"] == 0


def test_clicks_are_deduplicated_without_sorting(spark, folder):
    spark.createDataFrame([(1, 2, 3)], "user_id int, ad_id int, click_count int").write.mode("overwrite").parquet(f"{folder}/ad_click_totals.parquet")
    for job in (clicks.dedup_click_records, clicks.inspect_click_topic, clicks.drop_blacklisted_clicks, clicks.area_city_daily_clicks):
        assert "SortAggregate" not in job(spark, folder)._jdf.queryExecution().toString()
