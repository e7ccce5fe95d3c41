"""Visits, earlier ads, medians, word weights and reach equal their DuckDB statements; odd times and values."""

from __future__ import annotations

import datetime
import itertools
import random
import statistics
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktally.operators import audiences, medians, visits
from clicktally.plans import behaviour as B
from clicktally.plans import sensors as S
from clicktally.plans import text as T
from tests.conftest import assert_same, duck

JOBS = [
    (B, "user_click_sessions", B.USER_CLICK_SESSIONS_SQL),
    (B, "previous_ad_clicks", B.PREVIOUS_AD_CLICKS_SQL),
    (B, "ad_daily_billable_clicks", B.AD_DAILY_BILLABLE_CLICKS_SQL),
    (B, "dedup_resent_clicks", B.DEDUP_RESENT_CLICKS_SQL),
    (B, "related_ads", B.RELATED_ADS_SQL),
    (B, "blacklist_by_area", B.BLACKLIST_BY_AREA_SQL),
    (S, "sensor_hourly_temperatures", S.SENSOR_HOURLY_TEMPERATURES_SQL),
    (S, "sensor_outliers", S.SENSOR_OUTLIERS_SQL),
    (T, "file_word_weights", T.FILE_WORD_WEIGHTS_SQL),
    (T, "word_collocations", T.WORD_COLLOCATIONS_SQL),
]


@pytest.mark.parametrize("mod,name,sql", JOBS, ids=[j[1] for j in JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, mod, name, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(getattr(mod, name)(spark, folder), folder, sql) > 0


def random_clicks(seed: int) -> list[tuple[int, int, int]]:
    """Few users and ads, times close to one another, far apart and at both ends of 64 bits."""
    rng = random.Random(seed)
    times = [0, 5, 7, 10, *(rng.randrange(-40, 40) * 600_000 for _ in range(30)), -(2**63), 2**63 - 1, 2**63 - 5]
    return [(rng.randrange(3), rng.choice([1, 1, 1, 2, 3]), rng.choice(times)) for _ in range(150)]


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_equal_a_loop_over_sorted_clicks(spark, seed):
    rows, want = random_clicks(seed), []
    for user in {u for u, _, _ in rows}:
        visit = []
        for ms, ad in sorted((ms, ad) for u, ad, ms in rows if u == user):
            if visit and ms - visit[-1][0] > visits.HALF_HOUR_MS:
                want.append((user, visit))
                visit = []
            visit.append((ms, ad))
        want.append((user, visit))
    got = visits.sessions(spark.createDataFrame(rows, "user_id long, ad_id int, event_ms long"))
    assert sorted(map(tuple, got.collect())) == sorted((u, v[0][0], v[-1][0], len(v), len({a for _, a in v})) for u, v in want)


@pytest.mark.parametrize("span", [10, visits.HOUR_MS])
def test_previous_ads_equal_a_search_of_all_clicks(spark, span):
    rows = random_clicks(3)
    want = []
    for user, ad, ms in rows:
        earlier = [(m, -a) for u, a, m in rows if u == user and a != ad and m < ms]
        want.append((user, ad, ms, -max(earlier)[1], max(earlier)[0]) if earlier else (user, ad, ms, None, None))
    got = visits.previous_on_other_ad(spark.createDataFrame(rows, "user_id long, ad_id int, event_ms long"), span)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_previous_ads_of_clicks_without_user_or_time_and_of_extreme_ads(spark):
    rows = [(1, -(2**31), 5), (1, 2**31 - 1, 5), (1, 4, 9), (None, 1, 3), (None, 2, 4), (1, 3, None)]
    got = visits.previous_on_other_ad(spark.createDataFrame(rows, "user_id long, ad_id int, event_ms long"))
    assert sorted(map(tuple, got.collect())) == [(1, -(2**31), 5, None, None), (1, 4, 9, -(2**31), 5), (1, 2**31 - 1, 5, None, None)]
    assert visits.previous_on_other_ad(got.where("false").select("user_id", "ad_id", "event_ms")).collect() == []


def final_plan(df) -> str:
    """The plan that ran, with the shuffles that were read again."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_previous_ads_decode_the_records_once(spark, small):
    assert final_plan(B.previous_ad_clicks(spark, small)).count("FileScan") == 1


def test_sessions_deal_out_the_clicks_once_and_skip_those_without_user_or_time(spark, small):
    plan = final_plan(B.user_click_sessions(spark, small))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    rows = [(1, 7, 5), (1, None, 6), (1, 8, 7), (None, 7, 5), (1, 7, None)]
    clicks = spark.createDataFrame(rows, "user_id long, ad_id int, event_ms long")
    assert [tuple(r) for r in visits.sessions(clicks).collect()] == [(1, 5, 7, 3, 2)]
    assert visits.sessions(clicks.where("false")).collect() == []


def test_medians_of_large_groups(spark):
    rng = random.Random(4)
    groups = {"even": [rng.gauss(0, 9) for _ in range(20_000)], "odd": [float(rng.randrange(5)) for _ in range(9_999)], "two": [1.0, 2.0], "one": [9999.0], "rising": [float(i) for i in range(5001)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", float("nan")), ("one", None), ("none", None)]
    got = medians.exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(7), ["k"], "v")
    assert {r.k: r["median"] for r in got.collect()} == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_reach_counts_every_subtotal(spark, small):
    got = {tuple(r)[:4]: (r.clicks, r.users) for r in B.ad_audience_reach(spark, small).collect()}
    rows = duck(small, f"SELECT ad_id, area, city, day::VARCHAR AS day, clicks, users FROM ({B.AD_AUDIENCE_REACH_SQL})").astype(object)
    rows = rows.where(rows.notna(), None).itertuples(index=False)
    want = {(r[0], r[1], r[2], r[3] and datetime.date.fromisoformat(r[3][:10])): (r[4], r[5]) for r in rows}
    assert got.keys() == want.keys()
    for key, (clicks, users) in want.items():
        assert got[key][0] == clicks and abs(got[key][1] - users) <= (0.05 * users if users >= 100 else 0)


def test_related_ads_ignore_repeats_and_rank_ties_by_ad(spark):
    reach = {1: {1, 2, 3, 4}, 2: {1, 2}, 3: {3, 4}, 4: {9}, 5: {1, 2, 3, 4}}
    clicks = spark.createDataFrame([(u, ad) for ad, users in reach.items() for u in users for _ in range(ad)], "user_id long, ad_id int")
    got = [tuple(r) for r in audiences.related_ads(clicks, 2).orderBy("ad_id", "rank").collect()]
    assert got == [(1, 1, 5, 4, 1.0), (1, 2, 2, 2, 0.5), (2, 1, 1, 2, 0.5), (2, 2, 5, 2, 0.5), (3, 1, 1, 2, 0.5), (3, 2, 5, 2, 0.5), (5, 1, 1, 4, 1.0), (5, 2, 2, 2, 0.5)]


def test_users_of_two_ads_equal_a_count_of_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    ads = [-(2**31), -7, -1, 0, 2**31 - 1, *range(1, 60)]
    reach = {user: rng.sample(ads, rng.randrange(1, len(ads))) for user in range(80)}
    want = Counter(pair for some in reach.values() for pair in itertools.combinations(sorted(some), 2))
    reached = spark.createDataFrame([(user, ad) for user, some in reach.items() for ad in some], "user_id long, ad_id int")
    assert {(r.ad_id, r.other): r.common_users for r in audiences.common_users(reached, 70).collect()} == want
    # The same with room for only a few pairs at a time.
    monkeypatch.setattr(audiences, "HELD_PAIRS", 40)
    lists = [sorted(some) for some in reach.values()]
    batch = pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.int32())) for x in (lists, lists)], ["own", "ads"])
    got = Counter()
    for rows in audiences._counted(iter([batch.slice(0, 30), batch.slice(30)])):
        for ad, other, users in zip(*(c.to_pylist() for c in rows.columns)):
            got[ad, other] += users
    assert got == want


def test_no_task_looks_for_earlier_ads_among_many_more_clicks_than_its_share(spark):
    clicks = spark.range(100_000).select((F.col("id") % 50).alias("user_id"), (F.col("id") % 7).cast("int").alias("ad_id"), (F.col("id") * 60_000).alias("event_ms"))
    found = visits.previous_on_other_ad(clicks, tasks=40)
    tasks = found.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert tasks[0] < 5000 and tasks[1] == 100_000
