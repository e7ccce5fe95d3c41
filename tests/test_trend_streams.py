"""Reports kept up to date by streams: the same however the stream is cut, restarted or delayed."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from clicktally.operators import switches
from clicktally.session import scratch_dir
from clicktally.streaming import trends as TR


@pytest.mark.parametrize("seed", [1, 2])
def test_fast_clicks_equal_a_comparison_of_all_pairs(spark, seed):
    """Times close to one another, exactly the limit apart and on both sides of an edge between blocks; some clicks are new."""
    rng, edge, limit = random.Random(seed), switches.SWITCH_US * switches.BLOCK_SPANS, switches.SWITCH_US
    times = [at + i * limit // 2 + rng.choice([-1, 0, 0, 1]) for at in (edge, 3 * edge, 5 * edge + edge // 2) for i in range(-6, 7)]
    rows = [(rng.randrange(4), rng.choice([1, 1, 1, 2, 3]), us, us // limit, rng.randrange(1, 4), rng.random() < 0.1) for us in rng.sample(times, 30) * 2]
    near = lambda a, b: a[0] == b[0] and abs(a[2] - b[2]) <= limit
    want, changed = {}, set()
    for row in rows:
        user, ad, _, span, n, _ = row
        fast, clicks = want.get((user, ad, span), (0, 0))
        want[user, ad, span] = fast + n * any(near(row, o) and o[1] != ad for o in rows), clicks + n
        if any(near(row, o) and o[5] for o in rows):
            changed.add((user, ad, span))
    clicks = switches.in_blocks(spark.createDataFrame(rows, "user_id long, ad_id int, us long, span long, n long, new boolean"))
    of = lambda found: {tuple(r)[:3]: (r.fast_clicks, r.clicks) for r in found.collect()}
    assert of(switches.fast_clicks(clicks)) == want
    assert of(switches.fast_clicks(clicks, F.col("new"))) == {k: want[k] for k in changed} and 0 < len(changed) < len(want)


def test_the_count_at_a_place_follows_ties(spark):
    pairs = spark.createDataFrame([(9,), (5,), (5,), (2,)], "clicks long")
    assert [TR._count_at(pairs, place) for place in range(1, 6)] == [9, 5, 5, 2, 0]


def test_a_micro_batch_works_only_on_the_spans_near_its_clicks(spark):
    out = scratch_dir(spark, "near-facts")
    for batch, span in enumerate((10, 500, 502)):
        rows = spark.createDataFrame([(1, span, 3)], "ad_id int, span long, clicks long")
        _, facts = TR._with_facts(rows, TR.MINUTE_US, 2, out, batch)
    assert sorted(r.span for r in facts.collect()) == [500, 502]


def test_hours_follow_running_sums_and_only_near_added_minutes(spark):
    minutes = {0: (2, 0), 1: (3, 1), 59: (4, 0), 60: (5, 0), 61: (6, 0), 119: (7, 0), 120: (8, 0), 121: (9, 0), 400: (1, 1)}
    rows = [(1, span, clicks, added) for span, (clicks, added) in minutes.items()]
    hours = TR._hours(spark.createDataFrame(rows, "ad_id int, span long, clicks long, added long"))
    total = lambda first, last: sum(clicks for span, (clicks, _) in minutes.items() if first <= span <= last)
    want = [(1, m, minutes[m][0], total(m - 59, m), total(m - 119, m - 60)) for m in minutes if any(added and s <= m < s + 120 for s, (_, added) in minutes.items())]
    assert sorted(map(tuple, hours.collect())) == want and [m for _, m, *_ in want] == [1, 59, 60, 61, 119, 120, 400]
    assert "Generate" not in hours._jdf.queryExecution().toString()
