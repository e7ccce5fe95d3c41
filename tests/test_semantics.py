"""Edge cases of the shared semantics, on small rows built here."""

from __future__ import annotations

import datetime
import random
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.functions.text import space_tokens
from clicktally.operators import aggregates as A
from clicktally.operators import clicks as C
from clicktally.operators.records import click_quarantine, decode_clicks, decode_user_lines, encode_clicks, user_line_quarantine

RECORD = "topic_partition int, record_offset bigint, arrival_ts timestamp, record_value string"
T0 = datetime.datetime(2021, 6, 1)


def records(spark, values):
    return spark.createDataFrame([(0, i, T0, v) for i, v in enumerate(values)], RECORD)


@pytest.mark.parametrize(
    "line,tokens",
    [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]), ("", [""]), ("   ", []), ("a\tb", ["a\tb"])],
)
def test_space_tokens(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "line string").select(space_tokens("line").alias("t")).first().t
    assert got == tokens


# Made-up click records: well formed, and broken in the ways topic data gets broken.
DECODE_CASES = [
    ("1622476800000,北京,华北,1,2", (1622476800000, "北京", "华北", 1, 2)),
    ("1,a,b,1,2,extra", (1, "a", "b", 1, 2)),
    ("1,,,-1,+2", (1, "", "", -1, 2)),
    ("1,a,b,1,2,,,", (1, "a", "b", 1, 2)),
    ("-0009,A b,c,0,-2147483648", (-9, "A b", "c", 0, -2147483648)),
    ("1,a,b,1", "too_few_fields"),
    ("1,a,b,1,,", "too_few_fields"),
    ("", "too_few_fields"),
    (",,,,,", "too_few_fields"),
    ("1,a,b, 1,2", "bad_number"),
    ("1,a,b,2147483648,2", "bad_number"),
    ('1,"a,x",b,1,2', "bad_number"),
    ("1,a,b,1,2\r", "bad_number"),
    ("t1,a,b,1,2", "bad_number"),
    ("99999999999999999999,a,b,1,2", "bad_number"),
    ("1,a,b,1,,x", "bad_number"),
]


def test_decode_cases(spark):
    df = records(spark, [v for v, _ in DECODE_CASES])
    good = {r.record_offset: (r.event_ms, r.city, r.area, r.user_id, r.ad_id) for r in decode_clicks(df).collect()}
    bad = {r.record_offset: r.reason for r in click_quarantine(df).collect()}
    for i, (_, want) in enumerate(DECODE_CASES):
        if isinstance(want, tuple):
            assert good.get(i) == want and i not in bad, (i, good.get(i), bad.get(i))
        else:
            assert bad.get(i) == want and i not in good, (i, good.get(i), bad.get(i))


def test_decode_failfast(spark):
    ok = records(spark, ["1,a,b,1,2"])
    assert decode_clicks(ok, mode="failfast").count() == 1
    with pytest.raises(PySparkException):
        decode_clicks(records(spark, ["1,a,b,1,2", "1,a,b"]), mode="failfast").collect()


def test_encode_rejects_nulls(spark):
    rows = spark.createDataFrame([(0, 1, 5, None, "x", 1, 2)], "topic_partition int, record_offset bigint, event_ms bigint, city string, area string, user_id int, ad_id int")
    with pytest.raises(PySparkException):
        encode_clicks(rows).collect()
    assert encode_clicks(rows, mode="drop").count() == 0


def test_encode_decode_round_trip(spark):
    rng = random.Random(7)
    alphabet = "abcXYZ é北京 -_\t"
    rows = []
    for i in range(500):
        city = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
        area = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
        rows.append((0, i, rng.randint(-(2**63), 2**63 - 1), city, area, rng.randint(-(2**31), 2**31 - 1), rng.randint(-(2**31), 2**31 - 1)))
    schema = "topic_partition int, record_offset bigint, event_ms bigint, city string, area string, user_id int, ad_id int"
    clicks = spark.createDataFrame(rows, schema)
    text = encode_clicks(clicks).select("topic_partition", "record_offset", F.lit(T0).alias("arrival_ts"), F.col("value").alias("record_value"))
    back = decode_clicks(text, keep=("record_offset",)).collect()
    assert sorted(tuple(r) for r in back) == sorted((r[1],) + r[2:] for r in rows)


# Made-up user lines.
LINE_CASES = [("ann 30", ("ann", "30")), ("bo x", ("bo", "x")), ("cy 4 extra", ("cy", "4")), ("di  5", ("di", "")),
              ("ed", 1), ("ed ", 1), ("", 1), ("   ", 0), ("a\tb", 1), (" x", ("", "x"))]


def test_user_lines(spark):
    df = spark.createDataFrame([(T0, l) for l, _ in LINE_CASES], "arrival_ts timestamp, line string")
    good = sorted((r.name, r.age) for r in decode_user_lines(df).collect())
    bad = sorted((r.line, r.tokens) for r in user_line_quarantine(df).collect())
    assert good == sorted(w for _, w in LINE_CASES if isinstance(w, tuple))
    assert bad == sorted((l, w) for l, w in LINE_CASES if not isinstance(w, tuple))
    with pytest.raises(PySparkException):
        decode_user_lines(df, mode="failfast").collect()


WINDOWS = "user_id bigint, ad_id int, window_end bigint, cnt bigint"
PRIORS = "user_id bigint, ad_id int, prior bigint"


def _windows(spark, per_key):
    rows = [(u, a, t, n) for (u, a), ns in per_key.items() for t, n in enumerate(ns) if n > 0]
    return spark.createDataFrame(rows, WINDOWS)


def test_fold_trace_example(spark):
    """Window counts of a two-batch sliding window, and of tumbling batches, with a threshold of 20."""
    priors = spark.createDataFrame([(3, 3, 3), (4, 4, 20)], PRIORS)
    sliding = {(1, 1): [3, 7, 9, 6, 1], (1, 2): [1, 1, 0, 0, 0], (2, 1): [10, 10, 0, 1, 1], (3, 3): [0, 0, 0, 2, 2], (4, 4): [5, 5, 0, 0, 0]}
    tumbling = {(1, 1): [3, 4, 5, 1], (1, 2): [1, 0, 0, 0], (2, 1): [10, 0, 0, 1], (3, 3): [0, 0, 0, 2], (4, 4): [5, 0, 0, 0]}
    got = {(r.user_id, r.ad_id): r.cnt for r in C.fold_totals(_windows(spark, sliding), priors, 20).collect()}
    assert got == {(1, 1): 25, (1, 2): 2, (2, 1): 20, (3, 3): 7, (4, 4): 20}
    got = {(r.user_id, r.ad_id): r.cnt for r in C.fold_totals(_windows(spark, tumbling), priors, 20).collect()}
    assert got == {(1, 1): 13, (1, 2): 1, (2, 1): 11, (3, 3): 5, (4, 4): 20}
    trace = {(r.user_id, r.ad_id, r.window_end): (r.applied, r.total_after) for r in C.fold_trace(_windows(spark, sliding), priors, 20).collect()}
    assert [trace[(1, 1, t)] for t in range(5)] == [(True, 3), (True, 10), (True, 19), (True, 25), (False, 25)]
    assert [trace[(4, 4, t)] for t in range(2)] == [(False, 20), (False, 20)]


def _sequential(prior, ns, threshold):
    total, last = prior, None
    for t, n in enumerate(ns):
        if n > 0 and total < threshold:
            total += n
            last = t
    return total, last


@pytest.mark.parametrize("threshold", [1, 5, 20, 60])
def test_fold_equals_sequential(spark, threshold):
    rng = random.Random(threshold)
    per_key, priors = {}, []
    for k in range(300):
        key = (k % 17, k)
        per_key[key] = [rng.choice([0, 0, 1, 1, 2, 3, 9]) for _ in range(rng.randint(0, 40))]
        p = rng.choice([None, 0, 1, threshold - 1, threshold, threshold + 4, -3])
        if p is not None or rng.random() < 0.5:
            priors.append((key[0], key[1], p))
    prior_df = C.prior_totals(spark.createDataFrame(priors, "user_id bigint, ad_id int, click_count bigint"))
    got = {(r.user_id, r.ad_id): (r.cnt, r.last_window_end) for r in C.fold_totals(_windows(spark, per_key), prior_df, threshold).collect()}
    stored = {(u, a): (p or 0) for u, a, p in priors}
    keys = set(stored) | {k for k, ns in per_key.items() if any(ns)}
    want = {k: _sequential(stored.get(k, 0), per_key.get(k, []), threshold) for k in keys}
    assert got == want


def test_mean_routes(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", 2)], "name string, age bigint")
    empty = spark.createDataFrame([], "name string, age bigint")
    A.register_sql_mean(spark, "my_avg_test")
    for data, want in [(df, 1.5), (empty, None)]:
        data.createOrReplaceTempView("mean_input")
        assert spark.sql("SELECT (SELECT my_avg_test(age) FROM mean_input) AS m").first().m == want
        two_phase = "SELECT (SELECT my_avg_test_merge(total, cnt) FROM my_avg_test_partial(TABLE(SELECT age FROM mean_input))) AS m"
        assert spark.sql(two_phase).first().m == want
        assert A.typed_mean(data, "age", "m").collect() == [(want,)]
        _, _, mean = A.mean_columns("age")
        assert data.agg(mean.alias("m")).first().m == want
    big = spark.createDataFrame([(str(i), 2**62) for i in range(8)], "name string, age bigint").repartition(3)
    assert A.typed_mean(big, "age", "m").first().m == float(2**62)


def test_mean_buffer_is_exact():
    import pandas as pd

    buf = A.MeanAggregator.reduce(A.MeanAggregator.zero(), pd.Series([2**62, 2**62, 2**62, -5, None]))
    assert (buf.total, buf.cnt) == (3 * 2**62 - 5, 4)


def test_console_sink_prints_batches(spark):
    from clicktally.streaming.lines import start_console

    # The rate source never ends, so the query runs for a few seconds and is stopped.
    q = start_console(spark.readStream.format("rate").option("rowsPerSecond", 5).load(), rows=3, trigger="1 second")
    try:
        q.awaitTermination(6)
        progress = q.recentProgress
    finally:
        q.stop()
    assert q.exception() is None
    assert any(p["numInputRows"] > 0 for p in progress)


def test_scale_settings():
    from clicktally.session import scale_settings

    small = scale_settings(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    huge = scale_settings(100 << 40)
    assert huge["spark.sql.shuffle.partitions"] == "100000"
    assert int(scale_settings(1 << 40)["spark.sql.shuffle.partitions"]) == 4096


def _decode_by_the_rule(value):
    """The click decoding rule written out plainly: split on every comma, drop trailing empty fields."""
    import re

    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 5:
        return "too_few_fields"

    def num(s, bits):
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        v = int(s)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    e, u, a = num(fields[0], 64), num(fields[3], 32), num(fields[4], 32)
    if e is None or u is None or a is None:
        return "bad_number"
    return (e, fields[1], fields[2], u, a)


def test_decode_matches_the_rule_on_random_values(spark):
    rng = random.Random(11)
    pieces = ["", "0", "7", "-3", "+12", "2147483647", "2147483648", "-2147483649", "99999999999999999999",
              "9223372036854775807", "9223372036854775808", " 1", "1 ", "a", "x y", "\r", "1\r", "\t", '"', "é", "北京"]
    values = []
    for _ in range(3000):
        values.append(",".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) + rng.choice(["", "", ",", ",,", "\r"]))
    df = records(spark, values)
    good = {r.record_offset: (r.event_ms, r.city, r.area, r.user_id, r.ad_id) for r in decode_clicks(df).collect()}
    bad = {r.record_offset: r.reason for r in click_quarantine(df).collect()}
    for i, v in enumerate(values):
        want = _decode_by_the_rule(v)
        got = good.get(i, bad.get(i))
        assert got == want, (v, got, want)
        assert (i in good) != (i in bad)


def test_tokens_match_the_rule_on_random_lines(spark):
    rng = random.Random(5)
    pieces = ["a", "B", " ", "  ", "\t", "é", "é", "ﬁ", ",", "😀", ""]
    lines = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 9))) for _ in range(2000)]

    def rule(line):
        if line == "":
            return [""]
        kept = line.rstrip(" ")
        return [] if kept == "" else kept.split(" ")

    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", space_tokens("line").alias("t")).collect()}
    assert all(got[i] == rule(l) for i, l in enumerate(lines))
