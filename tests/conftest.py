"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from clicktally.session import local_session

TABLES = [
    "ad_click_records",
    "ad_click_totals",
    "ad_click_resends",
    "sensor_readings",
    "user_lines",
    "corpus_lines",
    "person_json_lines",
    "user_csv_lines",
    "people",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="clicktally-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clicktally-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool) and v > 10**17:
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], date_cols: frozenset = frozenset()) -> list[tuple]:
    pdf = pdf[columns].copy()
    for c in date_cols:
        pdf[c] = [None if pd.isna(x) else pd.Timestamp(x).date().isoformat() for x in pdf[c]]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, folder: str, sql: str) -> int:
    """The Spark result equals the DuckDB result as a multiset of rows; returns the row count."""
    columns = spark_df.columns
    dates = frozenset(f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date")
    got = rows_of(spark_df.toPandas(), columns, dates)
    want_df = duck(folder, sql)
    assert list(want_df.columns) == columns, (list(want_df.columns), columns)
    want = rows_of(want_df, columns, dates)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
    return len(got)
