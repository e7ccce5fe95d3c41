"""Text, people and sensor jobs equal their DuckDB statements; estimates stay within their error."""

from __future__ import annotations

import pytest

from clicktally.plans import people as PP
from clicktally.plans import text as TX
from tests.conftest import assert_same, duck

JOBS = [
    (TX, "word_count", TX.WORD_COUNT_SQL),
    (TX, "line_tokens", TX.LINE_TOKENS_SQL),
    (TX, "top_words", TX.TOP_WORDS_SQL),
    (TX, "word_lengths_by_line", TX.WORD_LENGTHS_BY_LINE_SQL),
    (PP, "global_average_age", PP.GLOBAL_AVERAGE_AGE_SQL),
    (PP, "people_average_udaf", PP.PEOPLE_AVERAGE_SQL),
    (PP, "people_average_typed", PP.PEOPLE_AVERAGE_SQL),
    (PP, "grouped_average_by_name", PP.GROUPED_AVERAGE_BY_NAME_SQL),
    (PP, "rows_as_text", PP.ROWS_AS_TEXT_SQL),
    (PP, "name_columns_positional", PP.NAME_COLUMNS_POSITIONAL_SQL),
    (PP, "rename_columns", PP.RENAME_COLUMNS_SQL),
    (PP, "bind_person_schema", PP.BIND_PERSON_SCHEMA_SQL),
    (PP, "person_view_select", PP.PERSON_VIEW_SELECT_SQL),
    (PP, "sql_age_plus_one", PP.SQL_AGE_PLUS_ONE_SQL),
    (PP, "column_age_plus_one", PP.COLUMN_AGE_PLUS_ONE_SQL),
    (PP, "decode_user_lines", PP.DECODE_USER_LINES_SQL),
    (PP, "user_line_quarantine", PP.USER_LINE_QUARANTINE_SQL),
    (PP, "sensor_average_by_name", PP.SENSOR_AVERAGE_BY_NAME_SQL),
    (PP, "sensor_time_parsed", PP.SENSOR_TIME_PARSED_SQL),
]


@pytest.mark.parametrize("mod,name,sql", JOBS, ids=[j[1] for j in JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, mod, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(mod, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_approx_distinct_words_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.source_file: r.words for r in TX.approx_distinct_words(spark, folder).collect()}
    exact = duck(folder, TX.EXACT_DISTINCT_WORDS_SQL)
    want = {(None if not isinstance(f, str) else f): int(w) for f, w in zip(exact.source_file, exact.words)}
    assert set(got) == set(want)
    for f, w in want.items():
        if w < 100:
            assert got[f] == w, (f, got[f], w)
        else:
            assert abs(got[f] - w) <= 0.05 * w, (f, got[f], w)


def test_preview_rows_are_input_rows(spark, small):
    people = spark.read.parquet(f"{small}/people.parquet")
    got = PP.preview_rows(spark, small).collect()
    assert len(got) == min(20, people.count())
    from collections import Counter

    have = Counter(tuple(r) for r in people.collect())
    for row, k in Counter(tuple(r) for r in got).items():
        assert have[row] >= k
