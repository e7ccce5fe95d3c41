"""Batch jobs over the typed ``people`` table and the ``user_lines`` table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.operators import aggregates as A
from clicktally.operators import tables as TB
from clicktally.operators.records import decode_user_lines as _decode_user_lines
from clicktally.operators.records import user_line_quarantine as _user_line_quarantine
from clicktally.session import scratch_dir
from clicktally.sources.tables import read_table

PERSON = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.LongType())])
VIEW = "person"


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def global_average_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null ages, one row even for an empty table."""
    return _people(spark, folder).agg(A.mean_columns("age")[2].alias("avg_age"))


def people_average_udaf(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age through the aggregator registered for SQL as ``my_avg``.

    The table-wide form reduces each Arrow batch to a buffer where the data
    lies. Spark sums the buffers, and a Python worker finishes the one that is left. A scalar subquery gives one row also for an empty table.
    """
    _people(spark, folder).createOrReplaceTempView(VIEW)
    A.register_sql_mean(spark, "my_avg")
    return spark.sql(
        f"SELECT (SELECT my_avg_merge(total, cnt) FROM (SELECT coalesce(sum(total), 0) AS total, coalesce(sum(cnt), 0) AS cnt "
        f"FROM my_avg_partial(TABLE(SELECT age FROM {VIEW})))) AS avg_age"
    )


def people_average_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age through the aggregator's zero, reduce, merge and finish."""
    return A.typed_mean(_people(spark, folder), "age", "avg_age")


def grouped_average_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact name, the number of non-null ages and their mean."""
    _, cnt, mean = A.mean_columns("age")
    return _people(spark, folder).groupBy("name").agg(cnt.alias("ages"), mean.alias("avg_age"))


def rows_as_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each person row as ``[name,age]`` text, written to a new text folder and read back; a name with a line end inside spans several lines."""
    out_dir = out_dir or scratch_dir(spark, "rows-as-text")
    TB.rows_as_text(_people(spark, folder)).write.text(out_dir)
    return spark.read.option("lineSep", "\n").text(out_dir).withColumnRenamed("value", "line")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twenty people rows."""
    return TB.preview(_people(spark, folder), 20)


def name_columns_positional(spark: SparkSession, folder: str) -> DataFrame:
    """The people table with its columns named person and years by position."""
    return TB.name_columns(_people(spark, folder), ["person", "years"])


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """name as full_name and age as age_years."""
    return TB.rename_columns(_people(spark, folder), {"name": "full_name", "age": "age_years"})


def bind_person_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The people table checked against the person record (name STRING, age BIGINT)."""
    return TB.bind_schema(_people(spark, folder), PERSON)


def person_view_select(spark: SparkSession, folder: str) -> DataFrame:
    """All of the people table through SQL over the session view ``person``."""
    return TB.view_select_all(spark, _people(spark, folder), VIEW)


def sql_age_plus_one(spark: SparkSession, folder: str) -> DataFrame:
    """NAME and AGE_PLUS_1 through SQL with upper-case names over the view; null where the sum leaves 64 bits."""
    _people(spark, folder).createOrReplaceTempView(VIEW)
    return spark.sql(f"SELECT NAME, try_add(AGE, 1) AS AGE_PLUS_1 FROM {VIEW}")


def column_age_plus_one(spark: SparkSession, folder: str) -> DataFrame:
    """name and new_age = age + 1 through the column API; null where the sum leaves 64 bits."""
    return _people(spark, folder).select("name", F.try_add("age", F.lit(1)).alias("new_age"))


def decode_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Name and age text of the user lines that decode."""
    return _decode_user_lines(read_table(spark, folder, "user_lines"))


def user_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """User lines with fewer than two tokens."""
    return _user_line_quarantine(read_table(spark, folder, "user_lines"))


def sensor_average_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact sensor name: readings, non-null temperatures and their mean."""
    sensors = read_table(spark, folder, "sensor_readings")
    cnt = F.count("temperature")
    mean = F.when(cnt > 0, F.sum("temperature") / cnt)
    return sensors.groupBy("name").agg(F.count(F.lit(1)).alias("readings"), cnt.alias("temps"), mean.alias("avg_temp"))


GLOBAL_AVERAGE_AGE_SQL = "SELECT avg(age)::DOUBLE AS avg_age FROM people"
PEOPLE_AVERAGE_SQL = GLOBAL_AVERAGE_AGE_SQL
GROUPED_AVERAGE_BY_NAME_SQL = """
SELECT name, count(age) AS ages, CASE WHEN count(age) > 0 THEN sum(age)::DOUBLE / count(age) END AS avg_age
FROM people GROUP BY name
"""
ROWS_AS_TEXT_SQL = """
SELECT '[' || name || ',' || coalesce(age::VARCHAR, 'null') || ']' AS line FROM people
"""
NAME_COLUMNS_POSITIONAL_SQL = "SELECT name AS person, age AS years FROM people"
RENAME_COLUMNS_SQL = "SELECT name AS full_name, age AS age_years FROM people"
BIND_PERSON_SCHEMA_SQL = "SELECT name, age FROM people"
PERSON_VIEW_SELECT_SQL = "SELECT * FROM people"
SQL_AGE_PLUS_ONE_SQL = 'SELECT name AS "NAME", age + 1 AS "AGE_PLUS_1" FROM people'
COLUMN_AGE_PLUS_ONE_SQL = "SELECT name, age + 1 AS new_age FROM people"
DECODE_USER_LINES_SQL = """
WITH l AS (
  SELECT arrival_ts, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM user_lines)
SELECT arrival_ts, t[1] AS name, t[2] AS age FROM l WHERE len(t) >= 2
"""
USER_LINE_QUARANTINE_SQL = """
WITH l AS (
  SELECT arrival_ts, line, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM user_lines)
SELECT arrival_ts, line, len(t)::INTEGER AS tokens FROM l WHERE len(t) < 2
"""
SENSOR_AVERAGE_BY_NAME_SQL = """
SELECT name, count(*) AS readings, count(temperature) AS temps, avg(temperature) AS avg_temp
FROM sensor_readings GROUP BY name
"""


# Shapes of the sensor time text and how each is read: (name, pattern, datetime format,
# suffix appended before parsing). Times without an offset are read as UTC.
SENSOR_TIME_FORMATS = [
    ("datetime", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ssXXX", "+00:00"),
    ("slash_minutes", r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$", "yyyy/MM/dd HH:mmXXX", "+00:00"),
    ("iso_offset", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ssXXX", ""),
]


def sensor_time_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor reading with its time text read as a timestamp and the shape it had.

    Shapes: ``datetime``, ``slash_minutes``, ``iso_offset``, ``epoch_seconds``
    (ten digits or fewer), ``empty`` (empty or null) and ``unknown``; a text of a
    known shape that is no real time (a 13th month) gets a null timestamp.
    """
    sensors = read_table(spark, folder, "sensor_readings")
    t = F.col("time")
    shape = F.when(t.isNull() | (t == F.lit("")), F.lit("empty"))
    ts = F.lit(None).cast("timestamp")
    for name, pattern, fmt, suffix in SENSOR_TIME_FORMATS:
        shape = shape.when(t.rlike(pattern), F.lit(name))
        ts = F.when(t.rlike(pattern), F.try_to_timestamp(F.concat(t, F.lit(suffix)), F.lit(fmt))).otherwise(ts)
    epoch = t.rlike(r"^[0-9]{1,10}$")
    shape = shape.when(epoch, F.lit("epoch_seconds")).otherwise(F.lit("unknown"))
    ts = F.when(epoch, F.timestamp_seconds(t.cast("bigint"))).otherwise(ts)
    return sensors.select("name", "time", ts.alias("reading_ts"), shape.alias("time_format"))


SENSOR_TIME_PARSED_SQL = """
SELECT name, time,
  CASE
    WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(time, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y/%m/%d %H:%M')
    WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
      THEN (try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC')
    WHEN regexp_full_match(time, '[0-9]{1,10}') THEN make_timestamp(time::BIGINT * 1000000)
  END AS reading_ts,
  CASE
    WHEN time IS NULL OR time = '' THEN 'empty'
    WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'datetime'
    WHEN regexp_full_match(time, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN 'slash_minutes'
    WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') THEN 'iso_offset'
    WHEN regexp_full_match(time, '[0-9]{1,10}') THEN 'epoch_seconds'
    ELSE 'unknown'
  END AS time_format
FROM sensor_readings
"""
