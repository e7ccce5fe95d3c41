"""Batch jobs that describe the raw sensor table ``sensor_readings`` of a tables folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.medians import exact_medians
from clicktally.plans.people import SENSOR_TIME_PARSED_SQL
from clicktally.session import saved
from clicktally.sources.tables import read_table

#: Shapes of a time text: pattern, date format, and what is added to a text without an offset.
TIME_SHAPES = (
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ssXXX", "+00:00"),
    (r"\A[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z", "yyyy/MM/dd HH:mmXXX", "+00:00"),
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd'T'HH:mm:ssXXX", ""),
)


def reading_time(text: Column) -> Column:
    """The moment a time text names, or null for texts of other shapes and times that do not exist."""
    moment = F.when(text.rlike(r"\A[0-9]{1,10}\z"), F.timestamp_seconds(F.expr("try_cast(time as bigint)")))
    for pattern, form, offset in TIME_SHAPES:
        moment = moment.when(text.rlike(pattern), F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit(form)))
    return moment


def sensor_hourly_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC hour: readings, temperatures, and their median, least and greatest.

    Readings whose time can't be read are written to a quarantine table in the shared scratch folder.
    """
    readings = read_table(spark, folder, "sensor_readings").withColumn("moment", reading_time(F.col("time")))
    saved(readings.where("moment IS NULL").drop("moment"), "sensor-quarantine")
    seconds = F.unix_seconds("moment")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour")
    readings = readings.where("moment IS NOT NULL").select("name", hour, F.nanvl("temperature", F.lit(None).cast("double")).alias("temperature"))
    profile = readings.groupBy("name", "hour").agg(
        F.count("*").alias("readings"), F.count("temperature").alias("temps"), F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp")
    )
    medians = exact_medians(readings, ["name", "hour"], "temperature").withColumnRenamed("median", "median_temp")
    return profile.join(medians, ["name", "hour"], "left").select("name", "hour", "readings", "temps", "median_temp", "min_temp", "max_temp")


def sensor_outliers(spark: SparkSession, folder: str, factor: float = 5.0) -> DataFrame:
    """Readings farther from their sensor's median than ``factor`` times the median distance."""
    finite = "temperature IS NOT NULL AND NOT isnan(temperature) AND abs(temperature) < double('Infinity')"
    readings = read_table(spark, folder, "sensor_readings").select("name", "time", "temperature").where(finite)
    centre = saved(exact_medians(readings, ["name"], "temperature").withColumnRenamed("median", "median_temp"), "sensor-medians")
    distances = readings.join(centre, "name").withColumn("distance", F.abs(F.col("temperature") - F.col("median_temp")))
    spread = exact_medians(distances, ["name"], "distance").withColumnRenamed("median", "spread")
    far = distances.join(spread, "name").where(F.col("distance") > factor * F.col("spread"))
    return far.select("name", "time", "temperature", "median_temp", "spread")


SENSOR_HOURLY_TEMPERATURES_SQL = f"""
WITH moments AS (SELECT DISTINCT time, reading_ts FROM ({SENSOR_TIME_PARSED_SQL}) WHERE reading_ts IS NOT NULL),
r AS (
  SELECT name, date_trunc('hour', reading_ts) AS hour, CASE WHEN NOT isnan(temperature) THEN temperature END AS t
  FROM sensor_readings JOIN moments USING (time))
SELECT name, hour, count(*) AS readings, count(t) AS temps, median(t) AS median_temp, min(t) AS min_temp, max(t) AS max_temp
FROM r GROUP BY name, hour
"""

SENSOR_OUTLIERS_SQL = """
WITH r AS (SELECT name, time, temperature FROM sensor_readings WHERE isfinite(temperature)),
m AS (SELECT name, median(temperature) AS median_temp FROM r GROUP BY name),
d AS (SELECT r.*, median_temp, abs(temperature - median_temp) AS distance FROM r JOIN m USING (name)),
s AS (SELECT name, median(distance) AS spread FROM d GROUP BY name)
SELECT name, time, temperature, median_temp, spread FROM d JOIN s USING (name) WHERE distance > 5 * spread
"""
