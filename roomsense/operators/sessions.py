"""Readings taken during surveyed sessions: an interval join, then statistics.

A session is a survey's room and its span ``[date, date + duration hours]``,
both ends included. Spark has no range-join operator, so the join is an
equi-join on ``(room, hour)`` plus the exact range test:

* respondents of one session share it, so sessions are deduplicated on
  ``(room, start, duration)`` first, and statistics are computed once per
  distinct session;
* each distinct session is expanded into the hour buckets it touches,
  including the hour of its end, and each reading has exactly one hour
  bucket, so no reading is counted twice for one session;
* payloads are unnested only for readings that matched, and statistics are
  partially aggregated right after the join, before any shuffle;
* a hot room spreads over its hour keys; adaptive execution splits a hot
  key further and broadcasts the session side when it turns out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.buckets import parse_freq
from roomsense.functions.values import sensor_value
from roomsense.operators.flatten import device_id

HOUR = parse_freq("1H")
SESSION_KEY = ["s_room", "s_start", "s_duration"]


def survey_sessions(surveys: DataFrame) -> DataFrame:
    """``survey_id`` and its session key; surveys without a usable duration have none."""
    return surveys.where(F.col("duration").isNotNull() & (F.col("duration") >= 0)).select(
        "survey_id",
        F.col("room").alias("s_room"),
        F.col("date").alias("s_start"),
        F.col("duration").alias("s_duration"),
    )


def session_hours(sessions: DataFrame) -> DataFrame:
    """Distinct sessions with their end and one row per hour bucket they touch."""
    distinct = sessions.select(*SESSION_KEY).distinct()
    end = F.timestamp_add("HOUR", F.col("s_duration"), F.col("s_start"))
    with_end = distinct.withColumn("s_end", end)
    hours = F.sequence(HOUR.label(F.col("s_start")), HOUR.label(F.col("s_end")), F.expr("INTERVAL 1 HOUR"))
    return with_end.withColumn("hour", F.explode(hours))


def session_entries(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per (distinct session, payload entry of a reading taken in it).

    ``error`` entries are kept; ``value`` is the parsed number or NULL.
    Readings before the first session or after the last are not scanned.
    Payload texts are parsed before the join, so a shuffle join moves a map
    of numbers rather than the report's texts (some are long dumps).
    """
    spans = session_hours(sessions)
    ends = F.timestamp_add("HOUR", F.col("s_duration"), F.col("s_start"))
    first, last = sessions.agg(F.min("s_start"), F.max(ends)).first()
    in_reach = F.col("time").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    timed = readings.where(in_reach & F.col("data").isNotNull()).select(
        F.col("class").alias("room"),
        "hub",
        "node",
        "time",
        F.transform_values("data", lambda _, text: sensor_value(text)).alias("data"),
        HOUR.label(F.col("time")).alias("hour"),
    )
    cond = (
        (timed["room"] == spans["s_room"])
        & (timed["hour"] == spans["hour"])
        & (timed["time"] >= spans["s_start"])
        & (timed["time"] <= spans["s_end"])
    )
    matched = timed.join(spans, cond, "inner").select(*SESSION_KEY, "room", "hub", "node", "data")
    return matched.select(*SESSION_KEY, "room", "hub", "node", F.explode("data").alias("sensor", "value"))


def _stats(grouped, value: str = "value"):
    v = F.col(value)
    return grouped.agg(
        F.count("*").alias("r_count"),
        F.avg(v).alias("r_avg"),
        F.min(v).alias("r_min"),
        F.max(v).alias("r_max"),
        F.stddev_samp(v).alias("r_std"),
    )


def session_stats_by_type(surveys: DataFrame, readings: DataFrame) -> DataFrame:
    """Per ``(survey_id, sensor_type)``: count of entries and stats of their numeric values."""
    sessions = survey_sessions(surveys)
    entries = session_entries(sessions, readings)
    per_session = _stats(entries.groupBy(*SESSION_KEY, F.col("sensor").alias("sensor_type")))
    out = sessions.join(per_session, SESSION_KEY, "inner")
    return out.select("survey_id", "sensor_type", "r_count", "r_avg", "r_min", "r_max", "r_std")


def session_stats_by_device(surveys: DataFrame, readings: DataFrame) -> DataFrame:
    """Per ``(survey_id, sensor_id)`` with ``sensor_id = room@hub@node@sensor``."""
    sessions = survey_sessions(surveys)
    entries = session_entries(sessions, readings).withColumn(
        "sensor_id", device_id("room", "hub", "node", "sensor")
    )
    per_session = _stats(entries.groupBy(*SESSION_KEY, "sensor_id", F.col("sensor").alias("sensor_type")))
    out = sessions.join(per_session, SESSION_KEY, "inner")
    return out.select("survey_id", "sensor_id", "sensor_type", "r_count", "r_avg", "r_min", "r_max", "r_std")


def session_measure_means(
    surveys: DataFrame, readings: DataFrame, sensor_map: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Per ``(survey_id, measure)``: count and mean of numeric values of the sensors feeding it."""
    sessions = survey_sessions(surveys)
    entries = session_entries(sessions, readings).where(F.col("value").isNotNull())
    pairs = sensor_map.select("sensor", "measure").distinct()
    if measures:
        pairs = pairs.where(F.col("measure").isin(list(measures)))
    tagged = entries.join(pairs, "sensor", "inner")
    per_session = tagged.groupBy(*SESSION_KEY, "measure").agg(
        F.count("value").alias("sensor_count"), F.avg("value").alias("sensor_mean")
    )
    return sessions.join(per_session, SESSION_KEY, "inner").select(
        "survey_id", "measure", "sensor_count", "sensor_mean"
    )
