"""Streaming jobs over a data folder: the stored tables are read as file streams.

Each job runs its pipeline until it has caught up, then runs it a second time
on the same checkpoint, as a restart would; the second run must add nothing.
The result is the sink read back in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roomsense.schemas import FLAT_READINGS, FLAT_VOTES, READINGS, SURVEYS
from roomsense.session import checkpoint_root, new_work_dir
from roomsense.sources.tables import Tables
from roomsense.streaming import pipelines as p
from roomsense.streaming import presence

RESTARTS = 2


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _with_day(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("day", T.DateType())])


def streaming_readings_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened readings appended by a stream to a day-partitioned table."""
    root = new_work_dir(spark, "stream_readings")
    for _ in range(RESTARTS):
        stream = p.read_stream(spark, _path(base_dir, "readings"), READINGS)
        p.run_until_caught_up(p.flat_readings_to_table(stream, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(_with_day(FLAT_READINGS)).parquet(f"{root}/table").drop("day")


def streaming_vote_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per vote appended by a survey stream to a day-partitioned table."""
    root = new_work_dir(spark, "stream_votes")
    for _ in range(RESTARTS):
        stream = p.read_stream(spark, _path(base_dir, "surveys"), SURVEYS)
        p.run_until_caught_up(p.flat_votes_to_table(stream, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(_with_day(FLAT_VOTES)).parquet(f"{root}/table").drop("day")


def streaming_room_hour_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly statistics per measure and room kept current by the readings stream."""
    t = Tables(spark, base_dir)
    root = new_work_dir(spark, "stream_hour_stats")
    for _ in range(RESTARTS):
        stream = p.read_stream(spark, _path(base_dir, "readings"), READINGS)
        p.run_until_caught_up(p.hour_stats_partials(stream, t.sensor_measures, f"{root}/partials", f"{root}/checkpoint"))
    return p.combined_hour_stats(spark, f"{root}/partials")


def streaming_session_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-session sensor statistics maintained from reading and survey streams."""
    root = new_work_dir(spark, "stream_session_stats")
    for _ in range(RESTARTS):
        readings = p.read_stream(spark, _path(base_dir, "readings"), READINGS)
        surveys = p.read_stream(spark, _path(base_dir, "surveys"), SURVEYS)
        p.run_until_caught_up(
            p.session_partials_stream(readings, surveys, root, f"{root}/checkpoint")
        )
    return p.combined_session_stats(spark, f"{root}/partials")


def streaming_room_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each room's occupied periods, kept current by the movements of the readings stream."""
    root = new_work_dir(spark, "stream_occupancy")
    for _ in range(RESTARTS):
        stream = p.read_stream(spark, _path(base_dir, "readings"), READINGS)
        p.run_until_caught_up(presence.movement_slots(stream, f"{root}/slots", f"{root}/checkpoint"))
    return presence.occupied_periods(spark, f"{root}/slots")


def streaming_silence_alerts(
    spark: SparkSession, base_dir: str, since: str = "2025-09-01 00:00:00", now: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Every span of more than six hours in which a device did not report, ended or not; alerts are raised once."""
    root = new_work_dir(spark, "stream_silence")
    checkpoint_root(spark)
    for _ in range(RESTARTS):
        stream = p.read_stream(spark, _path(base_dir, "readings"), READINGS)
        p.run_until_caught_up(presence.report_slots(stream, f"{root}/slots", f"{root}/checkpoint", since, now))
        presence.raise_alerts(spark, f"{root}/slots", f"{root}/alerts", now)
    return presence.silences(spark, f"{root}/slots", now)
