"""Unnest reading payloads and survey votes into long rows.

Both are narrow per-row transformations (``explode`` / ``posexplode``) that
stay inside whole-stage code generation; no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.values import epoch_seconds, sensor_value


def sensor_entries(readings: DataFrame) -> DataFrame:
    """One row per payload entry: ``_id, time, room, hub, node, sensor, text, value``.

    ``error`` entries are kept here; NULL or empty payloads give no rows.
    """
    return readings.select(
        "_id",
        "time",
        F.col("class").alias("room"),
        "hub",
        "node",
        F.explode("data").alias("sensor", "text"),
    ).withColumn("value", sensor_value(F.col("text")))


def device_id(room, hub, node, sensor):
    """``room@hub@node@sensor``; a missing part stays an empty position."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (room, hub, node, sensor)]
    return F.concat_ws("@", *parts)


def flatten_readings(readings: DataFrame) -> DataFrame:
    """Flat readings: one row per sensor entry of a reading with a time.

    ``error`` entries are dropped, values are parsed, and each row carries
    its device id (``room@hub@node@sensor``) and the epoch seconds of its
    time. Resent reports give their own rows.
    """
    entries = sensor_entries(readings.where(F.col("time").isNotNull()))
    entries = entries.where(F.col("sensor") != F.lit("error"))
    return entries.select(
        F.lit("sensor").alias("type"),
        F.col("_id").alias("id"),
        device_id("room", "hub", "node", "sensor").alias("custom_id"),
        "time",
        "room",
        "hub",
        "node",
        "sensor",
        "value",
        epoch_seconds(F.col("time")).alias("timestamp"),
        F.col("time").alias("date"),
    )


def flatten_votes(surveys: DataFrame) -> DataFrame:
    """Flat votes: one row per vote with the survey's fields.

    ``id`` is the vote's 0-based position; a survey without votes gives no
    rows. Nothing is validated: odd scores and categories are kept.
    """
    votes = surveys.select(
        "survey_id",
        "subjectId",
        "date",
        "duration",
        "room",
        F.posexplode("votingTuple").alias("pos", "vote"),
    )
    return votes.select(
        F.lit("feedback").alias("type"),
        F.col("pos").cast("int").alias("id"),
        "survey_id",
        "subjectId",
        "date",
        "duration",
        "room",
        F.col("vote.reasonsString").alias("reasonsString"),
        F.col("vote.category").alias("category"),
        F.col("vote.score").alias("score"),
        F.col("vote.reasonsList").alias("reasonsList"),
        epoch_seconds(F.col("date")).alias("timestamp"),
        F.lit(None).cast("string").alias("measure"),
    )
