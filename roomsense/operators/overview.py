"""Catalogue-style answers: rooms, measures, date range, field values and extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_rooms(readings: DataFrame, surveys: DataFrame) -> DataFrame:
    """Distinct room texts of readings and surveys; blank or all-space rooms dropped."""
    rooms = readings.select(F.col("class").alias("room")).unionByName(surveys.select("room"))
    return rooms.where(F.col("room").isNotNull() & (F.trim(F.col("room")) != "")).distinct()


def list_measures(sensor_map: DataFrame, reason_map: DataFrame) -> DataFrame:
    """Distinct measures of both maps."""
    return sensor_map.select("measure").unionByName(reason_map.select("measure")).distinct()


def measure_names(sensor_map: DataFrame, reason_map: DataFrame) -> list[str]:
    """The measures of both maps in alphabetical order, which become columns or vector positions."""
    return sorted(r["measure"] for r in list_measures(sensor_map, reason_map).collect() if r["measure"] is not None)


def date_range(readings: DataFrame, surveys: DataFrame) -> DataFrame:
    """One row: the earliest and latest time over readings and survey sessions."""
    times = readings.select(F.col("time").alias("t")).unionByName(surveys.select(F.col("date").alias("t")))
    return times.agg(F.min("t").alias("min_date"), F.max("t").alias("max_date"))


def overview(readings: DataFrame, surveys: DataFrame, sensor_map: DataFrame, reason_map: DataFrame) -> DataFrame:
    """One row: number of rooms, number of measures, and the date range.

    Each source is scanned once: its rows are reduced to the earliest and
    latest time per room (map-side, so only one row per room and task is
    shuffled), and one global aggregation counts the named rooms and takes
    the overall range, which includes the times of blank rooms.
    """
    times = readings.select(F.col("class").alias("room"), F.col("time").alias("t")).unionByName(
        surveys.select("room", F.col("date").alias("t"))
    )
    per_room = times.groupBy("room").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    named = F.col("room").isNotNull() & (F.trim(F.col("room")) != "")
    summary = per_room.agg(
        F.count_if(named).alias("n_rooms"), F.min("lo").alias("min_date"), F.max("hi").alias("max_date")
    )
    measures = list_measures(sensor_map, reason_map).agg(F.count("*").alias("n_measures"))
    return summary.crossJoin(measures).select("n_rooms", "n_measures", "min_date", "max_date")


def distinct_values(df: DataFrame, field: str, count_name: str = "n") -> DataFrame:
    """Distinct values of ``field`` exactly as stored (NULL is one value), with row counts."""
    return df.groupBy(field).agg(F.count("*").alias(count_name))


def field_extremes(df: DataFrame, *fields: str) -> DataFrame:
    """One row with ``min_<field>`` and ``max_<field>`` of each field; NULLs ignored."""
    aggs = []
    for f in fields:
        aggs += [F.min(f).alias(f"min_{f}"), F.max(f).alias(f"max_{f}")]
    return df.agg(*aggs)
