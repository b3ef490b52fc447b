"""Timeline jobs over a data folder, for the collection period of the deployment.

Each job takes ``(spark, base_dir)``, reads the stored tables below
``base_dir`` and returns the result DataFrame (lazily, except where a job
must write a table first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.buckets import parse_freq
from roomsense.operators.filters import drop_error_entries
from roomsense.operators.flatten import sensor_entries
from roomsense.operators.tagging import tag_sensor_measures
from roomsense.operators.timeline import bucket_stats, missing_cells
from roomsense.plans.timelines import (
    TimelineQuery,
    comfort_timeline,
    feedback_timeline,
    sensor_timeline,
    tagged_sensor_values,
)
from roomsense.sources.tables import Tables

# The collection period of the stored data: whole days, both ends included.
PERIOD_START = "2025-09-01"
PERIOD_END = "2025-12-31"

# The room and measure lists of the filtered comfort view.
FILTER_ROOMS = ["A-001", "1202"]
FILTER_MEASURES = ["co2", "temperature_hot"]


def period_query(freq: str = "1D", **kw) -> TimelineQuery:
    return TimelineQuery(PERIOD_START, PERIOD_END, freq, **kw)


def _sensor(spark: SparkSession, base_dir: str, q: TimelineQuery) -> DataFrame:
    t = Tables(spark, base_dir)
    return sensor_timeline(t.readings, t.sensor_measures, q)


def _feedback(spark: SparkSession, base_dir: str, q: TimelineQuery) -> DataFrame:
    t = Tables(spark, base_dir)
    return feedback_timeline(t.surveys, t.reason_measures, t.sensor_measures, q)


def _comfort(spark: SparkSession, base_dir: str, q: TimelineQuery) -> DataFrame:
    t = Tables(spark, base_dir)
    return comfort_timeline(t.readings, t.surveys, t.sensor_measures, t.reason_measures, q)


def daily_sensor_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gap-filled sensor statistics per measure and room over the period."""
    return _sensor(spark, base_dir, period_query("1D"))


def hourly_sensor_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly gap-filled sensor statistics per measure and room over the period."""
    return _sensor(spark, base_dir, period_query("1H"))


def monthly_sensor_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly gap-filled sensor statistics, labelled by each month's last day."""
    return _sensor(spark, base_dir, period_query("1M"))


def hourly_sensor_bucket_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed hourly statistics per measure and room over all readings with a time; no filling."""
    t = Tables(spark, base_dir)
    readings = t.readings.where(F.col("time").isNotNull())
    entries = drop_error_entries(sensor_entries(readings))
    tagged = tag_sensor_measures(entries, t.sensor_measures)
    return bucket_stats(tagged, parse_freq("1H"))


def hourly_sensor_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly cells of the dense sensor grid that had no readings and were filled."""
    t = Tables(spark, base_dir)
    q = period_query("1H")
    stats = bucket_stats(tagged_sensor_values(t.readings, t.sensor_measures, q), q.buckets)
    return missing_cells(stats, q.buckets)


def daily_feedback_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gap-filled statistics of environment vote scores per measure and room."""
    return _feedback(spark, base_dir, period_query("1D"))


def weekly_feedback_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly (ending Sunday) gap-filled statistics of environment vote scores."""
    return _feedback(spark, base_dir, period_query("1W"))


def daily_comfort_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sensor and vote timelines side by side per measure and room."""
    return _comfort(spark, base_dir, period_query("1D"))


def filtered_comfort_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily comfort timeline of two rooms and two measures, filtered before statistics."""
    return _comfort(spark, base_dir, period_query("1D", rooms=FILTER_ROOMS, measures=FILTER_MEASURES))


def five_hour_comfort_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comfort timeline in 5-hour buckets counted from midnight of the period start."""
    return _comfort(spark, base_dir, period_query("5H"))


def hourly_comfort_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comfort timeline in hourly buckets."""
    return _comfort(spark, base_dir, period_query("1H"))


def monthly_comfort_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comfort timeline in monthly buckets labelled by each month's last day."""
    return _comfort(spark, base_dir, period_query("1M"))


def quarterly_comfort_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comfort timeline in calendar quarters labelled by each quarter's last day."""
    return _comfort(spark, base_dir, period_query("1Q"))


def comfort_timeline_on_request(
    spark: SparkSession,
    base_dir: str,
    first_day: str = "2025-11-16",
    last_day: str = "2025-10-13",
    bucket: str = "2H",
    rooms: Sequence[str] = (),
    measures: Sequence[str] = ("noise", "co2"),
) -> DataFrame:
    """The comfort timeline of the days, bucket, rooms and measures that the caller names.

    The days may come in either order and count whole; an empty list is no filter; an unknown bucket
    is an error.
    """
    return _comfort(spark, base_dir, TimelineQuery(first_day, last_day, bucket, list(rooms), list(measures)))
