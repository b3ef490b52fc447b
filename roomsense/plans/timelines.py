"""End-to-end timelines: sensors, votes, and both side by side.

These compose the filters, flattening, tagging and gap-filling operators
into one lazy plan per side. Filters on time and room sit directly on the
scan, so they are pushed into the Parquet reader; payloads are unnested only
after those filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.buckets import Buckets, parse_freq
from roomsense.operators.filters import (
    day_bounds,
    drop_empty_payloads,
    drop_error_entries,
    filter_category,
    filter_date_range,
    filter_measures,
    filter_rooms,
)
from roomsense.operators.flatten import flatten_votes, sensor_entries
from roomsense.operators.tagging import tag_sensor_measures, tag_vote_measures
from roomsense.operators.timeline import bucket_stats, fill_gaps, merge_timelines

ENVIRONMENT_CATEGORY = "Entorno"
SENSOR_FILL = 0.0
VOTE_FILL = 3.0


@dataclass(frozen=True)
class TimelineQuery:
    """What a timeline covers: whole days ``ini``..``end``, bucket size, filters.

    Fixed-width buckets count from midnight of the earlier bound, so a
    sensor and a vote timeline of the same query share their keys.
    """

    ini: str
    end: str
    freq: str = "1D"
    rooms: Sequence[str] | None = None
    measures: Sequence[str] | None = None
    category: str = ENVIRONMENT_CATEGORY

    @property
    def buckets(self) -> Buckets:
        return parse_freq(self.freq, origin=day_bounds(self.ini, self.end)[0])


def tagged_sensor_values(readings: DataFrame, sensor_map: DataFrame, q: TimelineQuery) -> DataFrame:
    """Sensor entries of the query's days and rooms, one row per measure fed."""
    scoped = filter_rooms(filter_date_range(readings, "time", q.ini, q.end), q.rooms, col="class")
    entries = drop_error_entries(sensor_entries(drop_empty_payloads(scoped)))
    return filter_measures(tag_sensor_measures(entries, sensor_map, q.measures), q.measures)


def tagged_vote_scores(
    surveys: DataFrame, reason_map: DataFrame, sensor_map: DataFrame, q: TimelineQuery
) -> DataFrame:
    """Votes of the query's category, days and rooms, one row per (reason, measure)."""
    scoped = filter_rooms(filter_date_range(surveys, "date", q.ini, q.end), q.rooms)
    votes = filter_category(flatten_votes(scoped), q.category)
    tagged = tag_vote_measures(votes, reason_map, sensor_map, q.measures)
    return filter_measures(tagged, q.measures).select(
        F.col("date").alias("time"), "room", "measure", F.col("score").cast("double").alias("value")
    )


def sensor_timeline(readings: DataFrame, sensor_map: DataFrame, q: TimelineQuery) -> DataFrame:
    """Dense statistics of sensor values per measure and room; unobserved series are 0."""
    stats = bucket_stats(tagged_sensor_values(readings, sensor_map, q), q.buckets)
    return fill_gaps(stats, q.buckets, SENSOR_FILL)


def feedback_timeline(
    surveys: DataFrame, reason_map: DataFrame, sensor_map: DataFrame, q: TimelineQuery
) -> DataFrame:
    """Dense statistics of vote scores per measure and room; unobserved series are 3."""
    stats = bucket_stats(tagged_vote_scores(surveys, reason_map, sensor_map, q), q.buckets)
    return fill_gaps(stats, q.buckets, VOTE_FILL)


def comfort_timeline(
    readings: DataFrame,
    surveys: DataFrame,
    sensor_map: DataFrame,
    reason_map: DataFrame,
    q: TimelineQuery,
) -> DataFrame:
    """Both timelines of one query side by side (full outer join on the cell key)."""
    return merge_timelines(
        sensor_timeline(readings, sensor_map, q),
        feedback_timeline(surveys, reason_map, sensor_map, q),
    )
