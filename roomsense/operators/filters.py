"""Row filters shared by the timelines and lookups.

An absent or empty room or measure list means "no filter". Time bounds are
wall-clock literals, so range predicates reach the Parquet scan as pushed
filters; room lists become ``IN`` filters on the scan as well.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.values import ntz


def _day(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_bounds(ini, end) -> tuple[str, str]:
    """Half-open wall-clock bounds covering whole days ``ini`` to ``end``, both included.

    Reversed bounds are swapped.
    """
    lo, hi = sorted((_day(ini), _day(end)))
    return f"{lo} 00:00:00", f"{hi + dt.timedelta(days=1)} 00:00:00"


def filter_date_range(df: DataFrame, col: str, ini, end) -> DataFrame:
    """Rows whose ``col`` falls on any day from ``ini`` to ``end``, both included."""
    lo, hi = day_bounds(ini, end)
    c = F.col(col)
    return df.where((c >= ntz(lo)) & (c < ntz(hi)))


def _instant(value) -> Column:
    """A wall-clock literal from text, a datetime, or epoch seconds (read as UTC)."""
    if isinstance(value, (int, float)):
        micros = int(round(value * 1_000_000))
        return F.timestamp_add("MICROSECOND", F.lit(micros), ntz("1970-01-01 00:00:00"))
    return ntz(str(value))


def filter_time_span(
    df: DataFrame,
    col: str,
    start,
    end=None,
    days: float | None = None,
    closed: str = "both",
) -> DataFrame:
    """Rows whose ``col`` lies between two instants.

    Bounds are text, datetimes or epoch seconds. The end is either given or
    ``start`` plus ``days`` days. ``closed`` is ``both`` (start <= t <= end),
    ``left`` (start <= t < end) or ``right`` (start < t <= end). NULL times
    never match.
    """
    lo = _instant(start)
    if end is not None:
        hi = _instant(end)
    elif days is not None:
        hi = F.timestamp_add("MICROSECOND", F.lit(int(round(days * 86_400_000_000))), lo)
    else:
        raise ValueError("give end or days")
    c = F.col(col)
    low_ok = c > lo if closed == "right" else c >= lo
    high_ok = c < hi if closed == "left" else c <= hi
    return df.where(low_ok & high_ok)


def filter_rooms(df: DataFrame, rooms: Sequence[str] | str | None, col: str = "room") -> DataFrame:
    """Rows whose room equals one of ``rooms`` exactly; no list, no filter."""
    if rooms is None or (not isinstance(rooms, str) and len(rooms) == 0):
        return df
    values = [rooms] if isinstance(rooms, str) else list(rooms)
    return df.where(F.col(col).isin(values))


def filter_measures(df: DataFrame, measures: Sequence[str] | None, col: str = "measure") -> DataFrame:
    """Rows whose measure is one of ``measures``; no list, no filter."""
    if not measures:
        return df
    return df.where(F.col(col).isin(list(measures)))


def filter_category(votes: DataFrame, category: str, col: str = "category") -> DataFrame:
    """Votes of exactly one category."""
    return votes.where(F.col(col) == F.lit(category))


def drop_empty_payloads(readings: DataFrame) -> DataFrame:
    """Readings whose ``data`` exists and holds at least one entry."""
    return readings.where(F.col("data").isNotNull() & (F.size("data") > 0))


def has_any_sensor(data: Column, sensors: Sequence[str]) -> Column:
    """True when the payload holds any of ``sensors`` as a key."""
    return F.arrays_overlap(F.map_keys(data), F.array(*[F.lit(s) for s in sensors]))


def filter_has_sensor(readings: DataFrame, sensors: Sequence[str] | None) -> DataFrame:
    """Whole readings that report any of ``sensors``; no list, no filter."""
    if not sensors:
        return readings
    return readings.where(has_any_sensor(F.col("data"), sorted(set(sensors))))


def drop_error_entries(entries: DataFrame, col: str = "sensor") -> DataFrame:
    """Remove the pseudo-sensor ``error`` from flattened entries."""
    return entries.where(F.col(col) != F.lit("error"))


def lookup_surveys(
    surveys: DataFrame,
    after: str | None = None,
    hours: float | None = None,
    room: str | None = None,
    project_id: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Surveys with ``after < date <= after + hours``, an exact room and project.

    Every predicate is optional. The result is ordered oldest first (then by
    survey id) and cut to ``limit`` rows when a limit is given: a top-k by
    date, computed per partition before one small merge.
    """
    out = surveys
    if after is not None:
        lo = ntz(after)
        out = out.where(F.col("date") > lo)
        if hours is not None:
            hi = F.timestamp_add("MICROSECOND", F.lit(int(round(hours * 3_600_000_000))), lo)
            out = out.where(F.col("date") <= hi)
    if room is not None:
        out = out.where(F.col("room") == F.lit(room))
    if project_id is not None:
        out = out.where(F.col("projectId") == F.lit(project_id))
    out = out.orderBy("date", "survey_id")
    return out.limit(limit) if limit is not None else out
