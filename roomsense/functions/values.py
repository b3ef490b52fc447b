"""Column expressions that turn stored text into typed values.

Sensor payloads arrive as text: numbers, but also ``NaN``, ``null``, ``''``,
decimal commas (``21,4``) and device error messages. Only a finite plain
decimal number becomes a value; everything else is NULL, so it is neither
counted nor averaged. ``try_cast`` alone would accept ``NaN``, ``Infinity``,
``1e3`` and ``1.5d``, so a pattern guards it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction (also "1." and ".5").
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# 'YYYY-MM-DD', then a space or 'T', then 'HH:MM:SS' with an optional
# fraction, then an optional 'Z' or +HH:MM / -HH:MM offset.
TIME_FORM = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?"
TIME_TEXT = rf"^{TIME_FORM}\z"


def sensor_value(text: Column) -> Column:
    """The text as a double when it is a finite plain decimal, else NULL."""
    value = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def time_from_text(text: Column) -> Column:
    """Wall-clock time of a text timestamp; any zone suffix is dropped, not applied.

    Accepts the plain form, the ISO form with ``T`` and ``Z`` or an offset,
    and the same text wrapped in a ``{"$date": ...}`` JSON object. Anything
    else, including impossible dates, gives NULL.
    """
    wrapped = F.get_json_object(text, "$['$date']")
    inner = F.when(text.startswith("{"), wrapped).otherwise(text)
    day = F.regexp_extract(inner, TIME_TEXT, 1)
    clock = F.regexp_extract(inner, TIME_TEXT, 2)
    return F.when(
        inner.rlike(TIME_TEXT), F.concat_ws(" ", day, clock).try_cast("timestamp_ntz")
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time read as UTC.

    Taken from the date and clock parts: Spark's own time difference goes
    through the session zone and is off where that zone changes its clocks.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time read as UTC."""
    return epoch_micros(ts).cast("double") / F.lit(1_000_000.0)


def ntz(text: str) -> Column:
    """A timestamp_ntz literal from 'YYYY-MM-DD[ HH:MM:SS]' text."""
    return F.lit(text).cast("timestamp_ntz")
