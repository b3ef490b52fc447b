"""Time buckets for timelines.

A frequency is written like a pandas offset alias: ``30min``/``30T``, ``1H``,
``5H``, ``1D``, ``10S`` (fixed widths), ``1W`` (weeks ending Sunday), ``1M``
(months), ``1Q`` (quarters), ``1A``/``1Y`` (years).

* Fixed widths are left-closed and labelled by their start. They count from
  an origin at midnight, so a 5-hour bucket never straddles that origin; two
  timelines that share the origin share their keys.
* Calendar periods are labelled 00:00 of the period's last day, and the whole
  of that day belongs to the period.

``F.window`` is not used: it anchors on the epoch and rejects months.
All arithmetic is on timestamp_ntz and does not depend on the session zone.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomsense.functions.values import epoch_micros

_FIXED_UNITS_US = {
    "S": 1_000_000,
    "T": 60_000_000,
    "MIN": 60_000_000,
    "H": 3_600_000_000,
    "D": 86_400_000_000,
}
_CALENDAR = {"W": "week", "M": "month", "Q": "quarter", "A": "year", "Y": "year"}
_EPOCH = "1970-01-01 00:00:00"
# Buckets generated at a time, so that no row holds a long series' whole list.
_CHUNK = 10_000


@dataclass(frozen=True)
class Buckets:
    """A bucket rule: either a fixed width in microseconds or a calendar period."""

    kind: str  # "fixed", "week", "month", "quarter" or "year"
    width_us: int = 0
    origin: str = _EPOCH

    def label(self, ts: Column) -> Column:
        """The bucket label (timestamp_ntz) of each time."""
        if self.kind == "fixed":
            origin = F.lit(self.origin).cast("timestamp_ntz")
            since = dt.datetime.fromisoformat(self.origin) - dt.datetime.fromisoformat(_EPOCH)
            elapsed = epoch_micros(ts) - F.lit(since // dt.timedelta(microseconds=1))
            return F.timestamp_add("MICROSECOND", elapsed - F.pmod(elapsed, F.lit(self.width_us)), origin)
        day = F.to_date(ts)
        if self.kind == "week":
            end = F.next_day(F.date_sub(day, 1), "Sun")
        elif self.kind == "month":
            end = F.last_day(day)
        elif self.kind == "quarter":
            end = F.last_day(F.add_months(F.trunc(day, "quarter"), 2))
        else:
            end = F.make_date(F.year(day), F.lit(12), F.lit(31))
        return end.cast("timestamp_ntz")

    def _steps(self, first: Column, last: Column) -> Column:
        return F.floor((epoch_micros(last) - epoch_micros(first)) / F.lit(self.width_us)).cast("long")

    def spans(self, first: Column, last: Column) -> Column:
        """Consecutive parts ``(first, last)`` of the range of labels, each short enough for ``grid``."""
        if self.kind != "fixed":
            return F.array(F.struct(first.alias("first"), last.alias("last")))
        shift = lambda steps: F.timestamp_add("MICROSECOND", steps * F.lit(self.width_us), first)
        starts = F.sequence(F.lit(0).cast("long"), self._steps(first, last), F.lit(_CHUNK).cast("long"))
        return F.transform(
            starts, lambda i: F.struct(shift(i).alias("first"), F.least(shift(i + (_CHUNK - 1)), last).alias("last"))
        )

    def grid(self, first: Column, last: Column) -> Column:
        """Every bucket label from ``first`` to ``last`` (both labels), as an array."""
        if self.kind == "fixed":
            idx = F.sequence(F.lit(0).cast("long"), self._steps(first, last))
            return F.transform(
                idx, lambda i: F.timestamp_add("MICROSECOND", i * F.lit(self.width_us), first)
            )
        if self.kind == "week":
            days = F.sequence(F.to_date(first), F.to_date(last), F.expr("INTERVAL 7 DAYS"))
            return F.transform(days, lambda d: d.cast("timestamp_ntz"))
        months = {"month": 1, "quarter": 3, "year": 12}[self.kind]
        unit = {"month": "MM", "quarter": "quarter", "year": "year"}[self.kind]
        starts = F.sequence(
            F.trunc(F.to_date(first), unit),
            F.trunc(F.to_date(last), unit),
            F.expr(f"INTERVAL {months} MONTHS"),
        )
        return F.transform(
            starts, lambda d: F.last_day(F.add_months(d, months - 1)).cast("timestamp_ntz")
        )


def parse_freq(freq: str, origin: str | None = None) -> Buckets:
    """Bucket rule of a frequency alias; ``origin`` is a midnight for fixed widths."""
    m = re.fullmatch(r"\s*(\d*)\s*([A-Za-z]+)\s*", freq)
    if not m:
        raise ValueError(f"unsupported frequency {freq!r}")
    n = int(m.group(1) or 1)
    unit = m.group(2).upper()
    if unit in _FIXED_UNITS_US:
        if n <= 0:
            raise ValueError(f"unsupported frequency {freq!r}")
        return Buckets("fixed", n * _FIXED_UNITS_US[unit], origin or _EPOCH)
    if unit in _CALENDAR and n == 1:
        return Buckets(_CALENDAR[unit])
    raise ValueError(f"unsupported frequency {freq!r}")
