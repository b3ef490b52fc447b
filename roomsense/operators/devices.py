"""Checks of sensor devices: reports sent twice, and devices that read higher or lower than their neighbours, or begin to."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.buckets import parse_freq
from roomsense.session import checkpoint_root

DEVICE = ["room", "hub", "node", "sensor"]
# Up to so many fingerprints of repeated reports (about 50 bytes each) are sent to every executor.
BROADCAST_PRINTS = 5_000_000


def drop_resent_readings(readings: DataFrame) -> DataFrame:
    """One reading of every set of copies (the first ``_id``), with the size of the set as ``n_copies``.

    Copies agree in time, room, device and payload, whatever the order of its keys. A missing
    payload differs from an empty one. Readings without a time have no copies.

    Few reports are sent again, so only 64-bit fingerprints of all readings are shuffled. The readings
    whose fingerprint is there more than once are then compared exactly; the others stay as they are.
    """
    entries = F.sort_array(F.map_entries("data"))
    alone = F.when(F.col("time").isNull(), F.col("_id"))
    keys = ["time", "class", "hub", "node"]
    marked = readings.withColumn("print", F.xxhash64(*keys, entries, alone))
    checkpoint_root(readings.sparkSession)
    repeated = marked.groupBy("print").count().where("count > 1").select("print").checkpoint()
    if repeated.count() <= BROADCAST_PRINTS:
        repeated = F.broadcast(repeated)
    sets = marked.join(repeated, "print", "left_semi").groupBy(*keys, entries.alias("entries"), alone.alias("alone"))
    kept = sets.agg(F.min("_id").alias("_id"), F.min_by(F.struct("id", "data"), F.col("_id")).alias("first"), F.count("*").alias("n_copies"))
    single = marked.join(repeated, "print", "left_anti").select("_id", *keys, "id", "data", F.lit(1).cast("long").alias("n_copies"))
    return single.unionAll(kept.select("_id", *keys, "first.id", "first.data", "n_copies"))


def hourly_differences(entries: DataFrame) -> DataFrame:
    """``room, hub, node, sensor, hour, diff``: a device's hourly mean less the mean of the other devices' means.

    ``entries`` has ``time, room, hub, node, sensor, value``. Hours in which a device is the only
    one of its room to have the sensor give no row.
    """
    hour = parse_freq("1H").label(F.col("time")).alias("hour")
    hourly = entries.groupBy(*DEVICE, hour).agg(F.avg("value").alias("own"))
    together = Window.partitionBy("room", "sensor", "hour")
    n = F.count("*").over(together)
    others = F.try_divide(F.sum("own").over(together) - F.col("own"), n - 1)
    diffs = hourly.withColumns({"n": n, "others": others}).where("n > 1")
    return diffs.select(*DEVICE, "hour", (F.col("own") - F.col("others")).alias("diff"))


def device_bias(entries: DataFrame) -> DataFrame:
    """Per device and sensor: hours compared, median difference from the room's other devices, and its spread.

    ``entries`` has ``time, room, hub, node, sensor, value``; ``spread`` is the median distance from
    the bias.
    """
    diffs = hourly_differences(entries)
    centred = diffs.withColumn("bias", F.median("diff").over(Window.partitionBy(*DEVICE)))
    return centred.groupBy(*DEVICE).agg(
        F.count("*").alias("n_hours"),
        F.round(F.first("bias"), 6).alias("bias"),
        F.round(F.median(F.abs(F.col("diff") - F.col("bias"))), 6).alias("spread"),
    )


def level_changes(values: np.ndarray) -> list[int]:
    """Where a series changes its level: the first position after each change, in order.

    A rank test finds the split whose first part has the most unusual ranks. If that is too unusual
    for chance, both parts are searched in the same way. Equal values share their mean rank.
    """
    found, todo = [], [(0, len(values))]
    while todo:
        low, high = todo.pop()
        n = high - low
        if n < 2:
            continue
        _, place, count = np.unique(values[low:high], return_inverse=True, return_counts=True)
        twice_rank = (2 * np.cumsum(count) - count + 1)[place]
        unusual = np.abs(np.cumsum(twice_rank) - np.arange(1, n + 1) * (n + 1))[:-1]
        k = int(unusual.argmax())
        if 6 * int(unusual[k]) ** 2 > 10 * (n**3 + n**2):
            found.append(low + k + 1)
            todo += [(low, low + k + 1), (low + k + 1, high)]
    return sorted(found)


def device_level_shifts(entries: DataFrame) -> DataFrame:
    """``room, hub, node, sensor, shift_at, level_before, level_after`` of every moment from which a device reads differently.

    The level is a device's median difference from the other devices of its room (see
    ``hourly_differences``) up to the neighbouring shift. A series has one number per hour of
    operation, so it fits into a task however many reports the hours hold.
    """

    def run(table: pa.Table) -> pa.Table:
        hour, diff = table.column("hour").combine_chunks(), table.column("diff").to_numpy()
        order = np.argsort(hour.to_numpy(), kind="stable")
        diff = diff[order]
        at = level_changes(diff)
        levels = [float(np.median(diff[a:b])) for a, b in zip([0, *at], [*at, len(diff)])]
        same = [pa.array([table.column(c)[0].as_py()] * len(at), pa.string()) for c in DEVICE]
        times = hour.take(pa.array(order[at], pa.int64()) if at else pa.array([], pa.int64()))
        return pa.table([*same, times, pa.array(levels[:-1], pa.float64()), pa.array(levels[1:], pa.float64())], names)

    names = [*DEVICE, "shift_at", "level_before", "level_after"]
    series = hourly_differences(entries).withColumn("diff", F.round("diff", 6))
    schema = "room string, hub string, node string, sensor string, shift_at timestamp_ntz, level_before double, level_after double"
    shifts = series.groupBy(*DEVICE).applyInArrow(run, schema)
    return shifts.withColumns({c: F.round(c, 6) for c in names[-2:]})
