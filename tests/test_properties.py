"""Properties of the timelines, checked against a brute-force version on generated rows."""

import datetime as dt
import math
import random
import statistics

import pandas as pd
import pytest

from roomsense.plans import timeline_jobs as tj
from roomsense.plans.timelines import TimelineQuery, sensor_timeline
from roomsense.schemas import READINGS
from tests.conftest import data_dir
from tests.frames import assert_same_rows

SENSOR_MAP = [("co2", "co2"), ("room_temp", "temperature_hot"), ("room_temp", "temperature_cold"), ("noise", "noise")]
STATS = ["value_min", "value_mean", "value_max", "value_std", "value_count"]


def _value(text):
    try:
        ok = text is not None and text.strip() == text and text.replace("-", "", 1).replace(".", "", 1).isdigit()
        return float(text) if ok else None
    except ValueError:
        return None


def brute_force_daily(readings, first, last, fill=0.0):
    """The daily sensor timeline written directly in Python."""
    cells = {}
    for _, time, room, _, _, _, data in readings:
        if time is None or not (first <= time < last + dt.timedelta(days=1)) or not data:
            continue
        for key, text in data.items():
            for sensor, measure in SENSOR_MAP:
                if key == sensor:
                    day = dt.datetime(time.year, time.month, time.day)
                    cells.setdefault((day, measure, room), []).append(_value(text))
    observed = {}
    for key, values in cells.items():
        vs = [v for v in values if v is not None]
        observed[key] = [
            min(vs) if vs else None,
            sum(vs) / len(vs) if vs else None,
            max(vs) if vs else None,
            statistics.stdev(vs) if len(vs) > 1 else None,
            float(len(vs)),
        ]
    col_means = []
    for i in range(5):
        known = [s[i] for s in observed.values() if s[i] is not None]
        col_means.append(sum(known) / len(known) if known else None)
    for s in observed.values():
        for i in range(5):
            if s[i] is None:
                s[i] = col_means[i]
    series = {}
    for (day, measure, room), s in observed.items():
        series.setdefault((measure, room), []).append(s)
    if not observed:
        return []
    days = sorted({k[0] for k in observed})
    grid_days = [days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)]
    measures = sorted({k[1] for k in observed})
    rooms = sorted({k[2] for k in observed})
    out = []
    for day in grid_days:
        for m in measures:
            for r in rooms:
                if (day, m, r) in observed:
                    s, source = observed[(day, m, r)], "observed"
                elif (m, r) in series:
                    rows = series[(m, r)]
                    s = [None if any(x[i] is None for x in rows) else sum(x[i] for x in rows) / len(rows) for i in range(5)]
                    source = "series_mean"
                else:
                    s, source = [None] * 5, "constant"
                out.append((day, m, r, *[fill if v is None else v for v in s], source))
    return out


def _random_readings(seed, n):
    # Generated device reports: random times, rooms and payloads with dirty values.
    rng = random.Random(seed)
    texts = ["400", "21.5", "-3", "NaN", "", "21,4", "null", "1", "0", "99.25"]
    rows = []
    for i in range(n):
        time = None if rng.random() < 0.05 else dt.datetime(2025, 9, 1) + dt.timedelta(minutes=rng.randrange(0, 8 * 24 * 60))
        room = rng.choice(["A", "B", "1202", "1202 "])
        keys = rng.sample(["co2", "room_temp", "noise", "battery", "error", "CO2"], rng.randrange(0, 4))
        data = None if rng.random() < 0.05 else {k: rng.choice(texts) for k in keys}
        rows.append((f"id{i}", time, room, "H", "N", None, data))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_daily_timeline_equals_brute_force(spark, seed):
    rows = _random_readings(seed, 150)
    readings = spark.createDataFrame(rows, READINGS)
    sensor_map = spark.createDataFrame(SENSOR_MAP, "sensor string, measure string")
    q = TimelineQuery("2025-09-02", "2025-09-06", "1D")
    got = sensor_timeline(readings, sensor_map, q)
    want = brute_force_daily(rows, dt.datetime(2025, 9, 2), dt.datetime(2025, 9, 6))
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns), tol=1e-9)


def test_grid_properties(spark, base):
    rows = tj.daily_sensor_timeline(spark, base).collect()
    keys = {(r.dt, r.measure, r.room) for r in rows}
    assert len(keys) == len(rows)
    days = {r.dt for r in rows}
    measures = {r.measure for r in rows}
    rooms = {r.room for r in rows}
    assert len(rows) == len(days) * len(measures) * len(rooms)
    assert all(all(r[c] is not None and not math.isnan(r[c]) for c in STATS) for r in rows)


def test_results_do_not_depend_on_partitioning(spark, base):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = tj.daily_comfort_timeline(spark, data_dir("0.001")).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = tj.daily_comfort_timeline(spark, data_dir("0.001"))
        assert_same_rows(many, one, tol=1e-9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("seed,partitions", [(3, 8), (11, 1), (5, 37)])
def test_exact_quartiles_match_brute_force(spark, seed, partitions):
    """Quartiles per group against numpy's linear interpolation, on generated values.

    One group holds most values (with many repeats), one has a single value,
    one only NULL values, and one is the NULL group; with several shuffle
    partitions the large group spans many range partitions.
    """
    import numpy as np

    from roomsense.operators.distribution import summary

    rng = random.Random(seed)
    rows = [("hot", float(rng.choice([1, 2, 2.5, 3, 3, 3, 4, 5]))) for _ in range(3000)]
    rows += [("hot", round(rng.uniform(0, 6), 3)) for _ in range(2000)]
    rows += [("wide", rng.gauss(1e6, 5.0)) for _ in range(501)]
    rows += [("one", 4.25), ("nulls", None), ("nulls", None)]
    rows += [(None, float(v)) for v in (2, 1, 4, 4, 3)]
    rng.shuffle(rows)
    values = spark.createDataFrame(rows, "measure string, v double").repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        got = {r["measure"]: r for r in summary(values).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in ("hot", "wide", "one", None):
        xs = np.array([v for m, v in rows if m == name and v is not None])
        r = got[name]
        assert r["n"] == len(xs)
        assert (r["v_min"], r["v_max"]) == (xs.min(), xs.max())
        assert r["mean"] == pytest.approx(xs.mean(), rel=1e-12)
        for col, p in (("q1", 25), ("median", 50), ("q3", 75)):
            assert r[col] == pytest.approx(np.percentile(xs, p), rel=1e-12), (name, col)
    nulls = got["nulls"]
    assert nulls["n"] == 0 and nulls["q1"] is None and nulls["median"] is None and nulls["v_min"] is None


def test_dense_grid_is_the_full_product_spread_over_partitions(spark):
    from roomsense.functions.buckets import parse_freq
    from roomsense.operators.timeline import dense_grid

    observed = [
        (dt.datetime(2025, 9, 30), "co2", "A"),
        (dt.datetime(2025, 12, 31), "co2", "B"),
        (dt.datetime(2025, 10, 31), "noise", "C"),
    ]
    stats = spark.createDataFrame(observed, "dt timestamp_ntz, measure string, room string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        grid = dense_grid(stats, parse_freq("1M"))
        assert grid.rdd.getNumPartitions() == 5
        got = sorted(tuple(r) for r in grid.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    months = [dt.datetime(2025, 9, 30), dt.datetime(2025, 10, 31), dt.datetime(2025, 11, 30), dt.datetime(2025, 12, 31)]
    want = sorted((d, m, r) for d in months for m in ("co2", "noise") for r in ("A", "B", "C"))
    assert got == want
