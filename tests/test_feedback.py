"""Jobs on votes, room use and silent devices: against reference SQL, and against plain counts on small tables."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.operators.devices import device_level_shifts, level_changes
from roomsense.operators.delays import delay_correlations
from roomsense.operators.feedback import course_report, reason_combinations, survey_reasons
from roomsense.operators.last_values import last_values_before
from roomsense.plans import feedback_jobs as fj
from roomsense.plans import feedback_sql as fs
from roomsense.session import new_work_dir
from roomsense.sources.summaries import period_quantiles, store_hourly_summaries
from roomsense.streaming import jobs as stj
from roomsense.streaming import presence
from roomsense.streaming.pipelines import run_until_caught_up
from tests.frames import assert_same_rows

CASES = [
    (fj.last_reading_before_vote, fs.LAST_READING_BEFORE_VOTE_SQL),
    (fj.course_feedback_report, fs.COURSE_FEEDBACK_REPORT_SQL),
    (fj.vote_delay_correlation, fs.VOTE_DELAY_CORRELATION_SQL),
    (stj.streaming_room_occupancy, fs.STREAMING_ROOM_OCCUPANCY_SQL),
    (stj.streaming_silence_alerts, fs.STREAMING_SILENCE_ALERTS_SQL),
]
START = dt.datetime(2025, 10, 1, 8)


def minutes(n):
    return START + dt.timedelta(minutes=n)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, job, sql):
    assert_same_rows(job(spark, base), duck.execute(sql).df())


def test_last_values_with_ties_and_quiet_days(spark):
    rng = random.Random(3)
    readings = [(f"{i:03}", minutes(rng.choice([rng.randrange(60), rng.randrange(9000)])), rng.choice("AB"), {rng.choice("xyz"): rng.choice(["1", "2.5", "bad", None])}) for i in range(300)]
    readings += [("late", None, "A", {"x": "9"}), ("old", dt.datetime(1970, 1, 1), "C", {"x": "7"})]
    moments = [(r, minutes(m)) for r in "ABC" for m in (-5, 0, 30, 59, 4000, 8999, 99999)] + [(None, START), ("A", START)]
    df = spark.createDataFrame([(*r[:3], "h", "n", r[3]) for r in readings], "_id string, time timestamp_ntz, class string, hub string, node string, data map<string,string>")
    found = last_values_before(spark.createDataFrame(moments, "room string, date timestamp_ntz"), df, spark.createDataFrame([("x",), ("y",), ("y",)], "sensor string"))
    want = set()
    for room, date in set(moments):
        for sensor in "xy":
            known = [(t, i, d[sensor]) for i, t, c, d in readings if c == room and t and t <= date and d.get(sensor) not in (None, "bad")]
            if known:
                t, _, value = min(known, key=lambda k: (-(k[0] - START).total_seconds(), k[1]))
                want.add((room, date, sensor, t, float(value)))
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_reason_combinations_equal_a_count_of_all_sets(spark):
    rng = random.Random(7)
    surveys = [(str(i), [([rng.choice([" Hot", "hot", "COLD ", "Dark", "loud", "", None]) for _ in range(rng.randrange(4))],) for _ in range(3)]) for i in range(60)]
    surveys += [("none", None), ("null list", [(None,)])]
    df = spark.createDataFrame(surveys, "survey_id string, votingTuple array<struct<reasonsList:array<string>>>")
    sets = [{r.strip().lower() for (reasons,) in votes or [] for r in reasons or [] if r and r.strip()} for _, votes in surveys]
    sets = [s for s in sets if s]
    share = lambda items: sum(set(items) <= s for s in sets) / len(sets)
    want = {}
    for size in (2, 3, 4):
        for items in itertools.combinations(["cold", "dark", "hot", "loud"], size):
            if share(items) * len(sets) >= 5:
                want[items] = share(items) / math.prod(share([i]) for i in items)
    got = {tuple(r.reasons): r for r in reason_combinations(survey_reasons(df), least_surveys=5).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k].lift, want[k]) and math.isclose(got[k].share, share(k)) for k in want)
    assert reason_combinations(survey_reasons(df.limit(0))).collect() == []


def test_course_report_of_no_votes(spark):
    assert course_report(spark.createDataFrame([], "survey_id string, course string, category string, score int")).collect() == []


def test_a_planted_delay_is_found(spark):
    rng = random.Random(9)
    changes = [("co2", "A", START + dt.timedelta(hours=h), rng.random()) for h in range(400)]
    votes = [(str(h), "A", changes[h][2] + dt.timedelta(hours=3, minutes=30), "co2", 1 + int(5 * changes[h][3])) for h in range(0, 380, 4)]
    votes = spark.createDataFrame(votes, "survey_id string, room string, date timestamp_ntz, measure string, score int")
    found = delay_correlations(votes, spark.createDataFrame(changes, "measure string, room string, hour timestamp_ntz, change double")).collect()
    best = [r for r in found if r.strongest]
    assert len(found) == 13 and [r.lag_hours for r in best] == [3] and best[0].corr > 0.9


def test_quantiles_of_a_period_come_from_the_summaries(spark):
    rng = np.random.default_rng(4)
    hours = [START + dt.timedelta(hours=h) for h in range(50)]
    rows = [(h, "co2", "A", float(v)) for h in hours for v in rng.lognormal(size=400).round(2)] + [(START, "co2", "B", None), (START, "noise", "B", 3.0)]
    path = new_work_dir(spark, "summary-test")
    store_hourly_summaries(spark.createDataFrame(rows, "time timestamp_ntz, measure string, room string, value double"), path)
    found = {(r.measure, r.room): r for r in period_quantiles(spark, path, str(hours[5]), str(hours[45]), (0.05, 0.5, 0.95)).collect()}
    values = np.array([r[3] for r in rows if r[2] == "A" and hours[5] <= r[0] < hours[45]])
    r = found.pop(("co2", "A"))
    assert not found and (r.n, r.v_min, r.v_max) == (len(values), values.min(), values.max())
    for q, value in zip((0.05, 0.5, 0.95), (r.q0, r.q1, r.q2)):
        assert value in values and (values < value).mean() <= q + 0.02 and (values <= value).mean() >= q - 0.02


def plain_level_changes(values, start=0):
    n = len(values)
    ranks = [sum(w < v for w in values) + (sum(w == v for w in values) + 1) / 2 for v in values]
    unusual = [abs(2 * sum(ranks[:k]) - k * (n + 1)) for k in range(1, n)]
    if not unusual or 6 * max(unusual) ** 2 <= 10 * (n**3 + n**2):
        return []
    k = unusual.index(max(unusual)) + 1
    return plain_level_changes(values[:k], start) + [start + k] + plain_level_changes(values[k:], start + k)


def test_level_changes():
    rng = np.random.default_rng(5)
    for steps in ([0], [0, 2], [0, 1, 0], [0, 3, 3, -3]):
        values = np.concatenate([step + rng.normal(size=60).round(1) for step in steps])
        assert level_changes(values) == plain_level_changes(list(values))
    assert level_changes(np.zeros(500)) == [] == level_changes(np.zeros(0))
    assert level_changes(np.repeat([0.0, 5.0, 1.0], 100)) == [100, 200]


def test_a_device_that_starts_to_read_higher(spark):
    rows = [(START + dt.timedelta(hours=h), "R", "h", node, "temp", 20.0 + h % 3 + (2.0 if node == "1" and h >= 40 else 0.0)) for h in range(90) for node in "12"]
    df = spark.createDataFrame(rows, "time timestamp_ntz, room string, hub string, node string, sensor string, value double")
    found = {r.node: tuple(r)[4:] for r in device_level_shifts(df).collect()}
    assert found == {"1": (START + dt.timedelta(hours=40), 0.0, 2.0), "2": (START + dt.timedelta(hours=40), 0.0, -2.0)}


def stream_in_batches(spark, batches, handle):
    """Feed readings file by file; every batch runs on the checkpoint of the one before."""
    folder = new_work_dir(spark, "presence-test")
    for batch in batches:
        rows = [(str(i), t, room, "h", "n", None, {"movement": value}) for i, (t, room, value) in enumerate(batch)]
        df = spark.createDataFrame(rows, "_id string, time timestamp_ntz, class string, hub string, node string, id string, data map<string,string>")
        df.write.mode("append").parquet(f"{folder}/in")
        for _ in range(2):
            run_until_caught_up(handle(spark.readStream.schema(df.schema).parquet(f"{folder}/in"), f"{folder}/slots", f"{folder}/checkpoint"))
        yield f"{folder}/slots"


def test_a_late_movement_joins_two_periods(spark):
    first = [(minutes(0), "A", "1"), (minutes(20), "A", "0"), (minutes(50), "A", "1"), (minutes(51), "A", "1"), (dt.datetime(2031, 1, 1), "A", "1"), (None, "A", "1"), (minutes(9), " ", "1")]
    seen = [{tuple(r) for r in presence.occupied_periods(spark, t).where("period_start < '2030-01-01'").collect()} for t in stream_in_batches(spark, [first, [(minutes(25), "A", "2")]], presence.movement_slots)]
    assert seen[0] == {("A", minutes(0), minutes(0), 1), ("A", minutes(50), minutes(51), 2)}
    assert seen[1] == {("A", minutes(0), minutes(51), 4)}


def test_a_silent_device_is_reported_once(spark):
    limits = ("2025-09-01 00:00:00", "2026-01-01 00:00:00")
    handle = lambda stream, table, checkpoint: presence.report_slots(stream, table, checkpoint, *limits)
    alerts, raised = new_work_dir(spark, "alerts-test"), []
    for table, now in zip(stream_in_batches(spark, [[(minutes(0), "A", "1"), (dt.datetime(2031, 1, 1), "A", "1")], [(minutes(500), "A", None)]], handle), (minutes(400), minutes(880))):
        for moment in (minutes(300), now, now):
            raised.append([r.silent_since for r in presence.raise_alerts(spark, table, alerts, str(moment)).collect()])
    assert raised == [[], [minutes(0)], [], [], [minutes(500)], []]
    assert {tuple(r)[3:] for r in presence.silences(spark, table, str(minutes(880))).collect()} == {(minutes(0), minutes(500)), (minutes(500), None)}
