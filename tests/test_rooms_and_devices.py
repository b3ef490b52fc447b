"""Hand-written expectations for room repair, complaints, device checks and response bands."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomsense.__main__ import job_arguments
from roomsense.operators import devices
from roomsense.operators.devices import device_bias, drop_resent_readings
from roomsense.operators.distribution import response_bands
from roomsense.operators.rooms import rank_complaints, repair_rooms
from roomsense.plans.timeline_jobs import comfort_timeline_on_request


def test_room_repair(spark):
    readings = spark.createDataFrame([("A-001",), ("B1",), ("b1",), ("Ñ 2",), (" ",), ("A-001",)], "class string")
    typed = ["A-001", "a-001 ", " ñ 2\t", "B1", "B1 ", "", " ", "x", "a 001"]
    surveys = spark.createDataFrame([(str(i), r) for i, r in enumerate(typed)], "survey_id string, room string")
    got = {r.survey_id: (r.room, r.status) for r in repair_rooms(surveys, readings).collect()}
    expected = [("A-001", "exact"), ("A-001", "repaired"), ("Ñ 2", "repaired"), ("B1", "exact"), (None, "ambiguous"), (None, "blank"), (None, "blank"), (None, "unknown"), (None, "unknown")]
    assert [got[str(i)] for i in range(len(typed))] == expected


def test_complaint_ranking(spark):
    votes = [(1, "A", 1, ["hot", "hot", "fine"]), (1, "A", 3, ["cold"]), (1, "B", 2, None), (1, "C", 5, ["hot"]), (2, "A", 4, [])]
    df = spark.createDataFrame(votes, "month int, room string, score int, reasonsList array<string>")
    got = {tuple(r) for r in rank_complaints(df, spark.createDataFrame([("hot",), ("cold",)], "reason string")).collect()}
    assert got == {(1, "A", 2, 2.0, 1, "cold", 1), (1, "B", 1, 2.0, 1, None, 0), (1, "C", 1, 5.0, 3, "hot", 1), (2, "A", 1, 4.0, 1, None, 0)}


@pytest.mark.parametrize("broadcast", [5_000_000, -1])
def test_resent_readings(spark, monkeypatch, broadcast):
    monkeypatch.setattr(devices, "BROADCAST_PRINTS", broadcast)
    t = dt.datetime(2025, 10, 1, 8)
    rows = [
        ("b", t, {"x": "1", "y": None}), ("a", t, {"y": None, "x": "1"}), ("c", t, {"x": "1.0", "y": None}), ("d", t, None), ("e", t, {}),
        ("f", None, {}), ("g", None, {}), ("h", t + dt.timedelta(microseconds=1), {"x": "1", "y": None}),
    ]
    df = spark.createDataFrame(rows, "_id string, time timestamp_ntz, data map<string,string>").withColumns({c: F.lit(c) for c in ("class", "hub", "node", "id")})
    once = drop_resent_readings(df)
    assert {r._id: r.n_copies for r in once.collect()} == {"a": 2, "c": 1, "d": 1, "e": 1, "f": 1, "g": 1, "h": 1}
    assert drop_resent_readings(once.drop("n_copies")).where("n_copies > 1").count() == 0
    # Readings without copies are told by their fingerprint and not grouped by their payload.
    assert "LeftAnti" in once._jdf.queryExecution().executedPlan().toString()


def test_device_bias(spark):
    own = {"1": [20.0, 21.0, 25.0], "2": [22.0, 22.0, 22.0], "3": [24.0, None, None]}
    rows = [(dt.datetime(2025, 10, 1, h, 5), "R", "h", n, "temp", v) for n, values in own.items() for h, v in enumerate(values) if v is not None]
    rows.append((dt.datetime(2025, 10, 1, 0), "alone", "h", "9", "temp", 1.0))
    got = {r.node: (r.n_hours, r.bias, r.spread) for r in device_bias(spark.createDataFrame(rows, "time timestamp_ntz, room string, hub string, node string, sensor string, value double")).collect()}
    # Differences: node 1 has -3, -1, 3; node 2 has 0, 1, -3; node 3 has 3.
    assert got == {"1": (3, -1.0, 2.0), "2": (3, 0.0, 1.0), "3": (1, 3.0, 0.0)}


def test_response_bands(spark):
    rows = [("co2", float(x), 1 + x % 5) for x in range(20)] + [("noise", 1.0, 2)] * 3 + [("noise", 5.0, 4)]
    got = {(r.measure, r.band): tuple(r)[2:] for r in response_bands(spark.createDataFrame(rows, "measure string, x double, score int").repartition(4)).collect()}
    assert {b for m, b in got if m == "co2"} == set(range(1, 11)) and got["co2", 1] == (0.0, 1.0, 2, 1.5, 1.0)
    assert {k: v for k, v in got.items() if k[0] == "noise"} == {("noise", 1): (1.0, 1.0, 3, 2.0, 1.0), ("noise", 8): (5.0, 5.0, 1, 4.0, 0.0)}


def test_job_arguments_by_name():
    given = job_arguments(comfort_timeline_on_request, ["bucket=1D", "rooms=A-001,B1", "measures="])
    assert given == {"bucket": "1D", "rooms": ["A-001", "B1"], "measures": []}
