"""A small worked example with hand-computed results, built from rows made up here.

Query: 2022-03-01 to 2022-03-03, daily buckets, no filters; the survey category
is 'Ambiente'. Room A reports co2 (plus an unmapped battery key, an error, an
empty and a NULL payload, and one reading after the period); room B reports
luminosity. Two surveys in room A.
"""

import datetime as dt

import pytest

from roomsense.modeling.frame import training_frame
from roomsense.operators.correlation import sensor_correlations
from roomsense.operators.sessions import session_stats_by_type
from roomsense.plans.timelines import TimelineQuery, comfort_timeline, feedback_timeline, sensor_timeline
from roomsense.schemas import READINGS, SURVEYS

D = dt.datetime


@pytest.fixture(scope="module")
def example(spark):
    # Device reports and surveys made up for this test.
    readings = [
        ("r1", D(2022, 3, 1, 8), "A", "H1", "N1", None, {"co2": "10"}),
        ("r2", D(2022, 3, 1, 9), "A", "H1", "N1", None, {"co2": "12", "battery": "80"}),
        ("r3", D(2022, 3, 1, 10), "A", "H1", "N1", None, {"co2": "14"}),
        ("r4", D(2022, 3, 1, 8), "B", "H2", "N2", None, {"luminosity": "100"}),
        ("r5", D(2022, 3, 1, 9), "B", "H2", "N2", None, {"luminosity": "104"}),
        ("r6", D(2022, 3, 1, 10), "B", "H2", "N2", None, {"luminosity": "108"}),
        ("r7", D(2022, 3, 2, 8), "A", "H1", "N1", None, {"error": "sensor fault"}),
        ("r8", D(2022, 3, 2, 9), "A", "H1", "N1", None, {}),
        ("r9", D(2022, 3, 2, 10), "A", "H1", "N1", None, None),
        ("r10", D(2022, 3, 3, 23, 59, 59, 999999), "A", "H1", "N1", None, {"co2": "20"}),
        ("r11", D(2022, 3, 4, 0, 0), "A", "H1", "N1", None, {"co2": "99"}),
    ]
    surveys = [
        ("s1", D(2022, 3, 1, 8), 2, "A", "Course", None,
         [("Ambiente", 1, ["Ambiente denso"], "Ambiente denso"), ("Docente", 5, ["Paciencia"], "Paciencia")]),
        ("s2", D(2022, 3, 1, 9), 1, "A", "Course", None,
         [("Ambiente", 4, ["Ambiente agradable", "Sin ruido"], "Ambiente agradable, Sin ruido")]),
    ]
    sensor_map = spark.createDataFrame([("co2", "co2"), ("luminosity", "luminosity")], "sensor string, measure string")
    reason_map = spark.createDataFrame(
        [("Ambiente denso", "co2", "negative"), ("Ambiente agradable", "co2", "positive"), ("Sin ruido", "noise", "positive")],
        "reason string, measure string, polarity string",
    )
    return {
        "readings": spark.createDataFrame(readings, READINGS),
        "surveys": spark.createDataFrame(surveys, SURVEYS),
        "sensor_map": sensor_map,
        "reason_map": reason_map,
        "query": TimelineQuery("2022-03-01", "2022-03-03", "1D", category="Ambiente"),
    }


def _by_key(rows):
    return {(r.dt.day, r.measure, r.room): r for r in rows}


def stats(r):
    return (r.value_min, r.value_mean, r.value_max, r.value_std, r.value_count, r.cell_source)


def test_sensor_timeline(example):
    rows = _by_key(sensor_timeline(example["readings"], example["sensor_map"], example["query"]).collect())
    assert len(rows) == 12
    assert stats(rows[(1, "co2", "A")]) == (10, 12, 14, 2, 3, "observed")
    assert stats(rows[(2, "co2", "A")]) == (15, 16, 17, 2.5, 2, "series_mean")
    assert stats(rows[(3, "co2", "A")]) == (20, 20, 20, 3, 1, "observed")
    assert stats(rows[(1, "luminosity", "B")]) == (100, 104, 108, 4, 3, "observed")
    for day in (2, 3):
        assert stats(rows[(day, "luminosity", "B")]) == (100, 104, 108, 4, 3, "series_mean")
    for day in (1, 2, 3):
        assert stats(rows[(day, "co2", "B")]) == (0, 0, 0, 0, 0, "constant")
        assert stats(rows[(day, "luminosity", "A")]) == (0, 0, 0, 0, 0, "constant")


def test_feedback_timeline(example):
    rows = _by_key(
        feedback_timeline(example["surveys"], example["reason_map"], example["sensor_map"], example["query"]).collect()
    )
    assert set(rows) == {(1, "co2", "A"), (1, "noise", "A")}
    co2, noise = rows[(1, "co2", "A")], rows[(1, "noise", "A")]
    assert (co2.value_min, co2.value_mean, co2.value_max, co2.value_count) == (1, 2.5, 4, 2)
    assert co2.value_std == pytest.approx(2.121320, abs=1e-6)
    assert (noise.value_min, noise.value_mean, noise.value_max, noise.value_count) == (4, 4, 4, 1)
    assert noise.value_std == pytest.approx(2.121320, abs=1e-6)


def test_comfort_timeline(example):
    e = example
    merged = comfort_timeline(e["readings"], e["surveys"], e["sensor_map"], e["reason_map"], e["query"]).collect()
    rows = _by_key(merged)
    assert len(rows) == 13
    both = rows[(1, "co2", "A")]
    assert both.cell_source_sensor == "observed" and both.cell_source_vote == "observed"
    noise = rows[(1, "noise", "A")]
    assert noise.cell_source_sensor == "absent"
    assert [noise.value_min_sensor, noise.value_mean_sensor, noise.value_std_sensor, noise.value_count_sensor] == [-1e-12] * 4
    others = [r for k, r in rows.items() if k not in {(1, "co2", "A"), (1, "noise", "A")}]
    assert len(others) == 11
    assert all(r.cell_source_vote == "absent" and r.value_mean_vote == 3 and r.value_count_vote == 3 for r in others)


def test_correlation_from_zero_fill(example):
    timeline = sensor_timeline(example["readings"], example["sensor_map"], example["query"])
    rows = {(r.var_a, r.var_b): r.corr for r in sensor_correlations(timeline, ["co2", "luminosity"]).collect()}
    assert rows[("co2", "luminosity")] == pytest.approx(-0.960769, abs=1e-6)
    assert rows[("luminosity", "co2")] == pytest.approx(-0.960769, abs=1e-6)
    assert rows[("co2", "co2")] == pytest.approx(1.0)


def test_label_rounds_half_to_even(example):
    e = example
    merged = comfort_timeline(e["readings"], e["surveys"], e["sensor_map"], e["reason_map"], e["query"])
    frame = {(r.dt.day, r.room): r for r in training_frame(merged, ["co2", "luminosity", "noise"]).collect()}
    assert frame[(1, "A")].labels["co2"] == 2


def test_session_statistics(example):
    rows = {(r.survey_id, r.sensor_type): r for r in session_stats_by_type(example["surveys"], example["readings"]).collect()}
    s1, s2 = rows[("s1", "co2")], rows[("s2", "co2")]
    assert (s1.r_count, s1.r_avg, s1.r_min, s1.r_max, s1.r_std) == (3, 12, 10, 14, 2)
    assert (s2.r_count, s2.r_avg, s2.r_min, s2.r_max) == (2, 13, 12, 14)
    assert s2.r_std == pytest.approx(1.414214, abs=1e-6)
    for survey in ("s1", "s2"):
        b = rows[(survey, "battery")]
        assert (b.r_count, b.r_avg, b.r_min, b.r_max, b.r_std) == (1, 80, 80, 80, None)
