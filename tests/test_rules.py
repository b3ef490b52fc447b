"""Edge cases of the rules, on small rows made up in each test."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.functions.buckets import parse_freq
from roomsense.modeling.fit import fit_comfort_models
from roomsense.operators.catalog import validate_votes
from roomsense.operators.correlation import correlation_matrix
from roomsense.operators.filters import filter_date_range, filter_measures, filter_rooms
from roomsense.operators.flatten import flatten_readings, flatten_votes
from roomsense.operators.tagging import tag_vote_measures
from roomsense.plans.timelines import TimelineQuery, comfort_timeline
from roomsense.schemas import READINGS, SURVEYS

D = dt.datetime


def _labels(spark, freq, times, origin=None):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    b = parse_freq(freq, origin)
    return [r.dt for r in df.select(b.label(F.col("t")).alias("dt")).collect()]


def _grid(spark, freq, first, last):
    df = spark.createDataFrame([(first, last)], "a timestamp_ntz, b timestamp_ntz")
    return df.select(parse_freq(freq).grid(F.col("a"), F.col("b")).alias("g")).first().g


def test_month_buckets_end_on_last_day(spark):
    assert _labels(spark, "1M", [D(2024, 2, 29, 23)]) == [D(2024, 2, 29)]
    assert _grid(spark, "1M", D(2024, 2, 29), D(2024, 4, 30)) == [D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30)]


def test_week_buckets_end_on_sunday(spark):
    sunday, monday = D(2025, 10, 5, 18), D(2025, 10, 6, 1)
    assert _labels(spark, "1W", [sunday, monday]) == [D(2025, 10, 5), D(2025, 10, 12)]


def test_quarter_and_year_buckets(spark):
    assert _labels(spark, "1Q", [D(2025, 11, 3)]) == [D(2025, 12, 31)]
    assert _labels(spark, "1A", [D(2025, 2, 3)]) == [D(2025, 12, 31)]
    assert _grid(spark, "1Q", D(2025, 3, 31), D(2025, 9, 30)) == [D(2025, 3, 31), D(2025, 6, 30), D(2025, 9, 30)]


def test_five_hour_buckets_count_from_origin(spark):
    got = _labels(spark, "5H", [D(2024, 1, 1, 0, 9), D(2024, 1, 2, 1)], origin="2024-01-01 00:00:00")
    assert got == [D(2024, 1, 1), D(2024, 1, 2, 1)]


def test_unsupported_frequency_is_rejected():
    with pytest.raises(ValueError):
        parse_freq("3B")
    with pytest.raises(ValueError):
        parse_freq("2M")


def test_filters(spark):
    df = spark.createDataFrame(
        [(D(2025, 9, 1), "A", "co2"), (D(2025, 9, 3, 23, 59), "B", "noise"), (D(2025, 9, 4), "A", "co2")],
        "time timestamp_ntz, room string, measure string",
    )
    forward = filter_date_range(df, "time", "2025-09-01", "2025-09-03").count()
    backward = filter_date_range(df, "time", "2025-09-03", "2025-09-01").count()
    assert forward == backward == 2
    assert filter_rooms(df, []).count() == 3
    assert filter_rooms(df, ["A"]).count() == 2
    assert filter_measures(df, None).count() == 3
    assert filter_measures(df, ["noise"]).count() == 1


def test_reading_values(spark):
    # A made-up report: an error beside a valid key, and dirty values.
    rows = [("x", D(2025, 9, 1), "A", "H", "N", None, {"co2": "400", "error": "E17", "humidity": "NaN", "noise": "21,4"})]
    flat = {r.sensor: r.value for r in flatten_readings(spark.createDataFrame(rows, READINGS)).collect()}
    assert flat == {"co2": 400.0, "humidity": None, "noise": None}


def test_reason_tagging(spark):
    # Made-up votes: both co2 reasons, a NULL list, an empty list and a wrong-case reason.
    surveys = [
        ("s1", D(2025, 9, 1), 1, "A", "C", None, [("Entorno", 2, ["Aire cargado", "Aire limpio"], "x")]),
        ("s2", D(2025, 9, 1), 1, "A", "C", None, [("Entorno", 2, None, None)]),
        ("s3", D(2025, 9, 1), 1, "A", "C", None, [("Entorno", 2, [], "")]),
        ("s4", D(2025, 9, 1), 1, "A", "C", None, [("Entorno", 2, ["aire cargado"], "aire cargado")]),
    ]
    reason_map = spark.createDataFrame(
        [("Aire cargado", "co2", "negative"), ("Aire limpio", "co2", "positive")], "reason string, measure string, polarity string"
    )
    sensor_map = spark.createDataFrame(
        [(s, m) for s, m in [("co2", "co2"), ("noise", "noise"), ("room_temp", "temperature_hot"), ("add_temp", "temperature_hot")]],
        "sensor string, measure string",
    )
    votes = flatten_votes(spark.createDataFrame(surveys, SURVEYS))
    counts = {}
    for r in tag_vote_measures(votes, reason_map, sensor_map).collect():
        counts[r.survey_id] = counts.get(r.survey_id, 0) + 1
    assert counts == {"s1": 2, "s2": 3}


def test_vote_validation_rules(spark):
    catalogue = spark.createDataFrame(
        [
            ("Entorno", "El entorno ha sido bueno", "Aire limpio", "positive"),
            ("Entorno", "El entorno ha sido bueno", "Aire cargado", "negative"),
            ("Salud", "Me he sentido bien", "Normal", "positive"),
        ],
        "category string, statement string, reason string, polarity string",
    )
    # Made-up votes, one per rule.
    cases = [
        (("Entorno", 0, ["Aire limpio"], "x"), "score_range"),
        (("Entorno", 6, ["Aire limpio"], "x"), "score_range"),
        (("Otro", 4, ["Aire limpio"], "x"), "unknown_category"),
        (("Entorno", 2, ["Aire limpio"], "x"), "reason_mismatch"),
        (("Entorno", 3, ["Aire limpio", "Aire cargado"], "x"), None),
        (("El entorno ha sido bueno", 4, ["Aire limpio"], "x"), None),
        (("Entorno", 5, [], ""), None),
        (("Entorno", 4, None, "x"), "missing_field"),
        (("Entorno", 3, ["Normal"], "x"), "reason_mismatch"),
    ]
    surveys = [(f"s{i}", D(2025, 9, 1), 1, "A", "C", None, [vote]) for i, (vote, _) in enumerate(cases)]
    got = {r.survey_id: r.violation for r in validate_votes(flatten_votes(spark.createDataFrame(surveys, SURVEYS)), catalogue).collect()}
    assert got == {f"s{i}": want for i, (_, want) in enumerate(cases)}


def test_constant_or_single_observation_gives_sentinel(spark):
    wide = spark.createDataFrame(
        [(1.0, 5.0, 7.0), (2.0, 5.0, None), (3.0, 5.0, None)], "a double, b double, c double"
    )
    rows = {(r.var_a, r.var_b): r.corr for r in correlation_matrix(wide, ["a", "b", "c"]).collect()}
    assert rows[("a", "a")] == pytest.approx(1.0)
    assert rows[("a", "b")] == -1e-12 and rows[("b", "b")] == -1e-12
    assert rows[("a", "c")] == -1e-12 and rows[("c", "c")] == -1e-12
    assert len(rows) == 9


def test_filtered_timeline_keeps_only_chosen_rooms_and_measures(spark):
    readings = spark.createDataFrame(
        [("x", D(2025, 9, 1, 8), "A", "H", "N", None, {"co2": "400", "noise": "1"}),
         ("y", D(2025, 9, 1, 8), "B", "H", "N", None, {"co2": "500"})],
        READINGS,
    )
    surveys = spark.createDataFrame([], SURVEYS)
    sensor_map = spark.createDataFrame([("co2", "co2"), ("noise", "noise")], "sensor string, measure string")
    reason_map = spark.createDataFrame([], "reason string, measure string, polarity string")
    q = TimelineQuery("2025-09-01", "2025-09-01", "1D", rooms=["A"], measures=["co2"])
    rows = comfort_timeline(readings, surveys, sensor_map, reason_map, q).collect()
    assert [(r.room, r.measure, r.value_mean_sensor, r.cell_source_vote) for r in rows] == [("A", "co2", 400.0, "absent")]


def test_non_contiguous_classes_predict_only_those(spark):
    rng = np.random.default_rng(3)
    # Made-up training rows whose labels are only 2 and 4.
    rows = []
    for i in range(200):
        x = float(rng.normal())
        rows.append((D(2025, 9, 1) + dt.timedelta(hours=i), "R", [x, 1.0], {"m": 4 if x > 0 else 2}, i % 4 == 0))
    frame = spark.createDataFrame(rows, "dt timestamp_ntz, room string, features array<double>, labels map<string,int>, is_test boolean")
    model = fit_comfort_models(frame, ["m"], feature_names=["x", "c"]).first()
    assert model.classes == [2, 4]
    assert len(model.coef) == 1 and model.accuracy > 0.9


def test_time_span_bounds(spark):
    from roomsense.operators.filters import filter_time_span

    df = spark.createDataFrame(
        [(D(2025, 10, 6, 8),), (D(2025, 10, 13, 8),), (D(2025, 10, 13, 8, 0, 1),), (None,)], "time timestamp_ntz"
    )
    assert filter_time_span(df, "time", "2025-10-06 08:00:00", days=7).count() == 2
    assert filter_time_span(df, "time", "2025-10-06 08:00:00", days=7, closed="left").count() == 1
    assert filter_time_span(df, "time", "2025-10-06 08:00:00", days=7, closed="right").count() == 1
    start = (D(2025, 10, 6, 8) - D(1970, 1, 1)).total_seconds()
    assert filter_time_span(df, "time", start, start + 7 * 86400).count() == 2


def test_empty_correlation_input_gives_no_rows(spark):
    wide = spark.createDataFrame([], "a double, b double")
    assert correlation_matrix(wide, ["a", "b"]).count() == 0
