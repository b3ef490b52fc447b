"""Hand-written expectations for value parsing, clock changes, missing rooms and constant features."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roomsense.functions.buckets import parse_freq
from roomsense.functions.values import epoch_seconds, sensor_value, time_from_text
from roomsense.modeling.frame import feature_moments
from roomsense.operators.sessions import session_stats_by_type
from roomsense.operators.timeline import bucket_stats, dense_grid, fill_gaps, merge_timelines, missing_cells
from roomsense.session import new_work_dir
from roomsense.sources.tables import Tables
from roomsense.sources.vote_csv import EXPORT_COLUMNS, read_votes_csv, write_votes_csv


def test_only_finite_plain_decimals_are_values(spark):
    texts = ["21.4", "-3", "9" * 400, "21.4\n", "1e3", "NaN", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    got = {r.i: r.v for r in df.select("i", sensor_value(F.col("s")).alias("v")).collect()}
    assert [got[i] for i in range(8)] == [21.4, -3.0, None, None, None, None, None, None]
    assert spark.createDataFrame([("2025-10-02 09:15:04\n",)], "s string").select(time_from_text(F.col("s"))).first()[0] is None


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid"])
def test_buckets_and_epochs_do_not_follow_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        t = F.lit("2025-03-30 02:30:00.250001").cast("timestamp_ntz")
        row = spark.range(1).select(parse_freq("1H").label(t), parse_freq("5H", "2025-03-29 00:00:00").label(t), epoch_seconds(t)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    seconds = (dt.datetime(2025, 3, 30, 2, 30, 0, 250001) - dt.datetime(1970, 1, 1)).total_seconds()
    assert tuple(row) == (dt.datetime(2025, 3, 30, 2), dt.datetime(2025, 3, 30, 1), seconds)


def test_a_missing_room_is_a_room_of_its_own(spark):
    day = lambda d: dt.datetime(2025, 10, d)
    rows = [(day(1), "co2", None, 4.0), (day(3), "co2", None, 2.0), (day(1), "co2", "A", 5.0)]
    tagged = spark.createDataFrame(rows, "time timestamp_ntz, measure string, room string, value double")
    daily = parse_freq("1D")
    filled = fill_gaps(bucket_stats(tagged, daily), daily, 3.0)
    got = {(r.dt.day, r.room): (r.value_mean, r.cell_source) for r in filled.collect()}
    assert got == {
        (1, None): (4.0, "observed"),
        (2, None): (3.0, "series_mean"),
        (3, None): (2.0, "observed"),
        (1, "A"): (5.0, "observed"),
        (2, "A"): (5.0, "series_mean"),
        (3, "A"): (5.0, "series_mean"),
    }
    missing = missing_cells(bucket_stats(tagged, daily), daily).collect()
    assert {(r.dt.day, r.room, r.series_observed) for r in missing} == {(2, None, True), (2, "A", True), (3, "A", True)}
    assert merge_timelines(filled, filled).where("cell_source_vote = 'absent'").count() == 0


def test_a_long_series_of_seconds_is_built_in_parts(spark):
    ends = [(dt.datetime(2020, 1, 1), "co2", "A"), (dt.datetime(2025, 12, 31), "co2", "A")]
    grid = dense_grid(spark.createDataFrame(ends, "dt timestamp_ntz, measure string, room string"), parse_freq("1S"))
    row = grid.agg(F.count("*"), F.min("dt"), F.max("dt")).first()
    assert tuple(row) == ((ends[1][0] - ends[0][0]).days * 86_400 + 1, ends[0][0], ends[1][0])


def test_a_constant_feature_has_scale_one_for_any_partitioning(spark):
    df = spark.createDataFrame([([0.1, float(i)], False) for i in range(50)], "features array<double>, is_test boolean")
    for n in (1, 3, 7):
        assert feature_moments(df.repartition(n), 2).first()["scale"][0] == 1.0


def test_session_join_scans_only_the_sessions_time_range(spark, base):
    t = Tables(spark, base)
    plan = session_stats_by_type(t.surveys, t.readings)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(time," in plan and "LessThanOrEqual(time," in plan


def test_vote_csv_keeps_every_text(spark):
    odd = ["", " ", "a,b", 'say "hi"', "it's", "both ' and \"", "back\\slash'", "line\nbreak\r\nend", "1202", "None", "ñ"]
    rows = [(i, x, [x, None, *odd], dt.datetime(2025, 10, 1, 9, 0, 0, i)) for i, x in enumerate(odd)] + [(99, None, None, None), (98, "x", [], None)]
    df = spark.createDataFrame(rows, "id int, room string, reasonsList array<string>, date timestamp_ntz")
    types = {"duration": "int", "score": "int", "timestamp": "double"}
    for c in EXPORT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(types.get(c, "string")))
    path = new_work_dir(spark, "test_votes")
    write_votes_csv(df, path)
    back = {r.id: (r.room, r.reasonsList, r.date) for r in read_votes_csv(spark, path).collect()}
    assert back == {i: (room, reasons, date) for i, room, reasons, date in rows}
    assert len([f for f in os.listdir(path.removeprefix("file:")) if f.startswith("part-")]) == 1


def test_many_tasks_read_one_vote_csv(spark):
    # Made-up texts that look like the beginning of a vote.
    odd = ['\n"feedback",1', '\n', 'x\n"', '"feedback",', "", None, "a\r\nb", '\n""feedback"",']
    rows = [("feedback", i, odd[i % len(odd)], odd[(i // 8) % len(odd)]) for i in range(400)]
    df = spark.createDataFrame(rows, "type string, id int, room string, survey_id string")
    types = {"duration": "int", "score": "int", "timestamp": "double", "reasonsList": "array<string>", "date": "timestamp_ntz"}
    df = df.withColumns({c: F.lit(None).cast(types.get(c, "string")) for c in EXPORT_COLUMNS if c not in df.columns})
    path = new_work_dir(spark, "test_votes")
    write_votes_csv(df, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        back = read_votes_csv(spark, path, "feedback")
        assert back.rdd.getNumPartitions() > 4
        assert sorted(back.select("type", "id", "room", "survey_id").collect(), key=lambda r: r.id) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
