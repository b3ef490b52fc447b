"""Loading jobs against their reference SQL, plus list-literal and refresh edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomsense.operators.flatten import flatten_readings
from roomsense.plans import loading_jobs as lj
from roomsense.plans import loading_sql as ls
from roomsense.schemas import FLAT_READINGS, READING_DUMP, READINGS
from roomsense.session import new_work_dir
from roomsense.sources import refresh
from roomsense.sources.dump import import_dump, parse_dump, write_store
from roomsense.sources.vote_csv import decode_list, list_problem
from tests.frames import assert_same_rows

CASES = [
    (lj.reading_time_repair, ls.READING_TIME_REPAIR_SQL),
    (lj.reading_dump_import, ls.READING_DUMP_IMPORT_SQL),
    (lj.vote_csv_export, ls.VOTE_CSV_EXPORT_SQL),
    (lj.vote_csv_read, ls.VOTE_CSV_READ_SQL),
    (lj.feedback_timeline_from_export, ls.FEEDBACK_TIMELINE_FROM_EXPORT_SQL),
    (lj.daily_partition_refresh, ls.DAILY_PARTITION_REFRESH_SQL),
    (lj.statistics_after_import, ls.STATISTICS_AFTER_IMPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, job, sql):
    assert_same_rows(job(spark, base), duck.execute(sql).df())


def test_list_literals_decode_without_evaluation(spark):
    # Cells made up for this test, including code that must never run.
    cells = [
        ("['Mucho calor', 'Aire cargado']", ["Mucho calor", "Aire cargado"], None),
        ("('Silencio',)", ["Silencio"], None),
        ('["it\'s", \'b\']', ["it's", "b"], None),
        ("[]", [], None),
        ("", None, None),
        ("['Aplicada'", None, "bad"),
        ("__import__('os').listdir('.')", None, "bad"),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cells], "c string")
    got = df.select(
        decode_list(F.when(F.col("c") != "", F.col("c"))).alias("v"), list_problem(F.col("c")).alias("p")
    ).collect()
    for (cell, want, problem), row in zip(cells, got):
        assert row.v == want, cell
        assert (row.p is not None) == (problem is not None), cell


def test_numbers_in_a_dump_keep_their_text(spark):
    # Payloads made up for this test.
    cells = [
        ('{"a": 21.50, "b": 1e3 , "c":-0}', {"a": "21.50", "b": "1e3", "c": "-0"}),
        ('{"a": "x \\": 1.50, y", "b\\\\": 2.0}', {"a": 'x ": 1.50, y', "b\\": "2.0"}),
        ('{"a": null, "b": true, "c": ""}', {"a": None, "b": "true", "c": ""}),
        ("{}", {}),
        ('{"a": {"b": 1.5}}', {"a": '{"b":1.5}'}),
        ("[1]", None),
        (None, None),
    ]
    df = spark.createDataFrame([("i", None, "c", "h", "n", None, text) for text, _ in cells], READING_DUMP)
    assert [r.data for r in parse_dump(df).collect()] == [want for _, want in cells]


def test_only_days_that_gained_readings_are_computed_again(spark):
    # Readings made up for this test; the second dump row is a copy of a stored reading.
    at = lambda day, hour: dt.datetime(2025, 9, day, hour)
    rows = [("a", at(1, 8), "R", "h", "n", None, {"co2": "400"}), ("b", at(2, 8), "R", "h", "n", None, {"co2": "500"})]
    text = [("c", "2025-09-02 09:00:00", "R", "h", "n", None, '{"co2": 600}'), ("d", "2025-09-02 08:00:00", "R", "h", "n", None, '{"co2": 500}')]
    root, sensors = new_work_dir(spark, "statistics_test"), spark.createDataFrame([("co2", "co2")], "sensor string, measure string")
    store, statistics = f"{root}/readings", f"{root}/statistics"
    write_store(spark.createDataFrame(rows, READINGS), store)
    lj.update_daily_statistics(store, statistics, sensors)
    files = lambda: {r.day: r.file for r in spark.read.parquet(statistics).select("day", F.input_file_name().alias("file")).collect()}
    before, dump = files(), spark.createDataFrame(text, READING_DUMP)
    loaded = import_dump(spark, dump, store, f"{root}/quarantine")
    assert loaded["days"] == [dt.date(2025, 9, 2)]
    lj.update_daily_statistics(store, statistics, sensors, loaded["days"])
    after = files()
    assert after[dt.date(2025, 9, 1)] == before[dt.date(2025, 9, 1)] and after[dt.date(2025, 9, 2)] != before[dt.date(2025, 9, 2)]
    assert {(r.day.day, r.value_mean, r.value_count) for r in spark.read.parquet(statistics).collect()} == {(1, 400.0, 1), (2, 550.0, 2)}
    assert import_dump(spark, dump, store, f"{root}/quarantine")["days"] == []


def test_refresh_rewrites_only_today(spark):
    # Readings made up for this test: two days, then a late reading for "today".
    rows = [
        ("a", dt.datetime(2025, 9, 1, 10), "R1", "H", "N", None, {"co2": "400"}),
        ("b", dt.datetime(2025, 9, 2, 10), "R1", "H", "N", None, {"co2": "410"}),
    ]
    store = new_work_dir(spark, "refresh_test")
    days = refresh.day_list("2025-09-01", "2025-09-02")
    today = dt.date(2025, 9, 2)
    first = refresh.refresh_days(spark, spark.createDataFrame(rows, READINGS), flatten_readings, store, days, today)
    assert first == days
    more = rows + [
        ("c", dt.datetime(2025, 9, 2, 11), "R1", "H", "N", None, {"co2": "420"}),
        ("d", dt.datetime(2025, 9, 1, 11), "R1", "H", "N", None, {"co2": "430"}),
    ]
    second = refresh.refresh_days(spark, spark.createDataFrame(more, READINGS), flatten_readings, store, days, today)
    assert second == [today]
    ids = sorted(r.id for r in refresh.read_refreshed(spark, store, FLAT_READINGS).collect())
    assert ids == ["a", "b", "c"]


def test_json_dumps_read_like_parquet(spark, base):
    from roomsense.sources import dump

    parquet = dump.read_dump(spark, f"{base}/reading_dump.parquet")
    root = new_work_dir(spark, "dump_json")
    parquet.write.json(f"{root}/lines")
    lines = dump.read_dump(spark, f"{root}/lines", fmt="json")
    assert sorted(map(tuple, lines.collect()), key=str) == sorted(map(tuple, parquet.collect()), key=str)
    # One JSON array holding a few documents, written here for the test.
    import json
    import os
    import tempfile

    docs = [{"_id": "a1", "time": {"$date": "2025-10-02T09:15:04Z"}, "class": "1202", "hub": "00F0", "node": "1",
             "id": None, "data": {"co2": 412.5, "error": "E03"}}]
    folder = tempfile.mkdtemp(prefix="dump-array-")
    with open(os.path.join(folder, "dump.json"), "w") as fh:
        json.dump(docs, fh)
    parsed = dump.parse_dump(dump.read_dump(spark, folder, fmt="json", json_array=True)).collect()
    assert parsed[0].time == dt.datetime(2025, 10, 2, 9, 15, 4)
    assert parsed[0].data == {"co2": "412.5", "error": "E03"}
    assert parsed[0]["class"] == "1202"


def test_new_documents_collapse_repeats_and_flag_conflicts(spark):
    from roomsense.sources import dump

    t = "2025-10-02 09:00:00"
    rows = [
        # stored already: never a candidate
        ("a1", t, "R1", "h", "n", None, {"co2": "400"}),
        # three exact copies (map entries in another order) collapse to one
        ("b1", t, "R1", "h", "n", None, {"co2": "410", "noise": "30"}),
        ("b1", t, "R1", "h", "n", None, {"noise": "30", "co2": "410"}),
        ("b1", t, "R1", "h", "n", None, {"co2": "410", "noise": "30"}),
        # two versions of one new id: both kept and flagged
        ("c1", t, "R2", "h", "n", None, {"co2": "420"}),
        ("c1", t, "R2", "h", "n", None, {"co2": "999"}),
        # an empty payload and a missing one are different versions
        ("d1", t, "R3", "h", "n", None, {}),
        ("d1", t, "R3", "h", "n", None, None),
    ]
    parsed = spark.createDataFrame(rows, READINGS.simpleString().replace("timestamp_ntz", "string")).withColumn(
        "time", F.col("time").cast("timestamp_ntz")
    )
    existing = spark.createDataFrame([("a1",)], "_id string")
    got = dump.new_documents(parsed, existing).groupBy("_id").agg(
        F.count("*").alias("n"), F.bool_and("conflict").alias("all_conflict"), F.bool_or("conflict").alias("any")
    )
    result = {r["_id"]: (r["n"], r["all_conflict"], r["any"]) for r in got.collect()}
    assert result == {"b1": (1, False, False), "c1": (2, True, True), "d1": (2, True, True)}


def test_stored_ids_that_a_dump_lacks_are_dropped_before_the_comparison(spark):
    from roomsense.sources import dump

    stored = spark.range(100_000).select(F.concat(F.lit("i"), "id").alias("_id"))
    wanted = spark.range(99_000, 101_000).select(F.concat(F.lit("i"), "id").alias("_id"))
    found = {r["_id"] for r in dump.likely_among(stored, wanted).collect()}
    assert {f"i{n}" for n in range(99_000, 100_000)} <= found and len(found) < 1_100
