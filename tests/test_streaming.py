"""Streaming jobs: equal to their batch definitions, also across several micro-batches."""

import pytest
from pyspark.sql import functions as F

from roomsense.plans import survey_sql as sq
from roomsense.plans import timeline_jobs as tj
from roomsense.plans import timeline_sql as ts
from roomsense.plans import survey_jobs
from roomsense.schemas import READINGS, SURVEYS
from roomsense.session import new_work_dir
from roomsense.sources.tables import Tables
from roomsense.streaming import jobs as sj
from roomsense.streaming import pipelines as p
from tests.frames import assert_same_rows

CASES = [
    (sj.streaming_readings_flatten, sq.READINGS_FLATTEN_SQL),
    (sj.streaming_vote_flatten, sq.SURVEYS_FLATTEN_SQL),
    (sj.streaming_room_hour_stats, ts.HOURLY_SENSOR_BUCKET_STATS_SQL),
    (sj.streaming_session_sensor_stats, sq.SESSION_SENSOR_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, job, sql):
    assert_same_rows(job(spark, base), duck.execute(sql).df())


CHUNK_EDGES = ["2025-10-10 00:00:00", "2025-11-20 00:00:00"]


def _chunk(col):
    """0, 1 or 2: the time-ordered file a row arrives in (NULL times first)."""
    c = F.col(col)
    return F.when(c.isNull() | (c < F.lit(CHUNK_EDGES[0]).cast("timestamp_ntz")), 0).when(
        c < F.lit(CHUNK_EDGES[1]).cast("timestamp_ntz"), 1
    ).otherwise(2)


@pytest.fixture(scope="module")
def split_sources(spark, base):
    """Readings and surveys as three files in time order. Some readings of the last
    two days before an edge arrive one file late, inside the three-day tolerance."""
    t = Tables(spark, base)
    root = new_work_dir(spark, "stream_split")
    edge_near = F.lit(False)
    for edge in CHUNK_EDGES:
        e = F.lit(edge).cast("timestamp_ntz")
        edge_near = edge_near | ((F.col("time") < e) & (F.col("time") >= F.timestamp_add("DAY", F.lit(-2), e)))
    late = edge_near & (F.pmod(F.xxhash64("_id"), F.lit(4)) == 0)
    readings = t.readings.withColumn("part", _chunk("time") + F.when(late, 1).otherwise(0))
    surveys = t.surveys.withColumn("part", _chunk("date"))
    for part in range(3):
        readings.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{root}/readings/p{part}")
        surveys.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{root}/surveys/p{part}")
    return root


def test_hour_stats_across_batches(spark, base, split_sources):
    root = new_work_dir(spark, "stream_split_hours")
    t = Tables(spark, base)
    stream = p.read_stream(spark, f"{split_sources}/readings/*", READINGS, max_files=1)
    p.run_until_caught_up(p.hour_stats_partials(stream, t.sensor_measures, f"{root}/changes", f"{root}/ckpt"))
    batches = spark.read.parquet(f"{root}/changes").select("batch_id").distinct().count()
    assert batches >= 2
    got = p.combined_hour_stats(spark, f"{root}/changes")
    want = tj.hourly_sensor_bucket_stats(spark, base).toPandas()
    assert_same_rows(got, want)


def test_session_stats_across_batches(spark, base, split_sources):
    root = new_work_dir(spark, "stream_split_sessions")
    readings = p.read_stream(spark, f"{split_sources}/readings/*", READINGS, max_files=1)
    surveys = p.read_stream(spark, f"{split_sources}/surveys/*", SURVEYS, max_files=1)
    p.run_until_caught_up(p.session_partials_stream(readings, surveys, root, f"{root}/ckpt"))
    got = p.combined_session_stats(spark, f"{root}/partials")
    want = survey_jobs.session_sensor_stats(spark, base).toPandas()
    assert_same_rows(got, want)


def test_partial_stats_merge_keeps_precision_for_large_values(spark):
    """Batches of values near 1e9 with a spread of a few units: the merged std matches numpy."""
    import numpy as np

    root = new_work_dir(spark, "stream_partials")
    batches = [[1e9 + 1.0, 1e9 + 2.0, 1e9 + 4.0], [1e9 + 3.0], [], [1e9 + 7.5, 1e9 - 0.5]]
    for batch_id, values in enumerate(batches):
        rows = [("s1", "co2", v) for v in values] + [("s1", "error", None)]
        batch = spark.createDataFrame(rows, "survey_id string, sensor_type string, value double")
        p.write_batch(p.partial_stats(batch, ["survey_id", "sensor_type"]), f"{root}/parts", batch_id)
    got = {r["sensor_type"]: r for r in p.combined_session_stats(spark, f"{root}/parts").collect()}
    values = np.array([v for b in batches for v in b])
    co2 = got["co2"]
    assert co2["r_count"] == len(values)
    assert co2["r_avg"] == pytest.approx(values.mean(), rel=1e-15)
    # Means near 1e9 are stored to about 1e-7 absolute, which bounds the std's
    # precision; a sum-of-squares merge would lose every digit here.
    assert co2["r_std"] == pytest.approx(values.std(ddof=1), rel=1e-7)
    assert (co2["r_min"], co2["r_max"]) == (values.min(), values.max())
    error = got["error"]
    assert error["r_count"] == len(batches)
    assert error["r_avg"] is None and error["r_std"] is None and error["r_min"] is None


def test_a_wrong_clock_makes_no_other_reading_late(spark):
    """A stamp from 2031 in the first file, surveys known ahead, and a restart between the files."""
    root = new_work_dir(spark, "stream_wrong_clock")
    surveys = [("s1", "2025-10-06 09:00:00", 1, "R"), ("s2", "2031-01-01 09:00:00", 2, "R"), ("s3", "2025-10-06 09:00:00", 1, "R")]
    files = [
        [("a", "2031-01-01 10:00:00", "5"), ("b", "2025-10-06 09:10:00", "1")],
        [("c", "2025-10-06 09:20:00", "2"), ("d", "2025-10-06 10:00:00", "6"), ("e", "1970-01-01 00:00:00", "9")],
    ]

    def survey_file(rows, name):
        df = spark.createDataFrame(rows, "survey_id string, date string, duration int, room string")
        df = df.withColumn("date", F.col("date").cast("timestamp_ntz")).withColumns({c: F.lit(None).cast("string") for c in ("subjectId", "projectId")})
        votes = F.lit(None).cast(SURVEYS["votingTuple"].dataType).alias("votingTuple")
        df.select(*[votes if c == "votingTuple" else c for c in SURVEYS.fieldNames()]).write.parquet(f"{root}/in/surveys/{name}")

    survey_file(surveys[:2], "f0")
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, "_id string, time string, v string").select(
            "_id", F.col("time").cast("timestamp_ntz").alias("time"), F.lit("R").alias("class"), F.lit("h").alias("hub"), F.lit("n").alias("node"), F.lit("").alias("id"), F.create_map(F.lit("co2"), "v").alias("data")
        )
        df.write.parquet(f"{root}/in/readings/f{i}")
        if i:
            survey_file(surveys[2:], "f1")
        sources = [p.read_stream(spark, f"{root}/in/{n}/*", s) for n, s in (("readings", READINGS), ("surveys", SURVEYS))]
        p.run_until_caught_up(p.session_partials_stream(*sources, f"{root}/out", f"{root}/ckpt"))
    got = {r.survey_id: (r.r_count, r.r_avg, r.r_min, r.r_max) for r in p.combined_session_stats(spark, f"{root}/out/partials").collect()}
    assert got == {"s1": (3, 3.0, 1.0, 6.0), "s2": (1, 5.0, 5.0, 5.0), "s3": (3, 3.0, 1.0, 6.0)}


def test_readings_of_a_day_are_stored_together_however_many_tasks_read_them(spark):
    root = new_work_dir(spark, "stream_day_files")
    at = F.timestamp_add("MINUTE", F.col("id"), F.lit("2025-10-06 09:00:00").cast("timestamp_ntz"))
    data = F.create_map(F.lit("co2"), F.col("id").cast("string"))
    made = {"_id": F.col("id").cast("string"), "time": at, "class": F.lit("R"), "date": F.lit("2025-10-06 09:00:00").cast("timestamp_ntz"), "data": data}
    made |= {"survey_id": F.lit("s"), "room": F.lit("R"), "duration": F.lit(1)}
    for name, schema, n in (("readings", READINGS, 12), ("surveys", SURVEYS, 1)):
        columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        spark.range(0, n, 1, n).select(*columns).write.parquet(f"{root}/in/{name}")
    sources = [p.read_stream(spark, f"{root}/in/{n}", s) for n, s in (("readings", READINGS), ("surveys", SURVEYS))]
    p.run_until_caught_up(p.session_partials_stream(*sources, f"{root}/out", f"{root}/ckpt"))
    assert len(spark.read.parquet(f"{root}/out/readings").inputFiles()) == 1
    assert [(r.r_count, r.r_avg) for r in p.combined_session_stats(spark, f"{root}/out/partials").collect()] == [(12, 5.5)]
