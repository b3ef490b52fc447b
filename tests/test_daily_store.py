"""The day-partitioned store: late rows, emptied days, days redone on request, and few files per day."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from roomsense.session import new_work_dir
from roomsense.sources.refresh import day_list, refresh_days, settled_days, write_by_day

DAYS = day_list("2025-10-01", "2025-10-04")


def rows(spark, *times):
    df = spark.createDataFrame([(t,) for t in times], "t string")
    return df.select(F.col("t").cast("timestamp_ntz").alias("time"), F.lit("R").alias("room"))


def stored(spark, store):
    df = spark.read.schema("time timestamp_ntz, room string, day date").parquet(f"{store}/data")
    return sorted(str(r.time) for r in df.collect())


def refresh(spark, store, source, today, **more):
    return refresh_days(spark, source, lambda df: df, store, DAYS, dt.date.fromisoformat(today), **more)


def test_rows_after_the_last_refresh_of_a_day_are_found_the_next_day(spark):
    store = new_work_dir(spark, "test_store")
    refresh(spark, store, rows(spark, "2025-10-01 08:00:00"), "2025-10-01")
    both = rows(spark, "2025-10-01 08:00:00", "2025-10-01 20:00:00", "2025-10-02 07:00:00")
    refresh(spark, store, both, "2025-10-02")
    assert stored(spark, store) == ["2025-10-01 08:00:00", "2025-10-01 20:00:00", "2025-10-02 07:00:00"]
    refresh(spark, store, rows(spark, "2025-10-01 09:00:00"), "2025-10-02")
    assert stored(spark, store) == ["2025-10-01 08:00:00", "2025-10-01 20:00:00"]


def test_closed_days_stay_unless_redone(spark):
    store = new_work_dir(spark, "test_store")
    refresh(spark, store, rows(spark, "2025-10-01 08:00:00", "2025-10-02 08:00:00"), "2025-10-04")
    later = rows(spark, "2025-10-01 09:00:00", "2025-10-03 09:00:00")
    assert refresh(spark, store, later, "2025-10-04") == [dt.date(2025, 10, 4)]
    assert stored(spark, store) == ["2025-10-01 08:00:00", "2025-10-02 08:00:00"]
    for _ in range(2):
        refresh(spark, store, later, "2025-10-04", redo=DAYS[:2])
        assert stored(spark, store) == ["2025-10-01 09:00:00"]


def test_a_day_gets_few_files_however_many_tasks_write(spark):
    path = new_work_dir(spark, "test_files")
    df = spark.range(0, 4_000, 1, 16).select(
        F.timestamp_add("MINUTE", F.col("id"), F.lit("2025-10-01").cast("timestamp_ntz")).alias("time"), F.lit("R").alias("room")
    )
    write_by_day(df.repartition(16).withColumn("day", F.to_date("time")), path)
    files = list(Path(path.removeprefix("file:")).glob("day=*/*.parquet"))
    assert spark.read.parquet(path).count() == 4_000 and len(files) <= 6


def test_days_that_lie_together_are_written_where_they_are(spark):
    """Two days in four tasks each, and a third whose rows are spread over all eight."""
    path = new_work_dir(spark, "test_settled")
    minute = F.when(F.col("id") % 100 == 0, F.lit(2 * 1440)).when(F.col("id") < 800, F.lit(0)).otherwise(F.lit(1440)) + F.col("id") % 100
    df = spark.range(0, 1_600, 1, 16).select(
        F.timestamp_add("MINUTE", minute, F.lit("2025-10-01").cast("timestamp_ntz")).alias("time"), F.lit("R").alias("room")
    )
    spread = df.coalesce(8).withColumn("day", F.to_date("time"))
    settled = settled_days(spread)
    assert settled == [DAYS[:2]]
    write_by_day(spread, path, settled=settled)
    files = {day: len(list(Path(path.removeprefix("file:")).glob(f"day={day}/*.parquet"))) for day in DAYS[:3]}
    assert files == {DAYS[0]: 4, DAYS[1]: 4, DAYS[2]: 1}
    assert sorted(spark.read.parquet(path).drop("day").collect()) == sorted(df.collect())


def test_a_task_with_many_rows_sorts_them_in_groups_of_days(spark, monkeypatch):
    monkeypatch.setattr("roomsense.sources.refresh.SORT_ROWS", 3)
    path = new_work_dir(spark, "test_groups")
    df = rows(spark, *[f"2025-10-0{day} 0{hour}:00:00" for day in (1, 2, 3) for hour in (1, 2)]).coalesce(1)
    daily = df.withColumn("day", F.to_date("time"))
    settled = settled_days(daily)
    assert settled == [[DAYS[0]], [DAYS[1]], [DAYS[2]]]
    write_by_day(daily, path, settled=settled)
    assert sorted(spark.read.parquet(path).drop("day").collect()) == sorted(df.collect())
