"""Loading jobs: dump import and time repair, vote CSV export and read, daily refresh.

Each writes its tables below a fresh folder of the shared checkpoint folder
and returns what it wrote, read back with an explicit schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.buckets import parse_freq
from roomsense.functions.values import time_from_text
from roomsense.operators.devices import drop_resent_readings
from roomsense.operators.filters import filter_category, filter_date_range
from roomsense.operators.flatten import flatten_readings, flatten_votes, sensor_entries
from roomsense.operators.tagging import tag_sensor_measures, tag_vote_measures
from roomsense.operators.timeline import bucket_stats, fill_gaps
from roomsense.plans.timeline_jobs import period_query
from roomsense.plans.timelines import VOTE_FILL
from roomsense.schemas import FLAT_READINGS, FLAT_VOTES
from roomsense.session import new_work_dir
from roomsense.sources import dump, refresh, vote_csv
from roomsense.sources.tables import Tables, read_table

FLAT_VOTE_COLUMNS = FLAT_VOTES.fieldNames()
DAILY_STATISTICS = "day date, measure string, room string, value_min double, value_mean double, value_max double, value_std double, value_count long"

# The refresh window of the daily store and the day still receiving data.
REFRESH_FIRST = "2025-09-01"
REFRESH_LAST = "2025-12-31"
REFRESH_TODAY = "2025-12-31"


def reading_time_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dump row's id, its stored time text, and that text as a wall-clock time."""
    raw = read_table(spark, base_dir, "reading_dump")
    return raw.select("_id", F.col("time").alias("time_text"), time_from_text(F.col("time")).alias("time"))


def reading_dump_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings store after bulk-loading the dump: new documents added, none overwritten."""
    t = Tables(spark, base_dir)
    root = new_work_dir(spark, "reading_import")
    store, quarantine = f"{root}/readings", f"{root}/quarantine"
    dump.write_store(t.readings, store, mode="errorifexists")
    dump.import_dump(spark, t.reading_dump, store, quarantine)
    return dump.read_store(spark, store)


def vote_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vote written to one CSV file with a header, read back, and checked against the votes.

    The file's rows must equal the flattened votes exactly (as multisets);
    any row lost or changed by the round trip fails the job.
    """
    t = Tables(spark, base_dir)
    path = new_work_dir(spark, "vote_export")
    flat = flatten_votes(t.surveys).select(*FLAT_VOTE_COLUMNS)
    vote_csv.write_votes_csv(flat, path)
    back = vote_csv.read_votes_csv(spark, path, "feedback").select(*FLAT_VOTE_COLUMNS)
    lost = flat.exceptAll(back).limit(1).count()
    added = back.exceptAll(flat).limit(1).count()
    if lost or added:
        raise RuntimeError(f"vote export at {path} does not read back as the flattened votes")
    return back


def decoded_vote_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored vote export as typed flat votes; malformed rows are quarantined with their reason."""
    typed = vote_csv.read_vote_export(spark, f"{base_dir.rstrip('/')}/vote_export.parquet")
    path = new_work_dir(spark, "vote_export_read")
    outcome = F.when(F.col("problem").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    typed.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in FLAT_VOTES.fields] + ["problem string", "outcome string"]
    )
    stored = spark.read.schema(schema).parquet(path)
    return stored.where(F.col("outcome") == "valid").select(*FLAT_VOTE_COLUMNS)


def vote_csv_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported flat-vote rows as typed votes, list literals decoded, malformed rows held back."""
    return decoded_vote_export(spark, base_dir)


def feedback_timeline_from_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gap-filled vote statistics computed from the flat-vote export instead of the surveys."""
    t = Tables(spark, base_dir)
    q = period_query("1D")
    votes = filter_category(filter_date_range(decoded_vote_export(spark, base_dir), "date", q.ini, q.end), q.category)
    tagged = tag_vote_measures(votes, t.reason_measures, t.sensor_measures)
    values = tagged.select(F.col("date").alias("time"), "room", "measure", F.col("score").cast("double").alias("value"))
    return fill_gaps(bucket_stats(values, q.buckets), q.buckets, VOTE_FILL)


def daily_partition_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day-partitioned flat-readings store after two identical refresh runs."""
    t = Tables(spark, base_dir)
    store = new_work_dir(spark, "daily_refresh")
    days = refresh.day_list(REFRESH_FIRST, REFRESH_LAST)
    today = refresh.day_list(REFRESH_TODAY, REFRESH_TODAY)[0]
    for _ in range(2):
        refresh.refresh_days(spark, t.readings, flatten_readings, store, days, today)
    return refresh.read_refreshed(spark, store, FLAT_READINGS)


def update_daily_statistics(store: str, statistics: str, sensor_map: DataFrame, days: Sequence[dt.date] | None = None) -> None:
    """Compute the statistics per day, measure and room from a readings store, for all days or only some.

    Copies that devices sent again count once; they have the same time, so a day's copies are all in
    its own partition. Only the partitions of the given days are read and replaced.
    """
    rows = sensor_map.sparkSession.read.schema(dump.STORE_SCHEMA).parquet(store).where("day is not null")
    if days is not None:
        rows = rows.where(F.col("day").isin(list(days)))
    tagged = tag_sensor_measures(sensor_entries(drop_resent_readings(rows.drop("day"))), sensor_map)
    stats = bucket_stats(tagged, parse_freq("1D")).withColumn("day", F.to_date("dt")).drop("dt")
    refresh.write_by_day(stats, statistics, "overwrite")


def statistics_after_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sensor statistics after a dump was loaded: only the days that gained readings are computed again."""
    t, root = Tables(spark, base_dir), new_work_dir(spark, "import_statistics")
    store, statistics = f"{root}/readings", f"{root}/statistics"
    dump.write_store(t.readings, store, mode="errorifexists")
    update_daily_statistics(store, statistics, t.sensor_measures)
    for _ in range(2):  # loading the same dump again adds nothing
        loaded = dump.import_dump(spark, t.reading_dump, store, f"{root}/quarantine")
        if loaded["days"]:
            update_daily_statistics(store, statistics, t.sensor_measures, loaded["days"])
    return spark.read.schema(DAILY_STATISTICS).parquet(statistics).select(*[c.split()[0] for c in DAILY_STATISTICS.split(", ")])


def daily_store_redo(
    spark: SparkSession, base_dir: str, store: str, redo_first: str, redo_last: str, today: str = REFRESH_TODAY
) -> DataFrame:
    """Compute the days from ``redo_first`` to ``redo_last`` of the daily store at ``store`` again, after late or withdrawn readings."""
    days = refresh.day_list(redo_first, redo_last)
    refresh.refresh_days(spark, Tables(spark, base_dir).readings, flatten_readings, store, days, dt.date.fromisoformat(today), redo=days)
    return refresh.read_refreshed(spark, store, FLAT_READINGS)
