"""Keep a day-partitioned store of flattened readings current.

The store holds flat readings partitioned by ``day`` (the day of ``time``),
plus a small manifest of the days it has completed. A refresh for a list of
days computes each requested day missing from the manifest and always
recomputes ``today`` (still receiving data); completed closed days are left
untouched unless the caller asks to redo them. Day partitions are replaced with dynamic partition overwrite, so
rerunning a day never duplicates rows, and the manifest is only updated
after the data write: a run stopped half way is simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from roomsense.functions.values import ntz

MANIFEST = "_days"
# A day may get so many files, or more if each holds so many rows.
DAY_FILES = 4
FILE_ROWS = 50_000
# Rows that a task sorts at a time when it writes what it has read.
SORT_ROWS = 1_500_000


def day_list(first: str, last: str) -> list[dt.date]:
    """Every day from ``first`` to ``last``, both included."""
    lo, hi = sorted((dt.date.fromisoformat(first), dt.date.fromisoformat(last)))
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def completed_days(spark: SparkSession, store: str) -> set[dt.date]:
    """Days recorded in the store's manifest (one small row per day)."""
    try:
        rows = spark.read.schema("day date, refreshed_at timestamp_ntz").parquet(f"{store}/{MANIFEST}").collect()
    except AnalysisException:
        return set()
    return {r["day"] for r in rows}


def refresh_days(
    spark: SparkSession,
    source: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
    store: str,
    days: list[dt.date],
    today: dt.date,
    time_col: str = "time",
    redo: Collection[dt.date] = (),
) -> list[dt.date]:
    """Compute the missing days, ``today`` and the days to ``redo`` into ``store``; returns the days written.

    ``flatten`` turns source rows into the stored rows, which must carry
    ``time_col``. Source rows are selected by a pushed-down time range and
    an exact day test. Only days before ``today`` count as completed: today
    and later days still receive data and are computed again by every run. A
    recomputed day without rows is emptied.
    """
    done = completed_days(spark, store)
    todo = sorted({d for d in days if d not in done or d in set(redo)} | {today} | set(redo))
    lo = f"{todo[0]} 00:00:00"
    hi = f"{todo[-1] + dt.timedelta(days=1)} 00:00:00"
    t = F.col(time_col)
    scoped = source.where((t >= ntz(lo)) & (t < ntz(hi)) & F.to_date(t).isin(todo))
    rows = flatten(scoped).withColumn("day", F.to_date(F.col(time_col)))
    before = _day_files(spark, f"{store}/data")
    write_by_day(rows, f"{store}/data", "overwrite", time_col)
    # A day that was written has new files only, so files that stayed belong to a day without rows now.
    kept = before & _day_files(spark, f"{store}/data")
    for day in sorted({day for day, _ in kept if day in todo}):
        rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{store}/data/day={day}")
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    closed = sorted(d for d in done | set(todo) if d < today)
    manifest = spark.createDataFrame([(d, stamp) for d in closed], "day date, refreshed_at timestamp_ntz")
    # The manifest was read into memory above, so overwriting it reads nothing it writes.
    # A run stopped before this point leaves the old manifest: its days are redone.
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{store}/{MANIFEST}")
    return todo


def _day_files(spark: SparkSession, data: str) -> set[tuple[dt.date, str]]:
    """The stored files and the day that each belongs to."""
    try:
        files = spark.read.schema("day date").parquet(data).inputFiles()
    except AnalysisException:
        return set()
    return {(dt.date.fromisoformat(f.rsplit("/day=", 1)[1][:10]), f) for f in files}


def settled_days(rows: DataFrame) -> list[list[dt.date]]:
    """The days whose rows lie together already, in few tasks or in large parts.

    They are dealt into groups, so small that a task can sort its rows of one group in memory.
    """
    parts = rows.select("day", F.spark_partition_id().alias("task")).groupBy("day", "task").count()
    parts = parts.withColumn("held", F.sum("count").over(Window.partitionBy("task"))).where("day is not null")
    days = parts.groupBy("day").agg(F.count("*").alias("tasks"), F.avg("count").alias("rows"), F.max("held").alias("held"))
    found = days.where((F.col("tasks") <= DAY_FILES) | (F.col("rows") >= FILE_ROWS)).orderBy("day").collect()
    n = max((r["held"] // SORT_ROWS + 1 for r in found), default=0)
    return [group for i in range(n) if (group := [r["day"] for r in found[i::n]])]


def write_by_day(
    rows: DataFrame, path: str, mode: str = "append", time_col: str = "time", settled: Collection[list[dt.date]] = ()
) -> None:
    """Write rows partitioned by their ``day``, in a few files per day.

    Rows of a day are brought together first (a very large day is split again), else every task
    would write a file for every day it holds. Rows of the ``settled`` groups of days are written by the
    tasks that read them, group by group and without a shuffle. All are sorted by room and time, so
    later filters skip most of a file.
    """
    order = [c for c in ("day", "room", "class", time_col) if c in rows.columns]
    in_days = lambda days: F.coalesce(F.col("day").isin(days), F.lit(False))
    placed = rows.where(~in_days([day for group in settled for day in group])).hint("rebalance", "day")
    for group in settled:
        placed = placed.unionAll(rows.where(in_days(group)))
    (
        placed.sortWithinPartitions(*order)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_refreshed(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The stored rows (without the partition column)."""
    full = T.StructType(schema.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(full).parquet(f"{store}/data").drop("day")
