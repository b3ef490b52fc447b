"""Structured Streaming pipelines over the readings and surveys sources.

Every pipeline keeps its progress in a checkpoint folder, so stopping and
restarting it neither loses nor repeats rows: the file sink commits each
micro-batch in its metadata log, and ``foreachBatch`` writers put each
batch in a folder named by its batch id and overwrite it on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from pyspark.sql.streaming import StreamingQuery

from roomsense.functions.buckets import parse_freq
from roomsense.operators.filters import drop_error_entries
from roomsense.operators.flatten import flatten_readings, flatten_votes, sensor_entries
from roomsense.operators.sessions import SESSION_KEY, session_entries, survey_sessions

HOUR = parse_freq("1H")
HOUR_KEYS = ["dt", "measure", "room"]
# Tasks that may write files of one day in one micro-batch.
DAY_WRITERS = 4


def _by_day(rows: DataFrame, time_col: str) -> DataFrame:
    """Add ``day`` and bring a batch's rows of a day to a few tasks, so that each day gets few files."""
    days = rows.withColumn("day", F.to_date(time_col))
    return days.repartition("day", F.pmod(F.xxhash64("room", time_col), F.lit(DAY_WRITERS)))


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", max_files: int | None = None
) -> DataFrame:
    """A streaming source over the files of a table folder, with an explicit schema.

    New files added to the folder are picked up by later micro-batches. A
    table stored as one file is watched through its parent folder, filtered
    to that file name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_single_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything available, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def flat_readings_to_table(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append flattened readings to a Parquet table partitioned by the day of ``time``."""
    flat = _by_day(flatten_readings(stream), "time")
    return (
        flat.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )


def flat_votes_to_table(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append one row per vote to a Parquet table partitioned by the day of ``date``."""
    flat = _by_day(flatten_votes(stream), "date")
    return (
        flat.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_batch(batch: DataFrame, table: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch to its own folder; a batch already committed is not written again.

    A replayed batch carries the same rows, so a committed folder is kept; an
    attempt that failed before committing is replaced.
    """
    folder = f"{table}/batch_id={batch_id}"
    if not _committed(batch.sparkSession, folder):
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)


def hour_stats_partials(stream: DataFrame, sensor_map: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Write each batch's partial statistics per hour, measure and room under the batch id.

    The stream keeps no state: a late reading adds to its own hour whenever it arrives, and a wrong
    clock affects nothing but its own row. ``combined_hour_stats`` merges the partials.
    """
    timed = stream.where(F.col("time").isNotNull())
    entries = drop_error_entries(sensor_entries(timed))
    tagged = entries.join(sensor_map.select("sensor", "measure").distinct(), "sensor")
    cells = tagged.select(HOUR.label(F.col("time")).alias("dt"), "measure", "room", "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial_stats(batch, HOUR_KEYS), table, batch_id)

    return each_batch(cells, checkpoint, write)


def each_batch(stream: DataFrame, checkpoint: str, write) -> StreamingQuery:
    """Hand every new micro-batch and its id to ``write``, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(availableNow=True).start()


def combined_hour_stats(spark: SparkSession, table: str) -> DataFrame:
    """The statistics of every hour, measure and room over all batches written so far."""
    merged = merged_stats(spark, table, "dt timestamp_ntz, measure string, room string", HOUR_KEYS)
    return merged.select(
        *HOUR_KEYS,
        F.col("low").alias("value_min"),
        F.col("avg").alias("value_mean"),
        F.col("high").alias("value_max"),
        F.col("std").alias("value_std"),
        F.col("n").alias("value_count"),
    )


def session_partials_stream(readings: DataFrame, surveys: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep session statistics current from two streams, whichever side arrives first and however late.

    Both streams feed one query. Each batch stores its rows below ``root``, then matches its new
    readings with all surveys and its new surveys with the readings stored before; every pair of a
    session and a reading meets in exactly one batch. The matches' partial statistics go to
    ``root/partials``. Nothing is kept in memory between batches, and no row's time stamp affects
    another row. Matching reads only the stored days that the new rows touch.
    """
    spark = readings.sparkSession
    reading = F.struct("time", "class", "hub", "node", "data")
    survey = F.struct("survey_id", "room", "date", "duration")
    kinds = (reading.alias("reading"), survey.alias("survey"))
    reading_type, survey_type = (df.select(k).schema[0].dataType for df, k in zip((readings, surveys), kinds))
    rows = readings.select(kinds[0], F.lit(None).cast(survey_type).alias("survey")).unionAll(
        surveys.select(F.lit(None).cast(reading_type).alias("reading"), kinds[1])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        new_readings = batch.where("reading.time is not null").select("reading.*").withColumn("day", F.to_date("time"))
        new_surveys = batch.where("survey is not null").select("survey.*").withColumn("day", F.to_date("date"))
        # Else a task sorts all that it has read by day, which takes more memory the larger the files are.
        write_batch(new_readings.hint("rebalance", "day"), f"{root}/readings", batch_id, "day")
        write_batch(new_surveys, f"{root}/surveys", batch_id, "day")
        stored = {}
        for name, schema in (("readings", new_readings.schema), ("surveys", new_surveys.schema)):
            table = spark.read.schema(schema.add("batch_id", "long")).parquet(f"{root}/{name}")
            stored[name] = table.where(F.col("batch_id") <= batch_id)
        is_new = F.col("batch_id") == batch_id
        pairs = (
            (stored["surveys"], stored["readings"].where(is_new)),
            (stored["surveys"].where(is_new), stored["readings"].where(~is_new)),
        )
        parts = [session_partials(*_near_days(s, r)) for s, r in pairs]
        write_batch(parts[0].unionAll(parts[1]), f"{root}/partials", batch_id)

    return each_batch(rows, checkpoint, write)


def _near_days(surveys: DataFrame, readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides without the stored days that cannot match the other side."""
    last = F.to_date(F.timestamp_add("HOUR", F.coalesce("duration", F.lit(0)), F.col("date")))
    spans = surveys.select(F.explode(F.sequence("day", F.greatest("day", last))).alias("day"))
    days = [r["day"] for r in spans.distinct().join(readings.select("day").distinct(), "day").collect()]
    return surveys, readings.where(F.col("day").isin(days))


def session_partials(surveys: DataFrame, readings: DataFrame) -> DataFrame:
    """Partial statistics per ``(survey_id, sensor_type)`` of the readings taken in each session."""
    sessions = survey_sessions(surveys)
    entries = session_entries(sessions, readings).withColumnRenamed("sensor", "sensor_type")
    per_session = partial_stats(entries, [*SESSION_KEY, "sensor_type"])
    return sessions.join(per_session, SESSION_KEY).drop(*SESSION_KEY)


def partial_stats(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of one batch: rows, and count, mean, M2, min and max of ``value``."""
    v = F.col("value")
    return entries.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        (F.var_pop(v) * F.count(v)).alias("m2"),
        F.min(v).alias("low"),
        F.max(v).alias("high"),
    )


def merged_stats(spark: SparkSession, table: str, key_schema: str, keys: list[str]) -> DataFrame:
    """Merge the partial statistics of all batches into ``rows, n, avg, low, high, std`` per group.

    Each batch stores its count, mean and sum of squared deviations (M2) per
    group; partials are combined with the pairwise update
    ``M2 = sum(M2_i) + sum(n_i * (mean_i - mean)^2)``, which avoids the
    cancellation of ``sum(v^2) - n * mean^2`` for large values. The grand
    mean is a window over the group, so the merge shuffles the partials once.
    """
    schema = f"{key_schema}, rows long, n long, mean double, m2 double, low double, high double, batch_id long"
    group = Window.partitionBy(*keys)
    parts = spark.read.schema(schema).parquet(table)
    grand = F.try_divide(F.sum(F.col("n") * F.col("mean")).over(group), F.sum("n").over(group))
    spread = F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("grand"), 2)
    merged = parts.withColumn("grand", grand).groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("n").alias("n"),
        F.first("grand", ignorenulls=True).alias("grand"),
        F.sum(spread).alias("m2"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    average = F.when(F.col("n") > 0, F.col("grand")).alias("avg")
    deviation = F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))).alias("std")
    return merged.select(*keys, "rows", "n", average, "low", "high", deviation)


def combined_session_stats(spark: SparkSession, table: str) -> DataFrame:
    """Statistics per session and sensor type over all batches written so far."""
    keys = ["survey_id", "sensor_type"]
    merged = merged_stats(spark, table, "survey_id string, sensor_type string", keys)
    return merged.select(
        *keys,
        F.col("rows").alias("r_count"),
        F.col("avg").alias("r_avg"),
        F.col("low").alias("r_min"),
        F.col("high").alias("r_max"),
        F.col("std").alias("r_std"),
    )
