"""When rooms are in use and when devices fall silent, kept current from the readings stream.

No row's time stamp affects another row's: a batch only adds, under its batch id, what its readings
say about each clock slot, and the current state follows from all slots. So late rows join or split
what was stored before, wrong clocks do no harm, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from roomsense.functions.buckets import parse_freq
from roomsense.functions.values import epoch_micros, ntz, sensor_value
from roomsense.operators.rooms import trimmed
from roomsense.streaming.pipelines import each_batch, write_batch

DEVICE = ["class", "hub", "node"]
MINUTE = 60_000_000


def _slots(rows: DataFrame, keys: list[str], width: str) -> DataFrame:
    """``keys, slot, first, last, n`` of the times in each clock slot."""
    slot = parse_freq(width).label(F.col("time")).alias("slot")
    return rows.groupBy(*keys, slot).agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("n"))


def _stored(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The slots of all batches, each once."""
    schema = ", ".join(f"{k} string" for k in keys) + ", slot timestamp_ntz, first timestamp_ntz, last timestamp_ntz, n long, batch_id long"
    parts = spark.read.schema(schema).parquet(table)
    return parts.groupBy(*keys, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))


def _known_room() -> Column:
    return F.coalesce(trimmed(F.col("class")), F.lit("")) != ""


def movement_slots(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Store each batch's movements per room and half hour; a movement is a value above 0."""
    moved = stream.where(F.col("time").isNotNull() & _known_room() & (sensor_value(F.col("data")["movement"]) > 0))
    rows = moved.select(F.col("class").alias("room"), "time")
    return each_batch(rows, checkpoint, lambda batch, batch_id: write_batch(_slots(batch, ["room"], "30min"), table, batch_id))


def occupied_periods(spark: SparkSession, table: str, minutes: int = 30) -> DataFrame:
    """``room, period_start, period_end, n_movements``: movements at most ``minutes`` (30 or more) apart.

    Movements of a slot always belong together, so a busy room costs one row per half hour.
    """
    slots = _stored(spark, table, ["room"])
    in_order = Window.partitionBy("room").orderBy("slot")
    apart = epoch_micros(F.col("first")) - epoch_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("starts", F.when(apart <= minutes * MINUTE, 0).otherwise(1))
    periods = starts.withColumn("period", F.sum("starts").over(in_order)).groupBy("room", "period")
    return periods.agg(F.min("first").alias("period_start"), F.max("last").alias("period_end"), F.sum("n").alias("n_movements")).drop("period")


def report_slots(stream: DataFrame, table: str, checkpoint: str, since: str, until: str) -> StreamingQuery:
    """Store each batch's reports per device and hour; times outside ``since`` to before ``until`` are wrong clocks."""
    rows = stream.where((F.col("time") >= ntz(since)) & (F.col("time") < ntz(until)) & _known_room()).select(*DEVICE, "time")
    return each_batch(rows, checkpoint, lambda batch, batch_id: write_batch(_slots(batch, DEVICE, "1H"), table, batch_id))


def silences(spark: SparkSession, table: str, now: str, hours: int = 6) -> DataFrame:
    """``class, hub, node, silent_since, back_at``: spans of more than ``hours`` without a report, as known at ``now``.

    ``back_at`` is NULL while the device is still silent.
    """
    slots = _stored(spark, table, DEVICE)
    following = F.lead("first").over(Window.partitionBy(*DEVICE).orderBy("slot"))
    spans = slots.select(*DEVICE, F.col("last").alias("silent_since"), following.alias("back_at"))
    until = F.coalesce(F.col("back_at"), ntz(now))
    return spans.where(epoch_micros(until) - epoch_micros(F.col("silent_since")) > hours * 60 * MINUTE)


def raise_alerts(spark: SparkSession, table: str, alerts: str, now: str, hours: int = 6) -> DataFrame:
    """Add the devices that are silent at ``now`` to the log ``alerts`` and return those added.

    A silence is in the log once, however often this runs. Call it on a schedule, also while nothing arrives.
    """
    silent = silences(spark, table, now, hours).where("back_at is null").select(*DEVICE, "silent_since")
    try:
        raised = spark.read.schema(silent.schema).parquet(alerts)
        silent = silent.join(raised, [*DEVICE, "silent_since"], "left_anti")
    except AnalysisException:
        pass  # no alert has been raised yet
    silent = silent.checkpoint()
    silent.write.mode("append").parquet(alerts)
    return silent
