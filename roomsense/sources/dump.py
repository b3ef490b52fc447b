"""Bulk-load JSON reading dumps into the day-partitioned readings store.

A dump holds reading documents exported as text: ``time`` as text in several
forms (or junk), ``data`` as JSON object text. Loading parses both, then
inserts only documents whose ``_id`` is new to the store; stored documents
are never overwritten. When a new ``_id`` appears in several dump rows that
are not all equal, none of them is inserted and all go to quarantine.

The store is Parquet partitioned by the day of ``time``; a load appends new
day files and never rewrites existing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from roomsense.functions.values import time_from_text
from roomsense.schemas import READING_DUMP, READINGS
from roomsense.session import checkpoint_root
from roomsense.sources.refresh import settled_days, write_by_day

READING_COLUMNS = READINGS.fieldNames()
# Bits that mark which ids a dump holds (32 MB).
ID_BITS = 2**28
STORE_SCHEMA = T.StructType(READINGS.fields + [T.StructField("day", T.DateType())])


def read_dump(spark: SparkSession, path: str, fmt: str = "parquet", json_array: bool = False) -> DataFrame:
    """A reading dump with its all-text schema.

    ``fmt`` is ``parquet`` or ``json``. JSON dumps are JSON Lines (split
    across tasks) unless ``json_array`` is set: a file holding one JSON
    array is parsed whole by one task, so large dumps should be JSON Lines.
    In JSON, ``time`` and ``data`` may be objects (``{"$date": ...}``, the
    sensor map); they are kept as their JSON text and parsed like text.
    """
    reader = spark.read.schema(READING_DUMP).format(fmt)
    if fmt == "json":
        reader = reader.option("multiLine", "true" if json_array else "false")
    return reader.load(path)


# A number that is the value of a key: the key's closing quote (not an escaped one), a colon, the number.
NUMBER_VALUE = r'((?<!\\)(?:\\\\)*"\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}])'
NESTED_VALUE = r'"\s*:\s*[\[{]'


def json_texts(text: Column) -> Column:
    """A JSON object's values as text: a string's content, and a number exactly as it is written.

    The JSON reader would turn ``21.50`` into ``21.5``, so numbers are quoted first. An object with
    nested values is read as it is.
    """
    quoted = F.when(text.rlike(NESTED_VALUE), text).otherwise(F.regexp_replace(text, NUMBER_VALUE, '$1"$2"'))
    return F.from_json(quoted, "map<string,string>")


def parse_dump(dump: DataFrame) -> DataFrame:
    """Dump rows as readings: parsed ``time`` and ``data`` map; other columns copied.

    ``data``: a JSON object becomes a map of key to value text, ``{}`` an
    empty map, NULL or any other text NULL.
    """
    is_object = F.ltrim(F.col("data")).startswith("{")
    data = F.when(is_object, json_texts(F.col("data")))
    return dump.select(
        "_id",
        time_from_text(F.col("time")).alias("time"),
        "class",
        "hub",
        "node",
        "id",
        data.alias("data"),
    )


def write_store(readings: DataFrame, store: str, mode: str = "append") -> None:
    """Write readings into the store, partitioned by the day of ``time``.

    Readings mostly come in the order of time, so most days are written without a shuffle.
    """
    rows = readings.select(*READING_COLUMNS).withColumn("day", F.to_date("time"))
    write_by_day(rows, store, mode, settled=settled_days(rows))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The readings of a store, without the partition column."""
    return spark.read.schema(STORE_SCHEMA).parquet(store).drop("day")


def likely_among(existing_ids: DataFrame, wanted: DataFrame) -> DataFrame:
    """The existing ``_id`` values that are in ``wanted``, and a few others.

    Every wanted id sets one of ``ID_BITS`` bits by its hash. The bits are small enough to be sent to
    all tasks, so ids that are not wanted are dropped where they are read.
    """
    place = F.pmod(F.xxhash64("_id"), F.lit(ID_BITS)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = wanted.select(part.alias("part"), bit.alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), F.col("bit") % 8)) % 2 == 1
    placed = existing_ids.select("_id", part.alias("part"), bit.alias("bit"))
    return placed.join(F.broadcast(bits), "part").where(is_set).select("_id")


def new_documents(parsed: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Parsed dump rows whose ``_id`` is absent from ``existing_ids``, with a conflict flag.

    Exact repeats collapse to one row; an ``_id`` whose rows differ is
    flagged ``conflict`` (each of its distinct rows is kept for quarantine).
    """
    # Maps cannot be compared or grouped on directly; their sorted entries can.
    # Exact repeats collapse first, inside each task before the shuffle, so
    # many copies of one document never reach a single task.
    keyed = parsed.withColumn("_entries", F.array_sort(F.map_entries("data")))
    distinct = keyed.dropDuplicates([c for c in keyed.columns if c != "data"])
    fresh = distinct.join(likely_among(existing_ids, parsed), "_id", "left_anti")
    # The anti-join leaves rows clustered by _id, so counting an id's
    # versions over a window adds no shuffle.
    versions = F.count("*").over(Window.partitionBy("_id"))
    return fresh.select(*READING_COLUMNS, (versions > 1).alias("conflict"))


def import_dump(spark: SparkSession, dump: DataFrame, store: str, quarantine: str) -> dict:
    """Insert the dump's new documents into ``store``; conflicting ones go to ``quarantine``.

    The result names both and lists the ``days`` that gained readings.

    The candidate rows are checkpointed before the two writes, so both see
    the same rows and the dump is parsed once.
    """
    existing = read_store(spark, store).select("_id")
    checkpoint_root(spark)
    candidates = new_documents(parse_dump(dump), existing).checkpoint(eager=True)
    write_store(candidates.where(~F.col("conflict")).drop("conflict"), store, mode="append")
    bad = candidates.where(F.col("conflict")).withColumn("reason", F.lit("conflicting rows for a new _id"))
    bad.drop("conflict").write.mode("append").parquet(quarantine)
    days = candidates.where(~F.col("conflict") & F.col("time").isNotNull()).select(F.to_date("time").alias("day")).distinct()
    return {"store": store, "quarantine": quarantine, "days": sorted(r["day"] for r in days.collect())}


def import_json_dump(
    spark: SparkSession, src: str, store: str, quarantine: str, json_array: bool = False
) -> dict:
    """Bulk-load a JSON dump (JSON Lines, or JSON arrays with ``json_array``) into ``store``."""
    return import_dump(spark, read_dump(spark, src, fmt="json", json_array=json_array), store, quarantine)
