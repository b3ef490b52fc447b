"""Data-quality reports on the raw sources: survey votes and sensor devices.

Both are grouped aggregations with map-side combining, so a room or device
holding a large share of all rows is reduced inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.buckets import parse_freq
from roomsense.functions.values import PLAIN_DECIMAL

VIOLATIONS = ["missing_field", "score_range", "unknown_category", "reason_mismatch"]
# Device clocks that reset report times before this moment.
CLOCK_RESET_BEFORE = "2000-01-01 00:00:00"


def vote_quality_summary(validated: DataFrame) -> DataFrame:
    """Per room and week (ending Sunday) of the session date: votes, valid share, violations.

    Input: validated flat votes (``room, date, is_valid, violation``).
    """
    week = parse_freq("1W").label(F.col("date"))
    counts = [F.count("*").alias("n_votes"), F.sum(F.col("is_valid").cast("long")).alias("n_valid")]
    counts += [F.count(F.when(F.col("violation") == v, 1)).alias(f"n_{v}") for v in VIOLATIONS]
    summary = validated.groupBy("room", week.alias("week")).agg(*counts)
    return summary.select(
        "room",
        "week",
        "n_votes",
        "n_valid",
        (F.col("n_valid") / F.col("n_votes")).alias("valid_share"),
        *[f"n_{v}" for v in VIOLATIONS],
    )


def device_health(readings: DataFrame) -> DataFrame:
    """Per device ``(class, hub, node)``: reports, resends, empty and error reports, bad values, times.

    A resend is a report equal to an earlier one in time and payload under
    another ``_id``. ``n_unparsed_values`` counts payload entries other than
    ``error`` whose text is not a plain decimal number. ``n_clock_reset``
    counts times before 2000.
    """
    # Payload equality is all that matters here, so reports are compared on
    # two independently seeded 64-bit hashes of their sorted entries plus a
    # flag for a NULL payload (which hashes like an empty one): the shuffle
    # then carries a few fixed-width columns per report instead of its payload.
    entries = F.array_sort(F.map_entries("data"))
    per_report = readings.select(
        "class",
        "hub",
        "node",
        "time",
        F.xxhash64(F.lit(0), entries).alias("payload_a"),
        F.xxhash64(F.lit(1), entries).alias("payload_b"),
        F.col("data").isNull().alias("no_payload"),
        (F.col("data").isNull() | (F.size("data") == 0)).alias("empty"),
        F.coalesce(F.map_contains_key("data", "error"), F.lit(False)).alias("has_error"),
        F.coalesce(
            F.size(
                F.filter(
                    F.map_entries("data"),
                    lambda e: (e["key"] != "error") & ~F.coalesce(e["value"].rlike(PLAIN_DECIMAL), F.lit(False)),
                )
            ),
            F.lit(0),
        ).alias("unparsed"),
    )
    # Equal reports of one device collapse first; each copy beyond the first is a resend.
    copies = per_report.groupBy("class", "hub", "node", "time", "payload_a", "payload_b", "no_payload").agg(
        F.count("*").alias("copies"),
        F.first("empty").alias("empty"),
        F.first("has_error").alias("has_error"),
        F.first("unparsed").alias("unparsed"),
    )
    return copies.groupBy("class", "hub", "node").agg(
        F.sum("copies").alias("n_reports"),
        F.sum(F.col("copies") - 1).alias("n_resent"),
        F.sum(F.when(F.col("empty"), F.col("copies")).otherwise(0)).alias("n_empty"),
        F.sum(F.when(F.col("has_error"), F.col("copies")).otherwise(0)).alias("n_error_reports"),
        F.sum(F.col("unparsed") * F.col("copies")).cast("long").alias("n_unparsed_values"),
        F.sum(F.when(F.col("time").isNull(), F.col("copies")).otherwise(0)).alias("n_null_time"),
        F.sum(
            F.when(F.col("time") < F.lit(CLOCK_RESET_BEFORE).cast("timestamp_ntz"), F.col("copies")).otherwise(0)
        ).alias("n_clock_reset"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
