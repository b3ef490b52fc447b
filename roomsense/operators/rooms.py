"""Rooms as typed by respondents, matched with the sensors' room codes, and what is said about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trimmed(text: Column) -> Column:
    """The text without white space around it, tabs and no-break spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def repair_rooms(surveys: DataFrame, readings: DataFrame) -> DataFrame:
    """``survey_id, room_typed, room, status`` of every survey.

    A typed room that some reading has exactly is ``exact``. Otherwise case and outer white space
    are ignored on both sides: one matching code is the ``repaired`` room; several (``ambiguous``)
    or none (``unknown``) give no room, nor does a ``blank`` one.
    """
    codes = readings.select(F.col("class").alias("code")).distinct().where(trimmed(F.col("code")) != "")
    alike = codes.groupBy(F.lower(trimmed(F.col("code"))).alias("key")).agg(F.count("*").alias("n"), F.min("code").alias("only"))
    typed = surveys.select("survey_id", F.col("room").alias("room_typed"), F.lower(trimmed(F.col("room"))).alias("typed_key"))
    met = typed.join(codes, F.col("room_typed") == F.col("code"), "left").join(alike, F.col("typed_key") == F.col("key"), "left")
    status = (
        F.when(F.coalesce("typed_key", F.lit("")) == "", "blank")
        .when(F.col("code").isNotNull(), "exact")
        .when(F.col("n") == 1, "repaired")
        .when(F.col("n") > 1, "ambiguous")
        .otherwise("unknown")
    )
    room = F.when(F.col("status") == "exact", F.col("code")).when(F.col("status") == "repaired", F.col("only"))
    return met.withColumn("status", status).select("survey_id", "room_typed", room.alias("room"), "status")


def rank_complaints(votes: DataFrame, negative_reasons: DataFrame) -> DataFrame:
    """Per month and room: votes, mean score, its rank (1 is worst) and the complaint given in most votes.

    ``votes`` has ``month, room, score, reasonsList``; ``negative_reasons`` the column ``reason``. A
    reason repeated within a vote counts once; of equally frequent ones the first in code point
    order is named.
    """
    keys = ["month", "room"]
    rooms = votes.groupBy(*keys).agg(F.count("*").alias("n_votes"), F.avg("score").alias("mean_score"))
    given = votes.select(*keys, F.explode(F.array_distinct("reasonsList")).alias("reason"))
    counts = given.join(negative_reasons.distinct(), "reason").groupBy(*keys, "reason").agg(F.count("*").alias("n"))
    top = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("less"), "reason")).alias("top"))
    worst_first = Window.partitionBy("month").orderBy("mean_score")
    return rooms.join(top, keys, "left").select(
        *keys,
        "n_votes",
        "mean_score",
        F.rank().over(worst_first).alias("rank"),
        F.col("top.reason").alias("top_reason"),
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_reason_votes"),
    )
