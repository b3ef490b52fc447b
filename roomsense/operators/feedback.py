"""What respondents say: reasons given together, and ratings per course and survey category."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.operators.rooms import trimmed


def survey_reasons(surveys: DataFrame) -> DataFrame:
    """``survey_id, reasons`` of every survey that gives a reason: its distinct reasons over all votes.

    Case and white space around a reason don't count; blank reasons are none.
    """
    lists = F.flatten(F.transform("votingTuple", lambda vote: F.coalesce(vote["reasonsList"], F.array().cast("array<string>"))))
    given = F.transform(lists, lambda reason: F.lower(trimmed(reason)))
    reasons = F.array_distinct(F.filter(given, lambda reason: reason != ""))
    return surveys.select("survey_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def reason_combinations(reasons: DataFrame, least_surveys: int = 3, least_share: float = 0.01) -> DataFrame:
    """``reasons, n_surveys, share, lift`` of every set of two or more reasons that enough surveys hold.

    ``lift`` compares the share with what independent reasons would give. Without surveys there are no rows.
    """
    n = reasons.count()
    if not n:
        return reasons.sparkSession.createDataFrame([], "reasons array<string>, n_surveys long, share double, lift double")
    least = max(least_surveys, math.ceil(least_share * n - 1e-9))
    # Half a survey less, so that rounding never asks for one more.
    sets = FPGrowth(itemsCol="reasons", minSupport=(least - 0.5) / n).fit(reasons).freqItemsets
    sets = sets.select(F.array_sort("items").alias("reasons"), F.col("freq").alias("n_surveys"), (F.col("freq") / n).alias("share"))
    alone = sets.where("size(reasons) = 1").select(F.col("reasons")[0].alias("reason"), F.col("share").alias("single"))
    split = sets.where("size(reasons) > 1").withColumn("reason", F.explode("reasons")).join(alone, "reason")
    expected = split.groupBy("reasons", "n_surveys", "share").agg(F.product("single").alias("expected"))
    return expected.select("reasons", "n_surveys", "share", (F.col("share") / F.col("expected")).alias("lift"))


def course_report(votes: DataFrame) -> DataFrame:
    """Ratings per course and category, per course, per category and over all, from ``survey_id, course, category, score``.

    ``level`` says which of these a row is; a column that is summed over is NULL.
    """
    course, category = F.col("course"), F.col("category")
    sums = votes.groupingSets([[course, category], [course], [category], []], course, category).agg(
        F.countDistinct("survey_id").alias("n_surveys"),
        F.count("*").alias("n_votes"),
        F.avg("score").alias("mean_score"),
        (F.count_if(F.col("score") < 3) / F.count("*")).alias("low_share"),
        F.grouping_id().alias("summed"),
    )
    level = F.element_at(F.array(*map(F.lit, ("course and category", "course", "category", "all"))), F.col("summed").cast("int") + 1)
    return sums.select(level.alias("level"), "course", "category", "n_surveys", "n_votes", "mean_score", "low_share")
