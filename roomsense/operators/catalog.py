"""Survey catalogue lookups: category resolution, reason polarity, vote validation.

The catalogue (``vote_categories``) has one row per (category, reason) with the
category's statement and the reason's polarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def category_aliases(catalogue: DataFrame) -> DataFrame:
    """``(text, resolved)``: every category name and statement, names winning over statements."""
    names = catalogue.select(F.col("category").alias("text"), F.col("category").alias("resolved"), F.lit(0).alias("rank"))
    statements = catalogue.select(
        F.col("statement").alias("text"), F.col("category").alias("resolved"), F.lit(1).alias("rank")
    )
    both = names.unionByName(statements).distinct()
    return both.groupBy("text").agg(F.min_by("resolved", F.struct("rank", "resolved")).alias("resolved"))


def resolve_category(votes: DataFrame, catalogue: DataFrame, col: str = "category") -> DataFrame:
    """Add ``resolved``: the category whose name equals ``col`` exactly, else whose statement does."""
    aliases = category_aliases(catalogue)
    joined = votes.join(aliases, votes[col] == aliases["text"], "left")
    return joined.drop("text")


def reason_polarity(votes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per listed reason with its position and polarity within the vote's category.

    Input: flat votes. Output: ``survey_id, vote_id, reason_pos, reason, polarity``;
    polarity is ``unknown`` when the reason is not in the resolved category
    or the category does not resolve.
    """
    resolved = resolve_category(votes, catalogue)
    reasons = resolved.select(
        "survey_id",
        F.col("id").alias("vote_id"),
        "resolved",
        F.posexplode("reasonsList").alias("reason_pos", "reason"),
    )
    named = catalogue.select(F.col("category").alias("_cat"), F.col("reason").alias("_reason"), "polarity")
    polarity = named.distinct()
    cond = (reasons["resolved"] == polarity["_cat"]) & (reasons["reason"] == polarity["_reason"])
    tagged = reasons.join(polarity, cond, "left")
    return tagged.select(
        "survey_id",
        "vote_id",
        F.col("reason_pos").cast("int").alias("reason_pos"),
        "reason",
        F.coalesce(F.col("polarity"), F.lit("unknown")).alias("polarity"),
    )


def category_reason_sets(catalogue: DataFrame) -> DataFrame:
    """Per category, its positive, negative and all reasons as arrays."""
    return catalogue.groupBy(F.col("category").alias("_cat")).agg(
        F.collect_set(F.when(F.col("polarity") == "positive", F.col("reason"))).alias("_pos"),
        F.collect_set(F.when(F.col("polarity") == "negative", F.col("reason"))).alias("_neg"),
        F.collect_set("reason").alias("_all"),
    )


def validate_votes(votes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Flat votes plus ``is_valid`` and ``violation`` (the first rule broken, NULL if none).

    Rules in order: ``missing_field`` (category, score, reasonsList or
    reasonsString NULL), ``score_range`` (outside 1-5), ``unknown_category``
    (neither a category name nor a statement), ``reason_mismatch`` (below 3
    every reason must be negative, above 3 positive, at 3 any reason of the
    category). An empty reason list passes. Comparison is exact.
    """
    resolved = resolve_category(votes, catalogue)
    sets = category_reason_sets(catalogue)
    joined = resolved.join(sets, resolved["resolved"] == sets["_cat"], "left")
    reasons = F.col("reasonsList")
    score = F.col("score")

    def all_in(arr_col: str):
        return F.coalesce(F.forall(reasons, lambda r: F.array_contains(F.col(arr_col), r)), F.lit(False))

    reasons_ok = (
        F.when(score < 3, all_in("_neg")).when(score > 3, all_in("_pos")).otherwise(all_in("_all"))
    )
    missing = (
        F.col("category").isNull() | score.isNull() | reasons.isNull() | F.col("reasonsString").isNull()
    )
    violation = (
        F.when(missing, F.lit("missing_field"))
        .when((score < 1) | (score > 5), F.lit("score_range"))
        .when(F.col("resolved").isNull(), F.lit("unknown_category"))
        .when(~reasons_ok, F.lit("reason_mismatch"))
    )
    out = joined.withColumn("violation", violation).withColumn("is_valid", F.col("violation").isNull())
    return out.drop("_cat", "_pos", "_neg", "_all")
