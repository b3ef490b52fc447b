"""Exact duplicates of whole texts, robust to texts that are copied very many times.

A Misra-Gries summary (Spark's ``freqItems``) names every text digest that may hold more than a
given share of all rows. Its candidates are counted exactly; those winners are few (at most
``1 / support``), so they are broadcast, and the many losing copies of a frequent text are settled
inside the tasks that read them. Only the remaining digests are shuffled, and none of them is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", support: float = 0.001) -> DataFrame:
    """Mark which row of every group of identical texts stays.

    Adds ``text_sha256`` (lowercase hex digest of the UTF-8 text), ``group_size`` (rows with that
    text), ``keep_id`` (the group's largest key) and ``kept``. Null counts as the empty text. Rows
    that also share the largest key are repeated rows: exactly one of them is kept. A group whose
    keys are all null keeps one row and has a null ``keep_id``. Input columns with an added name
    are replaced. No rows in, no rows out.
    """
    rows = docs.drop(*ADDED).withColumn("text_sha256", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    frequent = rows.select("text_sha256").freqItems(["text_sha256"], support)
    frequent = frequent.select(F.explode("text_sha256_freqItems").alias("text_sha256")).distinct()
    winners = (
        rows.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    split = rows.join(F.broadcast(winners), "text_sha256", "left")
    loses = F.col("group_size").isNotNull() & ~F.col(key).eqNullSafe(F.col("keep_id"))
    group = Window.partitionBy("text_sha256")
    shuffled = split.where(~loses).select(
        *docs.drop(*ADDED).columns,
        F.coalesce("keep_id", F.max(key).over(group)).alias("keep_id"),
        F.coalesce("group_size", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col(key).desc_nulls_last())) == 1).alias("kept"),
        "text_sha256",
    )
    return split.where(loses).withColumn("kept", F.lit(False)).select(shuffled.columns).unionAll(shuffled)


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows that stay, with their input columns."""
    return exact_duplicates(docs, text, key).where("kept").select(docs.drop(*ADDED).columns)
