"""Distribution summaries of a value per group: quartiles, density, histogram.

These back the dashboard's violin and histogram views of daily vote means.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomsense.session import checkpoint_root, shuffle_partitions

QUARTILES = [0.25, 0.5, 0.75]


def summary(values: DataFrame, group: str = "measure", value: str = "v") -> DataFrame:
    """Per group: n, min, quartiles (linear interpolation at p·(n−1)), max and mean.

    ``values`` is evaluated once: everything comes from its stored value counts.
    """
    counted = value_counts(values, group, value)
    n = F.sum(F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(0))
    moments = counted.groupBy(group).agg(
        n.alias("n"),
        F.min(value).alias("v_min"),
        F.max(value).alias("v_max"),
        F.try_divide(F.sum(F.col(value) * F.col("_c")), n).alias("mean"),
    )
    q = counted_quantiles(counted, QUARTILES, group, value).withColumnRenamed(group, "_qg")
    # Null-safe, so a NULL group keeps its quartiles.
    return moments.join(q, F.col(group).eqNullSafe(F.col("_qg")), "left").select(
        group,
        "n",
        "v_min",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        "v_max",
        "mean",
    )


def value_counts(values: DataFrame, group: str, value: str, *more: Column) -> DataFrame:
    """How often each group has each value (``_c``), in order over the partitions ``_pid``.

    ``more`` are further aggregates over the rows of a value.

    The range bounds come from a sample; storing the result once fixes every value's partition.
    """
    spark = values.sparkSession
    counted = (
        values.groupBy(group, value)
        .agg(F.count("*").alias("_c"), *more)
        .repartitionByRange(shuffle_partitions(spark), group, value)
        .withColumn("_pid", F.spark_partition_id())
    )
    checkpoint_root(spark)
    return counted.checkpoint(eager=True)


def exact_quantiles(values: DataFrame, probs: list[float], group: str = "measure", value: str = "v") -> DataFrame:
    """Per group with values: columns ``q0, q1, …``, the exact quantiles at ``probs``."""
    return counted_quantiles(value_counts(values, group, value), probs, group, value)


def value_ranks(counted: DataFrame, group: str, value: str) -> DataFrame:
    """The rows of ``value_counts`` with a value, and the 0-based ranks each holds in its group.

    Adds ``_first`` and ``_last`` (so ``_first`` rows are smaller) and ``_n``, the group's size. No
    group is gathered into one task: a value's rank is its running count inside its partition plus
    the counts of the earlier partitions of its group, taken from a small table with one row per
    partition and group.
    """
    counted = counted.where(F.col(value).isNotNull())
    per_part = counted.groupBy(group, "_pid").agg(F.sum("_c").alias("_pc"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col(group).alias("_og"),
        F.col("_pid").alias("_opid"),
        F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_pc").over(Window.partitionBy(group)).alias("_n"),
    )
    in_part = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    same_part = F.col(group).eqNullSafe(F.col("_og")) & (F.col("_pid") == F.col("_opid"))
    ranked = counted.withColumn("_upto", F.sum("_c").over(in_part)).join(offsets, same_part)
    last = F.col("_offset") + F.col("_upto") - 1
    return ranked.withColumns({"_last": last, "_first": last - F.col("_c") + 1})


def counted_quantiles(counted: DataFrame, probs: list[float], group: str, value: str) -> DataFrame:
    """Exact quantiles from the result of ``value_counts``.

    The quantile at ``p`` interpolates linearly between the values of
    0-based ranks ``floor(p·(n−1))`` and ``ceil(p·(n−1))`` in sorted order.
    """
    ranked = value_ranks(counted, group, value)
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        for end, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            target = F.struct(
                F.lit(i).alias("i"),
                F.lit(end).alias("end"),
                rank.alias("rank"),
                (pos - F.floor(pos)).alias("frac"),
            )
            targets.append(target)
    hits = ranked.select(
        group, value, "_first", "_last", F.explode(F.array(*targets)).alias("t")
    )
    hits = hits.where((F.col("t.rank") >= F.col("_first")) & (F.col("t.rank") <= F.col("_last")))
    picked = hits.groupBy(group, F.col("t.i").alias("i")).agg(
        F.first("t.frac").alias("frac"),
        F.max(F.when(F.col("t.end") == "lo", F.col(value))).alias("lo"),
        F.max(F.when(F.col("t.end") == "hi", F.col(value))).alias("hi"),
    )
    interpolated = F.when(F.col("frac") == 0, F.col("lo")).otherwise(
        F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))
    )
    return picked.groupBy(group).agg(
        *[F.max(F.when(F.col("i") == i, interpolated)).alias(f"q{i}") for i in range(len(probs))]
    )


def approx_quartiles(values: DataFrame, group: str = "measure", value: str = "v", accuracy: int = 1000) -> DataFrame:
    """Per group: exact n and approximate quartiles with rank error about 1/accuracy.

    Built on a mergeable quantile sketch, so each group's state stays small
    however many values it has.
    """
    q = F.percentile_approx(F.col(value), QUARTILES, accuracy)
    return (
        values.groupBy(group)
        .agg(F.count(value).alias("n"), q.alias("_q"))
        .select(
            group,
            "n",
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
        )
    )


def kernel_density(
    values: DataFrame,
    group: str = "measure",
    value: str = "v",
    lo: float = 0.0,
    hi: float = 6.0,
    step: float = 0.1,
    bandwidth: float = 0.25,
) -> DataFrame:
    """Gaussian kernel density per group on the grid ``lo, lo+step, …, hi``.

    Equal values are counted first, then each distinct value contributes to
    every grid point; the work is distinct values × grid points.
    """
    n_points = int(round((hi - lo) / step)) + 1
    counted = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_c"))
    grid = F.transform(F.sequence(F.lit(0), F.lit(n_points - 1)), lambda i: F.round(F.lit(lo) + i * F.lit(step), 10))
    spread = counted.select(group, value, "_c", F.explode(grid).alias("x"))
    z = (F.col("x") - F.col(value)) / F.lit(bandwidth)
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return spread.groupBy(group, "x").agg(
        (F.sum(F.col("_c") * phi) / (F.sum("_c") * F.lit(bandwidth))).alias("density")
    )


def histogram(values: DataFrame, width: float = 0.5, group: str = "measure", value: str = "v") -> DataFrame:
    """Counts per group and bin of ``width``, with totals per group, per bin and overall.

    ``level`` is ``cell``, ``measure`` (bin NULL), ``bin`` (group NULL) or
    ``all``. The first three come from one grouping-sets aggregation; the
    overall total is a global aggregate, so it exists (as 0) even when
    there are no values.
    """
    binned = values.where(F.col(value).isNotNull()).withColumn(
        "bin", (F.floor(F.col(value) / F.lit(width)) * F.lit(width)).cast("double")
    )
    g, b = F.col(group), F.col("bin")
    sets = binned.groupingSets([[g, b], [g], [b]], g, b).agg(F.count("*").alias("n"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "cell").when(F.col("_g") == 1, group).otherwise("bin")
    grouped = sets.select(level.alias("level"), F.col(group), F.col("bin"), F.col("n"))
    total = binned.agg(F.count("*").alias("n")).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias(group),
        F.lit(None).cast("double").alias("bin"),
        F.col("n"),
    )
    return grouped.unionByName(total)


def response_bands(pairs: DataFrame, bands: int = 10) -> DataFrame:
    """Per measure, how the score changes over equally filled bands of the sensed value.

    ``pairs`` has ``measure, x, score``. A value's band follows from the share of its measure's rows
    with a smaller one, so equal values share a band and a band can stay empty.
    """
    sums = (F.sum("score").alias("total"), F.count_if(F.col("score") < 3).alias("low"))
    ranked = value_ranks(value_counts(pairs, "measure", "x", *sums), "measure", "x")
    band = (F.floor(F.col("_first") * bands / F.col("_n")) + 1).cast("int")
    n = F.sum("_c")
    return ranked.groupBy("measure", band.alias("band")).agg(
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        n.alias("n_votes"),
        (F.sum("total") / n).alias("mean_score"),
        (F.sum("low") / n).alias("low_share"),
    )
