"""Score feature vectors with stored model parameters, as column expressions.

A stored model holds ``classes``, ``coef`` (one row per class, or one row
for a binary model), ``intercept``, and the ``mean``/``scale`` used to
standardise features during fitting. Scoring is pure array arithmetic in the
JVM (``zip_with``, ``aggregate``, ``transform``), so it stays in generated
code and needs no model object on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardise(x: Column, mean: Column, scale: Column) -> Column:
    """``(x - mean) / scale`` elementwise."""
    centred = F.zip_with(x, mean, lambda a, m: a - m)
    return F.zip_with(centred, scale, lambda a, s: a / s)


def margins(z: Column, coef: Column, intercept: Column) -> Column:
    """``coef[c] · z + intercept[c]`` for every coefficient row ``c``."""
    return F.transform(
        coef,
        lambda row, i: F.aggregate(F.zip_with(row, z, lambda w, v: w * v), F.lit(0.0), lambda acc, t: acc + t)
        + intercept[i],
    )


def predict_class(
    x: Column,
    classes: Column | None = None,
    coef: Column | None = None,
    intercept: Column | None = None,
    mean: Column | None = None,
    scale: Column | None = None,
) -> Column:
    """The predicted class of features ``x``.

    Binary models: the second class when the margin is positive, else the
    first. Otherwise the class of the largest margin; ties go to the
    smaller class because ``classes`` is sorted and the first maximum wins.
    Model columns default to the model table's column names.
    """
    classes = F.col("classes") if classes is None else classes
    coef = F.col("coef") if coef is None else coef
    intercept = F.col("intercept") if intercept is None else intercept
    mean = F.col("mean") if mean is None else mean
    scale = F.col("scale") if scale is None else scale
    m = margins(standardise(x, mean, scale), coef, intercept)
    multi = F.element_at(classes, F.array_position(m, F.array_max(m)).cast("int"))
    binary = F.when(m[0] > 0, classes[1]).otherwise(classes[0])
    return F.when(F.size(classes) == 2, binary).otherwise(multi).cast("int")


def coefficient_rows(models: DataFrame) -> DataFrame:
    """Every stored weight as ``(measure, class, term, weight)``; terms are the features, then ``intercept``.

    A binary model stores one row of coefficients, for its second class; its
    first class gets a row of zeros. Models with an error give no rows.
    """
    usable = models.where(F.col("error").isNull())
    terms = F.concat(F.col("features"), F.array(F.lit("intercept")))
    per_class = usable.select(
        "measure", terms.alias("terms"), "coef", "intercept", F.posexplode("classes").alias("ci", "class")
    )
    binary = F.size(F.col("coef")) == 1
    fitted_row = F.when(binary, 0).otherwise(F.col("ci"))
    weights = F.concat(F.col("coef")[fitted_row], F.array(F.col("intercept")[fitted_row]))
    zeros = F.transform(F.col("terms"), lambda _: F.lit(0.0))
    weights = F.when(binary & (F.col("ci") == 0), zeros).otherwise(weights)
    rows = per_class.select(
        "measure",
        F.col("class").cast("int").alias("class"),
        F.explode(F.arrays_zip("terms", weights.alias("w"))).alias("e"),
    )
    return rows.select("measure", "class", F.col("e.terms").alias("term"), F.col("e.w").alias("weight"))
