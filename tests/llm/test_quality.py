import numpy as np
from pyspark.sql import functions as F

from roomsense.llm.quality import STATISTICS, document_statistics, drop_low_quality, fit_quality, score_quality


def test_statistics_and_odd_texts(spark):
    texts = [None, "", "   ", "One one two.\nTwo!", "a" * 200_000, "x y z " * 30_000]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, statistics string")
    got = {r[0]: r[1] for r in df.select("doc_id", document_statistics(F.col("text"))).collect()}
    assert all(len(v) == len(STATISTICS) and np.isfinite(v).all() for v in got.values())
    assert got[0] == got[1]
    odds = lambda part, whole: np.log(part / (whole - part))
    shares = [odds(2 + 1.8, 77), odds(0.3, 77), odds(1 + 0.3, 77), odds(1 + 1.8, 77), odds(1 + 0.2, 14)]
    assert np.allclose(got[3], [np.log(77 / 14), *shares, np.log(13 / 14), np.log(12 / 12)])


def test_model_matches_direct_densities(spark):
    rng = np.random.default_rng(3)
    p = len(STATISTICS)
    values = np.concatenate([rng.normal(0, 1, (300, p)), rng.normal(1, 2, (500, p))])
    labels = [0] * 300 + [1] * 500
    rows = [(v.tolist(), q) for v, q in zip(values, labels)] + [(values[0].tolist(), None)]
    model = fit_quality(spark.createDataFrame(rows, "statistics array<double>, quality int").repartition(4), shrinkage=0.0)
    density = []
    for k in (0, 1):
        own = values[np.array(labels) == k]
        cov, away = np.cov(own.T, bias=True), values - own.mean(axis=0)
        log_density = -0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away) - 0.5 * np.linalg.slogdet(cov)[1]
        density.append(log_density + np.log(len(own) / 800))
    assert np.allclose(model.score(values), 1 / (1 + np.exp(density[0] - density[1])))


def test_missing_classes_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5] * 3
    only_good = spark.createDataFrame([(i, 1) for i in range(3)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, only_good).collect()] == [1.0] * 3
    assert score_quality(docs.limit(0), only_good).collect() == []


def test_held_out_accuracy(spark, base):
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, labels).join(labels, "doc_id").where("held_out")
    rows = scored.select("score", "quality").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in rows]) >= 0.9
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() < docs.count()
