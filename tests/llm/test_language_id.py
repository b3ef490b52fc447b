from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roomsense.llm.language_id import fit_languages, identify_languages, marginals, train


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(5)
    first = np.array([0, 3, 3, 4, 9])
    scores, moves = rng.normal(0, 2, (9, 3)), rng.normal(0, 1, (3, 3))
    got, got_moves = marginals(scores, first, moves)
    expected, expected_moves = np.zeros((9, 3)), np.zeros((3, 3))
    for a, b in zip(first, first[1:]):
        paths = list(product(range(3), repeat=b - a)) if b > a else []
        weight = np.array([np.exp(sum(scores[a + i, y] for i, y in enumerate(p)) + sum(moves[x, y] for x, y in zip(p, p[1:]))) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for i, y in enumerate(p):
                expected[a + i, y] += w
            for x, y in zip(p, p[1:]):
                expected_moves[x, y] += w
    assert np.allclose(got, expected) and np.allclose(got_moves, expected_moves)


def test_labels_words_of_a_text_that_switches_language():
    english = ["the cat sat on the mat and then it went home with the others"] * 20
    german = ["die katze sitzt auf der matte und geht dann mit den anderen nach hause"] * 20
    model = train(english + german, ["en"] * 20 + ["de"] * 20, epochs=20)
    likely, _ = model.label(pa.array(["the cat went home with the others und geht dann nach hause mit der katze"]))
    assert [model.languages[i] for i in likely.argmax(axis=1)] == ["en"] * 7 + ["de"] * 8


def test_odd_texts_and_empty_tables(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "die katze auf der matte", "de"), (3, None, "en"), (4, "", None), (5, "12 !?", "de"), (None, "cat " * 50_000, None), (1, "the cat sat on the mat", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("found", F.lit(1))
    model = fit_languages(df)
    got = sorted((str(r.doc_id), r.lang_pred, r.score > 0) for r in identify_languages(df, model).collect())
    unknown = [(i, "und", False) for i in "345"]
    assert got == sorted([("1", "en", True), ("1", "en", True), ("2", "de", True), ("None", "en", True), *unknown])
    assert identify_languages(df.limit(0), model).collect() == []
    assert {r.lang_pred for r in identify_languages(df, fit_languages(df.limit(0))).collect()} == {"und"}


def test_held_out_accuracy(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.where(held_out), fit_languages(docs.where(~held_out), per_language=60)).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
