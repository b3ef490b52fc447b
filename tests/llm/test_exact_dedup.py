import hashlib
from collections import defaultdict

import pytest

from roomsense.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, Kept string, lang string"


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        stays = [True] + [False] * (len(ids) - 1)
        ids = sorted(ids, key=lambda i: (i != keep, str(i)))
        out += [(i, keep, len(ids), s, digest) for i, s in zip(ids, stays)]
    return sorted(out, key=str)


def answer(df):
    return sorted((tuple(r) for r in df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()), key=str)


@pytest.mark.parametrize("support", [0.001, 0.2])
def test_matches_brute_force_with_odd_rows(spark, support):
    rows = [(i, "the same notice", "x", None) for i in range(60)]
    rows += [(100, None, None, "en"), (101, "", None, "en"), (102, " ", None, None), (103, "é" * 50_000, None, None)]
    rows += [(103, "é" * 50_000, None, None), (None, "no key", None, None), (None, "no key", None, None), (59, "the same notice", "x", None)]
    rows += [(200 + i, f"text {i % 7}", None, None) for i in range(20)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert answer(exact_duplicates(df, support=support)) == brute_force(rows)


def test_empty_table_and_kept_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).collect() == []
    df = spark.createDataFrame([(1, "a", "x", "en"), (2, "a", "y", "fr"), (3, "b", None, None)], SCHEMA)
    kept = drop_exact_duplicates(df)
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
