import math
import random
import re
from collections import Counter

from roomsense.llm import lexical_search
from roomsense.llm.lexical_search import build_index, search_index
from roomsense.session import new_work_dir

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, limit):
    found = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n, total = len(found), sum(sum(c.values()) for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in found.items():
            m = 75 + 25 * sum(counts.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1000000000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if counts[t])
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:limit])]
    return sorted(out)


def corpus():
    rng = random.Random(11)
    word = lambda: rng.choice("the a of Ábaco ñ x1 42 Zoo".split()) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.6)) % 900}"
    text = lambda n: rng.choice([" ", "-", "\n"]).join(word() for _ in range(n))
    docs = [text(int(rng.paretovariate(0.8)) % 400 + 1) for _ in range(400)]
    docs += [None, "", "!?\x00", "the " * 5000, docs[0], docs[0], docs[1].upper()]
    ids = rng.sample(range(-500, 5000), len(docs))
    items = [docs[0], docs[3] + " " + docs[3], text(60), "the", "unheard", "", None, "--"] + [text(9) for _ in range(20)]
    return list(zip(ids, docs)), list(enumerate(items))


def found_by_search(spark, docs, items, limit=20):
    path = new_work_dir(spark, "search-test")
    build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), path)
    queries = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in search_index(spark, path, queries, limit=limit).select("item_id", "rank", "doc_id", "score").collect())


def test_matches_brute_force(spark):
    docs, items = corpus()
    assert found_by_search(spark, docs, items) == brute_force(docs, items, 20)


def test_small_blocks_and_parts_give_the_same(spark, monkeypatch):
    for name, value in {"PART_DOCS": 7, "QUERIES_PER_PASS": 10, "BLOCK_QUERIES": 3, "BLOCK_TERMS": 20, "MATRIX_CELLS": 64}.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs, items = corpus()
    assert found_by_search(spark, docs, items, limit=3) == brute_force(docs, items, 3)


def test_empty_tables_and_clashing_columns(spark):
    assert found_by_search(spark, [], [(1, "a b")]) == []
    assert found_by_search(spark, [(1, "a b")], []) == []
    path = new_work_dir(spark, "search-test")
    build_index(spark.createDataFrame([(1, "a b", 5), (2, "c", 6), (None, "a", 7)], "doc_id int, text string, m int"), path)
    queries = spark.createDataFrame([("q", "b", 9, 8), ("q", "b", 9, 8)], "item string, text string, score int, doc_id int")
    rows = search_index(spark, path, queries).collect()
    assert [(r.item, r["rank"], r.doc_id) for r in rows] == [("q", 1, 1)] * 2
