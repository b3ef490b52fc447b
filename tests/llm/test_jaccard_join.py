import random
import re

import numpy as np
import pytest

from roomsense.llm.components import connected_components
from roomsense.llm.jaccard_join import drop_near_duplicates, may_link, near_duplicate_groups, parity_sketch
from roomsense.llm.words import mix


def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((part[a], part[b]), reverse=True)
                part = {i: new if p == old else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def edited(rng, text, edits):
    w = text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"w{rng.randrange(10**6)}"
    return " ".join(w)


def corpus(seed):
    rng = random.Random(seed)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    texts = [None, "", " \t\n", "One", "one", "ONE two", "one\ttwo", "É a", "é a", "a b c d", "a b c d e", "a  b\nc d e"]
    for n in (6, 12, 30, 90, 400):
        for _ in range(4):
            base = text(n)
            texts += [base, base.upper(), base + " " + text(max(1, n // 20))]
            texts += [edited(rng, base, rng.randrange(1 + n // 20)) for _ in range(6)]
    base = text(120)
    texts += [edited(rng, base, rng.randrange(8)) for _ in range(60)]
    texts += [text(5) + " shared licence line of many pages " + text(rng.randrange(1, 9)) for _ in range(40)]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed,size,percent", [(1, 4, 85), (2, 5, 80)])
def test_matches_brute_force(spark, seed, size, percent):
    rows = corpus(seed)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(df, size=size, percent=percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_kept_rows_and_empty_table(spark):
    schema = "doc_id long, text string, component_id long"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "a b c d e f", 1), (3, "A B c d e f", 2), (9, "", 3), (8, None, 4), (None, "a b c d e f", 5)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 4, 5]


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(1000, 1100)}
    rows = found.collect()
    assert len(rows) == len(expected) and {r.node: r.component for r in rows} == expected


@pytest.mark.parametrize("n", [40, 500, 520, 1030, 30_000])
def test_sketches_tell_linked_sets_from_others(n):
    rng = np.random.default_rng(n)
    for _ in range(50):
        # Two sets of n shingles at a similarity of just 0.8, and one that shares a third with the first.
        shared = n * 8 // 9 + 1
        pool = mix(rng.integers(0, 1 << 62, 3 * n, dtype=np.uint64))
        sets = [pool[:n], pool[n - shared : 2 * n - shared], pool[n - n // 3 : 2 * n - n // 3]]
        sketches = [np.frombuffer(parity_sketch(np.sort(x)), np.uint8)[None] for x in sets]
        size = np.array([n])
        assert may_link(size, sketches[0], size, sketches[1], 80)[0]
        assert not may_link(size, sketches[0], size, sketches[2], 80)[0]
