import random

import numpy as np
import pytest

from roomsense.llm.decontamination import drop_contaminated, find_benchmark_passages, simhashes

rng = random.Random(4)
WORDS = [f"w{i}" for i in range(3_000)]


def text(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]


def similarity(a, b):
    """Weighted Jaccard similarity of two word lists, counted by hand."""
    a, b = shingles(a), shingles(b)
    both = sum(min(a.count(s), b.count(s)) for s in set(a + b))
    return both / sum(max(a.count(s), b.count(s)) for s in set(a + b))


@pytest.fixture(scope="module")
def case():
    items = [(i, text(n)) for i, n in enumerate([1, 3, 5, 9, 14, 23, 31, 48, 49, 60, 95, 140, 300])] + [(50, None), (51, ""), (52, "a a a a a a a a a a")]
    docs, expected = [], {}
    for i, passage in items[4:13]:
        words = passage.split()
        for edits in range(5):
            changed = list(words)
            for place in rng.sample(range(len(words)), edits):
                changed[place] = "changed"
            docs.append(f"{text(rng.randrange(50))} {' '.join(changed).upper()}\n{text(rng.randrange(200))}")
            if similarity(words, changed) >= 0.8:
                expected[len(docs) - 1] = i
    docs += [None, "", text(400), text(5_000), "a " * 30 + "b", items[3][1]]
    expected |= {len(docs) - 2: 52, len(docs) - 1: 3}
    return items, docs, expected


def test_finds_every_similar_passage_and_no_other(spark, case):
    items, docs, expected = case
    benchmark = spark.createDataFrame(items[3:], "item_id long, text string")
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, place int")
    found = find_benchmark_passages(df, benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == expected and len(found) == len(expected)
    for r in found:
        words = docs[r.doc_id].lower().split()
        item = dict(items)[r.item_id].split()
        assert r.similarity == pytest.approx(similarity(item, words[r.first_word : r.first_word + len(item)]))
    kept = drop_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(docs))) - set(expected)


def test_short_items_and_empty_tables(spark):
    benchmark = spark.createDataFrame([("x", "only three words"), (None, "one")], "item_id string, text string")
    df = spark.createDataFrame([(1, "here are Only three words again"), (2, "only three"), (3, "one")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(df, benchmark).collect()}
    assert found == {(1, "x"), (3, None)}
    assert find_benchmark_passages(df.limit(0), benchmark).collect() == []
    assert find_benchmark_passages(df, benchmark.limit(0)).collect() == []
    assert drop_contaminated(df, benchmark.limit(0)).count() == 3


def test_simhash_is_the_majority_of_the_words_bits():
    hashes = np.random.default_rng(8).integers(0, 1 << 63, 40, dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    for size, prints in simhashes(hashes).items():
        expected = [np.packbits(2 * bits[i : i + size].sum(axis=0) > size).view(np.uint16) for i in range(len(hashes) - size + 1)]
        assert np.array_equal(prints, expected)
    assert [len(p) for p in simhashes(hashes[:3]).values()] == [3, 2, 0, 0, 0]
