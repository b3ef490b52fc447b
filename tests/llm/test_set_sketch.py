import numpy as np
import pytest

from roomsense.llm import set_links
from roomsense.llm.set_sketch import drop_sketch_duplicates, merge_registers, set_registers, similarity_likelihood, sketch_duplicate_groups
from tests.llm.test_jaccard_join import brute_force, corpus


@pytest.mark.parametrize("seed,size,percent", [(3, 5, 85), (4, 4, 90)])
def test_matches_brute_force(spark, seed, size, percent):
    rows = corpus(seed)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in sketch_duplicate_groups(df, size=size, percent=percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_odd_rows(spark):
    schema = "doc_id long, text string, component_id long"
    assert sketch_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "a b c d e f", 1), (3, "A B c d e f", 2), (9, "", 3), (8, None, 4), (None, "a b c d e f", 5), (7, "x y " * 30_000, 6)]
    rows += [(i, " ".join(f"w{k}" for k in range(200)) + f" end{i % 2}", i) for i in (20, 21, 21)]
    kept = drop_sketch_duplicates(spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 4, 5, 6, 20]


@pytest.mark.parametrize("size", [40, 600])
def test_registers_merge_and_tell_the_similarity(size):
    rng = np.random.default_rng(size)
    grid = np.arange(0, 1, 0.05)
    for similarity in (0.0, 0.5, 0.9):
        together = [rng.integers(0, 1 << 62, round(2 * size / (1 + similarity)), dtype=np.uint64) for _ in range(60)]
        sets = [part for all_ in together for part in (all_[:size], all_[len(all_) - size :], all_)]
        registers = set_registers(sets)
        a, b, union = registers[::3], registers[1::3], registers[2::3]
        assert (merge_registers(a, b) == union).mean() > 0.999
        n = np.full(60, size)
        guess = grid[similarity_likelihood(n, a, n, b, grid).argmax(axis=1)]
        assert abs(guess.mean() - similarity) < 0.03


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_NODES", 5)
    monkeypatch.setattr(set_links, "ROW_MEMBERS", 7)
    rows = corpus(6)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in sketch_duplicate_groups(df).collect()}
    assert got == brute_force(rows, 5, 85)
