import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roomsense.llm import merkle
from roomsense.llm.merkle import folded, merkle_proofs, path_digest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, members):
    """The last node of a run of nodes, and per member the siblings met on the way."""
    beside = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    beside[leaf] += [nodes[j] for j in run if j != i]
        nodes, owners = [digest(*[nodes[i] for i in run]) for run in runs], [[x for i in run for x in owners[i]] for run in runs]
    return nodes[0], dict(zip(members, beside))


def expected(rows):
    groups = {}
    for key, group in rows:
        groups.setdefault(group, []).append(key)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([digest(str(k)) for k in sorted(groups[g])], sorted(groups[g])) for g in order}
    root, upper = climb([trees[g][0] for g in order], order)
    return {k: (digest(str(k)), trees[g][0], root, digest(*trees[g][1][k], *upper[g])) for g in order for k in groups[g]}


@pytest.mark.parametrize("levels", [1, 3])
def test_matches_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    sizes = {"en": 700, "de": 64, "fr": 65, None: 9, "": 1, "é": 8, "zz": 2}
    keys = random.Random(5).sample(range(-3000, 3000), sum(sizes.values()))
    rows = [(keys.pop(), g) for g, n in sizes.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "id long, tree string").repartition(5).withColumn("leaf", F.sha2(F.col("id").cast("string"), 256))
    wrong = F.when(F.col("id") % 3 == 0, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    found = merkle_proofs(df.withColumn("size", wrong), "leaf", "id", "tree", carried=["size"])
    found = found.withColumns({"proof": path_digest(F.col("path")), "back": folded(F.col("path"), F.col("size"))}).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof) for r in found} == expected(rows) and len(found) == len(rows)
    assert all((r.back == r.root) == (r.id % 3 != 0) for r in found)


def test_row_digest_and_small_tables(spark):
    df = spark.createDataFrame([(1, None, "é"), (None, "", "x")], "a int, b string, c string")
    got = [r[0] for r in df.select(row_digest([F.col(c) for c in "abc"])).collect()]
    assert got == [digest("1:1", "-", "2:é"), digest("-", "0:", "1:x")]
    df = df.withColumn("leaf", row_digest([F.col("a")]))
    assert merkle_proofs(df.limit(0), "leaf", "a", "b").collect() == []
    one = merkle_proofs(df.where("a = 1"), "leaf", "a", "b").first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert merkle_proofs(df.unionAll(df), "leaf", "a", "b").count() == 4
