"""The corpus jobs and the pipeline on a small folder of tables, with their own thresholds."""

import random
import zlib

import pytest

import corpus_pipeline
from roomsense.llm import jobs
from roomsense.session import new_work_dir


def edited(text, n):
    words = text.split()
    return " ".join(["changed"] * n + words[n:])


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(500)}" for _ in range(n)).capitalize() + "."
    docs = [text(rng.randrange(60, 120)) for _ in range(60)]
    passage = text(40)
    # 100 copies 0; 101 and 102 differ from 1 in a few words; 103 holds the benchmark item.
    extra = [docs[0], edited(docs[1], 2), edited(docs[1], 3), docs[2] + " " + passage, "", None]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in [*enumerate(docs), *enumerate(extra, 100)]]
    path = new_work_dir(spark, "jobs-test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i, *_ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, {i: t for i, t, *_ in rows}


def test_near_copies(spark, folder):
    for job in (jobs.near_copies, jobs.sketched_copies):
        groups = {r.doc_id: r.component_id for r in job(spark, folder[0]).collect()}
        assert {i for i, c in groups.items() if i != c} == {100, 101, 102} and (groups[100], groups[101], groups[102]) == (0, 1, 1)


def test_manifest_notices_changed_texts(spark, folder):
    rows = jobs.manifest_check(spark, folder[0]).collect()
    changed = {i for i, t in folder[1].items() if zlib.crc32(str(i).encode()) % 3 == 0 and t and t != t.lower()}
    assert {r.doc_id for r in rows if not r.verified} == changed and len(rows) == len(folder[1]) and changed


def test_search_finds_the_passage(spark, folder):
    rows = jobs.benchmark_search(spark, folder[0]).orderBy("rank").collect()
    assert rows[0].item_id == 7 and rows[0].doc_id == 103 and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_stages_of_the_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    kept = {name: {r.doc_id for r in stage(spark, docs, folder[0]).collect()} for name, stage in corpus_pipeline.STAGES[1:4]}
    every = set(folder[1])
    assert every - kept["exact_copies"] == {0, 104}  # of equal texts the last stays, and a null text equals an empty one
    assert every - kept["near_copies"] == {100, 101, 102} and every - kept["benchmarks"] == {103}
