import random
from collections import Counter, defaultdict

import pytest

from roomsense.llm.line_dedup import drop_boilerplate_lines


def brute_force(rows, ratio, least_pages):
    different = {(site, text if text is None else tuple(dict.fromkeys(x.strip(" \t\r") for x in text.split("\n")))) for _, text, site, _ in rows}
    # Blank lines count as one more line that a page has or has not.
    pages, seen = Counter(site for site, _ in different), defaultdict(Counter)
    for site, lines in different:
        seen[site].update(set(lines or ()) - {""})
    out = []
    for key, text, site, _ in rows:
        lines = [] if text is None else text.split("\n")
        n = lambda x: seen[site][x.strip(" \t\r")]
        kept = [x for x in lines if not (n(x) >= least_pages and n(x) > ratio * pages[site])]
        out.append((key, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("ratio", [0.02, 0.3])
def test_matches_brute_force(spark, ratio):
    rng = random.Random(2)
    common = ["All rights reserved", "Home | About", "", "Subscribe ", "\tcookies\r"]
    rows = []
    for i in range(300):
        lines = [rng.choice(common) if rng.random() < 0.3 else f"line {rng.randrange(2_000)}" for _ in range(rng.randrange(8))]
        rows.append((i, "\n".join(lines), rng.choice(["a", "a", "b", None, ""]), "x"))
    rows += [(None, "Home | About\nHome | About", "a", "x"), (400, None, "b", None), (401, None, None, None), (402, "\n" * 50_000, "b", None)]
    rows += [rows[0]] * 3 + [(500 + i, "alone", f"site {i}", None) for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, site string").repartition(5)
    got = [tuple(r) for r in drop_boilerplate_lines(df, ratio=ratio).collect()]
    assert sorted(got, key=str) == brute_force(rows, ratio, 3)


def test_a_page_with_many_copies_keeps_its_content(spark):
    rows = [(i, f"Home | About\nStory {i}", "a") for i in range(200)] + [(1_000 + i, "Home | About\nMuch copied\nto the end", "a") for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(df).collect()}
    assert got == {key: text.removeprefix("Home | About\n") for key, text, _ in rows}


def test_empty_table(spark):
    assert drop_boilerplate_lines(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_pages_are_not_shuffled(spark, capsys, tmp_path):
    rows = [(i, "s", f"Menu\nstory {i}") for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "pages"))
    found = drop_boilerplate_lines(spark.read.parquet(str(tmp_path / "pages")))
    assert {r.text for r in found.collect()} == {f"story {i}" for i in range(20)}
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
