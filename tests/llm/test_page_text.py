import random
import re
from itertools import combinations

import pytest

from roomsense.llm import page_text
from roomsense.llm.page_text import extract_pages, main_text, read_page, shared_lines

# Pages below are made up for the test.
NAV = '<nav><ul><li><a href="/a">{0}</a></li><li><a href="/b">About</a></li></ul></nav><div class="ad">{0} offer</div>'
FOOT = "<footer>&copy; Site &middot; {0}</footer></body></html>"


def page(word, body):
    return f"<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body>{NAV.format(word)}{body}{FOOT.format(word)}"


@pytest.mark.parametrize("kept_bits", [page_text.KEPT_BITS, 4])
def test_longest_common_subsequence_matches_enumeration(monkeypatch, kept_bits):
    monkeypatch.setattr(page_text, "KEPT_BITS", kept_bits)
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.choice(["x", "y", "z", None]) for _ in range(rng.randrange(8))] for _ in range(2))

        def inside(some):
            rest = iter(b)
            return all(any(x == y for y in rest) for x in some)

        best = max(n for n in range(len(a) + 1) for some in combinations([x for x in a if x], n) if inside(some)) if b else 0
        found = shared_lines(a, b)
        assert len(found) == best and inside([a[i] for i in sorted(found)])


def test_article_of_every_page(spark):
    article = "<article><h1>Title &amp; more</h1><p><b>First\n  part<br>goes&nbsp;on.\n<p>Licence line.</p><aside>Buy</aside><form><p>Mail</form><div class='comments'><p>Nice!</p></div></article>"
    rows = [(i, f"https://a.org/en/{i}?page=2", page(f"w{i}", article)) for i in range(5)]
    rows += [(10, "http://b.org/x", page("w", article)), (11, None, None), (12, "", "plain &lt;text&gt; &am"), (None, "http://b.org/y", page("w", "<article><p>Cut he"))]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_pages(df).collect()}
    whole = "Title & more\nFirst part goes on.\nLicence line."
    expected = {i: whole for i in (0, 1, 2, 3, 4, 10)} | {11: "", 12: "plain <text> &am", None: "Cut he"}
    assert got == {k: (v, len(v)) for k, v in expected.items()}
    assert extract_pages(df.limit(0)).collect() == []


def test_template_without_telling_markup_is_found_by_comparison(spark):
    body = "<div>Welcome to our site</div><div><p>Story {0} begins.</p><p>It ends {0}.</p></div><div>Terms of use</div>"
    rows = [(i, f"http://c.org/news/{i}", f"<html><body>{body.format(i)}</body></html>") for i in range(40)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_pages(df).collect()} == {i: f"Story {i} begins.\nIt ends {i}." for i in range(40)}


def test_copies_of_a_page_keep_its_text(spark):
    body = "<nav>{1}</nav><div>Welcome to our site</div><div><p>Story {0} begins.</p><p>It ends {0}.</p></div><div>Terms of use</div>"
    rows = [(10 * i + k, f"http://d.org/{i}?view={k}", f"<html><body>{body.format(i, 'menu' * k)}</body></html>") for i in range(4) for k in range(5)]
    rows += [(100 + k, "http://e.org/", "<div>Alone</div>") for k in range(3)]
    df = spark.createDataFrame(rows + rows[:7], "page_id long, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = [(r.page_id, r.text) for r in extract_pages(df).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    text = lambda key: "Alone" if key >= 100 else f"Story {key // 10} begins.\nIt ends {key // 10}."
    assert sorted(got) == sorted((key, text(key)) for key, *_ in rows + rows[:7])


def test_header_of_an_article_is_part_of_it():
    article = "<article><header class='entry-header'><h1>Headline</h1></header><div class='article-header'>By me</div><div class='share'>Share</div></article>"
    lines = read_page(f"<div class='site-header'>Site</div>{article}").lines
    assert [x.text for x in lines if not x.furniture] == ["Headline", "By me"]


def test_article_is_found_without_any_telling_markup():
    """Adverts have other words on each page, and both articles quote the same licence line."""

    def bare(word):
        article = f"<article><h1>{word} title</h1><p>{word} begins with a few words.</p><p>Free to copy.</p><p>{word} ends.</p></article>"
        html = page(word, f"<div><p>Welcome</p></div>{article}")
        return read_page(re.sub(" class='?\"?[a-z]+'?\"?", "", html.replace("article>", "div>")))

    one, other = bare("One"), bare("Other")
    text = main_text(one, [x.text for x in other.lines if not x.furniture])
    assert text == "One title\nOne begins with a few words.\nFree to copy.\nOne ends."


def test_long_and_broken_pages():
    assert len(read_page("<p>a" * 50_000).lines) == 50_000
    assert len(read_page("<div>a" * 50_000).lines) == 50_000
    assert [x.text for x in read_page("<div><p>one<p class='x>two</p><script>never closed").lines] == ["one", "two"]
    assert read_page("<" * 50_000).lines[0].text == "<" * 50_000


def test_many_equal_lines_are_compared():
    menu = ["Menu", "Home"] * 10_000
    found = shared_lines([*menu, "mine", *menu], ["theirs", *menu, *menu])
    assert found == set(range(40_001)) - {20_000}


def test_many_open_elements():
    lines = read_page("<body><article><ul>" + "<li>item" * 3000 + "</article><p>after</p></body>").lines
    assert [line.article for line in lines] == [True] * 3000 + [False]
