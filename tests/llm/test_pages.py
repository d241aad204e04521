"""Main text of pages made up for the test."""

from __future__ import annotations

import random
import time

from lectio.llm.pages import Matching, extract_main_text, flatten, main_text, parse


def _page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body>{body}</body></html>"


def test_article_without_its_surroundings(spark):
    article = ("<nav><ul><li><a href='/x'>Menu</a></ul></nav><div class='ad'>Buy</div><article><h1>A &amp;amp; B</h1>"
               "<p><b>One.<br><p>Two\n  &lt;three&gt;</p><div id='comments'><p>First!</p></div></article><footer>(c)</footer>")
    texts = {1: _page(article), 2: article[:-40], 3: None, 4: "", 5: "plain &copy; words", 6: _page(""), 7: "<p>a<p>b<!-- cut"}
    pages = spark.createDataFrame([(i, None if i == 5 else "http://h/x", h, 1) for i, h in texts.items()],
                                  "page_id long, url string, html string, host int")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {1: "A &amp; B\n\nOne.\n\nTwo <three>", 2: "A &amp; B\n\nOne.\n\nTwo <three>", 3: "", 4: "", 5: "plain © words",
                   6: "", 7: "a\n\nb"}
    assert extract_main_text(pages.limit(0)).collect() == []


def test_template_of_a_host_is_learnt(spark):
    body = "<div class='top'>Our site</div><div class='text'><p>Story {0}</p>{1}</div><div class='end'>Call us</div>"
    pages = spark.createDataFrame([(i, f"https://h.example/{i}", _page(body.format(i, "<p>more</p>" * (i % 3)))) for i in range(9)],
                                  "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages).collect()} == {"\n\n".join([f"Story {i}", *["more"] * (i % 3)]) for i in range(9)}


def _tree(markup: str):
    return flatten(parse(markup))[0]


def _plain_size(a: list, b: list) -> int:
    """The textbook recursion over nested lists."""
    if a[0] != b[0]:
        return 0
    best = [[0] * len(b) for _ in a]
    for i in range(1, len(a)):
        for j in range(1, len(b)):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + _plain_size(a[i], b[j]))
    return 1 + best[-1][-1]


def _nested(tree, i: int = 0) -> list:
    return [tree.labels[i], *(_nested(tree, k) for k, parent in enumerate(tree.parents) if parent == i)]


def test_tree_matching_is_the_largest_alignment():
    a, b = map(_tree, ("<p>a</p><h1>b</h1><p>c</p><ul></ul>", "<h1>b</h1><ul></ul><p>c</p>"))
    assert Matching(a, b).size() == Matching(b, a).size() == 5
    rnd = random.Random(3)
    grow = lambda depth: "".join(f"<{t}>{grow(depth - 1) if depth else 'x'}</{t}>" for t in rnd.choices(["div", "ul", "h2"], k=rnd.randrange(4)))
    for _ in range(60):
        a, b = _tree(grow(3)), _tree(grow(3))
        found = Matching(a, b)
        pairs = found.pairs()
        assert len(pairs) == found.size() == _plain_size(_nested(a), _nested(b))
        assert all(a.labels[x] == b.labels[y] for x, y in pairs) and len({x for x, _ in pairs}) == len({y for _, y in pairs}) == len(pairs)
        up = {(a.parents[x], b.parents[y]) for x, y in pairs}
        assert up <= {*pairs, (-1, -1)} and sorted(y for _, y in pairs) == [y for _, y in sorted(pairs)]


def test_texts_of_the_article_itself():
    assert main_text(parse("<p>x</p><main><p>y</p></main>"), set()) == "y"


def test_deep_broken_and_long_pages(spark):
    """Pages no browser would choke on, two different ones of a kind to a host."""
    rnd = random.Random(1)
    mixed = lambda: "".join(f"<{t}>{i}</{t}>" for i, t in enumerate(rnd.choices(["p", "h2", "div", "blockquote"], k=5000)))
    bodies = {"deep": ["<div>" * 5000 + "core" + "</div>" * 5000, "<div>" * 4000 + "core" + "</p>" * 100_000],
              "broken": ["<p>core" + "<a b " * 200_000, "<p>core" + "<! " * 300_000],
              "mixed": [mixed(), mixed()], "quotes": ["<p>core" + "<a href=\"" * 100_001, "<p>core" + "<a x='" * 100_001]}
    rows = [(i, f"http://{kind}/", body) for i, (kind, body) in enumerate((k, b) for k, both in bodies.items() for b in both)]
    start = time.monotonic()
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert time.monotonic() - start < 60
    assert [texts[i] for i in (0, 1, 2, 3, 6, 7)] == ["core"] * 6
    assert texts[4].split("\n\n") == texts[5].split("\n\n") == [str(i) for i in range(5000)]


def test_template_is_what_most_pages_of_a_host_say(spark):
    # Every page ends with the same words in a paragraph like any other; some share a heading of their own.
    story = "<div><h2>Background</h2></div><p>Story {0}</p>"
    bodies = [(story if i % 2 else "<p>Story {0}</p>").format(i) + "<p>Written by our staff</p>" for i in range(20)]
    pages = spark.createDataFrame([(i, "https://h.example/", _page(b)) for i, b in enumerate([*bodies, bodies[1]])],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    expect = [f"Background\n\nStory {i}" if i % 2 else f"Story {i}" for i in range(20)]
    assert got == dict(enumerate([*expect, expect[1]]))
