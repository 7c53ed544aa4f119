"""The text extractor on held-out layouts and on odd markup."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from itemflow.llm import html_text
from itemflow.llm.boosted_trees import BoostedTrees
from itemflow.llm.page_layouts import training_pages


@pytest.fixture(scope="module")
def extractor():
    return html_text.Extractor()


def test_trees_learn_a_rule_of_three_tests():
    x = np.random.default_rng(1).integers(0, 2, (4000, 12)).astype(np.uint8)
    y = (x[:, 3] & x[:, 5]) | x[:, 7]
    trees = BoostedTrees(20).fit(x[:3000], y[:3000])
    assert ((trees.log_odds(x[3000:]) > 0) == y[3000:]).all()


def test_held_out_layouts(extractor):
    right = missed = wrong = 0
    for page in training_pages(200, seed=77):
        tree, blocks = html_text.Page(page, extractor.names), {}
        for at, block, text, _ in tree.parts:
            if tree.main[at] or tree.main[tree.parent[at]]:
                blocks.setdefault(block, []).append(text)
        want = Counter(" ".join("".join(b).split()) for b in blocks.values())
        got = Counter(extractor.texts([page])[0].split("\n"))
        right, missed, wrong = right + (got & want).total(), missed + (want - got).total(), wrong + (got - want).total()
    assert missed < 0.02 * right and wrong < 0.02 * right


def test_pages(spark, extractor):
    article = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p><p>no</p>";</script></head><body>
        <nav><ul><li><a href="/">no</a></li><li><a href="/b">no</a></li></ul></nav><!-- no <p>no</p> --><div class="ad">Buy this now, it is cheap.</div>
        <article><h1>A  title</h1><p><b>One &amp; two,\n three &eacute;.<br><p>Next <i>pa</i>ragraph, a longer one, with stops.</p>
        <form><p>Your address, please.</p></form><ul><li>first<li>second</ul></article>
        <section class="comments"><p>I agree with all of this.</p></section><footer>&copy; no</footer>"""
    want = "A title\nOne & two, three é.\nNext paragraph, a longer one, with stops.\nfirst\nsecond"
    rows = [(1, "u", article), (1, "u", article), (2, None, None), (3, "", ""), (None, "v", "just &lt;text&gt;"), (4, "w", "<script>never closed <p>x</p>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = html_text.main_texts(pages)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(i, u, t, len(t)) for i, u, t in [(1, "u", want)] * 2 + [(2, None, ""), (3, "", ""), (None, "v", "just <text>"), (4, "w", "")]], key=repr
    )
    assert html_text.main_texts(pages.limit(0)).count() == 0


def test_very_long_and_deep_pages(extractor):
    deep = "<div>" * 5000 + "<article><p>Deep down, there is text.</p></article>" + "</div>" * 5000
    assert extractor.texts([deep]) == ["Deep down, there is text."]
    long = "<article>" + "<p>Some words, and more words.</p>" * 30_000 + "</article><footer>end</footer>"
    assert extractor.texts([long])[0].count("\n") == 29_999
    for odd in ('<a b="' * 30_000, "<!--" * 50_000, "a<" * 50_000, "</div>" * 50_000):
        assert extractor.texts([odd])[0] in ("", "a")
