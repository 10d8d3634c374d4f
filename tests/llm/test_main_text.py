"""Main text of pages: exact marginals on small trees, and pages that do not wrap their article."""

import itertools

import numpy as np
import pytest

from starmart.llm import main_text

ARTICLE = "<{0}><h1>Title of it</h1><p>First line<br>second line.</p><p>More of the <b>story</b> here.</p></{0}>"
PAGE = "<html><body><nav><a href='/'>Home</a> <a href='/x'>News</a></nav>{}<footer>Contact</footer></body></html>"
TEXT = "Title of it\nFirst line second line.\nMore of the story here."


@pytest.mark.parametrize("html", ["<p>a</p>", "<div><p>a b</p><ul><li>c</li><li>d</li></ul></div><nav>e</nav>", "<a>x</a>" * 7])
def test_marginals_equal_a_sum_over_all_states(html):
    tree = main_text.Tree(html)
    weights, pairs = np.random.default_rng(len(html)).normal(size=main_text.N_FEATURES), np.array([1.3, -0.7])
    own = main_text.node_features(tree) @ weights
    total, content = 0.0, np.zeros(len(own))
    for states in itertools.product((0, 1), repeat=len(own)):
        odds = float(np.dot(own, states)) + sum(pairs[1 - states[n]] for n in range(1, len(own)) if states[tree.parents[n]])
        total += np.exp(odds)
        content += np.exp(odds) * np.array(states)
    assert np.allclose(main_text.marginals(tree, weights, pairs), content / total)


def test_articles_without_a_mark_of_their_own_are_read():
    model = main_text.train([PAGE.format(ARTICLE.format("article"))] * 20)
    for element in ("article", "main", "div", "section"):
        assert main_text.main_text(PAGE.format(ARTICLE.format(element)), *model) == TEXT
    unwrapped = ARTICLE.removeprefix("<{0}>").removesuffix("</{0}>")
    assert main_text.main_text(PAGE.format(unwrapped), *model) == TEXT


def test_odd_pages(spark):
    marked = PAGE.format(ARTICLE.format("article"))
    rows = [(1, "u", marked, "x", "y"), (1, "u", marked, "x", "y"), (2, None, None, None, None), (None, "", "", "", ""), (3, "u", "<p", "", "")]
    rows.append((4, "u", PAGE.format(ARTICLE.format("article").replace("More", "long " * 200_000 + "More")), "", ""))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars string")
    found = {row["page_id"]: row for row in main_text.extract_pages(pages).collect()}
    assert (found[1]["text"], found[1]["n_chars"]) == (TEXT, len(TEXT))
    assert found[2]["text"] == found[None]["text"] == "" and found[4]["n_chars"] == len(TEXT) + 1_000_000
    assert main_text.extract_pages(pages.limit(0)).collect() == []
