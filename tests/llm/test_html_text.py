"""Main text of made-up pages, and of pages held out from training."""

import itertools
import time

import numpy as np
import pytest

from feedlens.llm.html_text import PageTree, default_model, main_texts, marginals, marked_pages

BODY = "<p>" + "Some words of the story. " * 8 + "</p>"
STORY = ("Some words of the story. " * 8).strip()
PAGES = {
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
    f"<p>One<br>two\n  three <b>bold</b>er<p>Next &eacute;&#33;</article><footer>&copy; x</footer>": "A & B\nOne two three bolder\nNext é!",
    f"<body><div class='menu'><ul><li><a>One</a><li><a>Two</a></ul></div><div class='content'>{BODY}<script>var a='<p>no</p>'</script>"
    f"</div><div class='comments'><p>Reader says so</p></div>": STORY,
    f"<main>{BODY}<aside>Read more</aside><form>Mail <input></form><ul><li>x</ul></main><div class='cookie notice'>OK?</div>": STORY + "\nx",
    "": "", "   ": "", "<script>only code": "", None: "",
}


@pytest.mark.parametrize("html", PAGES)
def test_page(html):
    assert default_model().text(html) == PAGES[html]


@pytest.mark.parametrize("html", [
    f"<head><title>T</title><body><article>{BODY}</article>",
    f"<head><meta charset=utf-8><title>T</title><style>p{{}}</style><article>{BODY}</article>",
    f"<body><div><button>Menu</div><article>{BODY}</article>",
    f"<body><div><select><option>A<option>B</div><article>{BODY}</article>",
    f"<body><span><svg><g><path></span><article>{BODY}</article>",
    f"<body><div><object><div>Old</div>player</div><article>{BODY}</article>",
    f"<head><title>T</title><noscript><p>No</p></noscript></head><article><button><div>No</div>no</button>{BODY}</article>",
])
def test_unclosed_hidden_elements_end(html):
    assert default_model().text(html) == STORY


def test_held_out_layouts():
    wrong = total = 0
    for html in marked_pages(60, seed=99):
        tree, label = PageTree(html), []
        for parent, mark in zip(tree.parent, tree.marks):
            label.append(mark == "yes" if mark else bool(label) and label[parent])
        wrong += sum((odds > 0) != truth for odds, truth in zip(default_model().odds(tree), label))
        total += len(label)
    assert wrong < 0.01 * total


def test_frame(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(k, None, html, "x") for k, html in enumerate([*PAGES, deep])] * 2
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(rows)
    assert all(r.n_chars == len(r.text) for r in found)
    assert {r.page_id: r.text for r in found if r.page_id < len(PAGES)} == dict(enumerate(PAGES.values()))


SENTENCE = "Some long enough sentence of the article that says a thing or two about its subject."


@pytest.mark.parametrize("html, text", [
    (f"<body><div><p>{SENTENCE}</p><p>{SENTENCE}</p></div></body>", [SENTENCE] * 2),
    (f"<body><p>{SENTENCE}</p><p>{SENTENCE}</p></body>", [SENTENCE] * 2),
    (f"<body><nav><a href=x>Home</a></nav><div><p>{SENTENCE}</p></div><footer>2020</footer></body>", [SENTENCE]),
    (f"<article><p>{SENTENCE}</p><table><tr><th>Year</th></tr><tr><td>1999</td></tr></table></article>", [SENTENCE, "Year", "1999"]),
    (f"<article><p>{SENTENCE}</p><ul><li><a href=x>First source</a></li></ul></article>", [SENTENCE, "First source"]),
    (f"<article><p>{SENTENCE} <math><mi>x</mi></math></p></article>", [SENTENCE + " x"]),
    (f"<article><p>{SENTENCE}</p><!-- never closed <p>gone</p></article>", [SENTENCE]),
])
def test_text_without_a_named_container_and_of_any_kind_is_kept(html, text):
    assert default_model().text(html).split("\n") == text


@pytest.mark.parametrize("broken", ["<a ", "</a ", '<a b="', "<div></p>", "<div></b>", "<div><td>", "<svg><g></p>", "<!--", "<li><div>"])
def test_broken_pages_take_time_in_proportion_to_their_length(broken):
    # A quadratic step would take minutes for these pages.
    start = time.process_time()
    PageTree("<p>text</p>" + broken * 60_000)
    assert time.process_time() - start < 20


def test_marginals_equal_the_sum_over_all_labellings():
    parent, own, agree = [-1, 0, 0, 1, 1, 2], [0.3, -1.2, 0.7, 2.0, -0.4, 0.1], (0.9, 0.5)
    weight, main = 0.0, np.zeros(len(own))
    for labels in itertools.product((0, 1), repeat=len(own)):
        score = sum(o for o, label in zip(own, labels) if label)
        score += sum(agree[1 - labels[k]] for k, up in enumerate(parent) if up >= 0 and labels[k] == labels[up])
        weight, main = weight + np.exp(score), main + np.exp(score) * np.array(labels)
    share = main / weight
    assert marginals(parent, own, agree)[0] == pytest.approx(np.log(share / (1 - share)))
