"""Pages on which whole articles or paragraphs are easily lost."""

import random
import time

import pytest

from lodgeline.llm import html_text

LONG = "A sentence of the article, with some words in it, and then a few more to make it long enough."
BODY = f"<h1>Head</h1><p>{LONG}<p>{LONG}"
TEXT = f"Head\n{LONG}\n{LONG}"


@pytest.mark.parametrize("page", [
    f"<body><form action=x><input name=s>{BODY}<button>Send</button></form>",
    f"<body><form id=whole><div class=page>{BODY}</div><select><option>One</select></form>",
    f"<section title='Our hidden gems'>{BODY}</section>",
    f"<div class='flex hidden md:block'>{BODY}</div>",
    f"<div data-id='sidebar' title=\"role = 'menu'\">{BODY}</div>",
])
def test_wrappers_keep_their_article(page):
    assert html_text.main_text(page) == TEXT


def test_small_forms_and_hidden_parts_go():
    asides = ("<form><label>Your address, please</label><input></form>", "<form><p>Search the site</form>", "<div hidden><p>Not shown</div>",
              "<div aria-hidden=true>Nor this</div>", "<p style='color: red; display : none'>Nor that</p>", "<p class=ad>Buy this now</p>",
              "<p class='share-links'><a href=x>Share</a> <a href=y>Send</a></p>")
    for aside in asides:
        assert html_text.main_text(f"<article>{BODY}{aside}</article>") == TEXT
        assert html_text.main_text(f"{aside}<div>{BODY}</div>{aside}") == TEXT


def test_paragraphs_named_like_asides_stay():
    page = f"<article>{BODY}<p class='share-price'>The share rose by 3 %.</p><p id=comment-on-law>So the law says.</p></article>"
    assert html_text.main_text(page) == TEXT + "\nThe share rose by 3 %.\nSo the law says."


@pytest.mark.parametrize("unit", ["<div>", "<figure>", "<b>", "<div>a", "<p>a</section>", "<b>a<p>", "<section><span></div>"])
def test_time_follows_the_size_of_the_page(unit):
    start = time.perf_counter()
    text = html_text.main_text(unit * 50_000 + BODY)
    assert text.endswith(TEXT) and time.perf_counter() - start < 5  # minutes if it grew with the square


def test_pages_as_rows(spark):
    pages = ["", None, f"<main>{BODY}</main>", " \n", f"<main>{BODY}</main>", "<p>&lt;b&gt;&nbsp;a\n\tb</p><p>c"]
    rows = [(i, f"u{i}", page, "made up") for i, page in enumerate(pages)] + [(None, None, "plain", None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: (r.url, r.text) for r in html_text.extract_main_text(frame).collect()}
    assert found == {0: ("u0", ""), 1: ("u1", ""), 2: ("u2", TEXT), 3: ("u3", ""), 4: ("u4", TEXT), 5: ("u5", "<b> a b\nc"), None: (None, "plain")}
    assert html_text.extract_main_text(frame.limit(0)).count() == 0


def test_random_markup_never_fails():
    rng = random.Random(2)
    parts = ["<div>", "</div>", "<p class='ad x'>", "<form>", "</form>", "<li>", "<td", ">", "text, ", "<a href='", "'", "</p>", "<!--", "-->", "&amp", "<b hidden=>"]
    for _ in range(500):
        assert isinstance(html_text.main_text("".join(rng.choices(parts, k=rng.randint(0, 60)))), str)
