"""Main text of made-up pages that mix article and surroundings in unusual ways."""

import time

import pytest

from issuepulse.llm.page_examples import LABELLED_PAGES
from issuepulse.llm.pages import learn_weights, main_text

WEIGHTS = learn_weights(LABELLED_PAGES)
FIRST = "The town council met on Monday and talked about the new bridge for three hours."
LAST = "A decision is expected before the summer, said the mayor after the meeting."


def text(page):
    return main_text(page, WEIGHTS).split("\n")


def test_form_around_the_whole_page_keeps_the_article():
    page = (f'<body><form id="aspnet"><nav><a>Home</a></nav><div><h1>Bridge</h1><p>{FIRST}</p><p>{LAST}</p></div>'
            '<form class="search"><label>Search here</label></form></form></body>')
    assert text(page) == ["Bridge", FIRST, LAST]


@pytest.mark.parametrize("element", ['<h2 id="navigation">{}</h2>', '<h2 id="share">{}</h2>', '<p class="notice">{}</p>',
                                     '<section id="social-life"><p>{}</p></section>'])
def test_names_inside_an_article_tell_what_it_is_about(element):
    page = f"<body><article><p>{FIRST}</p>{element.format('How ships find their way')}<p>{LAST}</p></article></body>"
    assert text(page) == [FIRST, "How ships find their way", LAST]


@pytest.mark.parametrize("element", ['<div class="outbrain">{}</div>', '<div class="widget">{}</div>', '<div class="ad">{}</div>',
                                     '<div id="disqus_thread">{}</div>', '<div class="responses">{}</div>'])
@pytest.mark.parametrize("place", ["<article><p>{0}</p>{2}<p>{1}</p></article>", "<article><p>{0}</p><p>{1}</p></article>{2}",
                                   "<div><p>{0}</p><p>{1}</p></div>{2}"])
def test_adverts_and_reader_comments_are_left_out(element, place):
    page = place.format(FIRST, LAST, element.format("<p>Ten tricks that your neighbour does not want you to know about</p>"))
    assert text(f"<body>{page}</body>") == [FIRST, LAST]


@pytest.mark.parametrize("page", ["<div>" * 20_000, "<div><b>" * 10_000 + "</i>" * 10_000, "<p>a" * 20_000])
def test_deep_pages_take_time_in_proportion(page):
    start = time.process_time()
    main_text(page, WEIGHTS)
    assert time.process_time() - start < 2
