"""Main text of pages whose wrappers and headings carry misleading names.  All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from ormeau.llm.page_text import extract_main_text, main_text

TEXT = "The first of the long blocks is here, and it has enough of the usual words in it to count."
MORE = "Another block of the page is as long as that one, and it says nothing that would be of use to you."


@pytest.mark.parametrize("page, text", [
    (f'<div class="has-sidebar"><article><p>{TEXT}</p></article></div>', TEXT),
    (f'<div class="layout sidebar-right"><p>{TEXT}</p></div>', TEXT),
    (f'<div class="layout sidebar-right"><article><p>{TEXT}</p></article><aside>{MORE}</aside></div>', TEXT),
    (f'<article><div class="entry-header"><h1>Title</h1></div><p>{TEXT}</p></article>', f"Title\n\n{TEXT}"),
    (f'<article><header><h1>Title</h1></header><p>{TEXT}</p><div class="share">Tell others</div></article>', f"Title\n\n{TEXT}"),
    (f'<div class="site-header">{MORE}</div><p>{TEXT}</p><p>{TEXT}</p><div class="sidebar-right"><p>{MORE}</p></div>', f"{TEXT}\n\n{TEXT}"),
    (f'<p>{TEXT}</p><div id="comments"><p>{MORE}</p><p>{MORE}</p><p>{MORE}</p></div>', TEXT),
    (f"<p>{TEXT}<!-- <b>hidden</b>", TEXT),
])
def test_names_of_wrappers_do_not_hide_the_article(page, text):
    assert main_text(f"<html><body>{page}") == text


@pytest.mark.parametrize("markup", ["<a ", "<i></b>", "<div>", '<a "', "<!", "<!--"])
def test_broken_markup_takes_no_longer_than_its_length(markup):
    start = time.monotonic()
    main_text(markup * 20_000)
    assert time.monotonic() - start < 3


def test_an_empty_table_gives_no_rows_and_null_pages_an_empty_text(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (1, "u", "", 5)], "page_id long, url string, html string, n_chars int")
    assert sorted(map(str, extract_main_text(pages).collect())) == [
        "Row(page_id=1, url='u', text='', n_chars=0)", "Row(page_id=1, url=None, text='', n_chars=0)"]
    assert extract_main_text(pages.limit(0)).count() == 0
