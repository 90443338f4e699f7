"""The main text of awkward web pages, all made up for the tests."""

from __future__ import annotations

import time

import pytest

from adpulse.llm.html_content import extract_main_text, main_text, train

TEXT = "Plain sentences about quite another matter stand here. They go on for a while, and then they end."
MENU = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("home", "news", "sport"))


@pytest.fixture(scope="module")
def model():
    return train()


def page(inside):
    return f"<html><head><title>No text</title></head><body><nav><ul>{MENU}</ul></nav><article><h1>Title</h1>{inside}</article><footer>{TEXT}</footer></body></html>"


@pytest.mark.parametrize("count", [5, 1_600, 100_000])
def test_long_lists_tables_and_articles_stay_whole(model, count):
    lines = [f"entry {i}" for i in range(count)]
    assert main_text(page(f"<p>{TEXT}</p><ul>" + "".join(f"<li>{x}</li>" for x in lines) + "</ul>"), model) == "\n".join(["Title", TEXT, *lines])
    assert main_text(page("".join(f"<p>{TEXT} {x}</p>" for x in lines)), model) == "\n".join(["Title", *[f"{TEXT} {x}" for x in lines]])
    assert main_text(page(f"<p>{TEXT}</p><table>" + "".join(f"<tr><td>{x}</td><td>{TEXT}</td></tr>" for x in lines) + "</table>"), model).count("\n") == 1 + 2 * count


@pytest.mark.parametrize("source", [TEXT, f"<p>{TEXT}</p>", f"<body><div>{TEXT}</div></body>", f"<body><p>{TEXT}</p><footer>{TEXT}</footer></body>"])
def test_plain_pages_are_their_text(model, source):
    assert main_text(source, model) == TEXT


def test_stray_quotes_and_formulas(model):
    assert main_text(page(f'<p>{TEXT}<a href="/x""> more</a></p><p>{TEXT}</p>'), model) == f"Title\n{TEXT} more\n{TEXT}"
    assert main_text(page(f"<p title=it's>{TEXT}</p><p data-x='a > b'>{TEXT}</p>"), model) == f"Title\n{TEXT}\n{TEXT}"
    formula = r'<math><semantics><mi>x</mi><annotation encoding="application/x-tex">\frac x</annotation></semantics></math>'
    assert main_text(page(f"<p>{TEXT}{formula}</p>"), model) == f"Title\n{TEXT} x"


def test_links_in_the_text_stay(model):
    inside = f'<p>{TEXT} <a href="/x">More</a></p><p>Compare <a href="/b">the first one</a> with <a href="/c">the next</a>.</p>'
    assert main_text(page(inside), model) == f"Title\n{TEXT} More\nCompare the first one with the next."


def test_unclosed_tags_take_time_in_proportion(model):
    start = time.monotonic()
    assert main_text(page("<p>" + "<b>x " * 40_000 + "</p>"), model).count("x") == 40_000
    main_text("<a " * 300_000 + "<p title='" * 100_000, model)
    assert time.monotonic() - start < 30


def test_tables_of_pages(spark):
    pages = spark.createDataFrame([(1, None, "clash"), (2, "", "clash"), (3, page(f"<p>{TEXT} &amp; caf&eacute;</p>"), "clash")] * 2, "page_id long, html string, text string")
    found = sorted(tuple(r) for r in extract_main_text(pages).select("page_id", "text", "n_chars").collect())
    whole = f"Title\n{TEXT} & café"
    assert found == [(1, "", 0)] * 2 + [(2, "", 0)] * 2 + [(3, whole, len(whole))] * 2
    assert extract_main_text(pages.limit(0)).collect() == []
