"""URL rules and line cleaning against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from adpulse.llm.line_quality import clean_lines
from adpulse.llm.url_rules import SITE_RULES, SiteRule, judge_urls

URLS = [
    "https://a.example.org/es/1", "http://example.org/en/12", "http://example.org/en/2", "http://EXAMPLE.ORG/es/?q=1",
    "http://notexample.org/es/1", "https://x.com/fr/", "https://x.com/fr", "http://x.com/de/1#a", "http://x.net/de/1",
    "http://casino-win.example.net/en/1", "http://casino.org/en/", "http://occasino.net/", "org/", "", None, "http://", "://com/fr/x",
    "http://org", "http://org/", "http://a.b/c://org/", "HTTP://x.com\n/fr/", "http://x.com/FR/", "http://com.evil.net/fr/", "http://xcom/fr/",
]


def judged(url, rules=SITE_RULES):
    rest = (url or "").split("://", 1)
    host, path = ("", "") if len(rest) < 2 else re.fullmatch(r"([^/?#]*)([^?#]*).*", rest[1], re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), r.verdict == "block"), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_urls_follow_the_longest_rule(spark):
    docs = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    for r in judge_urls(docs).collect():
        host, path, rule, verdict = judged(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == (verdict or ("block" if re.search(r"\bcasino\b", host) else "allow")), r.url


def test_rules_without_words_or_tokens(spark):
    pages = spark.createDataFrame([("http://é.x/a",), ("http://b/é",)], "url string")
    rules = (SiteRule("block", "é.x", "/"), SiteRule("block", "b", "/é"))
    assert [r.verdict for r in judge_urls(pages, sites=rules, words=()).collect()] == ["block", "block"]
    assert [r.verdict for r in judge_urls(pages, sites=(), words=()).collect()] == ["allow", "allow"]
    assert judge_urls(pages.limit(0)).collect() == []


def base_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = len({i + k for i, r in enumerate(runs) if r in often for k in range(3)})
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed


def test_line_figures(documents, prose):
    clean, menu = prose(90), " | ".join(prose(1) for _ in range(80))
    texts = [
        None, "", " \n\t", "a b c", "a b c a b c", "a a a a a", clean, f"{clean}\n{clean}\n\n{clean}", menu, f"{clean}\n{menu}\n{menu}",
        "x " * 200, f"{prose(30)}\x0b{prose(30)}\u00a0ü😀 # <b>", "\n".join([prose(12)] * 9 + [prose(60)]), f"{clean}\nAll rights reserved.",
    ]
    rows = {r.doc_id: r for r in clean_lines(documents(texts).withColumn("kept", F.lit(1))).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == base_figures(text), text
        assert not (r.base_failed and r.kept)
    assert rows[6].kept and rows[13].kept and rows[13].clean_text == clean
    assert not rows[8].kept and not rows[9].kept


def test_menus_of_plain_words_go_but_headings_and_lists_stay(documents, prose):
    body = ", ".join(prose(12) for _ in range(6)) + "."
    menus = [
        "Home\nProducts\nContact us", "About our company | Contact customer service", "Home / Our products / Running shoes",
        " ".join(f"Topic{i}" for i in range(40)), "\n".join(f"Page {i}" for i in range(20_000)),
    ]
    others = [
        "The old path", "The old path\nA walk in May", "You need:\nflour\ntwo eggs\nmilk", "- flour\n- two eggs\n- milk\n- salt",
        "1. Mix the flour\n2. Add two eggs\n3. Wait", "• warm clothes for the night", "Rain or snow / what to wear", "a line of prose that was wrapped\nat its margin and so has no mark\nuntil the sentence ends here.",
    ]
    texts = [f"{x}\n{body}" for x in menus + others] + ["\n".join(f"Topic{i} number{i}" for i in range(60))]
    rows = {r.doc_id: r for r in clean_lines(documents(texts)).collect()}
    assert [rows[i].clean_text for i in range(len(menus))] == [body] * len(menus)
    for i, text in enumerate(others, len(menus)):
        assert rows[i].clean_text == texts[i], text
    last = rows[len(texts) - 1]
    assert not last.base_failed and not last.kept
