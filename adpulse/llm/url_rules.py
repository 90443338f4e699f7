"""Allow and block URLs by rules that are indexed by their rarest token.

Each rule is filed under the one of its literal tokens that the URLs use least. A URL's
tokens fetch the rules filed under them, and only these run their regular expression.
The index is a constant array of buckets inside the expression, so judging needs no
join and no shuffle.
"""

from __future__ import annotations

import re
import string
import zlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SiteRule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)

#: Words that mark a site as unwanted when they stand alone in its host or path.
BLOCKED_WORDS = (
    "ads", "adserver", "adult", "bets", "betting", "casino", "escort", "gambling", "jackpot", "malware",
    "phishing", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx",
)

_TOKEN = "[^a-z0-9]+"


class _Filed(NamedTuple):
    regex: str
    tokens: tuple[str, ...]
    rule: str | None
    verdict: str


def _java_literal(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/\-_])", r"\\\1", text)


def _tokens(text: str) -> list[str]:
    return [t for t in re.split(_TOKEN, text.lower()) if t]


def _filed(sites: tuple[SiteRule, ...], words: tuple[str, ...]) -> list[_Filed]:
    """Rules in the order of their force: longer sites first, then words."""
    out = []
    for rule in sorted(sites, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)):
        # The path's last token may go on in the URL, so it can't be looked up.
        whole = rule.path if not rule.path or not rule.path[-1].isalnum() else re.sub(r"[A-Za-z0-9]+$", "", rule.path)
        regex = rf"(?s)^([^/]*\.)?{_java_literal(rule.host.lower())}{_java_literal(rule.path) or '(/.*)?$'}"
        out.append(_Filed(regex, tuple(_tokens(f"{rule.host}/{whole}")), rule.host + rule.path, rule.verdict))
    for word in words:
        out.append(_Filed(rf"(?i)(^|[^a-z0-9]){_java_literal(word)}([^a-z0-9]|$)", (word.lower(),), None, "block"))
    return out


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; ASCII lower case."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _url_tokens(target: Column) -> Column:
    return F.array_distinct(F.split(F.lower(target), _TOKEN))


def _counts(targets: DataFrame, tokens: list[str]) -> dict[str, int]:
    """How many URLs use each of the rules' tokens."""
    if not tokens:
        return {}
    used = F.array_intersect(_url_tokens(F.col("target")), F.lit(tokens))
    return {r[0]: r[1] for r in targets.select(F.explode(used).alias("t")).groupBy("t").count().collect()}


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    sites: tuple[SiteRule, ...] = SITE_RULES,
    words: tuple[str, ...] = BLOCKED_WORDS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, replacing such columns.

    The longest site rule that fits decides (of equal ones a blocking one), and ``rule``
    is its host and path. Without one, ``rule`` is null and a URL is blocked if it has a
    blocked word, else allowed; that holds for null and malformed URLs too, which have an
    empty host and path. Rules are given by the caller and part of the plan.
    """
    rows = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    rules = _filed(sites, words)
    if not rules:
        return rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    target = F.concat("host", "path")
    counts = _counts(rows.select(target.alias("target")), sorted({t for r in rules for t in r.tokens}))
    width = 1 << len(rules).bit_length()
    buckets: list[list[int]] = [[] for _ in range(width)]
    always = []
    for place, rule in enumerate(rules):
        if rule.tokens:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t))
            buckets[zlib.crc32(rarest.encode()) % width].append(place)
        else:
            always.append(place)
    none = [-1]  # keeps the type of empty buckets
    index = F.lit([none + b for b in buckets])
    regexes = F.lit([r.regex for r in rules])
    fetched = F.flatten(F.transform(_url_tokens(target), lambda t: F.get(index, F.pmod(F.crc32(t.cast("binary")), F.lit(width)).cast("int"))))
    candidates = F.array_distinct(F.concat(fetched, F.lit(none + always)))
    fitting = F.filter(candidates, lambda i: (i >= 0) & F.rlike(target, F.get(regexes, i)))
    best = F.array_min(fitting)
    return (
        rows.withColumn("_best", best)
        .withColumns(
            {
                "rule": F.get(F.array(*[F.lit(r.rule).cast("string") for r in rules]), F.col("_best")),
                "verdict": F.coalesce(F.get(F.lit([r.verdict for r in rules]), F.col("_best")), F.lit("allow")),
            }
        )
        .drop("_best")
    )
