"""URL parts, IPv4 parsing, device classes, address blocks and components."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.device import device_class
from adpulse.functions.ipv4 import ipv4_number, ipv4_plain, ipv4_subnet24
from adpulse.functions.url import with_url_parts
from adpulse.operators.graph import user_ip_components
from adpulse.operators.location import with_location
from tests.rows import silver_frame

# Multi-label public suffixes used by the URL test.
SUFFIXES = ["co.kr", "co.uk", "com.au"]

URL_CASES = [
    # url, scheme, host, path, query, domain, subdomain
    ("https://www.example.com/a/b?x=1#frag", "https", "www.example.com", "/a/b", "x=1", "example.com", "www"),
    ("HTTP://News.Naver.CO.KR:8080", "http", "news.naver.co.kr", None, None, "naver.co.kr", "news"),
    ("https://example.com", "https", "example.com", None, None, "example.com", None),
    ("https://a.b.shop.co.uk/?", "https", "a.b.shop.co.uk", "/", "", "shop.co.uk", "a.b"),
    ("https://co.uk/x", "https", "co.uk", "/x", None, "co.uk", None),
    ("http://10.0.0.1/p", "http", "10.0.0.1", "/p", None, "10.0.0.1", None),
    ("ftp://localhost", "ftp", "localhost", None, None, "localhost", None),
    ("www.example.com/no-scheme", None, None, None, None, None, None),
    ("https://exa mple.com", None, None, None, None, None, None),
    ("", None, None, None, None, None, None),
    (None, None, None, None, None, None, None),
]


def test_url_parts(spark):
    urls = spark.createDataFrame([(c[0],) for c in URL_CASES], "site_url string")
    suffixes = spark.createDataFrame([(s,) for s in SUFFIXES], "suffix string")
    got = {
        r.site_url: (r.scheme, r.host, r.path, r.query, r.domain, r.subdomain)
        for r in with_url_parts(urls, suffixes).collect()
    }
    assert got == {c[0]: c[1:] for c in URL_CASES}


def test_ipv4_functions(spark):
    cases = [
        ("1.2.3.4", 16909060, "1.2.3.4", "1.2.3.0/24"),
        (" 010.000.1.255 ", 167772671, "10.0.1.255", "10.0.1.0/24"),
        ("255.255.255.255", 4294967295, "255.255.255.255", "255.255.255.0/24"),
        ("256.1.1.1", None, None, None),
        ("1.2.3", None, None, None),
        ("1.2.3.4.5", None, None, None),
        ("a.b.c.d", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ip string")
    got = df.select(
        "ip", ipv4_number(F.col("ip")).alias("n"), ipv4_plain(F.col("ip")).alias("p"),
        ipv4_subnet24(F.col("ip")).alias("s"),
    ).collect()
    assert {(r.ip, r.n, r.p, r.s) for r in got} == set(cases)


def test_device_class(spark):
    cases = [("iOS", "mobile"), (" android ", "mobile"), ("PC", "desktop"), ("Tablet", "tablet"),
             ("windows", "other"), ("", "unknown"), ("  ", "unknown"), (None, "unknown")]
    df = spark.createDataFrame([(c[0],) for c in cases], "os string")
    got = df.select("os", device_class(F.col("os")).alias("c")).collect()
    assert {(r.os, r.c) for r in got} == set(cases)


def test_address_blocks_match_a_plain_lookup(spark):
    rng = random.Random(5)
    # Non-overlapping blocks of very different sizes, with holes between them.
    bounds = sorted(rng.sample(range(0, 2**32), 400))
    blocks = [(bounds[i], bounds[i + 1] - 1, f"C{i % 7}", f"R{i}", f"T{i}") for i in range(0, 398, 2)]
    blocks.append((0, 255, "ZZ", "R", "T"))
    blocks = [b for b in blocks if b[0] > 255 or b[2] == "ZZ"]
    addresses = [str(ipaddress.IPv4Address(rng.randrange(0, 2**32))) for _ in range(500)]
    addresses += [str(ipaddress.IPv4Address(b[0])) for b in blocks]
    addresses += [str(ipaddress.IPv4Address(b[1])) for b in blocks]
    addresses += ["0.0.0.7", "bad", None, " 1.2.3.4 "]
    ranges = spark.createDataFrame(
        blocks, T.StructType([
            T.StructField("ip_lo", T.LongType()), T.StructField("ip_hi", T.LongType()),
            T.StructField("country_code", T.StringType()), T.StructField("region", T.StringType()),
            T.StructField("city", T.StringType()),
        ]),
    )
    events = spark.createDataFrame([(str(i), a) for i, a in enumerate(addresses)], "event_id string, ip_address string")
    got = {r.event_id: r.country_code for r in with_location(events, ranges).collect()}
    assert len(got) == len(addresses)
    for i, a in enumerate(addresses):
        try:
            n = int(ipaddress.IPv4Address(a.strip())) if a else None
        except ValueError:
            n = None
        want = next((b[2] for b in blocks if n is not None and b[0] <= n <= b[1]), None)
        assert got[str(i)] == want, a


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, ip in edges:
        parent[find(("u", u))] = find(("i", ip))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        users = sorted(m[1] for m in members if m[0] == "u")
        ips = [m for m in members if m[0] == "i"]
        for u in users:
            out[u] = (users[0], len(users), len(ips))
    return out


def test_user_ip_components_match_union_find(spark):
    rng = random.Random(11)
    events = []
    # A long chain (many label steps), random links, isolated pairs, a hub
    # address shared by many users, blanks and NULLs that must not link.
    for i in range(30):
        events.append((f"c{i}", f"u{i:03d}", "a", "impression", "2025-05-10 10:00:00", f"10.0.0.{i}"))
        events.append((f"d{i}", f"u{i + 1:03d}", "a", "impression", "2025-05-10 10:00:00", f"10.0.0.{i}"))
    for i in range(200):
        events.append((f"r{i}", f"v{rng.randrange(120)}", "a", "click", "2025-05-10 10:00:00",
                       f"172.16.0.{rng.randrange(150)}"))
    for i in range(40):
        events.append((f"h{i}", f"w{i}", "a", "click", "2025-05-10 10:00:00", " 8.8.8.8 "))
    events.append(("n1", "lonely", "a", "click", "2025-05-10 10:00:00", "9.9.9.9"))
    events.append(("n2", "blank", "a", "click", "2025-05-10 10:00:00", "  "))
    events.append(("n3", None, "a", "click", "2025-05-10 10:00:00", "8.8.8.8"))
    events.append(("n4", "noip", "a", "click", "2025-05-10 10:00:00", None))
    edges = {(e[1], e[5].strip()) for e in events if e[1] is not None and e[5] and e[5].strip()}
    expected = _components(edges)
    got = user_ip_components(silver_frame(spark, events)).collect()
    assert {r.user_id: (r.component, r.component_users, r.component_addresses) for r in got} == expected
    assert expected["u000"] == ("u000", 31, 30)
