"""URL rules compared with a plain version, and verdicts spread over links."""

from __future__ import annotations

import re

from changeflow.llm.urls import RULES, judge_pages

SCHEMA = "page_id long, url string, html string, host string, rule string"


def judged(spark, pages):
    rows = spark.createDataFrame([(i, u, h, "x", "y") for i, (u, h) in enumerate(pages)], SCHEMA)
    return {r.page_id: r for r in judge_pages(rows).collect()}


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m.group(1).lower(), m.group(2)) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules(spark):
    urls = ["http://a.net/x", "https://A.Example.NET/en/1?q=/de/", "http://example.com/de/", "http://notexample.com/de/",
            "http://x.example.com/de#a", "https://b.org/fr/", "https://b.org/FR/", None, "", "b.net/", "x://net", "x://net/",
            "x://net?a://b.org/fr/", "://example.net/en/", "x://éxample.net/", "x://a.b.c.d.net//", "x://b.org/fr/\nz"]
    got = judged(spark, [(u, None) for u in urls])
    for i, url in enumerate(urls):
        host, path, rule, verdict = expected(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or got[i].verdict) and got[i].verdict in ("allow", "block")


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    to_bad = '<p><a class="x" href="http://bad.net/1">x</a><a href=//worse.net/>y</a></p>'
    pages = [("http://bad.net/1", None), ("http://worse.net/1", None), ("http://lead.io/1", to_bad), ("http://good.org/fr/1", None)]
    pages += [("http://calm.io/1", '<a href="/local">x</a>')] * 8
    got = judged(spark, pages)
    assert got[2].verdict == "block" and got[2].distrust > 0
    assert {got[i].verdict for i in range(4, 12)} == {"allow"}


def test_hosts_with_most_pages_are_blocked_too(spark):
    pages = [("http://bad.net/1", None), ("http://hot.io/0", '<a href="http://bad.net/1">x</a>'), ("http://good.org/fr/1", None)]
    pages += [(f"http://hot.io/{i}", None) for i in range(1, 60)]
    pages += [("http://mixed.example.com/de/1", None)] * 5 + [("http://mixed.example.com/en/1", None)] * 40
    got = judged(spark, pages)
    assert {r.verdict for r in got.values() if r.host in ("hot.io", "mixed.example.com")} == {"block"}
    assert got[2].verdict == "allow"


def test_distrust_passes_through_domains_without_pages(spark):
    pages = [("http://www.spam.example.com/de/1", None), ("http://a.b.example.com/en/1", None), ("http://c.d.example.io/", None),
             ("http://10.0.3.4/1", '<a href="http://bad.net/">x</a>'), ("http://10.9.3.4/1", None), ("http://bad.net/", None)]
    got = judged(spark, pages)
    assert (got[1].verdict, got[2].verdict) == ("block", "allow") and got[1].distrust > 0
    assert (got[3].verdict, got[4].verdict) == ("block", "allow")


def test_empty_table(spark):
    assert judged(spark, []) == {}
