"""URL rules against a plain scan of all rules per URL."""

from __future__ import annotations

import itertools

from areatrends.llm import urls

RULES_SCHEMA = "verdict string, host string, path string"
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "b.com", "/x/"),
    ("allow", "a.b.com", "/"),
    ("block", "shop.net", "/item"),
    ("allow", "both.org", "/"),
    ("block", "both.org", "/"),
]


def plain(url: str | None, rules) -> tuple[str, str, str | None, str]:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, tail = rest.partition("/")
        path = slash + tail
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [
        (len(h) + len(p), len(h), verdict == "block", h + p, verdict)
        for verdict, h, p in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, False, None, "allow"))
    return host, path, best[3], best[4]


def test_verdicts_equal_a_scan_of_all_rules(spark):
    hosts = ["com", "example.com", "WWW.Example.com", "xexample.com", "a.b.com", "z.a.b.com", "b.com", "shop.net",
             "m.shop.net", "net", "both.org", "example.com:80", "", "ex..com", "É.com"]
    paths = ["", "/", "/en", "/en/", "/en/a?b=/es/", "/x/y", "/es/#top", "/items/1", "/item", "/ite", "?q=1", "#f", "//en/"]
    found = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    found += [None, "", "example.com/en/", "://com/", "a://b://com/en/", "http://com/" + "a/" * 50_000, found[3], found[3]]
    table = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    got = urls.judge_urls(table, spark.createDataFrame(RULES, RULES_SCHEMA)).collect()
    assert len(got) == len(found)
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == plain(row.url, RULES), row.url


def test_clashing_columns_an_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([("http://a.com/", "old", 1)], "url string, host string, digest int")
    rules = spark.createDataFrame(RULES, RULES_SCHEMA)
    got = urls.judge_urls(pages, rules)
    assert got.columns == ["url", "digest", "host", "path", "rule", "verdict"]
    assert got.first()["host"] == "a.com"
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    assert urls.judge_urls(pages, rules.limit(0), default="block").first()["verdict"] == "block"
