from __future__ import annotations

import re
import time

from dimstream.llm.url_filter import BLOCKED_SITES, CRAWL_RULES, judge_urls

URLS = [
    None,
    "",
    "example.com/en/1",
    "http://a.example.com/en/1",
    "HTTP://A.Example.COM/en/1?x=/fr/#y",
    "http://www.example.com/en/1",
    "http://m.www.example.com/en/",
    "http://wwww.example.com/en",
    "http://notexample.com/en/2",
    "http://x.net/es/1",
    "http://x.net/ES/1",
    "http://net/fr/",
    "http://x.org/fr/",
    "http://x.com",
    "http://x.com?y=http://x.net/es/",
    "x://y://x.net/es/",
    "http://.com/",
    "http://com/" + "a" * 100_000,
]


def expected(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = []
    for entry, verdict in rules:
        own, slash, rest = entry.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
            fits.append((len(entry), entry, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return judge_urls(pages, spark.createDataFrame(list(rules), "entry string, verdict string"))


def test_longest_rule_decides(spark):
    urls = URLS + URLS
    got = judged(spark, urls, CRAWL_RULES)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r.page_id: tuple(r)[2:] for r in got.collect()} == {i: expected(u, CRAWL_RULES) for i, u in enumerate(urls)}


def test_many_rules_and_whole_hosts(spark):
    rules = [(f"h{i}.org/p{i % 13}", "block") for i in range(500)] + [("x.org", "block"), ("x.org", "allow")]
    urls = [f"http://w.h{i}.org/p{i % 13}/{i}" for i in range(0, 1000, 3)] + ["http://a.x.org", "http://x.org/q"]
    got = {r.page_id: tuple(r)[2:] for r in judged(spark, urls, rules + [(None, "block")]).collect()}
    assert got == {i: expected(u, rules[:-1]) for i, u in enumerate(urls)}


def test_blocked_sites_yield_to_rules(spark):
    pages = spark.createDataFrame([(f"http://w.{h}/a",) for h in ("bad.org", "bad.com", "good.org")], "url string")
    rules = spark.createDataFrame([("com/", "allow")], "entry string, verdict string")
    blocked = spark.createDataFrame([("bad.org",), ("bad.com",)], "entry string")
    got = {r.host: (r.rule, r.verdict) for r in judge_urls(pages, rules, blocked).collect()}
    assert got == {"w.bad.org": (None, "block"), "w.bad.com": ("com/", "allow"), "w.good.org": (None, "allow")}


def test_without_rules_or_pages(spark):
    assert {r.verdict for r in judged(spark, URLS, []).collect()} == {"allow"}
    assert judged(spark, [], CRAWL_RULES).count() == 0


def test_blocked_sites_under_any_top_level_domain(spark):
    hosts = ["blog.adult-x.example.net", "ads-track.example.org", "casino-win.example.org", "m.adult-x.example.net"]
    others = ["adult-x.net", "example.net", "notadult-x.example.net", "adult-x.example.net.good.org"]
    pages = spark.createDataFrame([(f"http://{h}/a",) for h in hosts + others + ["adult-x.example.com"]], "url string")
    rules = spark.createDataFrame(list(CRAWL_RULES), "entry string, verdict string")
    blocked = spark.createDataFrame([(site,) for site in BLOCKED_SITES], "entry string")
    got = {r.host: r.verdict for r in judge_urls(pages, rules, blocked).collect()}
    assert got == dict.fromkeys(hosts, "block") | dict.fromkeys([*others, "adult-x.example.com"], "allow")


def test_a_host_of_very_many_labels(spark):
    # Made-up host names.
    host = "a." * 20_000 + "example.com"
    pages = spark.createDataFrame([(1, f"http://{host}/en/x")], "page_id long, url string")
    rules = spark.createDataFrame(list(CRAWL_RULES), "entry string, verdict string")
    start = time.monotonic()
    assert judge_urls(pages, rules).first().rule == "example.com/en/"
    assert time.monotonic() - start < 30
