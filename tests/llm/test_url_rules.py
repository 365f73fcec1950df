"""Url verdicts against a plain loop over the rules."""

from __future__ import annotations

import random
import re

import pytest

from lotpulse.llm import url_rules


def expected(url: str | None, rules) -> tuple:
    host = path = ""
    if url is not None and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p) and url is not None and "://" in url]
    best = max(fits, default=(0, None, url_rules.DEFAULT_VERDICT))
    return host, path, best[1], best[2]


def made_up_urls() -> list[str | None]:
    rng = random.Random(8)
    hosts = ["example.org", "a.example.org", "EXAMPLE.org", "org", "xorg", "com", "b.com", "x.y.z.com", "example.org.", ".org",
             "example.org:80", "example.com", "net", "", "notexample.org", "user@b.com"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/x", "/en/2", "/fr/", "/de/a", "/DE/a", "/fr/?q=/de/", "/de/#x", "?a/b", "#/es/",
             "//es/", "/é/中", "/a://b", "/es/\nnext"]
    urls = [f"{rng.choice(('http', 'https', ''))}://{h}{p}" for h in hosts for p in paths]
    return urls + urls[:20] + [None, None, "", "no scheme", "example.org/es/", "://", "http:/example.org/"]


@pytest.mark.parametrize("rules", [url_rules.RULES, url_rules.RULES + (
    ("block", "org", "/es/"), ("allow", "example.org", "/e"), ("block", "a.example.org", "/"), ("allow", "com", "/"), ("block", "com", "/d"))])
def test_verdicts_equal_a_loop_over_rules(spark, rules):
    urls = made_up_urls()
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(5)
    frame = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, frame).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert got[i] == expected(url, rules), url


def test_odd_rules_and_empty_tables(spark):
    rules = spark.createDataFrame([("block", None, "/"), ("block", "org", None), (None, "org", "/")],
                                  "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://a.org/", "key")], "page_id long, url string, rule string")
    assert tuple(url_rules.judge_urls(pages, rules, keep=("page_id", "rule")).first()) == (1, "a.org", "/", None, "allow")
    assert url_rules.judge_urls(pages, rules.limit(0)).count() == 1
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
