"""URL verdicts compared with a plain loop over all rules."""

from __future__ import annotations

import itertools

from basketlens.llm.queries import SITE_RULES
from basketlens.llm.url_filter import SPAM_RULES, Rule, filter_urls, rule_index

URLS = [f"{scheme}://{host}{path}{rest}" for scheme, host, path, rest in itertools.product(
    ("http", "HTTPS"), ("a.net", "NET", "example.net", "www.example.com", "notexample.com", "x.org", "m.casino-win.example.com",
                        "münchen.org"), ("", "/", "/en/1", "/de/", "/de", "/fr/x"), ("", "?u=http://b.net/", "#top"))]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = []
    for rule in SITE_RULES:
        rule_host, _, rule_path = rule.text.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fitting.append(rule)
    if fitting:
        best = max(fitting, key=lambda r: len(r.text))
        return host, path, best.text, best.verdict
    return host, path, None, "block" if "casino-" in host and path else "allow"


def test_equals_a_loop_over_all_rules(spark):
    urls = [*URLS, None, "", "no scheme.net/", "://", "x://a.net/\n"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = filter_urls(pages, [*SITE_RULES, *SPAM_RULES]).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [expected(u) for u in urls]


def test_rules_are_filed_under_their_rarest_token(spark):
    pages = spark.createDataFrame([("http://a.example.net/en/1",), ("http://b.example.net/de/1",)], "url string")
    index = rule_index(pages, "url", [Rule("block", "example.net/en/"), Rule("block", "*/x*")])
    assert {token: [r.text for r in rules] for token, rules in index.items()} == {"en": ["example.net/en/"], "": ["*/x*"]}


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    assert filter_urls(pages, []).first()["verdict"] == "allow"
    assert filter_urls(pages.limit(0), SITE_RULES).count() == 0
