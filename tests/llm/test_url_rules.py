"""URL rules: the index must find what trying every rule on every URL finds."""

import random

import pytest

from chanlake.llm.url_rules import COMMON_RULES, Rule, judge_urls

SITES = [Rule("||net/"), Rule("||example.net/en/", "allow"), Rule("||example.com/de/"), Rule("||org/fr/", "allow")]


@pytest.fixture(scope="module")
def judge(spark):
    def run(urls, rules):
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").selectExpr("*", "'x' AS rule", "1 AS host")
        return [tuple(row)[2:] for row in judge_urls(pages, rules).orderBy("page_id").collect()]
    return run


def test_sites(judge):
    cases = {
        "http://a.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "||example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "||net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "||net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?p=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x?u=http://example.com/de/#": ("example.com", "/de/", "||example.com/de/", "block"),
        "http://ÉCOLE.org/fr/": ("École.org", "/fr/", "||org/fr/", "allow"),
        "http://a.org/it/://net/": ("a.org", "/it/://net/", None, "allow"),
        "a.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "://net/": ("net", "/", "||net/", "block"),
    }
    assert judge(list(cases), SITES) == list(cases.values())


def test_patterns(judge):
    rules = [Rule("/login^"), Rule("ads*banner"), Rule("/LOGIN^keep", "allow"), Rule("||shop.com/login^help", "allow")]
    urls = ["http://a.com/Login", "http://a.com/login?x", "http://a.com/logins", "http://a.com/login/keep",
            "http://a.com/badSxxBanner2", "http://shop.com/login/help", "http://a.com/" + "login" * 10_000]
    assert [row[2] for row in judge(urls, rules)] == [
        "/login^", "/login^", None, "/LOGIN^keep", "ads*banner", "||shop.com/login^help", None]


def test_index_against_every_rule(judge):
    draw = random.Random(3)
    parts = ["login", "cart", "net", "com", "example", "en", "ads", ".", "/", "?", "-", "_", "K", "search", "=", "x.png", "é"]
    urls = ["http://" + "".join(draw.choices(parts, k=draw.randrange(1, 12))) for _ in range(600)]
    rules = SITES + COMMON_RULES + [Rule("".join(draw.choices(parts + ["*", "^"], k=3))) for _ in range(40)]
    ranked = sorted(rules, key=lambda rule: (not rule.is_site, -len(rule.pattern)))
    patterns = [(rule, rule.compile()) for rule in ranked]
    for url, (host, path, rule, verdict) in zip(urls, judge(urls, rules)):
        address = host + url[len("http://") + len(host):]
        first = next((rule for rule, pattern in patterns if pattern.search(address)), None)
        assert (rule, verdict) == ((first.pattern, first.verdict) if first else (None, "allow")), url


def test_odd_tables(judge):
    assert judge([], SITES) == []
    assert judge(["http://a.net/", "http://a.net/"], []) == [("a.net", "/", None, "allow")] * 2
    with pytest.raises(ValueError):
        judge([], SITES * 30_000)
