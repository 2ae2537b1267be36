"""Address verdicts against a plain Python reading of the rules; mined rules on made-up labelled addresses."""

import re

from gradshard.llm.urlfilter import SITE_RULES, judge_urls, mine_rules

#: Made-up addresses, also malformed ones.
URLS = [
    "https://a.example.net/en/1?x=1", "http://example.net/en", "http://example.net", "HTTP://WWW.Example.NET/en/7#top", "https://badexample.com/de/1",
    "https://example.com/de/1/", "https://x.example.com/DE/1", "http://b.org/fr/9?p=/de/", "http://borg/fr/9", "org/fr/1", "", None, "://", "http://É.org/fr/\n2",
    "https://one.example.org?u=http://other.net/", "//example.net/en/", "http://example.net:80/en/", "http://c.example.net/en/" + "long/" * 20_000, "https://a.example.net/en/1?x=1",
]


def plain(url):
    """Host, path, rule and its verdict, read step by step."""
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if c < "\x80" else c for c in host)
    best = None
    for verdict, rule in SITE_RULES:
        site, start = rule.split("/", 1)
        if ("." + host).endswith("." + site) and path.startswith("/" + start) and (best is None or len(rule) > len(best[0])):
            best = rule, verdict
    return host, path, *(best or (None, None))


def test_listed_rules(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    found = {r["page_id"]: r for r in judge_urls(pages, SITE_RULES).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict if verdict else found[i]["verdict"] in ("allow", "block")
    assert found[URLS.index(None)]["verdict"] == "allow"


def test_mined_rules(spark):
    # made-up labels: shops that sell pills are blocked, other shops and other pills are not
    kinds = [("shop.example/pills/", "block"), ("shop.example/books/", "allow"), ("clinic.example/pills/", "allow"), ("news.example/today/", "allow")]
    labelled = spark.createDataFrame([(f"https://{site}{i}", v) for site, v in kinds for i in range(50)] + [(None, "block"), ("https://x.example", None)], "url string, verdict string")
    rules = mine_rules(labelled)
    blocking = [set(r.tokens) for r in rules if r.verdict == "block"]
    assert blocking == [{"host:shop", "path:pills"}]
    urls = ["http://www.shop.example/new/pills?a=1", "http://shop.example/pens/1", "http://clinic.example/pills", "http://other.test/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r["verdict"] for r in judge_urls(pages, [], labelled).orderBy("page_id").collect()] == ["block", "allow", "allow", "allow"]


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, SITE_RULES).count() == 0
    one = spark.createDataFrame([(1, "http://a.test/")], "page_id long, url string")
    assert judge_urls(one, [], otherwise="block").collect()[0]["verdict"] == "block"
