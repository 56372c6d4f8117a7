"""Url rules and path templates."""

from __future__ import annotations

from starload.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls

RULES = (UrlRule("com", "/", ALLOW), UrlRule("bad.com", "/x/", BLOCK), UrlRule("www.bad.com", "/x/", ALLOW), UrlRule("net", "/ads/", BLOCK))


def verdicts(spark, urls):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    return {r.page_id: r for r in judge_urls(pages, RULES).collect()}


def test_longest_rule_wins_on_hosts_and_subdomains(spark):
    rows = verdicts(spark, ["http://A.bad.COM/x/1?q#f", "https://www.bad.com/x/1", "http://notbad.com/x/1", "http://h.org", None, "no scheme/x",
                            "http://com", "x://a.net/ads/1://b"])
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(8)] == [
        ("a.bad.com", "/x/1", "bad.com/x/", BLOCK), ("www.bad.com", "/x/1", "www.bad.com/x/", ALLOW), ("notbad.com", "/x/1", "com/", ALLOW),
        ("h.org", "", None, ALLOW), ("", "", None, ALLOW), ("", "", None, ALLOW), ("com", "", None, ALLOW), ("a.net", "/ads/1://b", "net/ads/", BLOCK)]


def test_a_host_of_blocked_examples_taints_only_templates_like_them(spark):
    # Many different blocked folders make the first segment below /ads a wildcard; /news has no blocked example.
    urls = [f"http://a.net/ads/{w}/{n}" for w in "abcdefghijklmnopqrstuvwxyz" for n in range(3)] + ["http://a.net/news/5", "http://b.net/ads2/5"]
    rows = verdicts(spark, urls)
    assert rows[0].template.startswith("/ads/*/") and rows[0].purity < 0.2
    assert rows[len(urls) - 2].verdict == ALLOW and rows[len(urls) - 1].verdict == ALLOW


def test_unlisted_urls_of_a_bad_template_are_blocked(spark):
    rules_url = [f"http://a.net/ads/{n}" for n in range(60)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*rules_url, *[f"http://a.net/{w}/{i}" for i, w in enumerate("bcdefghijklmnopqrstuvwxyz")]])],
                                  "page_id int, url string")
    rows = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert rows[70].rule is None and rows[70].verdict == BLOCK and rows[70].template.startswith("/*/")


def test_no_pages(spark):
    assert verdicts(spark, []) == {}
