from __future__ import annotations

from quotepanel.llm import url_rules as ur

PAGES = "page_id long, url string, html string, host string"
CANONICAL = '<html><head><link rel="canonical" href="{}"></head></html>'
REFRESH = '<meta http-equiv="refresh" content="0; url={}">'


def verdicts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "other") for i, (u, h) in enumerate(rows)], PAGES)
    judged = ur.judge_urls(pages.drop("html"), ur.page_links(pages)).collect()
    assert len(judged) == len(rows)
    return {r.page_id: r for r in judged}


def test_longest_rule_of_host_and_path_wins(spark):
    got = verdicts(spark, [("https://A.Example.COM/en/1?x#y", ""), ("http://www.example.com/en/", ""), ("http://x.com/a", ""),
                           ("http://x.com", ""), ("http://shop.net/es/2", ""), ("http://notexample.com/en/2", ""), (None, None),
                           ("no address", ""), ("http://x.org?q=://a.com/", "")])
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(9)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("x.com", "/a", "com/", "allow"), ("x.com", "", None, "allow"), ("shop.net", "/es/2", "net/es/", "block"),
        ("notexample.com", "/en/2", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("x.org", "", None, "allow")]


def test_blocks_reach_aliases_over_links_but_yield_to_an_allowed_member(spark):
    got = verdicts(spark, [
        ("http://a.org/1", CANONICAL.format("http://b.org/2")), ("http://b.org/2", REFRESH.format("//shop.net/fr/3")),
        ("http://c.org/1", REFRESH.format("/2")), ("https://c.org/2/?utm_source=x#top", CANONICAL.format("http://shop.net/es/9")),
        ("http://d.org/1", CANONICAL.format("http://shop.net/es/1")), ("http://d.org/1?a=1", CANONICAL.format("http://d.org/1")),
        ("http://ok.com/1", CANONICAL.format("http://d.org/1")), ("http://e.org/1", None)])
    assert [got[i].verdict for i in range(8)] == ["block", "block", "block", "block", "allow", "allow", "allow", "allow"]
    assert got[0].rule is None


def test_no_rows(spark):
    assert verdicts(spark, []) == {}
