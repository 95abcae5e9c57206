"""Allow and block decisions for pages, carried over redirects and canonical links.

A page's own rule decides first: the longest one whose host and path fit its
address.  Addresses that lead to each other (a page's canonical link, a
redirect in its markup, or the same address but for its scheme, fragment and
tracking parameters) form one group.  A page without a rule of its own is
blocked if an address of its group is blocked and none is allowed.

Only built-in column functions are used.  A null address, or one without
``://``, has an empty host and path, no rule and no aliases, and is allowed;
repeated rows each get their verdict; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.components import connected_components
from quotepanel.llm.shared import ascii_lower, read, stored

#: (verdict, host, path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
TRACKING = "(?i)(^|&)(utm_[^&=]*|gclid|fbclid)(=[^&]*)?"


def host_of(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule; both null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(what)).otherwise(verdict)
    return rule, verdict


def address_key(url: Column) -> Column:
    """An address without scheme, fragment, tracking parameters and closing slash; null if it has no host."""
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, "(?s)^[^?#]*\\?([^#]*)", 1), TRACKING, ""), "^&", "")
    key = F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host_of(url) != "", key)


def _attribute(tag: Column, name: str) -> Column:
    return F.regexp_extract(tag, f"(?is)\\b{name}\\s*=\\s*[\"']?\\s*([^\"'>\\s]+)", 1)


def _absolute(target: Column, url: Column) -> Column:
    """A link target as an absolute address, given the page it stands on."""
    scheme, site = F.regexp_extract(url, "(?s)^(.*?:)//", 1), F.regexp_extract(url, "(?s)^(.*?://[^/?#]*)", 1)
    return (F.when(target == "", None).when(target.contains("://"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(scheme, target))
            .when(F.startswith(target, F.lit("/")), F.concat(site, target))
            .otherwise(F.concat(F.regexp_extract(url, "(?s)^(.*?://[^/?#]*(?:[^?#]*/)?)", 1), target)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) addresses of the canonical links and redirects in the pages' markup."""
    canonical = _attribute(F.regexp_extract(html, "(?is)<link\\b[^>]*\\brel\\s*=\\s*[\"']?canonical\\b[^>]*>", 0), "href")
    refresh = F.regexp_extract(F.regexp_extract(html, "(?is)<meta\\b[^>]*\\bhttp-equiv\\s*=\\s*[\"']?refresh\\b[^>]*>", 0),
                               "(?is)\\burl\\s*=\\s*[\"']?\\s*([^\"'>\\s]+)", 1)
    return (pages.select(F.col(url).alias("source"), F.explode(F.array(canonical, refresh)).alias("_to"))
            .select("source", _absolute(F.col("_to"), F.col("source")).alias("target")).dropna())


def judge_urls(pages: DataFrame, links: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``links`` holds (source, target) addresses that are aliases.  Columns of
    ``pages`` with the added names are replaced.
    """
    def ruled(df: DataFrame, column: str) -> DataFrame:
        rule, verdict = rule_of(host_of(F.col(column)), path_of(F.col(column)), rules)
        return df.select(address_key(F.col(column)).alias("key"), verdict.alias("own")).where("key is not null and own is not null")

    links = stored(links.select("source", "target"), "page-links")
    edges = links.select(address_key(F.col("source")).alias("u"), address_key(F.col("target")).alias("v"))
    groups = stored(connected_components(edges), "address-groups")
    decided = ruled(pages, url).unionByName(ruled(links, "source")).unionByName(ruled(links, "target"))
    decided = decided.groupBy("key").agg(F.max(F.col("own") == "allow").alias("allowed"), F.max(F.col("own") == "block").alias("blocked"))
    group = F.coalesce("component", "key")
    by_group = (decided.join(groups, F.col("key") == F.col("node"), "left").groupBy(group.alias("group"))
                .agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
                .where("blocked and not allowed").select("group"))
    members = by_group.join(groups, F.col("group") == F.col("component"), "left").select(F.coalesce("node", "group").alias("_blocked"))
    blocked = stored(members.unionByName(by_group.select(F.col("group").alias("_blocked"))).distinct(), "blocked-addresses")

    host, path = host_of(F.col(url)), path_of(F.col(url))
    rule, own = rule_of(F.col("host"), F.col("path"), rules)
    out = pages.select("*", address_key(F.col(url)).alias("_key"), host.alias("_host"), path.alias("_path"))
    out = out.withColumns({"host": F.col("_host"), "path": F.col("_path")})
    out = out.join(blocked, F.col("_key") == F.col("_blocked"), "left")
    out = out.withColumns({"rule": rule, "verdict": F.coalesce(own, F.when(F.col("_blocked").isNotNull(), "block").otherwise("allow"))})
    return out.drop("_key", "_host", "_path", "_blocked")


def url_verdict_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    pages = read(spark, source_dir, "pages")
    judged = judge_urls(pages.select("page_id", "url"), page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")
