"""Allow and block pages by rules on their URLs, also under other addresses of the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.components import components
from zonal.session import cut_lineage

CRAWL_RULES_SQL = """
    SELECT * FROM VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
    AS rules (verdict, host, path)
"""
CANONICAL = r'(?i)<link\b(?=[^>]*\brel=["\']?canonical\b)[^>]*?\bhref=["\']?([^"\'\s>]+)'
REFRESH = r'(?i)<meta\b(?=[^>]*\bhttp-equiv=["\']?refresh\b)[^>]*?\burl=["\']?([^"\'\s>]+)'

TRACKING = r"(?i)^(utm_[^=]*|gclid|dclid|gbraid|wbraid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(=|$)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, query or fragment; A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """The query with its question mark, without parameters that only track visitors; may be empty."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)), "&")
    return F.when(kept == "", "").otherwise(F.concat(F.lit("?"), kept))


def resolved(link: Column, page: Column) -> Column:
    """The address a link on ``page`` leads to; null where it leads to no other page.

    ``..`` and ``.`` in its path stay.
    """
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    path = F.when(path_of(page) == "", "/").otherwise(path_of(page))
    return F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link) \
        .when((link == "") | (site == "") | link.rlike(r"^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), None) \
        .when(link.startswith("//"), F.concat(F.regexp_extract(site, r"(?s)^(.*?:)//", 1), link)) \
        .when(link.startswith("/"), F.concat(site, link)) \
        .when(link.startswith("?"), F.concat(site, path, link)) \
        .otherwise(F.concat(site, F.regexp_replace(path, r"[^/]*$", ""), link))


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` followed."""
    followed = F.aggregate(F.split(path, "/"), F.expr("cast(array() as array<string>)"), lambda done, part:
                           F.when(part == ".", done)
                           .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                           .otherwise(F.concat(done, F.array(part))))
    return F.when(path.contains("/."), F.array_join(followed, "/")).otherwise(path)


def usual_address(url: Column) -> Column:
    """The address to which sites redirect the variants of a page.

    Protocol, a leading ``www.`` or ``m.`` before a domain, tracking parameters, fragment, ``.html``
    and a closing slash don't tell pages apart; the rest of the query does.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=[^.]+\.)", "")
    return F.when(host == "", url).otherwise(F.concat(host, F.regexp_replace(without_dots(path_of(url)), r"(\.html)?/?$", ""), query_of(url)))


def link_targets(pages: DataFrame) -> DataFrame:
    """``url`` and the ``target`` of its canonical link or redirect, for ``pages`` (url, html) that have one."""
    found = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    targets = F.transform(found, lambda t: F.replace(t, F.lit("&amp;"), F.lit("&")))
    return pages.select("url", F.explode(targets).alias("link")) \
        .select("url", resolved(F.col("link"), F.col("url")).alias("target")).filter("target is not null")


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` with the longest rule (``rule``, ``verdict``) that fits it, where one does.

    ``rules`` has verdict, host and path.  A rule holds for its host and all
    subdomains, on paths that start with its own.
    """
    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    rules = rules.select(F.col("host").alias("parent"), F.col("path").alias("below"), "verdict")
    rule = F.concat("parent", "below")
    return urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .select("url", "path", F.explode(parents).alias("parent")).join(rules, "parent") \
        .filter(F.col("path").startswith(F.col("below"))).groupBy("url") \
        .agg(F.max(F.struct(F.length(rule), rule.alias("rule"), "verdict")).alias("best")) \
        .select("url", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``rule`` and ``verdict`` for every row of ``pages`` (page_id, url, html).

    A page that a rule fits follows it.  Another page is blocked if one of its
    aliases is blocked and none is explicitly allowed.  Aliases are the addresses that
    redirects and canonical links lead to, whether these were crawled or not.  Null URLs
    are allowed; repeated rows are judged alike.
    """
    def node(url: Column) -> Column:
        return F.unhex(F.md5(url.cast("binary")))

    linked = cut_lineage(link_targets(pages.filter("url is not null")))
    known = pages.select("url").filter("url is not null").union(linked.select("target")).distinct()
    urls = cut_lineage(matched_rules(known, rules))
    leads = known.select("url", F.col("url").alias("target")).union(linked)
    groups = components(leads.select(node(F.col("url")).alias("a"), node(usual_address(F.col("target"))).alias("b")))

    def rooted(table: DataFrame) -> DataFrame:
        own = node(F.col("url"))
        return table.withColumn("own", own).join(groups, F.col("own") == F.col("node"), "left") \
            .withColumn("group", F.coalesce("root", "own")).drop("own", "node", "root")

    blocked = rooted(urls).groupBy("group").agg(F.bool_or(F.col("verdict") == "allow").alias("allowed")) \
        .filter(~F.col("allowed")).select("group", F.lit("block").alias("inherited"))
    others = rooted(pages.select("url").filter("url is not null").distinct().join(urls.select("url"), "url", "left_anti"))
    verdicts = urls.unionByName(others.join(blocked, "group").select(
        "url", F.lit(None).cast("string").alias("rule"), F.col("inherited").alias("verdict")))
    return pages.select("page_id", "url").join(verdicts, "url", "left") \
        .select("page_id", "url", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every crawled page by the crawl's rules."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    url = F.coalesce("url", F.lit(""))
    return judge(pages, spark.sql(CRAWL_RULES_SQL)) \
        .select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "rule", "verdict")
