"""URL filters that also reach the aliases of a page.

Rules allow or block a host with its subdomains, below a path.  A page that no rule names
is judged by its aliases: addresses that redirect to one another, or name one another as
their canonical address, form a group, and a block of one member holds for all.  An
explicit allow goes before it, for the page itself and for its group.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored
from kestrel.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Parts of an address that servers drop when they redirect to the usual one.
_SITE_PREFIX = r"^(?:(?:www|m|mobile)\.)+(?=.*\.)"
_PAGE_ENDING = r"(?:/index)?(?:\.html?)?/*$"
_TRACKING = r"^(?:utm_\w+|ref|fbclid|gclid)(?:=|$)"
# A page's own statements about its address.
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def _part(url: Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, number), F.lit(""))


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z in lower case;
    empty for null and for addresses without ``://``."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return _part(url, 2)


def usual_address(url: Column) -> Column:
    """Where servers usually redirect variants of an address: https, no ``www.`` or mobile
    host, no page ending, fragment or tracking parameters.  Null without a host."""
    query = F.array_join(F.array_sort(F.filter(F.split(_part(url, 3), "&"), lambda p: (p != "") & ~p.rlike(_TRACKING))), "&")
    site = F.regexp_replace(host(url), _SITE_PREFIX, "")
    address = F.concat(F.lit("https://"), site, F.regexp_replace(path(url), _PAGE_ENDING, ""))
    return F.when(host(url) != "", F.when(query != "", F.concat(address, F.lit("?"), query)).otherwise(address))


def _stated(url: Column, html: Column, tag: str, target: str) -> Column:
    """The full address in a tag, which may leave out the scheme, the host or the folder."""
    said = F.trim(F.regexp_extract(F.regexp_extract(html, tag, 0), target, 1))
    scheme = F.regexp_extract(url, r"(?s)^(.*?:)//", 1)
    site = F.concat(scheme, F.lit("//"), host(url))
    return (F.when(said == "", None).when(said.contains("://"), said).when(said.startswith("//"), F.concat(scheme, said))
            .when(said.startswith("/"), F.concat(site, said))
            .otherwise(F.concat(site, F.regexp_replace(path(url), "[^/]*$", ""), F.when(path(url) == "", "/").otherwise(""), said)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url, alias``: the usual addresses of every page, of its canonical link and of its
    redirect."""
    url, html = F.col(url_col), F.col(html_col)
    aliases = F.array(url, _stated(url, html, _CANONICAL, r"(?is)\bhref\s*=\s*[\"']?([^\"'>\s]+)"),
                      _stated(url, html, _REFRESH, r"(?is)\burl\s*=\s*[\"']?([^\"'>\s]+)"))
    return pages.select(url.alias("url"), F.explode(F.transform(aliases, usual_address)).alias("alias")).where("url != alias").distinct()


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict``: the longest rule that fits, for the urls that have one.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains, if the
    url's path starts with the rule's; of rules of one length, one that allows wins."""
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0  # no longer ending can match
    ends = F.transform(F.sequence(F.lit(1), F.lit(max(labels, 1))), lambda n: F.call_function("substring_index", F.col("of"), F.lit("."), -n))
    keyed = urls.select("url", host(F.col("url")).alias("of"), path(F.col("url")).alias("below")).select(
        "url", "below", F.explode(F.array_distinct(ends)).alias("host"))
    fitting = keyed.join(rules, "host").where(F.startswith("below", "path"))
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"))
    return fitting.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row.

    The page's own longest rule decides.  Without one, the page is allowed if a rule allows
    any address that ``links`` (``url, alias``) join it to, else blocked if a rule blocks
    one, else allowed.  Null urls and those without ``://`` have an empty host, no rule and
    no aliases; equal urls are judged once."""
    # Addresses are compared by 128 bits of their hash, which are shorter to move.
    key = lambda c: F.unhex(F.md5(c))
    urls = pages.select(F.col(url_col).alias("url")).union(links.select("url")).union(links.select("alias")).distinct()
    ruled = stored(matching_rules(urls, rules).select(key("url").alias("node"), "rule", "verdict"), "ruled-urls")
    groups = connected_components(links.select(key("url").alias("a"), key("alias").alias("b")))
    # "allow" comes before "block", in the alphabet too.
    verdicts = groups.join(ruled, "node").groupBy("component").agg(F.min("verdict").alias("of_group"))
    aliases = groups.join(verdicts, "component").select("node", "of_group")
    judged = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), key(F.col(url_col)).alias("node"))
              .join(ruled, "node", "left").join(aliases, "node", "left"))
    return judged.select(F.col("id").alias(id_col), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
                         F.coalesce("verdict", "of_group", F.lit(ALLOW)).alias("verdict"))
