"""Allow and block decisions for URLs, carried over redirects and canonical links.

A rule names a host, with all its subdomains, and the start of a path; the
longest rule that fits decides.  Addresses that redirect to one another, or
name each other as canonical, are one resource: a decision on one of them also
holds for those that no rule fits.  Where both decisions meet, allow wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.llm.graph import connected_components

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``action`` for ``host`` and its subdomains where the path starts with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_address(url: Column) -> Column:
    """Host, path and query: URLs that differ in scheme or fragment only name one resource."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(url_host(url), url_path(url), query))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as ``struct(rule, action)``; null if none fits.

    Rules are configuration, in the order of hundreds.  Of two equal rules, allow wins.
    """
    ranked = sorted(rules, key=lambda rule: (-len(rule.text), rule.action != ALLOW, rule.text))
    fits = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.action).alias("action")),
        )
        for rule in ranked
    ]
    nothing = F.lit(None).cast("struct<rule: string, action: string>")
    return F.coalesce(*fits, nothing)


def without_dot_segments(path: Column) -> Column:
    """``path``, which starts with ``/``, with its ``.`` and ``..`` segments applied."""

    def add(kept: Column, segment: Column) -> Column:
        above = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(segment == "..", above).when(segment == ".", kept).otherwise(F.concat(kept, F.array(segment)))

    # A last segment of dots names a folder, so a slash follows it.
    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.concat_ws("/", F.reduce(segments, F.array().cast("array<string>"), add))


def resolved(target: Column, url: Column) -> Column:
    """The URL that the link ``target`` means on the page ``url``; null for links into the same page."""
    root = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    target_path = F.regexp_extract(target, r"^[^?#]*", 0)
    folder = F.when(target.startswith("/"), "").otherwise(F.regexp_extract(path, r"(?s)^.*/", 0))
    rest = F.regexp_extract(target, r"[?#].*$", 0)
    return (
        F.when((target == "") | target.startswith("#"), None)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("?"), F.concat(root, path, target))
        .otherwise(F.concat(root, without_dot_segments(F.concat(folder, target_path)), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``from_url`` and ``to_url`` of each page's canonical link and refresh redirect, relative ones resolved."""
    tags = F.regexp_extract_all(F.col("html"), F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tag = F.col("tag")
    canonical = F.when(
        tag.rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""),
        F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    refresh = F.when(
        tag.rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""),
        F.regexp_extract(tag, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    target = F.regexp_replace(F.coalesce(canonical, refresh), "&amp;", "&")
    return (
        pages.select("url", F.explode(tags).alias("tag"))
        .select("url", target.alias("target"))
        .where("target is not null")
        .select(F.col("url").alias("from_url"), resolved(F.col("target"), F.col("url")).alias("to_url"))
        .where("to_url like '%://%'")
    )


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    ``links(from_url, to_url)`` holds redirects and canonical links.  A URL that
    a rule fits gets that rule's action.  Others take over the action found for
    an address of the same resource, allow before block, and are allowed if
    there is none.  A null URL, or one without ``://``, has an empty host and
    path, so no rule fits and it is allowed.  All rows are kept, repeats
    included, and added columns replace those of the same name.
    """
    url = F.col("url")
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url), "_address": url_address(url)})
    judged = judged.withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules))
    edges = links.select(url_address(F.col("from_url")).alias("a"), url_address(F.col("to_url")).alias("b"))
    members = connected_components(edges)
    # Scheme and fragment play no part in the rules, so an address can be judged like a URL.
    address = F.concat(F.lit("any://"), F.col("node"))
    decided = members.withColumn("action", longest_rule(url_host(address), url_path(address), rules)["action"])
    # "allow" sorts before "block", so the smallest action of a resource is the one that holds.
    resources = decided.groupBy("component").agg(F.min("action").alias("_inherited")).where("_inherited is not null")
    inherited = members.join(resources, "component").select(F.col("node").alias("_node"), "_inherited")
    others = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    return judged.join(inherited, F.when(F.col("_found").isNull(), F.col("_address")) == F.col("_node"), "left").select(
        *others,
        "host",
        "path",
        F.col("_found.rule").alias("rule"),
        F.coalesce("_found.action", "_inherited", F.lit(ALLOW)).alias("verdict"),
    )
