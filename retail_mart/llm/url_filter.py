"""Allowing and blocking pages by URL, aliases included.

A page that redirects to another address, or names one as its canonical address, is the same page under
another name. Connected components over these links carry a decision on one address to all its
aliases; where an alias is allowed by a rule, that wins over a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.common import read_table, store
from retail_mart.llm.components import connected_components

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/"), ("block", "com/de/"), ("block", "example.org/en/1"))
# Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_[^=&#]*|ref|gclid|fbclid)=[^&#]*"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*["']?\s*[0-9.]*\s*[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _decide(rules: Sequence[tuple[str, str]], at: Column, below: Column) -> tuple[Column, Column]:
    """The longest rule that fits a host and path, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, rest = pattern.partition("/")
        fits = ((at == domain) | at.endswith("." + domain)) & below.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(pattern)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def tidy_address(url: Column) -> Column:
    """The same address with scheme and host in lower case and without ``.`` and ``..`` among its folders."""
    head = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    below = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    rest = F.substr(url, F.char_length(head) + F.char_length(below) + 1)
    folders = F.aggregate(
        F.split(F.regexp_replace(below, r"(/\.\.?)$", "$1/"), "/"), F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    straight = F.when(below.rlike(r"/\.\.?(/|$)"), F.array_join(folders, "/")).otherwise(below)
    return F.when(head == "", url).otherwise(F.concat(F.lower(head), straight, rest))


def plain_address(url: Column) -> Column:
    """The address that sites redirect variants of a URL to: https, no ``www.``, fragment, tracking or closing slash."""
    bare = F.regexp_replace(F.regexp_replace(tidy_address(url), r"#.*$", ""), r"(?<=[?&])" + TRACKING + "(&|$)", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?&]+$", ""), r"(?<=[^/:])/+$", "")
    return F.regexp_replace(bare, r"^(?i:https?://(?:www\.)?)", "https://")


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` from the URL of each page to the addresses it stands for.

    They are the target of a refresh redirect, the canonical link, and the plain form of each address. Relative targets are resolved against the
    page's address; a page without a URL has no edges.
    """
    origin = F.regexp_extract("url", r"^([^:/?#]+:)//[^/?#]*", 0)
    scheme = F.regexp_extract("url", r"^([^:/?#]+:)//", 1)
    page = F.regexp_extract("url", r"^[^:/?#]+://[^?#]*", 0)
    inside = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*(?:/[^?#]*/|/)", 0)
    folder = F.when(inside == "", F.concat(origin, F.lit("/"))).otherwise(inside)

    def target(pattern: str, hint: str) -> Column:
        found = F.when(F.contains(F.lower("html"), F.lit(hint)), F.replace(F.regexp_extract("html", pattern, 1), F.lit("&amp;"), F.lit("&")))
        return tidy_address(
            F.when(found.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), found)
            .when(found.isNull() | (found == "") | (scheme == "") | found.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)  # no other page
            .when(found.startswith("//"), F.concat(scheme, found)).when(found.startswith("/"), F.concat(origin, found))
            .when(found.startswith("?"), F.concat(page, found)).otherwise(F.concat(folder, found)))

    named = pages.where("url IS NOT NULL").select("url", F.explode(F.array_compact(F.array(
        F.col("url"), target(CANONICAL, "canonical"), target(REFRESH, "refresh")))).alias("to"))
    return (named.select(F.col("url").alias("a"), F.col("to").alias("b"))
            .union(named.select(F.col("to").alias("a"), plain_address(F.col("to")).alias("b"))).where("a <> b"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, and ``alias_verdict``.

    The longest rule that fits the page's own URL decides. Without one, the page is allowed if any of its aliases is
    allowed by a rule, blocked if any is blocked, and else gets ``default``. A page without a URL, or whose URL has no
    ``://``, has an empty host and path, which no rule fits. One row per input row; an empty table gives an empty result.
    """
    labels = connected_components(page_links(pages.select("url", "html")))
    members = labels.union(labels.select("component", "component").distinct())
    own = _decide(rules, host(F.col("node")), path(F.col("node")))[1]
    verdicts = members.withColumn("own", own).groupBy("component").agg(F.min("own").alias("alias_verdict")).where("alias_verdict IS NOT NULL")
    aliases = store(members.join(verdicts, "component").select("node", "alias_verdict"), "alias-verdicts")
    urls = store(pages.select("page_id", "url"), "page-urls")
    at, below = host(F.col("url")), path(F.col("url"))
    rule, verdict = _decide(rules, F.col("host"), F.col("path"))
    judged = urls.select("page_id", "url", at.alias("host"), below.alias("path")).join(aliases, F.col("url") == F.col("node"), "left")
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, "alias_verdict", F.lit(default)).alias("verdict"), "alias_verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow or block, directly or by an alias."""
    return judge_pages(read_table(spark, folder, "pages"))
