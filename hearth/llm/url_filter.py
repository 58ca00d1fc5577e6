"""URL filter: allow and block rules, carried over to the other addresses of a page.

A rule is a host and the start of a path; it holds for the host and all its subdomains, and the longest
rule that fits an address decides. An address that no rule fits takes its verdict from the addresses it
is equivalent to: pages that redirect to each other, name each other as canonical, or differ only in
scheme, ``www.``, fragment, tracking parameters or a closing slash. If any of those is blocked the page
is blocked too, unless one of them is explicitly allowed: an allow rule comes first.

Links are resolved as browsers do it: against the page's own address, with ``.`` and ``..`` worked out, and
without those in comments.

A null address, or one without ``://``, has an empty host and path, fits no rule, has no aliases and is
allowed. Repeated rows are judged alike. An empty table gives an empty result. Only ``page_id``, ``url`` and ``html``
are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.components import link_components
from hearth.session import materialize
from hearth.sources.tables import load

#: What each rule does, and the addresses it is for.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Query parameters that do not change the page.
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|ref)=[^&]*(?:&|$)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>;]+)"""
COMMENT = r"(?s)<!--.*?(?:-->|$)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)(\??[^#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return _part(url, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, or null. Of equally long ones the first listed wins."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def address_key(url: Column) -> Column:
    """What equivalent spellings of an address share; null where there is no host."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(?:80|443)$", "")
    query = F.regexp_replace(F.regexp_replace(_part(url, 3), TRACKING, ""), r"[?&]+$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), query))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps worked out."""
    steps = F.split(F.regexp_replace(path, r"/\.{1,2}$", "$0/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    walk = lambda done, step: F.when(step == ".", done).when(step == "..", up(done)).otherwise(F.array_append(done, step))
    return F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/")


def resolve_link(target: Column, url: Column) -> Column:
    """A link's target as a whole address, read from the page at ``url``."""
    target = F.trim(F.replace(target, F.lit("&amp;"), F.lit("&")))
    own, rest = (F.regexp_extract(target, r"(?s)\A([^?#]*)(.*)", group) for group in (1, 2))
    folder = F.regexp_extract(path_of(url), r"(?s)\A(.*/)", 1)
    path = F.when(own == "", path_of(url)).when(own.startswith("/"), own).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), own))
    whole = (F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target).when(target.startswith("//"), F.concat(F.regexp_extract(url, r"\A([^:]*:)", 1), target))
             .when(target.startswith("#"), url).otherwise(F.concat(F.regexp_extract(url, r"(?s)\A(.*?://[^/?#]*)", 1), path, rest)))
    site, way, end = (F.regexp_extract(whole, r"(?s)\A([^:/?#]+://[^/?#]*)([^?#]*)(.*)", group) for group in (1, 2, 3))
    return F.concat(site, _without_dots(way), end)


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): redirects and canonical links that pages declare."""
    html = F.regexp_replace("html", COMMENT, "")
    declared = F.array(*(F.regexp_extract(html, pattern, 1) for pattern in (CANONICAL, REFRESH)))
    return (pages.filter(F.col("url").isNotNull() & F.col("html").isNotNull()).select("url", F.explode(declared).alias("to"))
            .filter("to != ''").select("url", resolve_link(F.col("to"), F.col("url")).alias("target")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One row per page: host, path, the rule that fits, and the verdict.

    ``links`` has a row (url, target) for each redirect or canonical link. Aliases are grouped by
    distributed connected components over keys of addresses, so a block reaches them however long the
    chain of redirects is.
    """
    url = F.col("url")
    linked = materialize(links.select(address_key(F.col("url")).alias("a"), address_key(F.col("target")).alias("b"), "target"), "links")
    groups = link_components(linked)
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_key(url).alias("key"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    targets = linked.select(F.col("b").alias("key"), matching_rule(host_of(F.col("target")), path_of(F.col("target")), rules).alias("found"))
    grouped = lambda rows: rows.join(groups, F.col("key") == F.col("node"), "left").withColumn("page", F.coalesce("component", "key")).drop("node", "component", "key")
    decided = (grouped(judged.select("key", "found").unionByName(targets).filter("found is not null and key is not null"))
               .groupBy("page").agg(F.bool_and(F.col("found.verdict") == "block").alias("blocked")).filter("blocked"))
    rows = grouped(judged).join(decided, "page", "left")
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's address."""
    pages = load(spark, tables_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages))
