"""Allow or block pages by URL rules, also through redirects and canonical links.

A page is judged by the longest rule that fits its URL.  A page without a fitting
rule follows its aliases: URLs are aliases when redirects or canonical links
connect them, directly or over others, so blocking one address of a page also
blocks its copies at addresses that no rule names.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.components import connected_components
from audiencelens.llm.lines import LOWER, UPPER

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``host, path, verdict``; null if none does."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    table = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in r._asdict().items())) for r in longest_first))
    labels = F.concat(F.lit("."), host)
    return F.get(
        F.filter(table, lambda r: F.endswith(labels, F.concat(F.lit("."), r["host"])) & F.startswith(path, r["path"])), F.lit(0)
    )


def address(url: Column) -> Column:
    """``url`` without scheme and fragment, by which links are matched."""
    rest = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(F.lit("://"), host_of(url), rest))


def page_links(pages: DataFrame) -> DataFrame:
    """``a, b``: the addresses of pages (``url, html``) and of their canonical link and meta redirect."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    canonical = r"""(?i)\brel\s*=\s*["']?canonical\b"""
    refresh = r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""
    tags = F.filter(tags, lambda tag: tag.rlike(canonical) | tag.rlike(refresh))
    links = pages.select("url", F.explode(tags).alias("tag"))
    href = F.when(F.col("tag").rlike(canonical), F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1))
    href = href.otherwise(F.regexp_extract("tag", r"""(?i);\s*url\s*=\s*["']?\s*([^"'\s>]+)""", 1))
    links = links.select("url", F.replace(href, F.lit("&amp;"), F.lit("&")).alias("href")).where("href != ''")
    href, base = F.col("href"), F.concat(F.lit("://"), host_of(F.col("url")))
    target = (
        F.when(href.contains("://"), href)
        .when(href.startswith("//"), F.concat(F.lit(":"), href))
        .when(href.startswith("/"), F.concat(base, href))
        .otherwise(F.concat(base, F.regexp_replace(path_of(F.col("url")), "[^/]*$", ""), href))
    )
    return links.select(address(F.col("url")).alias("a"), address(target).alias("b"))


def judge_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    redirects: DataFrame | None = None,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """One row ``id, host, path, rule, verdict, aliases`` per row of ``pages``.

    ``verdict`` is that of the longest fitting rule.  Without one, a page is
    allowed if an alias of its URL is explicitly allowed, else blocked if an
    alias is blocked, else allowed.  ``aliases`` tells which applied: ``allow``,
    ``block`` or null.  Links come from the pages' own HTML and, if given, from
    ``redirects`` (URLs ``a, b``).  Null URLs and HTML have no links; a null URL
    has an empty host and path.  Rows that repeat an id are each returned.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    links = page_links(rows)
    if redirects is not None:
        links = links.unionByName(redirects.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")))
    groups = connected_components(links)
    verdict = fitting_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    # "allow" sorts before "block", so the smallest verdict in a group is the one with precedence.
    judged = groups.groupBy("component").agg(F.min(verdict).alias("aliases")).where(F.col("aliases").isNotNull())
    aliases = groups.join(judged, "component").select("node", "aliases")
    rows = rows.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address(F.col("url")).alias("node"))
    rows = rows.join(aliases, "node", "left").withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return rows.select(
        F.col("id").alias(id),
        "host",
        "path",
        F.concat("found.host", "found.path").alias("rule"),
        F.coalesce("found.verdict", "aliases", F.lit(ALLOW)).alias("verdict"),
        "aliases",
    )
