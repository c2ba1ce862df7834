"""URL filtering with verdicts that follow redirects and canonical links.

Rules name a host with all its subdomains and the start of a path.  A URL that
no rule fits shares the fate of its aliases: all URLs tied to it by redirects or
canonical links, directly or through others.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host, its subdomains and a path's start."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) text between ``://`` and the next ``/``, ``?`` or ``#``;
    empty for null and for text without ``://``."""
    found = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; may be empty."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def alias_key(url: Column) -> Column:
    """A number that URLs share if they differ only in scheme, host case or fragment."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.xxhash64(url_host(url), url_path(url), query))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``size, allows, verdict, rule``; null if none.

    Rules are conditions of the plan, so the list should be short.  Of two equal
    ones that disagree, allow wins."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"),
                            F.lit(r.verdict == "allow").alias("allows"),
                            F.lit(r.verdict).alias("verdict"),
                            F.lit(r.host + r.path).alias("rule"))) for r in rules]
    return F.array_max(F.array(*fits))


def declared_links(pages: DataFrame) -> DataFrame:
    """``source, target``: canonical links and refreshes in the pages' ``html``.

    Only absolute targets are taken; character references are left as written."""
    canonical = F.regexp_extract(
        F.regexp_extract("html", CANONICAL, 0), r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        F.regexp_extract("html", REFRESH, 0), r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    return (pages.select(F.col("url").alias("source"),
                         F.explode(F.array(canonical, refresh)).alias("target"))
            .where("source is not null and instr(target, '://') > 0"))


def filter_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``host, path, rule, verdict`` to pages with a ``url``.

    A fitting rule decides.  Else the URL's aliases do: one that a rule allows
    outweighs any that are blocked, and a URL without judged aliases is allowed.
    ``links`` has ``source, target`` URLs, which need not be pages; links with a
    null or relative end tie nothing.  Input columns of the new names are replaced."""
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")),
                                "_node": alias_key(F.col("url"))})
    judged = judged.withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    edges = links.select(alias_key(F.col("source")).alias("a"), alias_key(F.col("target")).alias("b"))
    aliases = connected_components(edges)
    known = links.select(F.explode(F.array("source", "target")).alias("url")).select(
        alias_key(F.col("url")).alias("node"),
        fitting_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["allows"].alias("allows"))
    shared = (known.where("allows is not null").distinct().join(aliases, "node")
              .groupBy("component").agg(F.max("allows").alias("_allows")))
    decided = aliases.join(shared, "component").select(F.col("node").alias("_node"), "_allows")
    return (judged.join(decided, "_node", "left")
            .withColumns({
                "rule": F.col("_fit")["rule"],
                "verdict": F.coalesce(
                    F.col("_fit")["verdict"], F.when(~F.col("_allows"), "block"), F.lit("allow"))})
            .drop("_node", "_fit", "_allows"))
