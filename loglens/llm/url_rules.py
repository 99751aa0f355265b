"""Allows or blocks web pages by rules for parts of sites, and by the company that a host keeps.

Rules decide first. For all other pages the verdict is their host's: trust starts on hosts by their share of pages
that no rule blocks and passes on along links, distrust starts by the share of blocked pages and passes back to
those that link there. A host that ends up with more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.rows import packed
from loglens.plans.iterate import Checkpointer

_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?([a-z]*:?//[^"'\s>]+)"""
LINKS_PER_TASK = 200_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a url; both are empty if it is null or has no ://."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule, as host/path, and its verdict; null where none fits.

    A rule (verdict, host/path) fits its host and all subdomains if the url's path starts with its path.
    """
    rule = verdict = None
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(F.lit(None) if rule is None else rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(F.lit(None) if verdict is None else verdict)
    nothing = F.lit(None).cast("string")
    return (nothing if rule is None else rule).cast("string"), (nothing if verdict is None else verdict).cast("string")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts of a table (host, html), as (source, target, links).

    Besides hyperlinks, a host and the site that it is a subdomain of count as linking to each other, level by
    level, also where the site has no pages itself; so the subdomains of a site are connected. Names of one
    label, such as org, connect none unless they have pages.
    """
    cited = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("link"))
    cited = cited.groupBy("source", host_and_path(F.concat(F.lit(":"), F.regexp_extract("link", "//.*", 0)))[0].alias("target"))
    names = F.split("host", r"\.")
    suffix = lambda n: F.array_join(F.slice(names, n, F.size(names)), ".")
    levels = F.transform(F.sequence(F.lit(1), F.size(names) - 1), lambda n: F.struct(suffix(n).alias("source"), suffix(n + 1).alias("target")))
    hosts = pages.select("host").distinct()
    parents = hosts.where(F.size(names) > 1).select(F.inline(levels)).distinct()
    sites = F.col("target").contains(".")
    parents = parents.where(sites).union(parents.where(~sites).join(hosts, F.col("target") == F.col("host"), "left_semi"))
    family = parents.union(parents.select(F.col("target"), F.col("source"))).withColumn("links", F.lit(1).cast("bigint"))
    return (
        cited.agg(F.count("*").alias("links"))
        .union(family)
        .where("source != target and source != '' and target != ''")
        .groupBy("source", "target")
        .agg(F.sum("links").alias("links"))
    )


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.7, tolerance: float = 0.01) -> DataFrame:
    """Personalised PageRank of trust along links, and of distrust against them, as (host, trust, distrust).

    seeds has host and its weights for trust and distrust, trusted and blocked. Each round is one join and one
    aggregation of the host links for both ranks together, written to the shared folder; they end when less
    than the tolerance of all rank is still to move. A small graph stays in few tasks. Hosts that nothing
    reaches are left out.
    """
    cut = Checkpointer(links.sparkSession).cut
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").union(
        links.select(F.lit("distrust"), "target", "source", "links")
    )
    out = both.groupBy("kind", "host").agg(F.sum("links").alias("all"))
    shares = cut(both.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all")).alias("share")))
    weights = F.array(*(F.struct(F.lit(kind).alias("kind"), ((1 - damping) * F.col(c)).alias("rank")) for kind, c in (("trust", "trusted"), ("distrust", "blocked"))))
    start = cut(seeds.select("host", F.inline(weights)).where("rank > 0").select("kind", "host", "rank"))
    links_held = shares.count()
    tasks = 1 + links_held // LINKS_PER_TASK
    shares, start = shares.coalesce(tasks), start.coalesce(tasks)
    ranks, left = start, 1.0
    while left > tolerance and links_held:
        passed = shares.join(ranks, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("share") * F.col("rank")).alias("rank"))
        ranks = start.union(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = cut(ranks.coalesce(tasks)).coalesce(tasks)
        left *= damping
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], *, url: str = "url", html: str = "html", unruled: float = 0.5, links: bool = True
) -> DataFrame:
    """Adds host, path, rule (the one that decided, or null) and verdict (allow or block) to each page.

    They replace columns of the same name. Where no rule fits, a host with more distrust than trust is
    blocked; all others, unknown and empty hosts among them, are allowed. Pages without a rule count as trusted
    with the weight unruled. Without links, each host is judged by its own pages alone.
    """
    host, path = host_and_path(F.col("url"))
    rows = packed(pages, url=url, html=html).withColumns({"host": host, "path": path})
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "decision": decision})
    of = lambda kind: F.count(F.when(F.col("decision") == kind, 1))
    counts = rows.where("host != ''").groupBy("host").agg(F.count("*").alias("pages"), of("allow").alias("allowed"), of("block").alias("stopped"))
    trusted = (F.col("allowed") + unruled * (F.col("pages") - F.col("allowed") - F.col("stopped"))) / F.col("pages")
    seeds = counts.select("host", trusted.alias("trusted"), (F.col("stopped") / F.col("pages")).alias("blocked"))
    found = host_links(rows.select("host", "html"))
    ranks = spread_trust(Checkpointer(pages.sparkSession).cut(found if links else found.limit(0)), seeds)
    bad = ranks.where("distrust > trust").select("host", F.lit("block").alias("company"))
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    verdict = F.coalesce("decision", "company", F.lit("allow")).alias("verdict")
    return rows.drop("html", "url").join(bad, "host", "left").select(*kept, "host", "path", "rule", verdict)
