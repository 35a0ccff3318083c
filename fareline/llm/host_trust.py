"""Allowing and blocking pages by rules on their address, and by trust spread over the link graph.

A rule names a host and the start of a path.  Hosts with allowed pages are
trusted seeds and hosts with blocked pages distrusted ones.  Trust follows
links from a host to those it links to; distrust runs against them, to hosts
that link to a bad one.  Both are personalised PageRanks over edges between
hosts, repeated until no score changes any more.  A host and the one above it
count as linked both ways if both have pages; names such as ``co.uk``, under
which unrelated sites live, have none.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import table

DAMPING = 0.85
#: Scores have settled once none grows by more than this share between two checkpoints.
TOLERANCE = 0.01
#: Share of distrust in all that reaches a host, from which its pages are blocked.
BLOCK_SHARE = 0.5
_ROUNDS_PER_CHECKPOINT = 4
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def _lowered(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_part(url: Column, group: int) -> Column:
    """Host (group 1, A-Z lower-cased) or path (group 2) after the first ``://``; empty for a null or other address."""
    part = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return _lowered(part) if group == 1 else part


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of the longest rule that fits, among equals the one with the longer host, as ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct edges ``src``, ``dst`` between different hosts; pages have ``host`` and ``html``."""
    links = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("dst"))
    linked = links.select(F.col("host").alias("src"), _lowered(F.col("dst")).alias("dst"))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("dst"))
    up = above.join(hosts.withColumnRenamed("host", "dst"), "dst").select("src", "dst")
    edges = linked.union(up).union(up.select("dst", "src"))
    return edges.where("src != '' and dst != '' and src != dst").distinct()


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank ``host``, ``score`` from ``seeds`` (``host``, ``score``) along edges ``src`` to ``dst``.

    Scores only grow from round to round.  Rounds go on until every host that
    can be reached has been and all scores have settled, however far that is.
    """
    degrees = edges.groupBy("src").agg(F.count("*").alias("degree"))
    shares = edges.join(degrees, "src").select("src", "dst", (damping / F.col("degree")).alias("share")).checkpoint()
    start = seeds.select("host", (F.col("score") * (1 - damping)).alias("score"))
    ranks, moved = start, True
    while moved:
        before = ranks.select("host", F.col("score").alias("before"))
        for _ in range(_ROUNDS_PER_CHECKPOINT):
            passed = shares.join(ranks, shares.src == ranks.host).select(F.col("dst").alias("host"), (F.col("share") * F.col("score")).alias("score"))
            ranks = passed.unionByName(start).groupBy("host").agg(F.sum("score").alias("score"))
        ranks = ranks.checkpoint()
        grown = F.col("before").isNull() | (F.col("score") > F.col("before") * (1 + tolerance))
        moved = not ranks.join(before, "host", "left").where(grown).isEmpty()
    return ranks


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, block_share: float = BLOCK_SHARE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``distrust`` for every row of ``pages``.

    The longest rule that fits decides.  Where none does, a page is blocked if
    distrust makes up at least ``block_share`` of what reaches its host; a host
    that nothing reaches, or an address without host, is allowed.
    """
    url = F.col("url")
    placed = pages.select("page_id", "html", url_part(url, 1).alias("host"), url_part(url, 2).alias("path"))
    judged = placed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce((F.col("found.verdict") == verdict).cast("double"), F.lit(0.0)))
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")).checkpoint()
    edges = host_edges(placed).checkpoint()
    trust = spread(edges, seeds.select("host", F.col("allowed").alias("score")).where("score > 0"))
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    distrust = spread(back, seeds.select("host", F.col("blocked").alias("score")).where("score > 0"))
    scores = trust.select("host", F.col("score").alias("good"), F.lit(0.0).alias("bad")).unionByName(
        distrust.select("host", F.lit(0.0).alias("good"), F.col("score").alias("bad"))
    )
    hosts = scores.groupBy("host").agg((F.sum("bad") / F.sum(F.col("good") + F.col("bad"))).alias("distrust"))
    by_host = F.when(F.col("distrust") >= block_share, "block").otherwise("allow")
    return judged.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "distrust"
    )


def run_page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page again: by the address rules, else by the trust in its host."""
    return judge_pages(table(spark, folder, "pages"))
