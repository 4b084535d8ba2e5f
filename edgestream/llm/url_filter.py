"""Judging page URLs by rules and by trust that spreads over links between hosts.

Where no rule fits a page, its host decides: trust starts at hosts with allowed
pages and follows links; distrust starts at hosts with blocked pages and follows
links backwards, since a host answers for what it links to.  Both are
personalised PageRanks over the same host edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestream.llm.storage import run_dir, stored

DAMPING = 0.85
#: The ranks that are still to be passed on when the work ends, as a share of all.
TOLERANCE = 0.01
CHECKPOINT_EVERY = 4
#: Domains under which strangers register names: registries' second level, and sites that host others.
SHARED_DOMAIN = r"^((ac|co|com|edu|go|gob|gov|mil|ne|net|nom|or|org)\.[a-z]{2}|(blogspot|wordpress|tumblr|appspot|herokuapp)\.com|(github|gitlab)\.io)$"
#: A host is blocked when its distrust is at least so many times its trust.
DISTRUST_RATIO = 2.0


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query; both empty where ``url`` is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The fitting rule with the longest name as ``name, verdict``, or null."""
    out = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def host_edges(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``links``: links between hosts, counted over all pages (``host, html``).

    A relative link stays on its host.  Each host also links to its parent
    domain and back, as subdomains share an owner, unless anyone can register
    names there.
    """
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), 1)
    linked = pages.where("host <> ''").select(F.col("host").alias("src"), F.explode(targets).alias("dst"))
    linked = linked.groupBy("src", F.lower("dst").alias("dst")).agg(F.count("*").alias("links"))
    known = pages.where("host <> ''").select("host").distinct()
    parent = F.regexp_replace("host", r"^[^.]+\.", "")
    owned = known.where(parent.contains(".") & ~parent.rlike(SHARED_DOMAIN)).select(F.col("host").alias("src"), parent.alias("dst"), F.lit(1).alias("links"))
    both = owned.union(owned.select("dst", "src", "links"))
    return linked.union(both).where("src <> dst").groupBy("src", "dst").agg(F.sum("links").alias("links"))


def page_rank(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``host`` and ``rank``: PageRank that restarts at ``seeds`` (``host, weight``); ranks sum to 1.

    What reaches a host without links starts again at the seeds.  Since all
    restarts are alike, the ranks are the summed shares of all walks from the
    seeds, scaled.  Walks are followed until those left out weigh less than
    ``tolerance`` of all, however far they lead.  Without any seed there are no
    ranks.
    """
    run_dir(edges.sparkSession, "ranks")  # a local session gets its checkpoint folder here
    total = seeds.agg(F.sum("weight")).first()[0]
    if not total:
        return seeds.select("host", F.lit(0.0).alias("rank")).limit(0)
    out = edges.groupBy(F.col("src").alias("host")).agg(F.sum("links").alias("all"))
    moves = edges.join(out, edges["src"] == out["host"]).select("src", "dst", (F.col("links") / F.col("all") * DAMPING).alias("share"))
    # A row without share keeps what a host has collected.
    hosts = edges.select(F.explode(F.array("src", "dst")).alias("host")).union(seeds.select("host")).distinct()
    moves = moves.union(hosts.select("host", "host", F.lit(None).cast("double"))).checkpoint()
    start = F.col("weight") / F.lit(total)
    ranks = seeds.select("host", start.alias("last"), start.alias("rank"))
    while True:
        for _ in range(CHECKPOINT_EVERY):
            ranks = ranks.join(moves, F.col("host") == F.col("src")).groupBy(F.col("dst").alias("host")).agg(
                F.sum(F.coalesce(F.col("last") * F.col("share"), F.lit(0.0))).alias("last"),
                F.sum(F.when(F.col("share").isNull(), F.col("rank")).otherwise(F.col("last") * F.col("share"))).alias("rank"))
        ranks = ranks.checkpoint()
        last, found = ranks.agg(F.sum("last"), F.sum("rank")).first()
        if last * DAMPING / (1 - DAMPING) <= tolerance * found:
            return ranks.select("host", (F.col("rank") / F.lit(found)).alias("rank"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, ratio: float = DISTRUST_RATIO) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages`` (``page_id, url, html``).

    A page that no rule fits is blocked where its host's distrust outweighs its
    trust ``ratio`` times, and otherwise allowed; so are pages without a host.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = parsed.where("fits is not null and host <> ''").groupBy("host", "fits.verdict").agg(F.count("*").alias("weight"))
    edges = stored(host_edges(parsed), "host_edges")
    trust = page_rank(edges, seeds.where("verdict = 'allow'"))
    distrust = page_rank(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links"),
                         seeds.where("verdict = 'block'"))
    hosts = (trust.select("host", F.col("rank").alias("trust"), F.lit(0.0).alias("distrust"))
             .union(distrust.select("host", F.lit(0.0), "rank"))
             .groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
    doubtful = (F.col("distrust") > 0) & (F.col("distrust") >= ratio * F.col("trust"))
    return parsed.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("fits.name").alias("rule"),
        F.coalesce("fits.verdict", F.when(doubtful, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
