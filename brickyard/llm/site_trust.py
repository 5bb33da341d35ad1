"""URL verdicts: rules where they fit, else trust and distrust that links carry between hosts.

Trust starts at every host with the share of its pages that the rules allow and follows links;
distrust starts with the share that they block and goes against links, to who links there.
Both are personalised PageRank over the graph of hosts: a share of each host's score moves on
along its edges, and the rest, with what hosts without edges cannot pass on, returns to the
seeds.  A host is blocked if distrust makes up more than a threshold of its score.

Everything is a DataFrame operation.  Pages are reduced to hosts and host edges before any
iteration; counting combines ahead of the shuffle, and the joins are ones that Spark can split
where a host has very many pages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.frames import unused
from brickyard.llm.urls import host_of, path_of
from brickyard.session import discard, materialize, materialize_at

#: An absolute or protocol-relative link target, up to the end of its host.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for paths that start with ``path`` on ``host`` and below."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``rule`` and ``ruled`` (its verdict) for rows with ``host`` and ``path``: of the rules
    that fit, the one with the longest name."""
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = (((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
                & F.col("path").startswith(r.path))
        rule, ruled = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(ruled)
    return pages.withColumn("rule", rule).withColumn("ruled", ruled)


def host_links(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """``(source, target, out, back)``: edges between different hosts, each with its part of the
    links that leave ``source`` (``out``) and of those that reach ``target`` (``back``)."""
    links = pages.select(host_of(F.col(url_col)).alias("source"), F.explode(
        F.regexp_extract_all(F.col(html_col), F.lit(LINK), 1)).alias("link"))
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link"))
                     .otherwise(F.col("link")))
    edges = (links.select("source", target.alias("target"))
             .filter("source <> '' and target <> '' and source <> target")
             .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    edges = materialize(edges, "host-edges")
    leaving = edges.groupBy("source").agg(F.sum("n").alias("leaving"))
    arriving = edges.groupBy("target").agg(F.sum("n").alias("arriving"))
    return (edges.join(leaving, "source").join(arriving, "target")
            .select("source", "target", (F.col("n") / F.col("leaving")).alias("out"),
                    (F.col("n") / F.col("arriving")).alias("back")))


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def spread_scores(seeds: DataFrame, edges: DataFrame, damping: float = 0.85,
                  tolerance: float = 1e-6) -> DataFrame:
    """``(host, trust, distrust)`` of every host that either reaches.

    ``seeds`` has one row per host with the trust and the distrust that start there
    (``trust_seed``, ``distrust_seed``).  Passes end when less than ``tolerance`` of
    all scores moves; each pass shrinks what still moves by ``damping``.
    """
    spark = seeds.sparkSession
    edges = materialize(edges, "host-shares")
    total = [x or 1.0 for x in seeds.agg(F.sum("trust_seed"), F.sum("distrust_seed")).first()]
    scores = seeds.select("host", F.col("trust_seed").alias("trust"), F.col("distrust_seed").alias("distrust"))
    scores, path = materialize_at(scores, "trust")
    moved = sum(total) if edges.head(1) else 0.0
    while moved > tolerance * sum(total):
        ahead = (edges.join(scores, edges["source"] == scores["host"])
                 .select(F.col("target").alias("to"), (F.col("trust") * F.col("out")).alias("t"),
                         F.lit(0.0).alias("d")))
        against = (edges.join(scores, edges["target"] == scores["host"])
                   .select(F.col("source").alias("to"), F.lit(0.0).alias("t"),
                           (F.col("distrust") * F.col("back")).alias("d")))
        arrived = ahead.unionByName(against).groupBy("to").agg(F.sum("t").alias("t"), F.sum("d").alias("d"))
        arrived, arrived_path = materialize_at(arrived, "trust-moved")
        passed = arrived.agg(F.sum("t"), F.sum("d")).first()
        trust = damping * _zero("t") + (1 - damping * (passed[0] or 0.0) / total[0]) * _zero("trust_seed")
        distrust = (damping * _zero("d")
                    + (1 - damping * (passed[1] or 0.0) / total[1]) * _zero("distrust_seed"))
        fresh = arrived.join(seeds, F.col("to") == F.col("host"), "full").select(
            F.coalesce("host", "to").alias("host"), trust.alias("trust"), distrust.alias("distrust"))
        fresh, fresh_path = materialize_at(fresh, "trust")
        old = scores.select("host", F.col("trust").alias("t0"), F.col("distrust").alias("d0"))
        moved = fresh.join(old, "host", "full").agg(F.sum(
            F.abs(_zero("trust") - _zero("t0")) + F.abs(_zero("distrust") - _zero("d0")))).first()[0] or 0.0
        discard(spark, path)
        discard(spark, arrived_path)
        scores, path = fresh, fresh_path
    return scores


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", html_col: str = "html",
               damping: float = 0.85, threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    The verdict is that of the rule that fits, else ``block`` where distrust is more than
    ``threshold`` of the host's trust and distrust together, else ``allow``.  Hosts that no
    seed reaches are allowed, and so are null urls and those without ``://``, whose host and
    path are empty.  Null html has no links.  Added names get an underscore where ``pages``
    has them already.
    """
    parts = pages.select(host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    counts = materialize(with_rules(parts, rules).groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("allowed"),
        F.count_if(F.col("ruled") == "block").alias("blocked"), F.count(F.lit(1)).alias("n")), "hosts")
    seeds = counts.filter("host <> ''").select(
        "host", (F.col("allowed") / F.col("n")).alias("trust_seed"),
        (F.col("blocked") / F.col("n")).alias("distrust_seed"))
    scores = spread_scores(seeds, host_links(pages, url_col, html_col), damping)
    blocks = materialize(scores.filter(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust")))
                         .select(F.col("host").alias("at")), "blocked-hosts")
    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    judged = with_rules(pages.select(kept, host_of(F.col(url_col)).alias("host"),
                                     path_of(F.col(url_col)).alias("path")), rules)
    judged = judged.join(blocks, F.col("host") == F.col("at"), "left").withColumn(
        "verdict", F.coalesce("ruled", F.when(F.col("at").isNotNull(), "block").otherwise("allow")))
    added = [F.col(c).alias(unused(pages, c)) for c in ("host", "path", "rule", "verdict")]
    return judged.select(*[F.col(f"row.`{c}`") for c in pages.columns], *added)
