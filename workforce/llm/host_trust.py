"""Allowing or blocking web pages by URL rules and, where none fits, by the company that their host keeps.

Trust starts at hosts whose pages the rules allow and follows links forward; distrust starts at hosts whose
pages the rules block and follows links backward, since who links to a bad host is suspect.  Both are
personalised PageRank over the host graph.  A host without links keeps the evidence of its own pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from workforce.llm.corpus import read_corpus_table

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Allow or block all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: tuple[UrlRule, ...], host: Column, path: Column, value) -> Column:
    """``value`` of the longest rule that fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (``source``, ``target``) with their share of the source's links."""
    links = pages.select(
        url_host(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link")
    )
    target = url_host(F.regexp_replace("link", "^//", "http://")).alias("target")
    counted = links.select("source", target).where("source != '' AND target != '' AND source != target")
    counted = counted.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("source").agg(F.sum("n").alias("total"))
    return counted.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, rounds: int = 250, close: float = 1e-4) -> DataFrame:
    """Personalised PageRank: ``seeds`` (``host``, ``seed``) passed along ``links`` until it moves less than ``close``.

    Scores are in units of the seeds, so that a host without links scores its own seed.  What moves shrinks by
    ``damping`` each round, so 250 rounds are more than even the seeds of 10^12 hosts need; running out of them is an error.
    """
    scores = seeds.select("host", F.col("seed").alias("score"))
    for _ in range(rounds):
        passed = links.join(scores, links["source"] == scores["host"]).groupBy("target").agg(
            F.sum(F.col("score") * F.col("share") * damping).alias("received")
        )
        joined = seeds.join(passed, seeds["host"] == passed["target"], "full_outer")
        new = joined.select(
            F.coalesce("host", "target").alias("host"),
            (F.coalesce("seed", F.lit(0.0)) + F.coalesce("received", F.lit(0.0))).alias("score"),
        ).checkpoint()
        old = scores.select(F.col("host").alias("_host"), F.col("score").alias("_score"))
        change = new.join(old, new["host"] == old["_host"], "left").agg(
            F.max(F.abs(F.col("score") - F.coalesce("_score", F.lit(0.0))))
        )
        scores = new
        if (change.first()[0] or 0.0) < close:
            return scores
    raise RuntimeError(f"scores still move by {close} or more after {rounds} rounds")


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Each page's host, path, rule and verdict.

    The longest fitting rule decides.  Elsewhere a page is blocked if its host's distrust is at least
    ``threshold`` and exceeds its trust; seeds are the shares of a host's pages that rules block and allow.
    A null URL or one without ``://`` has an empty host and path and is allowed, as no evidence speaks against
    it.  Null html has no links; repeated rows are judged each; other columns are not read.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        _first_rule(rules, host, path, lambda r: r.name).alias("rule"),
        _first_rule(rules, host, path, lambda r: r.verdict).alias("ruled"),
    )
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    hosts = hosts.checkpoint()
    links = host_links(pages).checkpoint()
    trust = propagate(hosts.select("host", F.col("trust").alias("seed")), links)
    # A backward link passes on what its source would otherwise share out, so a host is as suspect as its links.
    backward = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    distrust = propagate(hosts.select("host", F.col("distrust").alias("seed")), backward)
    blocked = (
        distrust.join(trust.withColumnRenamed("score", "trust"), "host", "left")
        .where((F.col("score") >= threshold) & (F.col("score") > F.coalesce("trust", F.lit(0.0))))
        .select("host", F.lit("block").alias("by_links"))
    )
    verdict = F.coalesce("ruled", "by_links", F.lit("allow")).alias("verdict")
    return judged.join(blocked, "host", "left").select("page_id", "host", "path", "rule", verdict)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page of the table."""
    return judge_pages(read_corpus_table(spark, tables_dir, "pages"))
