"""Judge URLs by rules and, where no rule speaks, by the link graph of their hosts.

A rule names a host and a path prefix; it covers the host's subdomains, and the longest
rule that fits decides. Hosts whose pages are mostly allowed are trusted seeds, those
whose pages are mostly blocked are distrusted seeds. Trust follows links forward as a
personalised PageRank; distrust follows them backward, since a page that links to
blocked hosts deserves less trust. Links to good hosts do not clear a host of its own
blocked pages: its distrust never falls below their share. A host whose distrust outweighs its trust by a margin
is blocked.

Everything runs as DataFrame operations. A null url, or one without ``://``, has an empty
host and path. A null page has no links. An empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.tables import stored

DAMPING = 0.85
ROUNDS = 16
ROUNDS_PER_TABLE = 4
BLOCK_MARGIN = 0.5
# A value in quotes, or one without them up to a blank.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?<=["'])[^"'>]*|(?<!["'])[^\s"'>]+)"""


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return f"{self.host}/{self.path.lstrip('/')}"


EXAMPLE_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
                 Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    ordered = sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host), reverse=True)
    found = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts: ``source``, ``target`` and the share of the source's links.

    A link without a host stays on its own host. A host without links keeps its own score.
    """
    # Repeated links are counted per page first, so a host with very many pages is summed in parts.
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    target = F.when(F.col("link").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), url_host(F.col("link"))).when(
        F.col("link").startswith("//"), url_host(F.concat(F.lit("http:"), "link"))).otherwise(F.col("host"))
    counted = (links.select(F.col("host").alias("source"), target.alias("target")).filter("target != ''")
               .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))
    known = counted.select(F.col("source").alias("host")).union(counted.select("target")).union(pages.select("host")).distinct()
    silent = known.join(counted.select(F.col("source").alias("host")).distinct(), "host", "left_anti")
    edges = counted.union(silent.select("host", "host", F.lit(1).cast("long")))
    totals = edges.groupBy("source").agg(F.sum("links").alias("total"))
    return edges.join(totals, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share"))


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """Trust and distrust of each host.

    ``seeds`` holds ``host``, ``trust`` and ``distrust`` between 0 and 1. Trust flows from a
    host to those it links to. Distrust flows back: a host is distrusted as much as what it
    links to is on average, but no less than its seed, so distrust stays between 0 and 1.
    """
    flows = stored(edges.select(F.lit("trust").alias("signal"), F.col("source").alias("host"), F.col("target").alias("to"), "share")
                   .unionByName(edges.select(F.lit("distrust").alias("signal"), F.col("target").alias("host"), F.col("source").alias("to"), "share")),
                   "host-flows")
    start = stored(seeds.select("host", F.explode(F.map_from_arrays(F.array(F.lit("trust"), F.lit("distrust")), F.array("trust", "distrust"))))
                   .toDF("host", "signal", "seed"), "host-seeds")
    scores = start.select("signal", "host", F.col("seed").alias("score"))
    for done in range(1, rounds + 1):
        moved = (flows.join(scores, ["signal", "host"]).groupBy("signal", F.col("to").alias("host"))
                 .agg((F.sum(F.col("share") * F.col("score")) * damping).alias("score"), F.lit(0.0).alias("least")))
        given = start.select("signal", "host", (F.col("seed") * (1 - damping)).alias("score"),
                             F.when(F.col("signal") == "distrust", F.col("seed")).otherwise(0.0).alias("least"))
        scores = moved.union(given).groupBy("signal", "host").agg(F.greatest(F.sum("score"), F.max("least")).alias("score"))
        if done % ROUNDS_PER_TABLE == 0:
            scores = stored(scores, "host-scores")
    return scores.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("signal") == "trust", F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("signal") == "distrust", F.col("score"))), F.lit(0.0)).alias("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], margin: float = BLOCK_MARGIN) -> DataFrame:
    """Host, path, rule and verdict of every page, with its host's trust and distrust."""
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    judged = pages.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    facts = stored(judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("ruled")), "page-rules")
    share = [F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0)).alias(name)
             for verdict, name in (("allow", "trust"), ("block", "distrust"))]
    hosts = propagate(host_links(pages), facts.groupBy("host").agg(*share))
    # Scores of few hosts are sent to all tasks, of many hosts shuffled; Spark decides by their size.
    blocked = F.col("distrust") - F.col("trust") > margin
    return (facts.join(hosts, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def page_verdicts(spark, location: str) -> DataFrame:
    """Allow or block every page's url."""
    return judge_urls(spark.read.parquet(f"{location}/pages.parquet"), EXAMPLE_RULES)
