"""Allowing or blocking pages by URL: host rules first, then trust spread over links between hosts.

Pages that a rule judges make their hosts trusted or blocked seeds. Trust follows
links (personalised PageRank from the trusted seeds); distrust follows them
backwards, to hosts that lead to blocked ones. A page without a rule gets the
verdict of its host, which is blocked if more distrust than trust reaches it,
however many pages it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import cut_lineage, prepare, read_table

# Verdict, host and path of each rule. It holds for subdomains and longer paths; the longest that fits wins.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

DAMPING, STEPS = 0.85, 10

LINKED_HOSTS = r"""<a\s[^>]{0,1000}?href\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/?#"'\s>]+)"""

# A host whose last label is a number, with or without a port.
NUMERIC_HOST = r"(?:^|\.)[0-9]+(?::[0-9]*)?$"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL, both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def host_rules(hosts: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``hosts`` with the rules for each host or a domain above it, longest first."""
    table = hosts.sparkSession.createDataFrame([*rules], "verdict string, suffix string, rule_path string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = hosts.select("host", F.explode(suffixes).alias("suffix")).join(table, "suffix").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct(
            F.length(F.concat("suffix", "rule_path")).alias("size"), "verdict", "rule_path",
            F.concat("suffix", "rule_path").alias("rule"))), asc=False).alias("rules"))
    return hosts.join(found, "host", "left")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number.

    Each host, with pages or only linked to, is also tied both ways to the domain
    above it, that domain to the next, and so on down to two labels. Numeric
    addresses have no domains.
    """
    targets = F.regexp_extract_all(F.lower("html"), F.lit(LINKED_HOSTS), F.lit(1))
    links = pages.select(F.col("host").alias("source"), F.explode_outer(targets).alias("target")).where("target IS NOT NULL")
    links = links.groupBy("source", "target").count()
    hosts = pages.select("host").union(links.select("target")).distinct().where(~F.col("host").rlike(NUMERIC_HOST))
    labels = F.split("host", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ties = hosts.where(F.size(labels) > 2).select(chain.alias("chain")).select(F.explode(F.arrays_zip(
        F.expr("slice(chain, 1, size(chain) - 1)").alias("host"), F.expr("slice(chain, 2, size(chain) - 1)").alias("domain"))).alias("tie"))
    ties = ties.select("tie.*").distinct()
    up = ties.select(F.col("host").alias("source"), F.col("domain").alias("target"), F.lit(1).alias("count"))
    down = ties.select(F.col("domain").alias("source"), F.col("host").alias("target"), F.lit(1).alias("count"))
    return links.unionByName(up).unionByName(down).where("source != target AND source != ''")


def spread(seeds: DataFrame, links: DataFrame, steps: int = STEPS) -> DataFrame:
    """Personalised PageRank of ``trust`` along links and of ``distrust`` against them, per host."""
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "count").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "count"))
    out = both.groupBy("kind", "source").agg(F.sum("count").alias("total"))
    edges = cut_lineage(both.join(out, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("count") / F.col("total")).alias("weight")))
    base = seeds.withColumn("score", F.col("seed") * (1 - DAMPING)).select("kind", "host", "score")
    scores = seeds.select("kind", "host", F.col("seed").alias("score"))
    for step in range(steps):
        moved = edges.join(scores.withColumnRenamed("host", "source"), ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("weight") * DAMPING).alias("score"))
        scores = moved.unionByName(base).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 3:
            scores = cut_lineage(scores)
    return scores.groupBy("host").pivot("kind", ["trust", "distrust"]).agg(F.sum("score"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that fits, ``verdict``, ``trust``, ``distrust``.

    Reads ``page_id``, ``url`` and ``html``; further columns are ignored. A URL
    that is null or has no ``://`` has an empty host and path, fits no rule and
    is allowed, as is a host that neither trust nor distrust reaches. Repeated
    rows are judged each. An empty table gives an empty result.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", "url", "html").select("page_id", host.alias("host"), path.alias("path"), "html")
    hosts = cut_lineage(host_rules(pages.select("host").distinct(), rules))
    fit = F.expr("get(filter(rules, r -> startswith(path, r.rule_path)), 0)")
    judged = pages.select("page_id", "host", "path").join(hosts, "host").withColumn("fit", fit)
    votes = judged.where("fit IS NOT NULL").groupBy(
        F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").count()
    seeds = cut_lineage(votes.withColumn("seed", F.expr("count / sum(count) OVER (PARTITION BY kind)")))
    scores = spread(seeds, host_links(pages))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    verdicts = hosts.join(scores, "host", "left").select(
        "host", trust.alias("trust"), distrust.alias("distrust"), F.when(distrust > trust, "block").otherwise("allow").alias("host_verdict"))
    return judged.join(verdicts, "host").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "host_verdict").alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by URL rules and the standing of its host."""
    return judge_pages(read_table(prepare(spark), data_dir, "pages"))
