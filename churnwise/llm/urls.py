"""URL filter: fixed host and path rules, and trust spread over the host graph where no rule fits."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import materialise
from churnwise.sources.tables import read_table

# Host, path prefix and verdict; a rule also fits subdomains, and the longest that fits wins.
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
DAMPING = 0.85
ROUNDS = 12
# A host is blocked when its distrust exceeds its trust by this many times what
# a host without links gets whose pages are all blocked.
THRESHOLD = 1.0

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first '://' up to '/', '?' or '#', with A-Z lower-cased; '' without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """Longest fitting rule as a struct of length, rule and verdict; null when none fits."""
    fits = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(prefix), F.struct(
        F.lit(len(name + prefix)).alias("length"), F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
        for name, prefix, verdict in rules]
    return F.array_max(F.array(*fits))


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts (source, target, weight) of ``pages`` (host, html).

    A host links to those its pages link to, once for each link, and to and
    from the domain it belongs to, once for each of its pages.
    """
    links = pages.where("host <> ''").select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("url"))
    target = host_of(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url")))
    links = links.select(F.col("host").alias("source"), target.alias("target")).groupBy("source", "target").agg(
        F.count("*").alias("weight"))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    up = pages.groupBy("host").agg(F.count("*").alias("weight")).select(
        F.col("host").alias("source"), parent.alias("target"), "weight")
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    return links.unionByName(up).unionByName(down).where(
        "source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread_trust(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Columns ``host``, ``trust`` and ``distrust`` after ``rounds`` steps of personalised PageRank.

    Trust starts at ``seeds`` (host, trust, distrust) and follows the links;
    distrust runs against them, from a blocked host to those that link to it.
    """
    back = edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    both = edges.select(F.lit("trust").alias("kind"), "source", "target", "weight").unionByName(back)
    total = both.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    flow = materialise(both.join(total, ["kind", "source"]).select(
        "kind", "source", "target", (DAMPING * F.col("weight") / F.col("total")).alias("share")), "trust")
    start = materialise(seeds.select(F.explode(F.array(*[F.struct(
        F.lit(k).alias("kind"), F.col("host"), ((1 - DAMPING) * F.col(k)).alias("score")) for k in ("trust", "distrust")])).alias(
        "s")).select("s.*").where("score > 0"), "trust")
    score = start
    for _ in range(rounds if not flow.isEmpty() else 0):
        moved = score.withColumnRenamed("host", "source").join(flow, ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        score = materialise(start.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score")), "trust")
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return score.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url, html): host, path, fitting rule and 'allow' or 'block'.

    Where no rule fits, the host's verdict holds: 'block' when the distrust
    that reached it clearly exceeds the trust, else 'allow'.  Seeds are the
    hosts on which rules fit, by the share of their pages allowed or blocked.
    A url that is null or has no '://' has an empty host and path and is
    allowed.  Null html has no links; repeated rows are answered each.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rows = rows.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = rows.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread_trust(materialise(host_edges(rows), "trust"), seeds)
    blocked = scores.where(F.col("distrust") - F.col("trust") > THRESHOLD * (1 - DAMPING)).select(
        "host", F.lit("block").alias("spread"))
    return rows.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "spread", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_pages(read_table(spark, data_dir, "pages"))
