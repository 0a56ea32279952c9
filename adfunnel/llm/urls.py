"""Allow and block decisions for web pages: host rules first, link-graph trust where no rule fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import ascii_lower, staged

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^\s"'>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or end, A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What stands between the host and the next `?`, `#` or end; empty for a url without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, null if none does.

    A rule is a verdict and `host/path`. It fits its host and all subdomains if the url's path starts with
    the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Columns (source, target, weight): the share of a host's outgoing links that go to another host.

    Links inside a host say nothing about others and are left out. Links are counted per pair of hosts
    before anything else, so hosts with very many pages are combined before the shuffle.
    """
    links = (
        pages.select(url_host(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
        .select("source", url_host(F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))).alias("target"))
        .where("source <> target AND source <> '' AND target <> ''")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )
    out = links.groupBy("source").agg(F.sum("links").alias("out"))
    return links.join(out, "source").select("source", "target", (F.col("links") / F.col("out")).alias("weight"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Columns (kind, host, score): personalised PageRank for each kind of seed.

    `edges` has (kind, source, target, weight), `seeds` (kind, host, mass). What a host without links holds
    returns to no one. Scores only rise from one round to the next; the last round is the one in which no host
    gains more than `tolerance` of its own score. Hosts reached for the first time gain all of theirs, so every
    host that links connect to a seed is scored, however small the seeds' masses are.
    """
    restart = seeds.select("kind", "host", (F.col("mass") * (1 - damping)).alias("score"))
    scores = staged(restart, "ranks")
    while True:
        flow = scores.withColumnRenamed("host", "source").join(edges, ["kind", "source"]).select("kind", F.col("target").alias("host"), (F.col("score") * F.col("weight") * damping).alias("score"))
        after = staged(restart.unionByName(flow).groupBy("kind", "host").agg(F.sum("score").alias("score")), "ranks")
        before = scores.withColumnRenamed("score", "before")
        gain = F.col("score") - F.coalesce("before", F.lit(0.0))
        settled = after.join(before, ["kind", "host"], "left").where(gain > tolerance * F.col("score")).isEmpty()
        scores = after
        if settled:
            return scores


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]], threshold: float = 0.5) -> DataFrame:
    """Columns (page_id, host, path, rule, verdict, distrust) for every row of `pages` (page_id, url, html).

    The longest fitting rule decides. Other pages are judged by their host: trust flows along links from hosts
    whose pages the rules mostly allow, distrust flows against links to hosts that link to mostly blocked ones.
    A host is blocked if distrust makes up more than `threshold` of both; without either it is allowed. Null
    urls and those without `://` have an empty host and path, and are allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("found.verdict") == "block", F.lit(False)).cast("int")
    allowed = F.coalesce(F.col("found.verdict") == "allow", F.lit(False)).cast("int")
    hosts = judged.where("host <> ''").groupBy("host").agg(F.avg(allowed).alias("allowed"), F.avg(blocked).alias("blocked"))
    kind = F.when(F.col("blocked") > 0.5, "distrust").when(F.col("allowed") > 0.5, "trust")
    seeds = staged(hosts.select(kind.alias("kind"), "host").where("kind IS NOT NULL"), "seeds")
    totals = seeds.groupBy("kind").agg((1 / F.count("*")).alias("mass"))
    links = staged(host_links(pages), "host-links")
    in_weight = links.groupBy("target").agg(F.sum("weight").alias("all"))
    against = links.join(in_weight, "target").select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), (F.col("weight") / F.col("all")).alias("weight"))
    along = links.select(F.lit("trust").alias("kind"), "source", "target", "weight")
    scores = propagate(staged(along.unionByName(against), "flows"), staged(seeds.join(totals, "kind"), "seeds"))
    share = F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0)) / F.sum("score")
    return judged.join(scores.groupBy("host").agg(share.alias("distrust")), "host", "left").select(
        "page_id",
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", F.when(F.col("distrust") > threshold, "block").otherwise("allow")).alias("verdict"),
        "distrust",
    )
