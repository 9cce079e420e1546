"""Allow or block pages by URL rules, and by trust that flows over host links where no rule fits.

Trust starts at hosts with allowed pages and follows links. Distrust starts at hosts
with blocked pages and runs against them: who links to a blocked host is suspect. Both
are personalised PageRank over the same host graph.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host and path prefix, with the verdict for urls that fit.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DAMPING = 0.85
#: Scores are compared after so many steps, and are final when none has changed by more than this share.
STEPS, LAST_CHANGE = 8, 0.005
#: With at most this many links, scores are broadcast to the links; beyond it, both are shuffled by host.
MOST_BROADCAST = 1_000_000


def url_host(url: Column) -> Column:
    """The part between the first :// and the next / ? or #, with A-Z lowered; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the url's host or a parent of it and whose path starts the url's path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, prefix = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts (source, target, weight; the weights of a source sum to 1).

    They are the absolute links in each page's html, and one link each way between a
    host and its parent domain, since one owner runs both.
    """
    hrefs = F.regexp_extract_all(F.concat(F.lit("http:"), F.coalesce("html", F.lit(""))), F.lit(r"""(?i)\bhref\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^\s"'<>]+)"""), 1)
    linked = pages.select(F.col("host").alias("source"), F.explode(hrefs).alias("href")).select("source", url_host(F.regexp_replace("href", "^//", "http://")).alias("target"))
    counted = linked.where("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("n"))
    hosts = pages.select(F.col("host").alias("source")).where("source != ''").distinct()
    up = hosts.select("source", F.regexp_replace("source", r"^[^.]*\.", "").alias("target"), F.lit(1).cast("long").alias("n")).where("source != target and target like '%.%'")
    edges = counted.unionByName(up).unionByName(up.select(F.col("target").alias("source"), F.col("source").alias("target"), "n"))
    edges = edges.groupBy("source", "target").agg(F.sum("n").alias("n"))
    totals = edges.groupBy("source").agg(F.sum("n").alias("total"))
    return edges.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def spread_trust(links: DataFrame, seeds: DataFrame, last_change: float = LAST_CHANGE) -> DataFrame:
    """Trust and distrust of each host reached, from seeds (host, trust, distrust; starting weights).

    Scores flow until they settle, however far a host is from a seed.
    links is as host_links gives it. Distrust flows against the links, shared by the
    links into a host in proportion to their weight.
    """
    into = links.groupBy("target").agg(F.sum("weight").alias("total"))
    flows = links.select("source", "target", "weight", F.lit(True).alias("trusts")).unionByName(
        links.join(into, "target").select(F.col("target").alias("source"), F.col("source").alias("target"), (F.col("weight") / F.col("total")).alias("weight"), F.lit(False).alias("trusts"))
    ).checkpoint()
    start = seeds.select("host", F.explode(F.array(F.struct(F.lit(True).alias("trusts"), F.col("trust").alias("seed")), F.struct(F.lit(False).alias("trusts"), F.col("distrust").alias("seed")))).alias("s")).select("host", "s.*").where("seed > 0").checkpoint()
    # A score belongs to a seed or to the end of a link, so their number bounds the scores.
    few = flows.count() + start.count() <= MOST_BROADCAST
    if few:
        # Each step shuffles once, and few links need few files for it.
        tasks = flows.sparkSession.sparkContext.defaultParallelism
        flows, start = flows.coalesce(tasks), start.coalesce(tasks)
    scores, change = start.withColumnRenamed("seed", "score"), 1.0
    while change > last_change:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(STEPS):
            sent = scores.withColumnRenamed("host", "source")
            moved = flows.join(F.broadcast(sent) if few else sent, ["source", "trusts"]).select(F.col("target").alias("host"), "trusts", (F.col("weight") * F.col("score") * DAMPING).alias("score"))
            back = start.select("host", "trusts", (F.col("seed") * (1 - DAMPING)).alias("score"))
            scores = moved.unionByName(back).groupBy("host", "trusts").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        moved = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))) / F.col("score")
        change = scores.join(before, ["host", "trusts"], "left").agg(F.max(moved)).first()[0] or 0.0
    return scores.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("trusts"), F.col("score"))), F.lit(0.0)).alias("trust"), F.coalesce(F.sum(F.when(~F.col("trusts"), F.col("score"))), F.lit(0.0)).alias("distrust")
    )


def judge_pages(pages: DataFrame, rules: dict[str, str] | None = None, most_distrust: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust for each row of pages (page_id, url, html).

    Where a rule fits, the longest one decides. Otherwise a page is blocked if distrust is more than
    most_distrust of its host's trust and distrust together; a host that neither reaches is allowed.
    A null url, or one without ://, has an empty host and path.
    """
    rules = RULES if rules is None else rules
    url = F.col("url").cast("string")
    split = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), F.col("html").cast("string").alias("html"))
    ruled = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda rest, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(rest), rules, F.lit(None).cast("string"))
    ruled = ruled.withColumn("ruled", verdict)
    seeds = ruled.where("ruled is not null").groupBy("host").agg(
        F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("trust"), F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("distrust")
    )
    scores = spread_trust(host_links(split), seeds)
    judged = ruled.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    blocked = F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
