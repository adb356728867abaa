"""Judge URLs by rules and, where no rule fits, by trust that spreads over the links between hosts."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.staging import staged

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)href\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
TOLERANCE = 1e-3  # ranks have settled when a step moves less than this share of all rank


def _lower(column):
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``share`` of the source's links, from ``pages`` (host, html).

    A host is also tied to the domains above it, both ways, if these have pages themselves: they
    belong to one owner even where no page says so. A suffix under which anybody can register
    a name has none, and ties nobody.
    """
    linked = staged(
        pages.select(F.col("host").alias("source"),
                     F.explode_outer(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("target"))
        .select("source", _lower("target").alias("target")).groupBy("source", "target").agg(F.count("*").alias("n")), "page-links")
    labels = F.split("host", r"\.")
    above = (linked.select(F.explode(F.array("source", "target")).alias("host")).distinct()
             .select(labels.alias("labels")).where(F.size("labels") > 2)
             .select(F.explode(F.sequence(F.lit(1), F.size("labels") - 2)).alias("k"), "labels")
             .select(F.array_join(F.expr("slice(labels, k, size(labels))"), ".").alias("lower"),
                     F.array_join(F.expr("slice(labels, k + 1, size(labels))"), ".").alias("upper")).distinct())
    above = above.join(pages.select(F.col("host").alias("upper")).distinct(), "upper", "left_semi")
    every = (linked.union(above.select("lower", "upper", F.lit(1))).union(above.select("upper", "lower", F.lit(1)))
             .where("source != target and source != '' and target != ''")
             .groupBy("source", "target").agg(F.sum("n").alias("n")))
    return _shares(every, "n")


def _shares(links: DataFrame, weight: str) -> DataFrame:
    """``links`` with each one's ``share`` of the weight of all links from its source."""
    total = links.groupBy("source").agg(F.sum(weight).alias("total"))
    return links.join(total, "source").select("source", "target", (F.col(weight) / F.col("total")).alias("share"))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of all number columns of ``seeds`` (kind, host, ...) over ``links``.

    ``links`` has ``kind``, ``source``, ``target`` and ``share``; rank moves along links of its own kind only.
    Steps go on until ranks have settled. Each is written to the shared folder, so that plans stay small.
    """
    names = [name for name in seeds.columns if name not in ("kind", "host")]
    start = ranks = staged(seeds.select("kind", "host", *[((1 - DAMPING) * F.col(name)).alias(name) for name in names]), "ranks")
    nothing = [F.lit(0.0).alias(f"old_{name}") for name in names]
    while True:
        moved = links.join(ranks.withColumnRenamed("host", "source"), ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), *[(DAMPING * F.col("share") * F.col(name)).alias(name) for name in names])
        old = ranks.select("kind", "host", *[F.lit(0.0).alias(name) for name in names], *[F.col(name).alias(f"old_{name}") for name in names])
        step = staged(start.union(moved).select("*", *nothing).union(old).groupBy("kind", "host").agg(
            *[F.sum(name).alias(name) for name in names + [f"old_{name}" for name in names]]), "ranks")
        ranks = step.select("kind", "host", *names)
        change = [F.sum(F.abs(F.col(name) - F.col(f"old_{name}"))) <= TOLERANCE * F.sum(name) for name in names]
        if step.agg(F.coalesce(reduce(lambda a, b: a & b, change), F.lit(True))).first()[0]:
            return ranks


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``hosts`` with ``rules``, the list of those for the host or a domain above it."""
    labels = hosts.where("host != ''").select("host", F.split("host", r"\.").alias("labels"))
    suffixes = (labels.select("host", "labels", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("k"))
                .select("host", F.array_join(F.expr("slice(labels, k, size(labels))"), ".").alias("rule_host")))
    wanted = rules.select(_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "action").dropna().distinct()
    rule = F.concat("rule_host", "rule_path")
    return suffixes.join(wanted, "rule_host").groupBy("host").agg(F.collect_list(F.struct(
        F.length(rule).alias("length"), F.length("rule_host").alias("host_length"), F.col("action"),
        rule.alias("rule"), F.col("rule_path").alias("path"))).alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, share: float = 0.5, id_column: str = "page_id",
               url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Allow or block each page by its URL.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule fits its
    host and all subdomains where the path starts with the rule's. The longest wins,
    then the one with the longer host, then block. Pages without a rule follow their host: pages
    that rules allow or block seed trust and distrust. Trust follows links, distrust runs
    against them, and a host is blocked when distrust makes up more than ``share`` of the rank that all
    its pages as seeds would give it, and more than trust does.

    Returns a row for each row of ``pages``: the id, ``host``, ``path``, ``rule`` (null
    if none fits) and ``verdict``. A null URL, or one without ``://``, has an empty
    host and path and is allowed. Rules with a null column are left out. Other columns are dropped.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    cut = pages.select(F.col(id_column).alias("id"), _lower(F.regexp_extract(url, URL_PARTS, 1)).alias("host"),
                       F.regexp_extract(url, URL_PARTS, 2).alias("path"), F.col(html_column).alias("html"))
    slim = cut.drop("html")
    counts = slim.groupBy("host").agg(F.count("*").alias("pages"))
    ruled = slim.join(_host_rules(counts, rules), "host", "left")
    fits = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"]))
    judged = staged(ruled.withColumn("best", F.array_max(fits)).select("id", "host", "path", "best.rule", "best.action"), "urls")

    count = lambda action: F.count_if(F.col("action") == action).cast("double").alias("marked")
    every = F.count("*").cast("double").alias("every")
    seeds = judged.where("host != ''").groupBy("host").agg(F.array(
        F.struct(F.lit("trust").alias("kind"), every, count("allow")),
        F.struct(F.lit("distrust").alias("kind"), every, count("block"))).alias("seeds")).select("host", F.inline("seeds"))
    links = staged(host_links(cut.select("host", "html")), "links")
    back = _shares(links.select(F.col("target").alias("source"), F.col("source").alias("target"), "share"), "share")
    both = staged(links.withColumn("kind", F.lit("trust")).union(back.withColumn("kind", F.lit("distrust"))), "both-ways")
    part = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("marked") / F.col("every"))).alias(kind)
    blocked = (propagate(both, seeds.select("kind", "host", "every", "marked")).groupBy("host").agg(part("trust"), part("distrust"))
               .where((F.col("distrust") > share) & (F.col("distrust") > F.col("trust")))
               .select("host", F.lit("block").alias("by_host")))
    return judged.join(blocked, "host", "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("action", "by_host", F.lit("allow")).alias("verdict"))
