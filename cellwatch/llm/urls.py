"""Judging URLs by explicit rules and, where none fits, by the company their host keeps.

Trust flows from trusted hosts along their links (TrustRank; Gyöngyi et al., 2004). Distrust flows
from blocked hosts against the links, to those that point at them (Anti-TrustRank; Krishnan and Raj,
2006). Both are personalised PageRank on the graph of hosts. Only built-in functions are used, so no
row leaves the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.frames import skew_safe_lookup
from cellwatch.runtime import get_shuffle_partitions, stage

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as gambling, adult, spam or advertising when they are a part of its name.
BLOCKED_WORDS = frozenset(
    {
        "ads",
        "adult",
        "bets",
        "betting",
        "casino",
        "pills",
        "poker",
        "porn",
        "spam",
        "xxx",
    }
)

# Comments are matched too, without a host, so that the links inside them are passed over.
_LINK_HOST_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"""|<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """Fits the URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def covers(self, host: Column) -> Column:
        return (host == self.host) | host.endswith(f".{self.host}")


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``. Like the host, it is empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """The distinct links from one ``host`` to another, its ``target``, in ``url`` and ``html``."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1)
    )
    return (
        pages.select(url_host("url").alias("host"), F.explode(targets).alias("target"))
        .withColumn("target", _ascii_lower(F.col("target")))
        .where("host <> '' AND target <> '' AND host <> target")
        .distinct()
    )


def get_seed_hosts(
    hosts: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Collection[str] = BLOCKED_WORDS,
) -> DataFrame:
    """The hosts with a known standing: ``host`` and whether it is ``trusted``.

    A blocked word in the name decides first, and then the longest rule for a whole host.
    """
    host = F.col("host")
    words = F.lit(sorted(blocked_words)).cast("array<string>")
    trusted = F.when(F.arrays_overlap(F.split(host, "[^a-z]+"), words), False)
    for rule in _sort_rules_by_precedence(rules):
        if rule.path in ("", "/"):
            trusted = trusted.when(rule.covers(host), rule.verdict == ALLOW)
    return hosts.select("host").distinct().withColumn("trusted", trusted).dropna()


def propagate_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """``trust``, ``distrust`` and ``is_trusted_seed`` (null if no seed) of each ``host`` reached.

    Every seed starts a walk of weight 1, which stops at each host with probability ``1 - damping``
    and otherwise takes a random link; at a dead end it is lost. A score is the weight that stops at
    the host within ``steps`` links, so its scale does not depend on the size of the graph. Null
    hosts, loops and repeated links are ignored. A host given as both kinds of seed is blocked.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    known = seeds.select("host", "trusted").dropna()
    starts = stage(known.groupBy("host").agg(F.min("trusted").alias("trusted")))
    arrivals = [starts.selectExpr("trusted", "host", "1.0D AS weight")]
    edges, degrees = _build_salted_edges(links)
    keys = ["trusted", "host", "slice"]
    # The edges are shuffled and sorted once; each step moves only the walks.
    edges = edges.repartition(get_shuffle_partitions(links.sparkSession), *keys)
    edges = edges.sortWithinPartitions(*keys).persist()
    try:
        while len(arrivals) <= steps and not arrivals[-1].isEmpty():
            leaving = (
                arrivals[-1]
                .join(degrees, ["trusted", "host"])
                .selectExpr(
                    "trusted",
                    "host",
                    "explode(sequence(0, slices - 1)) AS slice",
                    f"weight * {damping}D / degree AS weight",
                )
            )
            moved = leaving.join(edges, keys).groupBy(
                "trusted", F.col("target").alias("host")
            )
            arrivals.append(stage(moved.agg(F.sum("weight").alias("weight"))))
    finally:
        edges.unpersist()
    return (
        reduce(DataFrame.unionByName, arrivals)
        .groupBy("host")
        .agg(
            (F.expr("sum(IF(trusted, weight, 0))") * (1 - damping)).alias("trust"),
            (F.expr("sum(IF(trusted, 0, weight))") * (1 - damping)).alias("distrust"),
        )
        .join(starts.withColumnRenamed("trusted", "is_trusted_seed"), "host", "left")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    reputation: DataFrame,
    max_distrust: float = 0.01,
) -> DataFrame:
    """Add ``host``, ``path``, the host's scores, the ``rule`` that fits, if any, and a ``verdict``.

    The longest rule that fits decides; between equally long ones, a block. Without one, seeds keep
    their standing, and another host is blocked if its distrust exceeds both ``max_distrust`` and
    its trust. Everything else is allowed, also a null or malformed URL, whose host and path are
    empty.
    """
    blocked = (
        f"coalesce(NOT is_trusted_seed, distrust > greatest(trust, {max_distrust}D))"
    )
    judged = reputation.selectExpr(
        "host AS key", "trust", "distrust", f"{blocked} AS host_blocked"
    )
    located = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    fitting = F.when(F.lit(False), F.lit(["", ""]))
    for rule in _sort_rules_by_precedence(rules):
        fits = rule.covers(F.col("host")) & F.col("path").startswith(rule.path)
        fitting = fitting.when(fits, F.lit([rule.name, rule.verdict]))
    return skew_safe_lookup(located, F.col("host"), stage(judged)).withColumns(
        {
            "trust": F.zeroifnull("trust"),
            "distrust": F.zeroifnull("distrust"),
            "host_blocked": F.expr("host_blocked IS TRUE"),
            "rule": fitting[0],
            "verdict": F.coalesce(
                fitting[1], F.when(F.col("host_blocked"), BLOCK), F.lit(ALLOW)
            ),
        }
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Collection[str] = BLOCKED_WORDS,
) -> DataFrame:
    """``judge_urls`` with the link graph and the seeds taken from the pages themselves."""
    links = stage(extract_host_links(pages))
    hosts = pages.select(url_host("url").alias("host")).union(links.select("target"))
    reputation = propagate_reputation(
        links, get_seed_hosts(hosts, rules, blocked_words)
    )
    return classify_urls(pages, rules, reputation)


def _build_salted_edges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links as trust and as distrust follow them, and each host's ``degree`` and ``slices``.

    The edges of a hub are dealt into slices of at most a quarter of a shuffle partition. There can
    only be four hubs per partition, which bounds their broadcast.
    """
    edges = (
        links.select("host", "target")
        .where("host <> target")
        .distinct()
        .selectExpr("stack(2, true, host, target, false, target, host)")
        .toDF("trusted", "host", "target")
        .transform(stage)
    )
    slice_edges = edges.count() // (4 * get_shuffle_partitions(links.sparkSession)) + 1
    degrees = stage(
        edges.groupBy("trusted", "host").agg(
            F.expr("count(*) AS degree"),
            F.expr(f"int(ceil(count(*) / {slice_edges})) AS slices"),
        )
    )
    sliced = edges.join(
        F.broadcast(degrees.where("slices > 1")), ["trusted", "host"], "left"
    )
    return (
        sliced.selectExpr(
            *edges.columns, "pmod(hash(target), nvl(slices, 1)) AS slice"
        ),
        degrees,
    )


def _sort_rules_by_precedence(rules: Sequence[UrlRule]) -> list[UrlRule]:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    return sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
