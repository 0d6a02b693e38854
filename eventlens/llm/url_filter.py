"""URL verdicts from rules and from the link graph.

A page that a rule fits gets that rule's verdict. Every other page is judged by
its host. Trust starts at hosts with allowed pages and flows along links:
what good hosts link to is good. Distrust starts at hosts with blocked pages and
flows against links: who links to bad hosts is bad, by the share of such links among
all its links, however many others do the same. A host also counts as linked
with its parent domain, both ways, unless other hosts share that domain: they can
belong to strangers, as on blog services, and then only real links count. A host
is blocked if its distrust exceeds its trust by more than a small margin.

All of it is joins and sums over distinct host pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import keep, read

#: Verdicts by host and path prefix; the longest that fits a url decides.
RULES: dict[str, str] = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Share of a host's score that it passes on.
DAMPING = 0.85
#: Scores are final once all of them together grow by a smaller share in a few rounds.
TOLERANCE = 1e-4
#: Rounds between two written tables of scores.
ROUNDS_KEPT = 4

#: A host is blocked if its distrust exceeds its trust by more than this. A host with
#: blocked pages only has at least 0.15, and one that links to it with one in 130 links has 0.001.
LEAST_DISTRUST = 0.001

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HREF = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, query or fragment, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null. A rule covers its host's subdomains too."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def parent_links(hosts: DataFrame) -> DataFrame:
    """``src, dst``: hosts and the parent domains that belong to them.

    That is so for ``www`` hosts, and for the only host below a domain.
    """
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    below = hosts.select(F.col("host").alias("src"), parent.alias("dst")).where("dst <> ''")
    main = F.col("src").startswith("www.")
    only = below.groupBy("dst").agg(F.min("src").alias("src"), F.max("src").alias("last")).where("src = last")
    return below.where(main).unionByName(only.where(~main).select("src", "dst"))


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst, weight``: links between different hosts, from ``host`` and ``html``."""
    linked = (
        pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_HREF), 1)).alias("dst"))
        .withColumn("dst", F.translate("dst", _CAPITALS, _CAPITALS.lower()))
    )
    hosts = pages.select("host").distinct()
    # Parents without pages or links have no score to share.
    known = hosts.select(F.col("host").alias("dst")).unionByName(linked.where("src <> dst").select("dst"))
    up = parent_links(hosts).join(known, "dst", "left_semi").select("src", "dst")
    both = linked.unionByName(up).unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where("src <> dst AND src <> '' AND dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("weight"))


def host_scores(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``host, trust, distrust`` by personalised PageRank, repeated until the scores stand still.

    ``seeds`` has the same columns: where trust and distrust start, and where
    they return to with the share that is not passed on. Scores begin with that
    share and only grow, so the growth of their sum is the sum of all changes.
    What is still missing then is about as much as the last change.
    """
    out = links.groupBy("src").agg(F.sum("weight").alias("sent"))
    shares = links.join(out, "src").withColumn("share", F.col("weight") / F.col("sent"))
    arcs = keep(
        shares.select(
            F.col("src").alias("host"), F.col("dst").alias("to"), F.col("share").alias("trust_share"), F.lit(0.0).alias("distrust_share"),
        ).unionByName(shares.select(
            F.col("dst").alias("host"), F.col("src").alias("to"), F.lit(0.0).alias("trust_share"), F.col("share").alias("distrust_share"),
        )),
        "host-arcs",
    )
    restart = keep(seeds.select("host", *[((1 - damping) * F.col(c)).alias(c) for c in ("trust", "distrust")]), "host-seeds")
    total = F.coalesce(F.sum(F.col("trust") + F.col("distrust")), F.lit(0.0))
    scores, before = restart, restart.agg(total).first()[0]
    while True:
        for _ in range(ROUNDS_KEPT):
            passed = arcs.join(scores, "host").select(
                F.col("to").alias("host"),
                (damping * F.col("trust") * F.col("trust_share")).alias("trust"),
                (damping * F.col("distrust") * F.col("distrust_share")).alias("distrust"),
            )
            scores = passed.unionByName(restart).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        scores = keep(scores, "host-scores")
        now = scores.agg(total).first()[0]
        if now - before <= tolerance * now:
            return scores
        before = now


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. A null url, or one without
    ``://``, has an empty host and path. A page whose host has no score is
    allowed. Null html has no links. Repeated rows are all returned.
    """
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    pages = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    judged = keep(pages.select("page_id", "host", "path", "rule", verdict.alias("ruled")), "ruled-pages")
    seeds = judged.groupBy("host").agg(
        (F.count_if(F.col("ruled") == "allow") / F.count("*")).alias("trust"),
        (F.count_if(F.col("ruled") == "block") / F.count("*")).alias("distrust"),
    )
    scores = host_scores(keep(host_links(pages), "host-links"), seeds)
    by_host = F.when(F.col("distrust") > F.col("trust") + LEAST_DISTRUST, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust"
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every url of the ``pages`` table."""
    return judge_urls(read(spark, base_dir, "pages"), RULES)
