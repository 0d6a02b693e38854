"""Connected components of a link table.

Each task first replaces the links it reads by a spanning forest, so that only
those are shuffled. Two contractions then alternate: every node points its larger
neighbours at its smallest one, then its smaller ones and itself. Each pass at
least halves long chains, so a component of any shape needs about log(size)
passes. The work ends when every component is a star around its smallest node,
or with one last forest when the links left fit in one task. Every pass is
written to the shared work folder, which cuts the lineage and survives lost
executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import new_run_dir
from eventlens.sources.sinks import write_table

#: Links that a task contracts at once, about 100 MB of working memory.
LINKS_AT_ONCE = 1_000_000


def _forest(links: pd.DataFrame) -> pd.DataFrame:
    """Links of every node to the smallest one that it reaches over ``links``."""
    nodes, ends = np.unique(links[["src", "dst"]].to_numpy(), return_inverse=True)
    src, dst = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        high, low = np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return pd.DataFrame({"src": nodes[moved], "dst": nodes[root[moved]]})


def _forests(at_once: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= at_once:
                yield _forest(pd.concat(held))
                held, size = [], 0
        if size:
            yield _forest(pd.concat(held))

    return run


def _towards_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (
        both.join(least, "src")
        .where("dst > src")
        .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
    )


def _towards_smaller(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("low"))
    rest = down.join(least, "src").where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return rest.unionByName(least.select("src", F.col("low").alias("dst"))).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has either one link down or only links from above."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")),
    )).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.down") + F.max("end.up")).toDF("node", "n").where("n > 1").isEmpty()


def connected_components(links: DataFrame, src: str, dst: str, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """``node, component``: every linked node with the smallest node it reaches.

    Nodes are longs. Rows with a null end and links of a node to itself are
    ignored; nodes without other links are not returned. ``at_once`` bounds the
    links that a task holds.
    """
    spark = links.sparkSession

    def forests(edges: DataFrame, size: int) -> DataFrame:
        return edges.mapInPandas(_forests(size), "src long, dst long")

    edges = forests(links.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src <> dst"), at_once)
    edges = write_table(edges, new_run_dir(spark, "components"))
    while (left := edges.count()) > at_once and not _all_stars(edges):
        edges = write_table(_towards_smaller(_towards_larger(edges)), new_run_dir(spark, "components"))
    if left <= at_once:
        edges = write_table(forests(edges.coalesce(1), at_once + 1), new_run_dir(spark, "components"))
    members = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return members.unionByName(roots)
