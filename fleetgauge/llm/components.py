"""Connected components of a graph given as links, in rounds of Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from fleetgauge.session import materialize


def spanning_links(ids: np.ndarray, similar: np.ndarray) -> tuple[list, list]:
    """Enough of the links to keep connected what is connected, those of the first row whole."""
    reached, a, b = np.zeros(len(ids), bool), [], []
    for start in range(len(ids)):
        if reached[start]:
            continue
        reached[start], waiting = True, [start]
        while waiting:
            at = waiting.pop(0)
            new = np.flatnonzero(similar[at] & ~reached)
            reached[new] = True
            waiting += new.tolist()
            a += [ids[at]] * len(new)
            b += ids[new].tolist()
    return a, b


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the smallest node around it, itself included.

    The smallest neighbour is aggregated before it is joined back, so a node
    with very many links is never one task's work.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of these.  In ``links`` a is the larger end."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    rest = links.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(smallest.select("a", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has
    a link to another.

    ``links`` has two long columns; order, repeats and loops do not matter, and
    links with a NULL end are ignored.  Each round is written to the checkpoint
    folder, so a lost executor costs one round at most.
    """
    a, b = links.columns
    now = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                      .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        seen, now = state, materialize(_smaller_to_smallest(_larger_to_smallest(now)), "links")
