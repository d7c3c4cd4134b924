"""Connected components of large graphs, by stars.

Each step links a node's neighbours to the smallest of them, once for the
larger neighbours and once for the smaller ones, until every component is a
star around its smallest node. The number of steps grows with the logarithm of
a component's size, and no step gathers a node's neighbours in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import release, stored


def _with_smallest(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("a").agg(F.min("b").alias("smallest")), "a")


def _step(links: DataFrame) -> DataFrame:
    """`links` holds each pair once, with a > b; so does the result."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hub = F.least("a", "smallest")
    outer = _with_smallest(both).filter("b > a").select(F.col("b").alias("a"), hub.alias("b")).distinct()
    inner = _with_smallest(outer)
    return (
        inner.select("a", F.col("smallest").alias("b"))
        .unionByName(inner.filter("b > smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b).

    A component is named by its smallest node. Links with a null end or from a
    node to itself don't count, and repeated ones count once.
    """
    ordered = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = stored(ordered, "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before, earlier, current = state, current, stored(_step(current), "links")
        release(earlier)
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    hubs = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return reduce(DataFrame.unionByName, [leaves, hubs])
