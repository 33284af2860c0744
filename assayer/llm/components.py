"""Connected components of a graph too large for one machine.

Stars are contracted in turns (large-star, small-star): every turn links each
node to the smallest neighbour it knows, so chains shorten by a constant factor
and the number of turns grows with the logarithm of a component's width. Each
turn is two grouped minima and two joins, whose hot nodes Spark splits, and ends
in a written table, so a lost executor repeats part of one turn at most.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.frames import written


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) among ``n`` items of one group that connect all that is connected.

    ``near(item, others)`` says which others an item is linked with. Each item is
    reached once, so there are fewer links than items however dense the group is,
    and those already reached are not compared again.
    """
    left, ends = np.arange(n), [(np.zeros(0, int), np.zeros(0, int))]
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            linked = near(at, left)
            if linked.any():
                new, left = left[linked], left[~linked]
                ends.append((np.full(len(new), at), new))
                reached.extend(new)
    return tuple(np.concatenate(x) for x in zip(*ends))


def _state(links: DataFrame) -> tuple:
    """Tells whether a turn changed the set of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component) for every node of ``links``; component is the smallest node reachable.

    ``links`` holds pairs in either direction; repeated pairs are allowed, pairs
    with a null are ignored, and a pair of a node with itself links nothing. No
    links give no rows.
    """
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = written(links.distinct(), "components")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("x")
        )
        links = written(small.select("x.*").where("u <> v").distinct(), "components")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
