"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction, at the median
of a sample. A vector also goes down the other side of the split it is closest
to, so close pairs on either side of a border still meet. Vectors are compared
within leaves only; every link that is found is verified by its exact cosine.

Equal vectors are one before any tree. A leaf with too many vectors is cut into
tiles that separate tasks compare two at a time. A pair that meets in several
leaves is counted in the first of them, so no list of pairs is needed.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.components import components, spanning_links
from assayer.llm.frames import map_batches, read, written

SAMPLE = 16_384
LEAST_IN_NODE = 16
TRIALS = 8192
TILE = 1024


class Tree(NamedTuple):
    """A direction for each level; where a level's nodes split, one cut for each node or one for all."""

    directions: np.ndarray
    cuts: list[np.ndarray]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Two leaves for each vector: its own, and the one across the split it is closest to."""
        places = vectors @ self.directions.T
        closest = np.full(len(vectors), -1)
        least = np.full(len(vectors), np.inf)
        paths = []
        for across in (False, True):
            node = np.zeros(len(vectors), np.int64)
            for level, cuts in enumerate(self.cuts):
                margin = places[:, level] - (cuts[node] if len(cuts) > 1 else cuts[0])
                side = margin > 0
                if across:
                    side ^= closest == level
                else:
                    nearer = np.abs(margin) < least
                    closest[nearer], least[nearer] = level, np.abs(margin[nearer])
                node = 2 * node + side
            paths.append(node)
        return np.stack(paths, 1)


def grown(sample: np.ndarray, n: int, leaf: int, rng: np.random.Generator) -> Tree:
    """A tree for ``n`` vectors with about ``leaf`` in each leaf, split at the medians of the sample."""
    depth = max(0, math.ceil(math.log2(max(n, 1) / leaf)))
    directions = rng.standard_normal((depth, sample.shape[1]))
    node, cuts = np.zeros(len(sample), np.int64), []
    for level in range(depth):
        places = sample @ directions[level]
        own = np.full(1, np.median(places))
        if 2**level * LEAST_IN_NODE <= len(sample):
            own = np.array([np.median(places[node == i]) if (node == i).any() else own[0] for i in range(2**level)])
        cuts.append(own)
        node = 2 * node + (places > (own[node] if len(own) > 1 else own[0]))
    return Tree(directions, cuts)


def forest_for(sample: np.ndarray, n: int, leaf: int, similarity: float, recall: float, least: int, rng: np.random.Generator) -> list[Tree]:
    """At least ``least`` trees, and as many as it takes for pairs just at ``similarity`` to meet with a share of ``recall``.

    The deeper the trees, the more often each parts a pair. How often is tried out:
    vectors of the sample get made-up partners at exactly that cosine. The splits'
    directions favour no side, so it doesn't matter on which side the partners lie.
    """
    one = sample[rng.integers(len(sample), size=TRIALS)] if len(sample) else sample
    aside = rng.standard_normal(one.shape)
    aside -= (aside * one).sum(1, keepdims=True) * one
    aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-300)
    other = similarity * one + math.sqrt(max(0.0, 1 - similarity**2)) * aside
    apart, trees = np.ones(len(one), bool), []
    while len(trees) < least or apart.sum() > (1 - recall) * len(apart):
        trees.append(grown(sample, n, leaf, rng))
        a, b = trees[-1].leaves(one), trees[-1].leaves(other)
        apart &= (a[:, :, None] != b[:, None, :]).all(axis=(1, 2))
    return trees


def units(column: pa.Array) -> np.ndarray:
    """The vectors of a list column in double precision, each of length 1."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def similar_vectors(
    vectors: DataFrame, similarity: float = 0.9, trees: int = 6, leaf: int = 256, tile: int = TILE, seed: int = 1, recall: float = 0.99
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    n_links counts the other rows linked directly, by a cosine of at least
    ``similarity`` in double precision; component_id is the smallest vec_id
    reachable by links, and kept tells whether it is the row's own. Vectors that
    are null or zero, hold null or non-finite components, or have another length
    than the first one, link with nothing. Equal vectors are always linked, other
    pairs with a probability of about ``recall`` just at ``similarity`` and more
    above it, for which there are ``trees`` trees or more. The splits are fitted
    on at most about 16,384 vectors; all vectors are indexed.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    length = F.when(sound, F.size("embedding"))
    lengths = [r.n for r in vectors.groupBy(length.alias("n")).count().where("n is not null and count > 1").orderBy("n").collect()]
    alone = vectors.where(~F.coalesce(length.isin(lengths), F.lit(False)))
    alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    return reduce(DataFrame.union, [linked(vectors.where(length == n), n, similarity, trees, leaf, tile, seed, recall) for n in lengths], alone)


def linked(vectors: DataFrame, length: int, similarity: float, trees: int, leaf: int, tile: int, seed: int, recall: float) -> DataFrame:
    """The rows of ``similar_vectors`` for sound vectors of one length."""
    kind = vectors.schema["embedding"].dataType.simpleString()
    # Rows are numbered in the written table, so the numbers stay the same however often it is read.
    groups = vectors.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    groups = written(groups.withColumn("node", F.monotonically_increasing_id()), "vectors")
    n = groups.count()
    share = min(1.0, SAMPLE / max(n, 1))
    sample = groups.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share * 1_000_000).select("embedding").toArrow()
    rng = np.random.default_rng(seed)
    points = units(sample.column("embedding").combine_chunks()) if sample.num_rows else np.zeros((0, length))
    grove = forest_for(points, n if len(points) else 1, leaf, similarity, recall, trees, rng)
    trees, forest = len(grove), vectors.sparkSession.sparkContext.broadcast(grove)

    def place(batch: pa.RecordBatch) -> dict:
        leaves = np.concatenate([t.leaves(units(batch.column("embedding"))) for t in forest.value], 1)
        return {k: batch.column(k) for k in ("node", "copies", "embedding")} | {"leaves": list(leaves)}

    placed = map_batches(groups.select("node", "copies", "embedding"), place, f"node long, copies long, embedding {kind}, leaves array<long>")
    rows = placed.select("*", F.posexplode("leaves").alias("way", "leaf"))
    # A tree of one leaf has no other side.
    rows = rows.where((F.col("way") % 2 == 0) | (F.col("leaf") != F.get("leaves", F.col("way") - 1)))
    rows = rows.withColumn("tree", F.floor(F.col("way") / 2).cast("int")).drop("way")
    sizes = rows.groupBy("tree", "leaf").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    rows = rows.join(sizes, ["tree", "leaf"]).withColumn("own", F.pmod(F.xxhash64("node"), tiles).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    member = F.struct("own", "node", "copies", "leaves", "embedding")
    leaves = rows.groupBy("tree", "leaf", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi")).agg(F.collect_list(member).alias("members"))

    def compare(batch: pa.RecordBatch) -> dict:
        out = {"node": [], "n_links": [], "linked": []}
        for i in range(batch.num_rows):
            members = batch.column("members")[i].values
            own, node, copies = (members.field(k).to_numpy() for k in ("own", "node", "copies"))
            at = members.field("leaves").flatten().to_numpy().reshape(len(node), trees, 2)
            unit = units(members.field("embedding"))
            a, b = np.nonzero(np.triu(unit @ unit.T >= similarity, 1))
            if batch.column("lo")[i].as_py() != batch.column("hi")[i].as_py():
                a, b = a[own[a] != own[b]], b[own[a] != own[b]]
            tree, leaf = batch.column("tree")[i].as_py(), batch.column("leaf")[i].as_py()
            common = [np.where((at[a, :, k] == at[b, :, m]), at[a, :, k], np.iinfo(np.int64).max) for k in (0, 1) for m in (0, 1)]
            common = np.minimum.reduce(common)
            fresh = (common[:, :tree] == np.iinfo(np.int64).max).all(axis=1) & (common[:, tree] == leaf)
            a, b = a[fresh], b[fresh]
            links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            near = np.zeros((len(node), len(node)), bool)
            near[a, b] = near[b, a] = True
            x, y = spanning_links(len(node), lambda j, rest: near[j, rest])
            some = np.flatnonzero(links)
            out["node"] += [node[some], node[y]]
            out["n_links"] += [links[some], np.zeros(len(y))]
            out["linked"] += [node[some], node[x]]
        return {k: np.concatenate(v).astype(np.int64) for k, v in out.items()}

    found = written(map_batches(leaves, compare, "node long, n_links long, linked long"), "vectors")
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    joined = joined.join(groups.select("node", "first_id"), "node")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = groups.join(links, "node", "left").join(joined.join(smallest, "component").select("node", "component_id"), "node", "left")
    classes = classes.select(
        F.col("embedding").alias("equal"),
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    rows = vectors.join(classes, F.col("embedding") == F.col("equal"), "left")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table, whatever the labels."""
    return similar_vectors(read(spark, tables_dir, "embeddings"))
