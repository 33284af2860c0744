"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few of them. By the
pigeonhole principle, fingerprints that differ in at most ``max_bits`` bits,
split into ``blocks`` blocks, agree in at least ``blocks - max_bits`` whole
blocks. Each choice of that many blocks is a join key, and only fingerprints
that share a key are compared bit by bit.

Copies are one fingerprint before any join. A key shared by very many different
fingerprints is cut into tiles, compared two at a time in separate tasks, and
each comparison returns the links that connect its fingerprints, not all pairs.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from assayer.llm.components import components, spanning_links
from assayer.llm.frames import map_batches, read, utf8, written

SEED = 42
SHINGLES_AT_ONCE = 1 << 18
TILE = 4096


def fingerprint(text: bytes, shingle_words: int = 3) -> bytes:
    """The text's 64-bit fingerprint, highest bit first.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is
    set if more than half of the shingles' hashes have it. A text of fewer words
    than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    ones, n = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter(map(xxh64_intdigest, islice(shingles, SHINGLES_AT_ONCE), repeat(SEED)), np.uint64)):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
        n += len(hashes)
    return np.packbits(2 * ones > n).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Rows (doc_id, bits): each document's fingerprint as a long."""

    def rows(batch: pa.RecordBatch) -> dict:
        found = b"".join(fingerprint(x, shingle_words) for x in utf8(batch))
        return {"doc_id": batch.column("doc_id"), "bits": np.frombuffer(found, ">i8").astype(np.int64)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rows, "doc_id long, bits long")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """A mask (as a signed long) for each choice of ``blocks - max_bits`` of the blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_fingerprints(distinct: DataFrame, max_bits: int = 3, blocks: int = 6, tile: int = TILE) -> DataFrame:
    """Rows (a, b): links between the distinct ``bits``, enough to connect every pair within the distance."""
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(max_bits, blocks))))
    keyed = distinct.select("bits", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    members = (
        keyed.join(shared, "key")
        .select("key", "bits", tiles.alias("tiles"), F.pmod(F.xxhash64("bits"), tiles).cast("int").alias("own"))
        .select("key", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .groupBy("key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
        .agg(F.collect_set("bits").alias("bits"))
        .where(F.size("bits") > 1)
        .select("bits")
    )

    def rows(batch: pa.RecordBatch) -> dict:
        groups = batch.column("bits")
        values, ends = groups.values.to_numpy(), groups.offsets.to_numpy()
        a, b = [], []
        for lo, hi in zip(ends, ends[1:]):
            group = values[lo:hi]
            x, y = spanning_links(len(group), lambda i, rest: np.bitwise_count(group[rest] ^ group[i]) <= max_bits)
            a.append(group[x])
            b.append(group[y])
        return {"a": np.concatenate(a), "b": np.concatenate(b)}

    return map_batches(members, rows, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, blocks: int = 6, tile: int = TILE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id reachable by links. Null texts count as
    empty, and all texts without words are linked with each other. Repeated rows
    are returned as often as they come; null ids are never a component's id
    unless it has no other. More ``blocks`` mean more but narrower join keys:
    raise them with the number of documents.
    """
    marked = written(fingerprints(docs, shingle_words), "simhash")
    distinct = written(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = components(near_fingerprints(distinct.select("bits"), max_bits, blocks, tile))
    grouped = groups.join(distinct, groups.node == distinct.bits).select("bits", "component", "first_id")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = grouped.join(smallest, "component").select("bits", "component_id")
    classes = distinct.join(linked, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(classes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read(spark, tables_dir, "documents"))
