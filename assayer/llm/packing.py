"""Packs documents into as few training sequences of a fixed length as possible.

All that matters for a packing is how many pieces have each length, and there are
no more lengths than tokens in a sequence. So the packing is planned on that short
list, whatever the size of the corpus: long pieces are put into groups of equal
number and rounded up to the longest of their group; for these few sizes a linear
program finds the best configurations of a sequence; actual lengths take the
places of rounded ones; and the other pieces go where they fit best.

Spark cuts the texts, numbers the pieces of each length without sorting or moving
them, and looks up every piece's place in the plan.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from assayer.llm.frames import map_batches, read, small, utf8, written
from assayer.llm.token_files import ENCODED_BYTES, encoder

GROUPS = 64
#: Pieces above these parts of a sequence are taken as long ones in turn; the plan with the fewest sequences is kept.
PARTS = (2, 3, 4, 6, 8)
RANKS = 50


class Filled(NamedTuple):
    """The pieces at the beginning of a sequence: ``times`` pieces of one length behind those of ``before``."""

    before: Filled | None
    length: int
    times: int


class Bins:
    """Sequences with equal contents, counted, by the space left in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_space: dict[int, list[tuple[int, Filled | None]]] = {}
        self.spaces: list[int] = []

    def add(self, n: int, space: int, contents: Filled | None) -> None:
        if n:
            if space not in self.by_space:
                self.by_space[space] = []
                insort(self.spaces, space)
            self.by_space[space].append((n, contents))

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces one after the other where the least space is left that holds them."""
        while count:
            at = bisect_left(self.spaces, length)
            if at == len(self.spaces):
                n, space, contents = -(-count // (self.capacity // length)), self.capacity, None
            else:
                space = self.spaces[at]
                n, contents = self.by_space[space].pop()
                if not self.by_space[space]:
                    del self.by_space[space], self.spaces[at]
            each = space // length
            full = min(n, count // each)
            self.add(full, space - each * length, Filled(contents, length, each))
            count -= full * each
            if full < n and count:
                self.add(1, space - count * length, Filled(contents, length, count))
                count, full = 0, full + 1
            self.add(n - full, space, contents)

    def __len__(self) -> int:
        return sum(n for same in self.by_space.values() for n, _ in same)


def best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size is in the sequence with the greatest worth."""
    best, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        more, chosen = best.copy(), np.full(capacity + 1, -1)
        for i, size in enumerate(sizes):
            value = best[: capacity + 1 - size] + worth[i]
            better = value > more[size:]
            more[size:][better], chosen[size:][better] = value[better], i
        best = more
        choices.append(chosen)
    found, space = np.zeros(len(sizes), np.int64), capacity
    for chosen in reversed(choices):
        if chosen[space] >= 0:
            found[chosen[space]] += 1
            space -= sizes[chosen[space]]
    return found


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Configurations of a few sizes and how many sequences take each, from the linear program rounded down.

    Only configurations that improve the program's solution are ever made.
    """
    basis = np.diag(capacity // sizes).astype(float)
    amounts = counts / (capacity // sizes)
    for _ in range(100 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = best_configuration(sizes, worth, capacity)
        if worth @ new <= 1 + 1e-7:
            break
        share = np.linalg.solve(basis, new)
        limits = np.where(share > 1e-9, np.maximum(amounts, 0) / np.where(share > 1e-9, share, 1), np.inf)
        out = int(limits.argmin())
        basis[:, out] = new
        amounts = np.linalg.solve(basis, counts)
    # A little above a whole number is rounding; taking it down costs one sequence's pieces, which are placed later.
    return [(n, basis[:, i].astype(np.int64)) for i, n in enumerate(np.floor(amounts + 1e-9).astype(np.int64).tolist()) if n > 0]


def planned(counts: np.ndarray, capacity: int, above: int, groups: int) -> Bins:
    """Sequences for ``counts[n]`` pieces of each length n; those longer than ``above`` are placed by configurations."""
    bins, left = Bins(capacity), counts.tolist()
    longer = [n for n in range(capacity, above, -1) if left[n]]
    each = -(-sum(left[n] for n in longer) // groups)
    members: list[list[list[int]]] = []
    space = 0
    for length in longer:
        rest = left[length]
        while rest:
            if not space:
                members.append([])
                space = each
            some = min(rest, space)
            members[-1].append([length, some])
            rest, space = rest - some, space - some
    if members:
        sizes = np.array([group[0][0] for group in members])
        totals = np.array([sum(n for _, n in group) for group in members])
        kinds, number = np.unique(sizes, return_inverse=True)
        pools = [[x for i in np.flatnonzero(number == k) for x in members[i]][::-1] for k in range(len(kinds))]
        for n, found in configurations(kinds, np.bincount(number, totals), capacity):
            # A configuration's places are taken by actual pieces, the longest first.
            open_places = [(n, capacity, None, np.repeat(np.arange(len(kinds)), found).tolist())]
            while open_places:
                n, space, contents, slots = open_places.pop()
                if not slots or not pools[slots[-1]]:
                    open_places += [(n, space, contents, slots[:-1])] if slots else []
                    if not slots:
                        bins.add(n, space, contents)
                    continue
                piece = pools[slots[-1]][-1]
                some = min(n, piece[1])
                piece[1] -= some
                left[piece[0]] -= some
                if not piece[1]:
                    pools[slots[-1]].pop()
                if some < n:
                    open_places.append((n - some, space, contents, slots))
                open_places.append((some, space - piece[0], Filled(contents, piece[0], 1), slots[:-1]))
    for length in range(capacity, 0, -1):
        bins.best_fit(length, left[length])
    return bins


class Plan(NamedTuple):
    """For stretches of pieces numbered within their length: where their first piece goes, and how many go together."""

    keys: np.ndarray
    times: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def __call__(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of each piece."""
        key = (length << RANKS) + number
        at = np.searchsorted(self.keys, key, "right") - 1
        more, within = np.divmod(key - self.keys[at], self.times[at])
        return self.sequence[at] + more, self.offset[at] + within * length


def plan(counts: np.ndarray, capacity: int, groups: int = GROUPS) -> Plan:
    """The places of ``counts[n]`` pieces of each length n in sequences of ``capacity`` tokens."""
    bins = min((planned(counts, capacity, capacity // part, groups) for part in PARTS), key=len)
    used, first, rows = Counter(), 0, []
    for space, same in bins.by_space.items():
        for n, contents in same:
            offset = capacity - space
            while contents:
                before, length, times = contents
                offset -= length * times
                rows.append(((length << RANKS) + used[length], times, first, offset))
                used[length] += n * times
                contents = before
            first += n
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """The pieces of all documents, each with its task and its number among the task's pieces of the same length."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long" + ", ids binary" * with_ids
    fields = docs.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in small(batches, ENCODED_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(spec.value)(utf8(batch), end_id)):
                n = len(ids)
                # Cuts lie whole sequences before the end, so only the first piece may be shorter.
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    some = ids[start:stop].tobytes()
                    rows.append((doc_id, piece, start, stop - start, crc32(some), part, seen[stop - start], some))
                    seen[stop - start] += 1
            columns = list(zip(*rows))[: len(arrow)] or [[]] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, fields)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document with its place in a sequence of at most ``capacity`` tokens.

    A document is the ids of its text, without tokens put in, and ``end_id``. Only
    documents longer than a sequence are cut, into pieces as long as one; the first
    piece may be shorter. Columns: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit integers), sequence_id, offset (tokens before it in the sequence,
    without gaps), and with ``with_ids`` those bytes themselves as ids.

    Null texts count as empty: the end id alone. Repeated rows are packed each. No
    documents give no rows. ``tokenizer_file`` is a byte-level BPE ``tokenizer.json``
    that the Spark driver can read.
    """
    pieces = written(cut_documents(docs, tokenizer_file, capacity, end_id, with_ids), "packing")
    # A row for each task and length; the largest window has one for each task.
    tasks = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    tasks = written(tasks.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")), "packing")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in tasks.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = docs.sparkSession.sparkContext.broadcast(plan(counts, capacity))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def place(batch: pa.RecordBatch) -> dict:
        sequence, offset = places.value(batch.column("length").to_numpy(), batch.column("number").to_numpy())
        return {k: batch.column(k) for k in kept} | {"sequence_id": sequence, "offset": offset}

    numbered = pieces.join(tasks.drop("n"), ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(kept).schema)
    return map_batches(numbered.select(*kept, "number"), place, schema + ", sequence_id long, offset long")


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from rows packed with their ids: sequence_id, n_tokens, ids as bytes."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
    return joined.select("sequence_id", "n_tokens", F.unhex(F.array_join("pieces.ids", "")).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
