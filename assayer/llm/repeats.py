"""Passages that occur earlier in the corpus, found by the smallest hash inside them.

Ordering every suffix of a corpus would take many times its size, so no suffixes
are sorted. Of all short strings inside a passage of ``length`` bytes, the one
with the smallest hash is its core. Equal passages have equal cores at equal
places, so a core stands for the run of neighbouring passages that share it.

1. Cores are counted over the corpus; those that occur once are done with.
2. The runs of repeated cores, each with the bytes it covers, are sorted by core
   and position by Spark's external sort, which spills to disk.
3. One sweep over each core's runs compares passages by content and marks every
   passage that isn't the first of its kind.

A bit table of fixed size carries the repeated cores to the second reading of
the corpus. It may let others through, which the sweep then finds to be single.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.frames import document_key, map_batches, read, small, utf8

CORE = 32
TABLE_BITS = 1 << 27
RUNS = "core long, doc_id long, text_key long, start long, end long, bytes binary"
SPANS = "doc_id long, text_key long, start long, end long"
BASE = 0x9E3779B97F4A7C15
#: A fixed random value for each byte.
VALUES = np.random.default_rng(100).integers(1, 1 << 63, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


class Hashes:
    """Hashes of any stretches of a byte string, from running sums of its bytes times powers of a base."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        if len(self.powers) <= len(text):
            n = len(text) + len(text) // 4
            for name, base in ("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64)):
                factors = np.full(n + 1, base, np.uint64)
                factors[0] = 1
                setattr(Hashes, name, np.cumprod(factors, dtype=np.uint64))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(VALUES[np.frombuffer(text, np.uint8)] * self.powers[: len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.inverse[starts])


def runs(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of neighbouring passages with one core: the core's hash, the text's number, the first and last start.

    Starts count from the beginning of the joined texts.
    """
    core = min(CORE, length)
    ends = np.cumsum([len(x) for x in texts])
    joined = b"".join(texts)
    if len(joined) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    low = Hashes(joined).of(np.arange(len(joined) - core + 1), core)
    at = np.arange(len(low), dtype=np.int32)
    width, step = length - core + 1, 1
    while step < width:  # the leftmost smallest of 2, 4, 8 ... neighbours, and at last of all in a passage
        shift = min(step, width - step)
        right = low[shift:] < low[:-shift]
        low, at = np.where(right, low[shift:], low[:-shift]), np.where(right, at[shift:], at[:-shift])
        step += shift
    starts = np.arange(len(low))
    text = np.searchsorted(ends, starts, "right")
    inside = starts + length <= ends[text]
    starts, low, at, text = starts[inside], low[inside], at[inside], text[inside]
    new = np.flatnonzero(np.diff(at, prepend=-1))
    return low[new], text[new], starts[new], starts[np.append(new[1:], len(starts))[: len(new)] - 1]


def repeated_cores(docs: DataFrame, length: int, bits: int) -> np.ndarray:
    """A bit table of ``bits`` bits in which every core is set that occurs more than once."""

    def rows(batch: pa.RecordBatch) -> dict:
        return {"core": runs(utf8(batch), length)[0].view(np.int64)}

    cores = map_batches(docs.select(F.col("text").cast("string")), rows, "core long")
    repeated = cores.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select(F.pmod("core", F.lit(bits)).alias("bit"))
    # bitmap_bit_position and bitmap_bucket_number count from 1 in buckets of 32768 bits.
    maps = repeated.groupBy(F.bitmap_bucket_number(F.col("bit") + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)).alias("bits")
    )
    table = np.zeros((-(-bits // 32768), 4096), np.uint8)
    for row in maps.toLocalIterator():
        table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(-1)


def repeated_spans(docs: DataFrame, length: int = 100, bits: int = TABLE_BITS) -> DataFrame:
    """Rows (doc_id, text_key, start, end): bytes of passages that also start earlier. Spans may overlap."""
    table = docs.sparkSession.sparkContext.broadcast(repeated_cores(docs, length, bits))

    def repeated(batch: pa.RecordBatch) -> dict:
        texts = utf8(batch)
        core, text, first, last = runs(texts, length)
        bit = (core.view(np.int64) % bits).astype(np.int64)
        found = np.flatnonzero(table.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
        core, text, first, last = core[found], text[found], first[found], last[found]
        joined, begins = b"".join(texts), np.cumsum([0, *map(len, texts)])
        ids = {n: batch.column(n).take(pa.array(text)) for n in ("doc_id", "text_key")}
        core, starts, ends = core.view(np.int64).tolist(), (first - begins[text]).tolist(), (last + length - begins[text]).tolist()
        covered: list[bytes | None] = [joined[a : b + length] for a, b in zip(first.tolist(), last.tolist())]
        places = list(zip(*(x.to_pylist() for x in ids.values()), starts))
        # Of equal runs in a batch all but the first are known to be repeated. They go on without their
        # bytes and under a key of their own, so that a passage found everywhere doesn't fill one task.
        firsts: dict[bytes, int] = {}
        for i, content in enumerate(covered):
            j = firsts.setdefault(content, i)
            if i != j and places[i] != places[j]:
                later = max(i, j, key=lambda k: (places[k][0] is not None, places[k]))
                firsts[content] = i + j - later
                covered[later], core[later] = None, hash(places[later])
        return ids | {"core": core, "start": starts, "end": ends, "bytes": covered}

    order = ["core", "doc_id", "text_key", "start"]
    found = map_batches(docs.select(*document_key(), F.col("text").cast("string")), repeated, RUNS)
    return found.repartition("core").sortWithinPartitions(*order).mapInArrow(lambda batches: later_passages(batches, length), SPANS)


def later_passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by core and position, the spans of passages seen before."""
    seen, core_before, row_before = np.zeros(0, np.uint64), None, None
    for batch in small(batches):
        core = batch.column("core").to_numpy().view(np.uint64)
        # A repeated row of the input gives the same run again, which is no other passage.
        places = list(zip(*(batch.column(n).to_pylist() for n in ("core", "doc_id", "text_key", "start"))))
        other = np.array([a != b for a, b in zip(places, [row_before, *places])])
        texts = utf8(batch, "bytes")
        sizes = np.array([len(x) for x in texts])
        known = batch.column("bytes").is_null().to_numpy(zero_copy_only=False)
        counts = np.where(other & ~known, sizes - length + 1, 0)
        row = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        passages = mixed(Hashes(b"".join(texts)).of((np.cumsum(sizes) - sizes)[row] + within, length) ^ core[row])
        if core_before != core[0]:
            seen = seen[:0]
        first = np.zeros(len(row), bool)
        first[np.unique(passages, return_index=True)[1]] = True
        if len(seen):
            first &= ~np.isin(passages, seen)
        mine = first & (core[row] == core[-1])
        seen = np.concatenate([seen if core[-1] == core[0] else seen[:0], passages[mine]])
        core_before, row_before = core[-1], places[-1]
        later = np.flatnonzero(~first)
        begin = np.flatnonzero((np.diff(row[later], prepend=-1) != 0) | (np.diff(within[later], prepend=-9) != 1))
        end = np.append(begin[1:], len(later))[: len(begin)] - 1
        row, start = row[later[begin]], batch.column("start").to_numpy()[row[later[begin]]]
        known = np.flatnonzero(known)
        columns = [batch.column(n).take(pa.array(np.append(row, known))) for n in ("doc_id", "text_key")]
        spans = (start + within[later[begin]], start + within[later[end]] + length)
        columns += [pa.array(np.append(x, batch.column(n).to_numpy()[known])) for n, x in zip(("start", "end"), spans)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "end"])


def without_repeats(
    docs: DataFrame, length: int = 100, bits: int = TABLE_BITS, carried: str | None = None, as_text: bool = False
) -> DataFrame:
    """One row per document: doc_id, text_key, n_bytes, n_removed, n_spans, kept (the bytes left).

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller doc_id (null ids first, equal ids by a
    hash of the text) or further up in the same one. Strings are judged on the
    input and never cross documents. Null texts count as empty; rows equal in
    doc_id and text are one document, and each gets its result. The column named
    ``carried`` is returned as well. With ``as_text``, kept is a string, without
    the characters that lost some of their bytes.
    """
    spans = repeated_spans(docs, length, bits)
    spans = spans.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "spans")
    more = [carried] if carried else []
    docs = docs.select(*document_key(), F.col("text").cast("string"), *more)
    same = F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key"))

    def rows(batch: pa.RecordBatch) -> dict:
        out = {n: [] for n in ("n_bytes", "n_removed", "n_spans", "kept")} | {n: batch.column(n) for n in ["doc_id", "text_key", *more]}
        for text, spans in zip(utf8(batch), batch.column("spans").to_pylist()):
            kept, at, n = [], 0, 0
            for span in spans or ():
                if span["start"] > at or not n:
                    kept.append(text[at : span["start"]])
                    n += 1
                at = max(at, span["end"])
            kept = b"".join([*kept, text[at:]])
            out["n_bytes"].append(len(text))
            out["n_removed"].append(len(text) - len(kept))
            out["n_spans"].append(n)
            out["kept"].append(kept.decode(errors="ignore") if as_text else kept)
        return out

    schema = "doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept " + ("string" if as_text else "binary")
    schema += "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in more)
    return map_batches(docs.join(spans, same, "left").select("doc_id", "text_key", "text", *more, "spans"), rows, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of the ``documents`` table without passages of 100 bytes that occur earlier."""
    left = without_repeats(read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
