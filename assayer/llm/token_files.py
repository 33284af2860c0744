"""Token ids of a corpus in files that give any token without decoding a block.

Ids are stored as directly addressable codes: the lowest byte of every id lies
in the first level; a continuation bit says whether the id has more, and then its
next byte lies in the second level, and so on. A directory of the bits set before
each stretch of a level finds an id's place in the next one.

The files form a Parquet table with one row per segment of consecutive documents
in ascending doc_id order, so Spark commits them whole or not at all and any of
its stores can hold them.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from assayer.config import new_work_dir
from assayer.llm.bpe import Remembered, Vocabulary, borders, byte_letters, pieces
from assayer.llm.frames import document_key, map_batches, read, small, utf8

MAGIC = b"DAC1"
#: Bytes of continuation bits between two entries of a directory.
STRETCH = 64
SEGMENT_TOKENS = 1 << 20
#: Texts that are encoded together; the more there are, the more stretches they share.
ENCODED_BYTES = 8 << 20
SEGMENTS = "part int, segment int, doc_ids array<long>, lengths array<long>, codes binary"


class Level(NamedTuple):
    chunks: np.ndarray
    more: np.ndarray
    before: np.ndarray


def pack(ids: np.ndarray) -> bytes:
    """The codes of non-negative ids."""
    ids, parts = ids.astype(np.uint32), []
    while len(ids) or not parts:
        more = ids > 255
        bits = np.packbits(more)
        counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), STRETCH), dtype=np.uint64) if len(bits) else np.zeros(0, np.uint64)
        parts += [struct.pack("<Q", len(ids)), ids.astype(np.uint8).tobytes(), bits.tobytes(), (np.cumsum(counts) - counts).astype("<u8").tobytes()]
        ids = ids[more] >> 8
    return MAGIC + b"".join(parts)


class Codes:
    """Packed ids: ``codes[i]`` reads one of them, :meth:`all` decodes them together."""

    def __init__(self, packed: bytes):
        if packed[:4] != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        self.levels, at = [], 4
        while at < len(packed):
            (n,) = struct.unpack_from("<Q", packed, at)
            sizes = n, -(-n // 8), 8 * -(-n // (8 * STRETCH))
            starts = np.cumsum([at + 8, *sizes])
            chunks, more, before = (np.frombuffer(packed, np.uint8, k, s) for k, s in zip(sizes, starts))
            self.levels.append(Level(chunks, more, before.view("<u8")))
            at = int(starts[-1])

    def __len__(self) -> int:
        return len(self.levels[0].chunks)

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for chunks, more, before in self.levels:
            value |= int(chunks[i]) << shift
            byte, bit = divmod(i, 8)
            if not more[byte] >> (7 - bit) & 1:
                break
            stretch = byte // STRETCH
            whole = int(np.bitwise_count(more[stretch * STRETCH : byte]).sum())
            i = int(before[stretch]) + whole + (int(more[byte]) >> (8 - bit)).bit_count()
            shift += 8
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, more, _ in reversed(self.levels):
            higher, ids = ids, chunks.astype(np.uint32)
            ids[np.unpackbits(more, count=len(chunks)).view(bool)] |= higher << 8
        return ids


class Encoder:
    """A byte-level BPE tokenizer's ids of whole texts, without tokens put in.

    Texts are cut where pieces end, and each different stretch of a batch is
    looked up once.
    """

    def __init__(self, spec: str):
        library = Tokenizer.from_str(spec)
        self.added = [x.content.encode() for x in library.get_added_tokens_decoder().values()]
        self.whole = lambda text: library.encode(text, add_special_tokens=False).ids
        # The library's merges by themselves, for pieces that are split off already.
        self.merge = library.model.tokenize
        self.letters = [letter for letter, _ in sorted(byte_letters().items(), key=lambda x: x[1])]
        self.stretches = Remembered(self.stretch)
        Vocabulary(spec)  # refuses vocabularies that split texts in another way

    def stretch(self, data: bytes) -> bytes:
        """The ids of a stretch as little-endian unsigned 32-bit integers."""
        text = data.decode()
        for added in self.added:
            if added in data:
                ids = self.whole(text)
                break
        else:
            # A word of letters is one piece.
            parts = [data] if text.removeprefix(" ").isalpha() else [x.encode() for x in pieces(text)]
            ids = [token.id for part in parts for token in self.merge("".join([self.letters[b] for b in part]))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, texts: list[bytes], end_id: int) -> list[np.ndarray]:
        """The ids of each text in UTF-8, followed by ``end_id``."""
        data, stops = b"".join(texts), np.cumsum([0, *map(len, texts)])
        cuts = borders(data, stops)
        for added in self.added:
            at = data.find(added)
            while at >= 0:  # texts with added tokens stay whole
                start, stop = stops[np.searchsorted(stops, at, "right") + [-1, 0]]
                cuts[start + 1 : stop] = False
                at = data.find(added, stop)
        cuts = np.flatnonzero(cuts)
        found = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        ids = [self.stretches[x] for x in found.dictionary.to_numpy(zero_copy_only=False)]
        last = np.searchsorted(cuts, stops[1:])
        order = np.insert(found.indices.to_numpy(), last, len(ids))
        _, ends, joined = pa.array([*ids, struct.pack("<I", end_id)], pa.large_binary()).take(pa.array(order)).buffers()
        ends = np.frombuffer(ends, np.int64)[last + np.arange(1, len(last) + 1)] // 4
        return np.split(np.frombuffer(joined, "<u4", ends[-1]), ends[:-1]) if texts else []


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The tokenizer's encoder in this process; later tasks find the stretches that earlier ones looked up."""
    return Encoder(spec)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to the new folder ``path``.

    Documents come in ascending doc_id order, null ids first; those with equal
    ids are told apart by a hash of their text. Null texts count as empty, and
    an empty text is the end id alone. ``tokenizer_file`` is a byte-level BPE
    ``tokenizer.json`` that the Spark driver can read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0
        for batch in small(batches, ENCODED_BYTES):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(spec.value)(utf8(batch), end_id)):
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
                if size >= SEGMENT_TOKENS:
                    yield row(part, segment, doc_ids, texts)
                    doc_ids, texts, size, segment = [], [], 0, segment + 1
        if texts:
            yield row(part, segment, doc_ids, texts)

    ordered = docs.select(*document_key(), F.col("text").cast("string")).repartitionByRange("doc_id", "text_key")
    ordered.sortWithinPartitions("doc_id", "text_key").mapInArrow(run, SEGMENTS).write.parquet(path)


def row(part: int, segment: int, doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
    values = [[part], [segment], [doc_ids], [[len(x) for x in texts]], [pack(np.concatenate(texts))]]
    kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["part", "segment", "doc_ids", "lengths", "codes"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' segments with ``start``, the number of ids in all segments before.

    Columns: start, doc_ids, lengths (ids of each document), codes (see :class:`Codes`).
    """
    segments = spark.read.schema(T._parse_datatype_string(SEGMENTS)).parquet(path)
    sizes = segments.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    # One row per partition of the writing job, so this window stays small.
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("segment")) - F.col("n")
    starts = sizes.select("part", "segment", within.alias("within")).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("before") + F.col("within")).alias("start"))
    return segments.join(starts, ["part", "segment"]).select("start", "doc_ids", "lengths", "codes")


def document_checksums(segments: DataFrame) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 of its ids as little-endian unsigned 32-bit integers."""

    def rows(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
        for x in batch.to_pylist():
            ids, lengths = Codes(x["codes"]).all().astype("<u4"), x["lengths"]
            ends = np.cumsum(lengths)
            out["doc_id"] += x["doc_ids"]
            out["start"] += (x["start"] + ends - lengths).tolist()
            out["n_tokens"] += lengths
            out["ids_crc32"] += [crc32(ids[e - n : e]) for e, n in zip(ends, lengths)]
        return out

    return map_batches(segments, rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and read every document back from them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return document_checksums(read_token_files(spark, path))
