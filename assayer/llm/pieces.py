"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

The model's compiled character map is read here: at each place the longest prefix
it knows is replaced, and every byte of the normalised text remembers the source
byte it came from. The pieces of the normalised text are then projected back, so
each id has a byte span in the text as it was given.
"""

from __future__ import annotations

import os
import re
import struct
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from assayer.llm.bpe import Remembered
from assayer.llm.frames import map_batches, read, strings

SPACE = "▁"


def mergeable_parts(pieces: list[str]) -> re.Pattern:
    """Splits a normalised text where no merge can reach across.

    That is before the marks (the space mark, a line's end, punctuation) that no
    piece has after anything but another mark.
    """
    pairs = {pair for p in pieces for pair in zip(p, p[1:])}
    marks = {c for p in pieces for c in p if not c.isalnum()} | {"\n"}
    while late := {c for a, c in pairs if c in marks and a not in marks}:
        marks -= late
    inside = re.escape("".join(sorted(marks)))
    return re.compile(f"[{inside}]+[^{inside}]*|[^{inside}]+") if marks else re.compile("(?s).+")


class CharacterMap:
    """The compiled map of a normaliser: a double-array trie over UTF-8 bytes, then its replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        found, node = None, 0
        unit = self.units[0]
        node ^= unit >> 10 << ((unit & 1 << 9) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & (1 << 31 | 255) != text[i]:
                break
            node ^= unit >> 10 << ((unit & 1 << 9) >> 6)
            if unit >> 8 & 1:
                start = self.units[node] & (1 << 31) - 1
                found = i + 1 - at, self.replacements[start : self.replacements.index(0, start)]
        return found

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte it starts at."""
        if not self.units:
            return text, np.arange(len(text) + 1)
        out, source, at = [], array("q"), 0
        while at < len(text):
            first = text[at]
            width = 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            length, new = self.longest(text, at) or (width, text[at : at + width])
            out.append(new)
            source.extend([at] * len(new))
            at += length
        return b"".join(out), np.array([*source, len(text)])


class PieceCodec:
    """Encodes and decodes with a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        spec = model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        pieces = [p.piece for p in spec.pieces]
        kinds = [p.type for p in spec.pieces]
        if rules.remove_extra_whitespaces or not rules.escape_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that drop or move white space are not supported")
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or kinds.count(spec.SentencePiece.BYTE) != 256:
            raise ValueError("a BPE model with byte fallback is needed")
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.lengths = np.array([1 if k == spec.SentencePiece.BYTE else len(p.encode()) for p, k in zip(pieces, kinds)])
        self.library = SentencePieceProcessor(model_proto=model)
        # The text is normalised here, so the library that merges must leave it as it is.
        rules.precompiled_charsmap, rules.add_dummy_prefix = b"", False
        merging = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.split = mergeable_parts([p for p, k in zip(pieces, kinds) if k != spec.SentencePiece.BYTE]).findall
        self.ids = Remembered(lambda part: array("i", merging.encode(part)).tobytes())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and the end of each id's span in the text's UTF-8 bytes; a span starts where the one before ends."""
        if not text:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        normal, source = self.map.apply(text.encode())
        marked = self.prefix + normal.decode().replace(" ", SPACE)
        ids = np.frombuffer(b"".join(map(self.ids.__getitem__, self.split(marked))), np.int32)
        # A space of one byte became a mark of three; the prefix comes from no byte.
        widths = np.where(np.frombuffer(normal, np.uint8) == 32, 3, 1)
        places = np.concatenate([np.zeros(len(self.prefix.encode()), np.int64), np.repeat(source[:-1], widths), source[-1:]])
        return ids, places[np.cumsum(self.lengths[ids])]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, ids, ends, decoded.

    ids are those of the SentencePiece library without begin or end ids; id i
    covers the text's UTF-8 bytes from ends[i-1] (0 for the first) to ends[i];
    decoded is the text that the ids give back. Null texts count as empty and
    have no ids; repeated rows are encoded each. ``model_file`` must be readable
    by the Spark driver; the tasks get its content.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    codecs: dict[str, PieceCodec] = {}

    def rows(batch: pa.RecordBatch) -> dict:
        codec = codecs.get("") or codecs.setdefault("", PieceCodec(model.value))
        found = [codec.encode(x) for x in strings(batch)]
        return {
            "doc_id": batch.column("doc_id"),
            "ids": [ids for ids, _ in found],
            "ends": [ends for _, ends in found],
            "decoded": [codec.decode(ids) for ids, _ in found],
        }

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(docs, rows, "doc_id long, ids array<int>, ends array<long>, decoded string")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ``documents`` table's piece ids and of the text decoded from them.

    n_bytes_covered is where the last piece ends in the text.
    """
    docs = read(spark, tables_dir, "documents")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_bytes_covered"),
    )
