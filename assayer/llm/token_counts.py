"""How many tokens each document has, counted by a finite-state transducer.

A vocabulary is compiled into a transducer whose transitions carry the change in
the number of tokens (:class:`assayer.llm.bpe.CountingTransducer`). A long text
is cut into chunks anywhere. Where white space follows another character, a
piece ends whatever came before, so a chunk acts on every incoming state alike
but for its text before the first and after the last such border. Its state map
is therefore (head, count, tail); maps of neighbours compose, in any grouping,
in a scan over pairs.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.bpe import CountingTransducer, PieceWise, Vocabulary
from assayer.llm.frames import map_batches, read, strings

CHUNK = 1 << 16
BORDER = regex.compile(r"\P{White_Space}\p{White_Space}")


class StateMap(NamedTuple):
    """What a chunk does: ``count`` is None while it has no border, and ``head`` is then all of it."""

    head: str
    count: int | None = None
    tail: str = ""


class TokenCounter:
    """Counts the tokens of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.ordinary = vocabulary.ordinary
        transducer = CountingTransducer(vocabulary.merges)
        #: The tokens of a text that starts and ends at borders.
        self.closed = PieceWise(lambda piece: transducer.count(piece.encode()), sum)

    def state_map(self, chunk: str) -> StateMap:
        first = BORDER.search(chunk)
        if first is None:
            return StateMap(chunk)
        start = end = first.start() + 1
        for found in BORDER.finditer(chunk, max(start, len(chunk) - 1000)):
            end = found.start() + 1
        return StateMap(chunk[:start], self.closed(chunk[start:end]), chunk[end:])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        if a.count is None:
            return b._replace(head=a.head + b.head)
        if b.count is None:
            return a._replace(tail=a.tail + b.head)
        return StateMap(a.head, a.count + self.closed(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """The number of tokens as the tokenizer's own library gives it."""
        parts, total = self.ordinary(text)
        for part in parts:
            if len(part) <= chunk:
                total += self.closed(part)
                continue
            maps = [self.state_map(part[i : i + chunk]) for i in range(0, len(part), chunk)]
            while len(maps) > 1:
                maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
            total += self.closed(maps[0].head) + (maps[0].count or 0) + self.closed(maps[0].tail)
        return total


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    Counts are those of the tokenizer's library without begin, end or other
    tokens put in; an added token's own text inside a document is one token.
    Null texts count as empty and have no tokens; repeated rows are counted
    each. ``tokenizer_file`` is a byte-level BPE ``tokenizer.json`` that the
    Spark driver can read; the tasks get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    counters = {}

    def rows(batch: pa.RecordBatch) -> dict:
        counter = counters.get("") or counters.setdefault("", TokenCounter(Vocabulary(spec.value)))
        texts = strings(batch)
        n_tokens = [counter.count(x) for x in texts]
        return {
            "doc_id": batch.column("doc_id"),
            "n_bytes": [len(x.encode()) for x in texts],
            "n_tokens": n_tokens,
            "over_limit": [n > limit for n in n_tokens],
        }

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(docs, rows, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table by the byte-level vocabulary in TOKENIZER_DIR."""
    return token_counts(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
