"""Documents that hold passages of benchmark items, by Wu-Manber search over words.

Every window of ``window`` consecutive words of an item is a pattern. The search
looks at the last two words under the pattern's end: if no pattern holds that
pair, it skips ahead by almost a whole pattern, else by the smallest distance at
which a pattern could fit. Only where the distance is zero are the patterns that
end in that pair compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.frames import map_batches, read, utf8

#: ASCII bytes that separate words: all but digits and letters.
SEPARATORS = bytes(x for x in range(128) if not chr(x).isalnum())
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
PATTERNS_AT_ONCE = 200_000


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII digits, ASCII letters and non-ASCII characters."""
    return text.lower().translate(TO_SPACE).split()


class PhraseSearch:
    """Finds word sequences of equal or different lengths in a text's words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[str]]):
        """patterns: the names of each word sequence."""
        self.names = patterns
        self.single = {p[0]: p for p in patterns if len(p) == 1}
        # Patterns of one length have the longest skips, so each length is searched by itself.
        self.tables = []
        for m in sorted({len(p) for p in patterns if len(p) > 1}):
            shift: dict[tuple[bytes, bytes], int] = {}
            ending = defaultdict(list)
            for p in (p for p in patterns if len(p) == m):
                for end in range(1, m):
                    pair = p[end - 1], p[end]
                    shift[pair] = min(shift.get(pair, m), m - 1 - end)
                ending[p[-2:]].append(p)
            self.tables.append((m, shift, dict(ending)))

    def find(self, text: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """The start of each occurrence and its pattern."""
        for i in [i for i, w in enumerate(text) if w in self.single] if self.single else ():
            yield i, self.single[text[i]]
        for m, shift, ending in self.tables:
            at, n, skip = m - 1, len(text), m - 1
            while at < n:
                ahead = shift.get((text[at - 1], text[at]), skip)
                if ahead:
                    at += ahead
                    continue
                for p in ending[text[at - 1], text[at]]:
                    if p == tuple(text[at - m + 1 : at + 1]):
                        yield at - m + 1, p
                at += 1


def item_windows(items: DataFrame, window: int = 13) -> DataFrame:
    """Rows (phrase, items): each distinct window of words, joined by spaces, and the ids of the items that hold it.

    An item of fewer words is one window; one without words has none.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        found = [
            (item, b" ".join(w[i : i + window]))
            for item, w in zip(batch.column("item_id").to_pylist(), map(words, utf8(batch)))
            for i in range(max(len(w) - window, 0) + 1 if w else 0)
        ]
        return {"item_id": [x[0] for x in found], "phrase": [x[1].decode() for x in found]}

    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null")
    return map_batches(items, rows, "item_id string, phrase string").groupBy("phrase").agg(F.collect_set("item_id").alias("items"))


def contaminated(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20, at_once: int = PATTERNS_AT_ONCE) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, items, contaminated.

    A word is hit if it lies in an occurrence of a benchmark window; a document
    is contaminated if at least one in ``one_in`` of its words is hit. Texts without
    words and nulls are clean; items with a null id are ignored; repeated rows
    are judged each. The patterns are sent to the tasks ``at_once`` at a time:
    a larger benchmark takes more passes over a document's words, not more
    memory.
    """
    spark = docs.sparkSession
    phrases = item_windows(items, window)
    parts = []
    found: dict[tuple[bytes, ...], list[str]] = {}
    for row in phrases.toLocalIterator():
        found[tuple(row.phrase.encode().split(b" "))] = row["items"]
        if len(found) == at_once:
            parts, found = [*parts, spark.sparkContext.broadcast(PhraseSearch(found))], {}
    parts.append(spark.sparkContext.broadcast(PhraseSearch(found)))

    def rows(batch: pa.RecordBatch) -> dict:
        texts = [words(x) for x in utf8(batch)]
        hits, named = [set() for _ in texts], [set() for _ in texts]
        for part in parts:
            search = part.value
            for text, hit, names in zip(texts, hits, named):
                for start, phrase in search.find(text):
                    hit.update(range(start, start + len(phrase)))
                    names.update(search.names[phrase])
        ordered = [sorted(x) for x in named]
        n_words, n_hit = np.array([len(x) for x in texts]), np.array([len(x) for x in hits])
        return {
            "doc_id": batch.column("doc_id"),
            "n_words": n_words,
            "n_hit": n_hit,
            "n_items": [len(x) for x in ordered],
            "items_sha256": [sha256(",".join(x).encode()).hexdigest() for x in ordered],
            "items": ordered,
            "contaminated": (n_hit > 0) & (one_in * n_hit >= n_words),
        }

    schema = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, items array<string>, contaminated boolean"
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rows, schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table against the ``benchmark`` table: 13-word windows, a twentieth of the words."""
    return contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
