"""Licences of documents, by whole notices and by short mentions.

Whole notices are templates, indexed by word and place. How many documents hold
each of their words is counted over the corpus. The rarest of these words in a
document propose where a notice starts; where several agree, the words there are
compared with the template's. Some may differ, such as names, but the licence's
mandatory phrases must all be there. Of notices in the same place the one that
explains most words counts, so a longer licence isn't taken for one it contains.

Mentions are short phrases, found exactly by their two rarest words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.contamination import words
from assayer.llm.frames import map_batches, read, utf8
from assayer.llm.license_texts import NOTICES, Notice

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Phrases that name a licence.
NOTICE_PHRASES = {
    "apache license version 2 0": "apache-2.0",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license": "apache-2.0",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
    "spdx license identifier": "spdx",
}


class NoticeIndex:
    """Finds every place of each phrase by its two rarest words.

    rarity: the weight of each word, higher for rarer ones; unknown words are rarest.
    """

    def __init__(self, phrases: Iterable[str], rarity: dict[bytes, float]):
        self.postings: dict[bytes, list] = defaultdict(list)
        self.rarity = rarity
        for phrase in phrases:
            parts = phrase.encode().split()
            places = sorted(range(len(parts)), key=lambda i: (-rarity.get(parts[i], math.inf), i))
            rarest, confirming = places[0], places[min(1, len(places) - 1)]
            self.postings[parts[rarest]].append((rarest, confirming, parts, phrase))

    def find(self, text: list[bytes]) -> dict[str, list[int]]:
        """The starts of each phrase that the words hold."""
        found: dict[str, list[int]] = {}
        if self.postings.keys().isdisjoint(text):
            return found
        for at, word in enumerate(text):
            for rarest, confirming, parts, phrase in self.postings.get(word, ()):
                start = at - rarest
                if 0 <= start <= len(text) - len(parts) and text[start + confirming] == parts[confirming] and text[start : start + len(parts)] == parts:
                    found.setdefault(phrase, []).append(start)
        return found


class TemplateIndex:
    """Finds whole notices that may differ from their templates in some words."""

    RAREST = 12  # words of a document that propose starts
    AGREEING = 3
    ALIKE = 0.8  # the least share of a template's words, in their order

    def __init__(self, templates: dict[str, Notice], rarity: dict[bytes, float]):
        self.rarity = rarity
        self.parts = {label: words(t.text.encode()) for label, t in templates.items()}
        self.mandatory = {label: [b" %b " % p.encode() for p in t.mandatory] for label, t in templates.items()}
        self.needed = {label: {w for p in t.mandatory for w in p.encode().split()} for label, t in templates.items()}
        self.places: dict[str, dict[bytes, list[int]]] = {label: defaultdict(list) for label in templates}
        for label, parts in self.parts.items():
            for i, w in enumerate(parts):
                self.places[label][w].append(i)

    def starts(self, label: str, text: list[bytes], held: set[bytes]) -> list[int]:
        """Where the rarest words that the text shares with the template agree on a start, about a step apart."""
        places, step = self.places[label], self.step(label)
        rarest = set(sorted(held & places.keys(), key=lambda w: (-self.rarity.get(w, math.inf), len(places[w]), w))[: self.RAREST])
        proposed = {((at - i) // step, w) for at, w in enumerate(text) if w in rarest for i in places[w]}
        # Words put in or left out move later ones, so neighbouring steps agree too.
        agreeing = Counter(near for near, _ in {(k + d, w) for k, w in proposed for d in (0, 1)})
        return [k * step for k, n in sorted(agreeing.items()) if n >= min(self.AGREEING, len(rarest))]

    def step(self, label: str) -> int:
        return len(self.parts[label]) // 4 + 8

    def find(self, text: list[bytes]) -> set[str]:
        """The labels of the notices that the text holds."""
        held, found = set(text), []
        for label, parts in self.parts.items():
            if not self.needed[label] <= held:
                continue
            for start in self.starts(label, text, held):
                low = max(0, start - self.step(label))
                part = text[low : start + len(parts) + 2 * self.step(label)]
                joined = b" %b " % b" ".join(part)
                if all(p in joined for p in self.mandatory[label]):
                    same = [m for m in SequenceMatcher(None, parts, part, autojunk=False).get_matching_blocks() if m.size]
                    size = sum(m.size for m in same)
                    if size >= self.ALIKE * len(parts):
                        found.append((size, label, low + same[0].b, low + same[-1].b + same[-1].size))
        taken: list[tuple] = []
        for size, label, first, end in sorted(found, key=lambda x: (-x[0], x[1])):
            if all(2 * (min(end, e) - max(first, f)) <= end - first for _, f, e in taken):
                taken.append((label, first, end))
        return {label for label, _, _ in taken}


def word_rarity(docs: DataFrame, phrases: Iterable[str]) -> dict[bytes, float]:
    """The inverse document frequency of each word of the phrases, over all documents."""
    vocabulary = {w for p in phrases for w in p.encode().split()}

    def rows(batch: pa.RecordBatch) -> dict:
        counts = dict.fromkeys(vocabulary, 0)
        for text in utf8(batch):
            for w in vocabulary.intersection(words(text)):
                counts[w] += 1
        return {"word": [w.decode() for w in counts] + [""], "n": [*counts.values(), batch.num_rows]}

    counted = map_batches(docs.select(F.col("text").cast("string")), rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n = {r.word: r.n for r in counted.collect()}  # as many rows as the phrases have words
    return {w.encode(): math.log((1 + n.get("", 0)) / (1 + k)) for w, k in n.items() if w}


def license_notices(docs: DataFrame, base: dict[str, str] = BASE_PHRASES, notices: dict[str, str] = NOTICE_PHRASES, templates: dict[str, Notice] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of all ``base`` phrases, first_word and last_word
    are their smallest and largest start (null without any). labels adds those of
    ``notices`` and of whole ``templates``; both lists are distinct, sorted and
    joined by commas. The score
    rises with the rarity of the words found: 0 without notices, towards 1 with
    long or many ones. Null texts count as empty and have no words; repeated rows
    are scanned each.
    """
    phrases = {*base, *notices}
    texts = {label: b" ".join(words(t.text.encode())).decode() for label, t in templates.items()}
    rarity = word_rarity(docs, [*phrases, *texts.values()])

    def rows(batch: pa.RecordBatch) -> dict:
        index, whole = NoticeIndex(phrases, rarity), TemplateIndex(templates, rarity)
        out = {k: [] for k in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")}
        for text in map(words, utf8(batch)):
            found, licences = index.find(text), whole.find(text)
            starts = [x for p in base if p in found for x in found[p]]
            base_labels = {base[p] for p in found if p in base}
            weight = sum(rarity.get(w, 0.0) for p in [*found, *(texts[x] for x in licences)] for w in p.encode().split())
            out["n_words"].append(len(text))
            out["n_base"].append(len(starts))
            out["first_word"].append(min(starts, default=None))
            out["last_word"].append(max(starts, default=None))
            out["base_labels"].append(",".join(sorted(base_labels)))
            out["labels"].append(",".join(sorted(base_labels | licences | {notices[p] for p in found if p in notices})))
            out["score"].append(1 - math.exp(-max(weight, 1.0) / 5) if found or licences else 0.0)
        return {"doc_id": batch.column("doc_id")} | out

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rows, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of the ``documents`` table."""
    return license_notices(read(spark, tables_dir, "documents"))
