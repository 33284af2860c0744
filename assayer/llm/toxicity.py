"""Toxic documents by a weighted lexicon, matched by one Aho-Corasick automaton.

Letters that look alike and digits that stand for letters are folded first, so
``1d1оt`` is matched as ``idiot``. Entries are whole words and beginnings of
words, each with the weight that labelled documents give it. A match inside an
exception phrase doesn't count. The weights found, and their share of the text's
length, give the score through a logistic curve.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.frames import map_batches, read, strings, written

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs used as letters.
LOOKALIKES = dict(zip("аеорсухіјѕԁһмткв" + "αορνικτυ", "aeopcyxijsdhmtkb" + "aopviktu"))
SUBSTITUTES = dict(zip("0134578@$", "oieastbas"))
FOLD = str.maketrans(LOOKALIKES | SUBSTITUTES)
NO_WORD = re.compile(r"[\W_]+")
BEGINNINGS = 4, 5, 6


def folded(text: str) -> str:
    """The text's words, folded and lower-cased, each with one space on either side."""
    return f" {NO_WORD.sub(' ', text.lower().translate(FOLD)).strip()} "


class Lexicon(NamedTuple):
    """weights: of `` word `` and `` beginning``; exceptions: phrases whose matches don't count; curve: see :meth:`Matcher.score`."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, ...] = (-4.0, 2.0, 1.0)


class Matcher:
    def __init__(self, lexicon: Lexicon):
        self.curve = np.array(lexicon.curve)
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, float]:
        """The heaviest entry at each word of a folded text, by the word's place, without exceptions."""
        found, excepted = {}, []
        for end, (size, weight) in self.automaton.iter(text) if len(self.automaton) else ():
            start = end - size + 1
            if weight is None:
                excepted.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        return {at: w for at, w in found.items() if not any(a <= at < b for a, b in excepted)}

    def features(self, text: str) -> tuple[float, float, float]:
        text = folded(text)
        total = sum(self.matches(text).values())
        return 1.0, float(np.log1p(total)), float(np.log1p(100 * total / text.count(" ")))

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.curve)))


def fitted_curve(features: np.ndarray, toxic: np.ndarray, turns: int = 25) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a small penalty."""
    curve = np.zeros(features.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-features @ curve))
        bend = features.T @ (features * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, features.T @ (toxic - p) - 0.1 * curve)
    return tuple(curve.tolist())


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, most_labelled: int = 12_000, least_documents: int = 5, least_weight: float = 2.5
) -> Lexicon:
    """Learn entries, exceptions and the curve from labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; nulls are ignored; if a document
    has several, one 1 is enough). About ``most_labelled`` labels are used,
    chosen by a hash of their id. An entry must be in ``least_documents`` toxic
    documents, and its weight is the logarithm of how much more common it is
    there than in others. Without toxic labels the lexicon is empty.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_labelled / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is bounded, so it can go to every task and its texts into a small table.
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    texts = written(texts, "toxicity")

    def entries(batch: pa.RecordBatch) -> dict:
        sums = Counter(), Counter()
        for text, toxic in zip(strings(batch), batch.column("toxic").to_pylist()):
            words = set(folded(text).split())
            sums[toxic].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) >= n})
            sums[toxic][""] += 1
        keys = list(sums[0] | sums[1])
        return {"entry": keys, "toxic": [sums[1][k] for k in keys], "clean": [sums[0][k] for k in keys]}

    counted = map_batches(texts, entries, "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not totals.toxic:
        return Lexicon({})
    clean = totals["all"] - totals.toxic
    weight = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    heavy = counted.select("entry", "toxic", weight.alias("weight")).where((F.col("toxic") >= least_documents) & (F.col("weight") >= least_weight))
    weights = {r.entry: r.weight for r in heavy.orderBy("entry").collect()}
    shared = spark.sparkContext.broadcast(Lexicon(weights))

    def contexts(batch: pa.RecordBatch) -> dict:
        matcher, found = Matcher(shared.value), []
        for text, toxic in zip(map(folded, strings(batch)), batch.column("toxic").to_pylist()):
            for at in matcher.matches(text):
                before = text.rfind(" ", 0, at) + 1
                found.append((text[before : text.index(" ", at + 1)].strip(), toxic))
        return {"phrase": [x for x, _ in found], "toxic": [x for _, x in found]}

    # A match that comes with one and the same word before it in clean documents only is no insult.
    phrases = map_batches(texts, contexts, "phrase string, toxic int").groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    known = phrases.where((F.col("toxic") == 0) & (F.col("n") >= least_documents) & F.col("phrase").contains(" "))
    exceptions = tuple(r.phrase for r in known.orderBy("phrase").collect())
    shared = spark.sparkContext.broadcast(Lexicon(weights, exceptions))

    def features(batch: pa.RecordBatch) -> dict:
        matcher = Matcher(shared.value)
        return {"features": [matcher.features(x) for x in strings(batch)], "toxic": batch.column("toxic")}

    rows = map_batches(texts, features, "features array<double>, toxic int").collect()
    curve = fitted_curve(np.array([r.features for r in rows]), np.array([r.toxic for r in rows]))
    return Lexicon(weights, exceptions, curve)


def toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher: likelier toxic), predicted (1 if score >= threshold).

    Null texts count as empty and get the score of a text without matches;
    repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    matchers: dict[str, Matcher] = {}

    def rows(batch: pa.RecordBatch) -> dict:
        matcher = matchers.get("") or matchers.setdefault("", Matcher(shared.value))
        score = matcher.score(np.array([matcher.features(x) for x in strings(batch)]))
        return {"doc_id": batch.column("doc_id"), "score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rows, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for judging the scores: crc32 of the id's text modulo 4 is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table, learnt from the ``labels`` that aren't held out."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    scored = toxicity(docs, learn_lexicon(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
