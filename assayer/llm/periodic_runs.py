"""Stretches of a text in which the same few words come again and again.

A run with period q holds each of its words again q words later, over at least
three periods. So it also holds some sequence of ``SEED`` words twice, q apart, and
for longer periods some longer sequence. Sequences of doubling length are indexed;
each occurrence is paired with the one before it in the same document, which
lies exactly one period back within a run. A pair is extended to both sides along
its diagonal, the places that lie equally far apart, as far as the words agree.
A table of how far each diagonal is covered keeps pairs of the same run from being
extended again.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.frames import map_batches, utf8

#: A run has this many words at least, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The shortest sequence that any run repeats one period later: the least run with period 1 repeats 5 words.
SEED = 5
#: How many words are compared at first when a pair is extended; then twice as many, and so on.
STEP = 16
RUNS = "runs array<struct<start: long, length: long, period: long>>"


def word_numbers(texts: Iterable[list[bytes]]) -> np.ndarray:
    """A number for each word of all texts in a row; equal words of one text have the same, those of different texts don't."""
    numbers, first = [], 0
    for words in texts:
        known: dict[bytes, int] = {}
        numbers += [known.setdefault(w, len(known) + first) for w in words]
        first += len(known)
    return np.array(numbers, np.int64)


def repeated(places: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of places with their keys, those whose keys occur more than once: place, number of the keys, distance to the place before.

    They come in ascending order; the first place with its keys has distance 0.
    """
    order = np.lexsort((places, *keys))
    same = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        same &= key[order[1:]] == key[order[:-1]]
    same = np.concatenate([[False], same])[: len(order)]
    several = same | np.append(same[1:], False)[: len(order)]
    sorted_places = places[order]
    back = np.where(same, np.diff(sorted_places, prepend=0), 0)
    number = np.cumsum(~same)
    found = np.argsort(sorted_places[several])
    return tuple(x[several][found] for x in (sorted_places, number, back))


def seed_pairs(words: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray, int]]:
    """Places and periods of sequences that occur again one period later, and the sequences' length, which doubles.

    Sequences of k words find periods above k / 2, up to k. They are no shorter than
    the period, so none comes again sooner within a run, and the one before is the pair.
    """
    k = SEED
    if len(words) < k:
        return
    places = np.arange(len(words) - k + 1)
    mixed = np.zeros(len(places), np.uint64)
    for i in range(k):
        mixed = (mixed ^ words[i : i + len(places)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    # Most sequences occur once; equal hashes leave few whose words are worth comparing.
    places = repeated(places, mixed)[0]
    places, number, back = repeated(places, *(words[places + i] for i in range(k)))
    least = 0
    while len(places):
        some = (back > least) & (back <= k)
        yield places[some] - back[some], back[some], k
        at = np.searchsorted(places, places + k)
        at[at == len(places)] = 0
        twice = places[at] == places + k
        places, number, back = repeated(places[twice], number[twice], number[at[twice]])
        least, k = k, 2 * k


def agreeing(words: np.ndarray, place: int, period: int, direction: int) -> int:
    """How many words from ``place`` on, in one direction, are the same one period later."""
    n, step = 0, STEP
    while True:
        if direction > 0:
            a = words[place + n : min(place + n + step, len(words) - period)]
        else:
            a = words[max(place - n - step + 1, 0) : max(place - n + 1, 0)]
        start = place + n if direction > 0 else max(place - n - step + 1, 0)
        differ = np.flatnonzero(a != words[start + period : start + period + len(a)])
        if len(differ):
            return n + int(differ[0] if direction > 0 else len(a) - 1 - differ[-1])
        n += len(a)
        if len(a) < step:
            return n
        step *= 2


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start, then period."""
    found = []
    covered: dict[int, int] = {}
    for places, periods, k in seed_pairs(words):
        order = np.lexsort((places, periods))
        places, periods = places[order], periods[order]
        # A pair right behind another on its diagonal belongs to the same run.
        new = np.ones(len(places), bool)
        new[1:] = (np.diff(places) != 1) | (np.diff(periods) != 0)
        for place, period in zip(places[new].tolist(), periods[new].tolist()):
            if place < covered.get(period, 0):
                continue
            start = place - agreeing(words, place - 1, period, -1)
            end = place + k + agreeing(words, place + k, period, 1)
            covered[period] = end
            length = end - start + period
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.append((start, length, period))
    return np.array(sorted(found, key=lambda x: (x[0], x[2])), np.int64).reshape(-1, 3)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document with its runs and the text without their repetitions: doc_id, n_words, runs, collapsed.

    Words stand between ASCII white space. A run is a stretch of at least 6 words
    and 4 periods in which every word comes again one period later; its period is
    the smallest such, and it can't be extended to either side. Runs are structs
    (start, length, period), in words from 0, ordered by start, then period. They
    may overlap. collapsed holds the words, joined by single spaces, that no run
    contains after its first period. Null texts count as empty: no runs, and
    nothing is left. Repeated rows are searched each.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        texts = [text.split() for text in utf8(batch)]
        ends = np.cumsum([len(words) for words in texts])
        found = find_runs(word_numbers(texts))
        first = np.searchsorted(found[:, 0], np.concatenate([[0], ends]))
        change = np.zeros(ends[-1] + 1 if len(ends) else 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        kept = np.cumsum(change) == 0
        runs, collapsed = [], []
        for i, words in enumerate(texts):
            start = int(ends[i]) - len(words)
            own = found[first[i] : first[i + 1]] - [start, 0, 0]
            runs.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
            if len(own):
                words = [w for w, k in zip(words, kept[start : ends[i]]) if k]
            collapsed.append(b" ".join(words).decode())
        return {"doc_id": batch.column("doc_id"), "n_words": list(map(len, texts)), "runs": runs, "collapsed": collapsed}

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(docs, rows, f"doc_id long, n_words long, {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs equally long the first counts, then the one with the smallest period;
    without runs its start, length, period and exponent_milli (thousandths of
    periods in it, rounded down) are null.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", F.array_max(ranked))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
