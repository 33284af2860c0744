"""Periodic runs against a plain search over made-up word sequences, odd ones included."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from assayer.llm import periodic_runs

RNG = random.Random(11)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every place."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            stretch = words[i : i + length]
            if length >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def made_up(letters: str) -> list[str]:
    words: list[str] = []
    for _ in range(RNG.randint(0, 5)):
        words += RNG.choices(letters, k=RNG.randint(0, 9))
        period = RNG.choices(letters, k=RNG.randint(1, 14))
        words += (period * 7)[: RNG.randint(1, 6 * len(period))]
    return words


def test_runs_match_a_plain_search():
    for letters in ("ab", "abcd", "abcdefghijklmnopqrstuvwxyz"):
        for _ in range(250):
            texts = [made_up(letters) for _ in range(RNG.randint(1, 4))]
            want, first = [], 0
            for words in texts:
                want += [(start + first, length, period) for start, length, period in plain_runs(words)]
                first += len(words)
            got = periodic_runs.find_runs(periodic_runs.word_numbers([[w.encode() for w in words] for words in texts]))
            assert [tuple(x) for x in got.tolist()] == want, texts


def test_long_runs():
    words = np.concatenate([np.arange(70_000) % 7, np.arange(100_000) % 20_000 + 10, np.full(300_000, 5)])
    assert periodic_runs.find_runs(words).tolist() == [[0, 70_000, 7], [70_000, 100_000, 20_000], [170_000, 300_000, 1]]


def test_documents(spark):
    texts = [
        (1, "so " + "very " * 9 + "good"), (2, None), (3, ""), (4, " \t\n"), (5, "a b ä " * 4), (5, "a b ä " * 4), (None, "x " * 6),
        (6, "x " * 5), (7, "p q r s " * 5 + "t t t t t t t"), (8, " ".join(map(str, range(30_000))) + " end" * 8), (9, "a a a a a a b b b b b b"),
    ]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts], "doc_id long, text string, runs string, length string")
    got = periodic_runs.run_digests(docs).collect()
    want = []
    for i, text in texts:
        words = (text or "").encode().split()
        found = plain_runs(words) if len(words) < 1000 else [(30_000, 8, 1)]
        dropped = {w for start, length, period in found for w in range(start + period, start + length)}
        longest = max(found, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        digests = "".join("%d,%d,%d\n" % x for x in found).encode(), b" ".join(w for j, w in enumerate(words) if j not in dropped)
        best = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        want.append((i, len(found), *best, *(sha256(x).hexdigest() for x in digests)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
    assert [r.collapsed for r in periodic_runs.periodic_runs(docs.where("doc_id = 1")).collect()] == ["so very good"]
