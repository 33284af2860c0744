"""Packing against plain calculations over made-up lengths and texts, odd ones included."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from assayer.llm import packing

RNG = np.random.default_rng(7)


def placed(counts: np.ndarray, capacity: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The number of sequences, and the sequence, offset and length of every piece."""
    length = np.repeat(np.arange(capacity + 1), counts)
    number = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = packing.plan(counts, capacity)(length, number)
    return len(np.unique(sequence)), sequence, offset, length


def assert_gapless(sequence, offset, length, capacity):
    ends = {}
    for s, o, n in sorted(zip(sequence, offset, length)):
        assert o == ends.get(s, 0)
        ends[s] = o + n
        assert ends[s] <= capacity


@pytest.mark.parametrize("lengths", [
    RNG.integers(1, 257, 5000), RNG.integers(80, 92, 3000), np.exp(RNG.normal(3, 1, 5000)).astype(int) % 256 + 1, np.full(100, 256), np.ones(1000, int), np.array([7]),
])
def test_plans_are_gapless_and_close_to_the_bound(lengths):
    sequences, *pieces = placed(np.bincount(lengths, minlength=257), 256)
    assert_gapless(*pieces, 256)
    assert sequences <= 1.05 * -(-lengths.sum() // 256) + 1


def test_configurations_beat_plain_best_fit():
    # Two of 60 and one of 80 fill a sequence; best fit puts the 80s together.
    counts = np.bincount([60] * 200 + [80] * 100, minlength=201)
    assert placed(counts, 200)[0] == 100
    plain = packing.Bins(200)
    for length in (80, 60):
        plain.best_fit(length, int(counts[length]))
    assert len(plain) > 100


def test_best_configuration_matches_all_tries():
    sizes = np.array([3, 5, 7])
    for _ in range(30):
        worth = RNG.random(3)
        best = max(worth @ [a, b, c] for a in range(8) for b in range(5) for c in range(4) if 3 * a + 5 * b + 7 * c <= 22)
        found = packing.best_configuration(sizes, worth, 22)
        assert found @ sizes <= 22 and np.isclose(worth @ found, best)


def test_documents(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words = ["river", "stone", "Ämter", "42", "\n", "quick"]
    texts = [(i, " ".join(RNG.choice(words, RNG.integers(0, 60)))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, "long text " * 900), (None, "no id"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts], "doc_id long, text string, length string, part string").repartition(7)
    packed = packing.pack_documents(docs, file, capacity=64, end_id=0, with_ids=True).cache()
    rows = packed.collect()
    assert_gapless([r.sequence_id for r in rows], [r.offset for r in rows], [r.length for r in rows], 64)
    assert len({r.sequence_id for r in rows}) <= 1.05 * sum(r.length for r in rows) / 64 + 1

    library, want = Tokenizer.from_file(file), []
    for i, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 64 or 64
        starts = [0, *range(first, len(ids), 64)]
        want += [(i, piece, s, e - s, crc32(ids[s:e].tobytes())) for piece, (s, e) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in rows)

    for r in packing.joined_sequences(packed).collect():
        own = sorted((x for x in rows if x.sequence_id == r.sequence_id), key=lambda x: x.offset)
        assert bytes(r.ids) == b"".join(bytes(x.ids) for x in own) and r.n_tokens == len(r.ids) // 4
    assert packing.pack_documents(docs.limit(0), file).count() == 0
