"""Text operators against plain calculations over small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayer.llm import contamination, language_model, licenses, pieces, repeats, simhash, token_counts, token_files, toxicity, vectors
from assayer.llm.license_texts import NOTICES

SCHEMA = "doc_id long, text string, component_id string, bits string"
RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdeinorstäß", k=RNG.randint(2, 8))) for _ in range(300)]
PASSAGE = " ".join(RNG.choices(WORDS, k=60))


def _text(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


# Made-up texts: copies, a shared passage, a null, empty ones, one without words, repeated ids and rows, one very long.
TEXTS = [
    (1, _text(200)), (2, PASSAGE + " " + _text(50)), (3, _text(30) + " " + PASSAGE), (4, None), (5, ""), (6, " \n\t "),
    (7, "x" * 400), (8, _text(20_000)), (9, "it's   CC BY-NC 4.0. All Rights Reserved\n\n a"), (None, _text(40)), (2, _text(25)),
]
TEXTS += [(11, TEXTS[0][1]), (12, TEXTS[0][1] + " end"), (11, TEXTS[0][1])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in TEXTS], SCHEMA).cache()


def _file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates(spark, docs):
    found = [tuple(r) for r in simhash.near_duplicates(docs, tile=2).collect()]
    assert len(found) == len(TEXTS)
    by_id = {i: c for i, _, c in found}
    assert by_id[11] == 1 and by_id[5] == by_id[6] == by_id[4] == 4
    assert {f for i, f, _ in found if i in (4, 5, 6)} == {"0" * 16}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_close_fingerprints_share_a_block():
    for _ in range(300):
        a = RNG.getrandbits(64)
        b = a ^ sum(1 << x for x in RNG.sample(range(64), 3))
        assert any((a & m) == (b & m) for m in (m % (1 << 64) for m in simhash.block_masks(3, 6)))


def test_repeats_match_a_plain_scan(spark, docs):
    order = sorted({(i, t or "") for i, t in TEXTS if i not in (2, None)})
    some = docs.where("doc_id not in (2)")
    seen, want = set(), {}
    for i, text in order:
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        want[i] = bytes(c for c, x in zip(data, gone) if not x), len(re.findall(b"\1+", gone))
    got = repeats.without_repeats(some, bits=1 << 16).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in got} == want
    assert want[11][0] == b""


def test_contamination(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "all rights reserved"), (4, "")], "item_id long, text string")
    for at_once in (200_000, 5):
        found = {(r.doc_id, r.n_words): r for r in contamination.contaminated(docs, items, at_once=at_once).collect()}
        hit = {i: r for (i, _), r in found.items() if r.n_hit}
        assert hit[3]["items"] == ["1"] and hit[3].n_hit == 60 and hit[3].contaminated
        assert hit[9]["items"] == ["3"] and hit[9].n_hit == 3 and set(hit) == {2, 3, 9}


def test_licenses(spark, docs):
    found = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    assert (found[9].n_base, found[9].first_word, found[9].last_word) == (2, 2, 7)
    assert found[9].base_labels == "cc-by,reserved" and "cc-by-nc" in found[9].labels and found[9].score > 0
    assert found[4].n_words == 0 and found[4].first_word is None and found[4].score == 0


def test_whole_licences_are_told_apart(spark):
    before, after = " ".join(WORDS[:90]) + " ", " " + " ".join(WORDS[90:200])
    texts = {label: before + " ".join(n.text.split()) + after for label, n in NOTICES.items()}
    rows = [(label, label, text) for label, text in texts.items()]
    # made-up changes: another holder, a changed word, a missing mandatory phrase, two licences in one text
    rows.append(("named", "bsd-3-clause", texts["bsd-3-clause"].replace("the copyright holder nor", "Example Works, Inc. nor")))
    rows.append(("changed", "mit", texts["mit"].replace("without restriction", "without limits").replace("any person", "anyone")))
    rows.append(("cut", "", texts["mit"].replace("shall be included in", "may be left out of")))
    rows.append(("both", "bsl-1.0,mit", texts["mit"] + texts["bsl-1.0"]))
    frame = spark.createDataFrame([(i, text) for i, (_, _, text) in enumerate(rows)], "doc_id long, text string")
    found = {rows[r.doc_id][0]: set(r.labels.split(",")) for r in licenses.license_notices(frame).collect()}
    mentions = {"gpl", "lgpl", "agpl", "mpl", ""}
    assert {k: v - mentions for k, v in found.items()} == {k: set(want.split(",")) - {""} for k, want, _ in rows}


def test_tokens_match_the_library(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    encoded = {(i, t or ""): library.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS}
    counted = sorted((r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, _file("byte_bpe_50k.json")).collect())
    assert counted == sorted((len((t or "").encode()), len(encoded[i, t or ""])) for i, t in TEXTS)
    counter = token_counts.TokenCounter(token_counts.Vocabulary(open(_file("byte_bpe_50k.json"), encoding="utf-8").read()))
    for text in ("a  b<|endoftext|> 'tis it's\n\n x\t ", "=" * 300 + " " * 90 + "q", "中文 🎉é ½"):
        for chunk in (1, 7, 1000):  # chunks cut anywhere compose to the same count
            assert counter.count(text, chunk) == len(library.encode(text, add_special_tokens=False).ids)


def test_texts_encoded_together_match_the_library():
    from tokenizers import Tokenizer

    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = token_files.encoder(f.read())
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    # Made-up texts: white space, apostrophes, marks and added tokens beside each other in every way.
    parts = [*" \n\t'.-aZ19é\x00\x1c\x85\xa0\u2003\u2028\u3000中Яà½…🎉", "   ", "'s", "'ve", " the", "<|endoftext|>", "<|end"]
    texts = ["".join(RNG.choices(parts[: -2 if i % 2 else None], k=RNG.randint(0, 40))) for i in range(6000)]
    want = [library.encode(x, add_special_tokens=False).ids + [7] for x in texts]
    assert [x.tolist() for x in encode([x.encode() for x in texts], 7)] == want
    assert encode([], 7) == [] and encode([b""], 7)[0].tolist() == [7]


def test_words_that_come_again_are_encoded_once(monkeypatch):
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = token_files.Encoder(f.read())
    merged, merge = [], encode.merge
    monkeypatch.setattr(encode, "merge", lambda piece: merged.append(piece) or merge(piece))
    texts = [" ".join(RNG.choices(WORDS, k=500)).encode() for _ in range(20)]
    for _ in range(2):
        encode(texts, 2)
    assert len(merged) == len(set(merged)) <= 2 * len(WORDS)


def test_token_files_round_trip(spark, docs, tmp_path):
    ids = np.array([0, 1, 255, 256, 65535, 65536, 2**32 - 1, *range(0, 90_000, 7)], np.uint32)
    codes = token_files.Codes(token_files.pack(ids))
    assert (codes.all() == ids).all() and all(codes[i] == ids[i] for i in [*range(7), 600, 5000, len(ids) - 1])
    assert len(token_files.Codes(token_files.pack(ids[:0])).all()) == 0
    token_files.write_token_files(docs, _file("byte_bpe_50k.json"), str(tmp_path / "ids"))
    rows = sorted(token_files.document_checksums(token_files.read_token_files(spark, str(tmp_path / "ids"))).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_pieces_match_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    found = pieces.encode_documents(docs, _file("piece_bpe_32k.model")).collect()
    assert sorted(r.ids for r in found) == sorted(library.encode(t or "") for _, t in TEXTS)
    codec = pieces.PieceCodec(open(_file("piece_bpe_32k.model"), "rb").read())
    text = " Grüße 中🎉▁ an  alle\n"
    ids, ends = codec.encode(text)
    assert ids.tolist() == library.encode(text) and ends[-1] == len(text.encode()) and (np.diff(ends) >= 0).all()


def test_runs_of_a_state_are_counted_together(spark, monkeypatch):
    # Made-up texts: 40 words, each before the same 30 others, twice.
    texts = spark.range(2400).select(F.format_string("state%d next%d", F.col("id") % 40, F.floor(F.col("id") / 40) % 30).alias("text"))
    words = language_model.count_words(texts).cache()
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    monkeypatch.setattr(language_model, "PAIR_SHARES", 1)
    spark.conf.set(merging, "false")
    try:
        whole, divided = (language_model.count_runs(texts, 1, words, words, 2, most).withColumn("file", F.input_file_name()).collect() for most in (100, 10))
    finally:
        spark.conf.unset(merging)
    assert sorted(r[:3] for r in whole) == sorted(r[:3] for r in divided)
    assert Counter(r.n for r in whole) == {2: 1200, 80: 30}
    assert len({(r.state, r.file) for r in whole}) == 70  # each word's runs in one file
    assert len({(r.state, r.file) for r in divided}) > 100


def test_language_model(spark, docs):
    scored = language_model.score_texts(docs, F.coalesce(F.col("doc_id") != 3, F.lit(True))).collect()
    assert len(scored) == len(TEXTS) and all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in scored)
    assert {r.n_tokens for r in scored if r.doc_id in (4, 5, 6)} == {1}
    empty = language_model.score_texts(docs, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens) for r in empty} == {(0, 0)}


def test_scoring_removes_its_shuffle_files(spark):
    def shuffle_files() -> dict[str, int]:
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        files = [found.apply(i) for i in range(found.size())]
        return {f.getPath(): f.length() for f in files if f.getName().startswith("shuffle_")}

    frame = spark.createDataFrame([(i, _text(5000)) for i in range(40)], "doc_id long, text string")
    before = shuffle_files()
    scored = language_model.score_texts(frame, F.lit(True), language_model.Growth(state=2, follower=2), 0, 0)
    for _ in range(50):  # files are removed in the background
        left = sum(size for path, size in shuffle_files().items() if path not in before)
        if left < 800_000:
            break
        time.sleep(0.1)
    assert left < 800_000 and scored.count() == 40


def test_word_order_and_rare_runs_count(spark):
    # made-up sentences, each in two of 3,000 texts, so no run is a large share of them
    rng = random.Random(8)
    sentences = [" ".join(rng.choices(WORDS, k=12)) for _ in range(1500)]
    shuffled = [" ".join(rng.sample(s.split(), 12)) for s in sentences[:50]]
    rows = [*enumerate(sentences * 2), *enumerate(sentences[:50], 10_000), *enumerate(shuffled, 20_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    expected = None
    growth = language_model.Growth(state=2, follower=2)
    for most_shared, most_words in ((1 << 20, 1 << 20), (2000, 200), (0, 0)):  # by broadcast, by both, by join
        found = language_model.score_texts(frame, F.col("doc_id") < 10_000, growth, most_shared, most_words)
        found = {r.doc_id: r for r in found.collect()}
        for i in range(50):
            a, b = found[10_000 + i], found[20_000 + i]
            assert abs(a.base_score - b.base_score) < 1e-9 and a.score > b.score + 3
        scores = np.array([found[i].score for i in sorted(found)])
        assert expected is None or np.allclose(scores, expected)
        expected = scores


def test_scores_follow_the_longest_known_state(spark):
    texts = [t.split() for t in ("a b c", "a b c", "a b d", "b c", "x b c a", "a b c a b c d", "x x x b d", "d a b")]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    symbols = [(" ", *t, "") for t in texts]
    n = Counter(s[i:j] for s in symbols for i in range(len(s)) for j in range(i + 1, min(i + 4, len(s)) + 1))
    plain = {w: n[(w,)] for s in symbols for w in s[1:]}
    growth = language_model.Growth(reach=3, state=3, follower=2, divergence=0.1, smoothing=4.0)

    def followers(state: tuple) -> dict:
        """The words counted after a state; none if it isn't one."""
        if n[state] < 3 or "" in state or len(state) > 1 and state[-1] not in followers(state[:-1]):
            return {}
        known = followers(state[1:]) if len(state) > 1 else {w: c for w, c in plain.items() if c >= 2}
        after = {w: n[(*state, w)] for w in known if n[(*state, w)] >= 2}
        before = {w: chance(state[1:], w) for w in after}
        others = 1 - sum(after.values()) / n[state]
        divergence = sum(c / n[state] * np.log(c / n[state] / before[w]) for w, c in after.items())
        divergence += others * np.log(others / (1 - sum(before.values()))) if others > 1e-9 else 0
        return after if after and divergence >= 0.1 else {}

    def chance(state: tuple, word: str) -> float:
        if not state:
            return (plain[word] + 0.5) / (sum(plain.values()) + 0.5 * (len(plain) + 1))
        after = followers(state)
        if not after:
            return chance(state[1:], word)
        return (after.get(word, 0) + (n[state] - sum(after.values()) + 4) * chance(state[1:], word)) / (n[state] + 4)

    want = [sum(np.log10(chance(s[max(0, i - 3) : i], s[i])) for i in range(1, len(s))) for s in symbols]
    assert any(followers(s[i : i + 2]) for s in symbols for i in range(len(s) - 2))
    for most_shared in (1 << 22, 5, 0):
        found = {r.doc_id: r for r in language_model.score_texts(frame, F.lit(True), growth=growth, most_shared=most_shared).collect()}
        assert np.allclose([found[i].score for i in range(len(texts))], want)
    base = [sum(np.log10(chance((), w)) for w in s[1:]) for s in symbols]
    assert np.allclose([found[i].base_score for i in range(len(texts))], base)


def test_unseen_texts_score_above_their_base(spark, sf001):
    found = language_model.document_log_probabilities(spark, sf001).where("held_out")
    assert found.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0] > 0.05


def test_toxicity(spark):
    # made-up insults in made-up text; half of the rows have them
    rows = [(i, _text(30) + (" You 1d1оt grumpface!" if i % 2 else "")) for i in range(60)] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.toxicity(docs, toxicity.learn_lexicon(docs, labels)).collect()}
    assert found == {i: i % 2 for i in range(60)} | {99: 0}
    assert toxicity.learn_lexicon(docs, labels.where("toxic = 0")) == toxicity.Lexicon({})
    matcher = toxicity.Matcher(toxicity.Lexicon({" clown ": 2.0}, ("circus clown",)))
    assert not matcher.matches(toxicity.folded("a circus clown")) and matcher.matches(toxicity.folded("a cl0wn"))


def test_similar_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    points = np.concatenate([centres + 0.05 * rng.standard_normal(centres.shape) for _ in range(6)] + [centres[:3]] * 3)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vectors.similar_vectors(frame, leaf=32, tile=20).collect()}
    got = np.array([found[i].n_links for i in range(len(points))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903))


def test_links_just_at_the_threshold_survive_deep_trees(spark):
    rng = np.random.default_rng(4)
    one, aside = rng.standard_normal((2, 6000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.9001, 0.92, (6000, 1))
    points = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * aside])
    links = sum(int((points[i : i + 2000] @ points.T >= 0.9).sum()) for i in range(0, 12_000, 2000)) - len(points)
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    # Leaves of two vectors make trees as deep as those of 1.5 million vectors.
    found = vectors.similar_vectors(frame, leaf=2, tile=20).agg(F.sum("n_links")).first()[0]
    assert 0.98 * links <= found <= links


def test_vectors_of_each_length_are_compared(spark):
    # made-up malformed vectors come first
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.1]), (2, [5.0]), *((i, [1.0, 2.0, 0.01 * i]) for i in range(3, 9))]
    found = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {0: (1, 0), 1: (1, 0), 2: (0, 2)} | {i: (5, 3) for i in range(3, 9)}
