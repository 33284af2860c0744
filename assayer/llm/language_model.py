"""Log probabilities of texts by a probabilistic suffix tree over running text.

The tree's symbols are words and the end of a text. Its states are the words
before, up to ``reach`` of them and the beginning of the text included. The tree
grows by one level at a time: a run of words that comes often enough becomes a
state if what follows it differs enough from what follows the run without its
first word, and only states that were kept are looked at for the next level.
Counts needed for a state or for a word that follows it are fixed numbers, so the
tree grows with the corpus.

At each state the words that follow it often are counted. The share of all others
goes to the next shorter state, down to the plain frequencies of words.

The log probability of a text is a sum with one term for each run of words in it:
what the run adds as a word after a state, and what it takes off as a state
itself. The terms of the most frequent runs, up to a fixed number, go to every task;
all others are found by a join, as are the counts of rare words.

Words and runs are known by 64-bit keys throughout. Each step's shuffle files are
removed when its result is written, so that only one step's are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.frames import map_batches, read, small, utf8, written

BEGINNING, END = 1, 0  # small integers are their own keys
TABLE_BITS = 1 << 26
#: Words or runs that a task counts before it hands on what it has.
AT_ONCE = 1 << 21
#: Terms and word counts that go to every task, of 16 bytes each.
MOST_SHARED, MOST_WORDS = 1 << 22, 1 << 20
#: Times that the texts are read to count pairs of words, each time for as large a share of the pairs: most pairs
#: are rare, so what is sent to count them takes more room than anything else.
PAIR_SHARES = 2
#: Runs of one state are counted by one task, unless they are more than this part of what a task gets on average.
LARGEST_STATE = 1 / 16
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Growth(NamedTuple):
    """How the tree grows.

    A state comes at least ``state`` times and a word after it ``follower`` times.
    What follows a state must diverge by ``divergence`` nats from what follows the
    shorter one. ``smoothing`` is the weight of the shorter state, in occurrences.
    """

    reach: int = 3
    state: int = 32
    follower: int = 4
    divergence: float = 0.05
    smoothing: float = 4.0


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes."""
    x = a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def step(df: DataFrame) -> DataFrame:
    """``df`` written, and the shuffle files behind it removed."""
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        return written(df, "language-model")
    finally:
        conf.set(REMOVE_SHUFFLES, before)


def split(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [text.lower().split() for text in utf8(batch)]


def symbol_keys(texts: list[list[bytes]]) -> np.ndarray:
    """A 64-bit key for each word, with the beginning and the end of each text.

    These are Python's hashes: Spark gives all its Python workers the same seed.
    """
    symbols = [w for text in texts for w in (BEGINNING, *text, END)]
    return np.fromiter(map(hash, symbols), np.int64, len(symbols))


class Runs(NamedTuple):
    """Runs of one length: the text each is in, its key, and those of the run without its last and its first word."""

    text: np.ndarray
    key: np.ndarray
    state: np.ndarray
    shorter: np.ndarray


def runs(texts: list[list[bytes]], reach: int) -> list[Runs]:
    """All runs of 1 to ``reach + 1`` words, by length; a single word has no state."""
    key = symbol_keys(texts)
    text = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    found = [Runs(text, key, key[:0], key[:0])]
    for _ in range(reach):
        # Runs are in the order of their first words, so the next one in the same text overlaps in all but one word.
        at = np.flatnonzero(text[:-1] == text[1:])
        state, shorter = key[at], key[at + 1]
        text, key = text[at], mixed(state, shorter)
        found.append(Runs(text, key, state, shorter))
    return found


def key_table(keys: DataFrame, bits: int = TABLE_BITS) -> np.ndarray:
    """A bit table of fixed size with the keys of column ``key``; it lets others through, the more the fuller it is."""
    bit = F.pmod("key", F.lit(bits)) + 1  # these functions count from 1, in buckets of 32768 bits
    found = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((-(-bits // 32768), 4096), np.uint8)
    for row in found.toLocalIterator():
        table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(-1)


def in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & (8 * len(table) - 1)
    return (table[bit >> 3] >> (bit & 7) & 1).astype(bool)


def at_once(found: Iterable[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """The columns of many small parts, put together to ``AT_ONCE`` rows or a little more."""
    waiting, size = [], 0
    for columns in found:
        waiting.append(columns)
        size += len(columns[0])
        if size >= AT_ONCE:
            yield [np.concatenate(column) for column in zip(*waiting)]
            waiting, size = [], 0
    if size:
        yield [np.concatenate(column) for column in zip(*waiting)]


def count_words(texts: DataFrame) -> DataFrame:
    """Rows (key, n): all words, and the ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (symbol_keys(split(batch)) for batch in small(batches))
        for (key,) in at_once((k[k != BEGINNING],) for k in keys):
            key, n = np.unique(key, return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": key, "n": n})

    return texts.mapInArrow(count, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))


def divided(states: DataFrame, most: float) -> Shared:
    """The number of parts for each state that comes more than ``most`` times, from rows (key, n) of all states."""
    return Shared(*gathered(states.where(F.col("n") > most).withColumn("parts", F.ceil(F.col("n") / most)), "parts", np.int64))


def count_runs(texts: DataFrame, length: int, states: DataFrame, known: DataFrame, least: int, most: float) -> DataFrame:
    """Rows (state, shorter, n): runs of ``length`` words before another one that come ``least`` times, where both parts may be known.

    Runs of one state are sent to the same task side by side, where the state takes
    hardly any room, however many tasks there are. A state that comes more than
    ``most`` times is divided among several.
    """
    tables = texts.sparkSession.sparkContext.broadcast((key_table(states), key_table(known)))
    frequent = divided(states, most)
    shares = PAIR_SHARES if length == 1 else 1

    def count(share: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def known_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            found = runs(split(batch), length)[length]
            some = found.key % shares == share
            some[some] = in_table(tables.value[0], found.state[some])
            some[some] = in_table(tables.value[1], found.shorter[some])
            return found.state[some], found.shorter[some]

        for state, shorter in at_once(map(known_runs, small(batches))):
            _, first, n = np.unique(mixed(state, shorter), return_index=True, return_counts=True)
            order = np.argsort(state[first])  # equal neighbours take little room when they are sent
            state, shorter, n = state[first[order]], shorter[first[order]], n[order]
            here, at = looked_up(frequent.keys, state)
            part = np.zeros(len(state), np.int64)
            part[here] = shorter[here] % frequent.values[at]
            yield pa.RecordBatch.from_pydict({"part": part, "state": state, "shorter": shorter, "n": n})

    def counted(share: int) -> DataFrame:
        # A task's rows are counted already; counting them again before they are sent would be in vain.
        found = texts.mapInArrow(partial(count, share), "part long, state long, shorter long, n long").repartition("part", "state")
        return step(found.groupBy("part", "state", "shorter").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("part"))

    return reduce(DataFrame.union, map(counted, range(shares)))


def learn_tree(texts: DataFrame, tokens: DataFrame, weight: float, growth: Growth) -> DataFrame:
    """Rows (key, n, term): the terms of runs, from the training texts and rows (key, n) of their words and ends.

    ``weight`` is the sum of all words' smoothed counts.
    """

    def joined_key(batch: pa.RecordBatch) -> dict:
        state, shorter = (batch.column(k).to_numpy() for k in ("state", "shorter"))
        return {"key": mixed(state, shorter), "n": batch.column("n"), "share": batch.column("share")}

    # As many texts begin as end; nothing follows an end.
    beginnings = tokens.where(F.col("key") == END).select(F.lit(BEGINNING).cast("long").alias("key"), "n")
    known = tokens.where(F.col("n") >= growth.follower).withColumn("share", (F.col("n") + 0.5) / weight)
    states = known.select("key", "n").union(beginnings).where(F.col("n") >= growth.state)
    most = LARGEST_STATE * weight / int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    terms = []
    for length in range(1, growth.reach + 1):
        states = states.select(F.col("key").alias("state"), F.col("n").alias("total"))
        found = count_runs(texts, length, states.select(F.col("state").alias("key"), F.col("total").alias("n")), known, growth.follower, most)
        found = found.join(states, "state").join(known.select(F.col("key").alias("shorter"), F.col("share").alias("before")), "shorter")
        found = step(found)
        # What follows a state, against the next shorter one; the words not counted here are taken together.
        share, others = F.col("n") / F.col("total"), 1 - F.col("counted") / F.col("total")
        sums = found.groupBy("state", "total").agg(
            F.sum("n").alias("counted"), F.sum("before").alias("expected"), F.sum(share * F.log(share / F.col("before"))).alias("divergence")
        )
        rest = F.when(others > 0, others * F.log(others / F.greatest(1 - F.col("expected"), F.lit(1e-12)))).otherwise(0.0)
        left = (F.col("total") - F.col("counted") + growth.smoothing).alias("left")
        kept = sums.where(F.col("divergence") + rest >= growth.divergence).select("state", "total", left)
        terms.append(kept.select(F.col("state").alias("key"), F.col("total").alias("n"), F.log10(F.col("left") / (F.col("total") + growth.smoothing)).alias("term")))
        passed_on = F.col("left") * F.col("before")
        entries = found.join(kept.drop("total"), "state").select(
            "state", "shorter", "n", ((F.col("n") + passed_on) / (F.col("total") + growth.smoothing)).alias("share"), F.log10(1 + F.col("n") / passed_on).alias("term")
        )
        entries = step(map_batches(entries, lambda batch: joined_key(batch) | {"term": batch.column("term")}, "key long, n long, share double, term double"))
        terms.append(entries.select("key", "n", "term"))
        known = entries
        states = entries.where(F.col("n") >= growth.state)
        if not states.limit(1).count():
            break
    return step(reduce(DataFrame.union, terms).groupBy("key").agg(F.max("n").alias("n"), F.sum("term").alias("term")))


def shared_from(counts: DataFrame, most: int) -> int:
    """The smallest count, to an eighth, so that no more than ``most`` rows come as often."""
    bits = F.greatest(F.floor(F.log2("n")) - 3, F.lit(0)).cast("int")
    level = F.call_function("shiftleft", F.call_function("shiftright", F.col("n"), bits), bits)
    lowest = 1 << 62
    for at, n in sorted(counts.groupBy(level.alias("at")).count().collect(), reverse=True):
        most -= n
        if most < 0:
            break
        lowest = at
    return lowest


def gathered(df: DataFrame, value: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Columns ``key`` and ``value`` by ascending key; one part of ``df`` at a time is sent."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(kind)
            yield pa.RecordBatch.from_pydict({"keys": [keys.tobytes()], "values": [values.tobytes()]})

    parts = [(r["keys"], r["values"]) for r in df.select("key", value).mapInArrow(pack, "keys binary, values binary").toLocalIterator()]
    keys, values = (np.frombuffer(b"".join(p[i] for p in parts), t) for i, t in enumerate((np.int64, kind)))
    order = np.argsort(keys)
    return keys[order], values[order]


def looked_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted key is among ascending keys, and where those are that do."""
    at = np.searchsorted(keys, wanted)
    here = np.zeros(len(wanted), bool)
    here[at < len(keys)] = keys[at[at < len(keys)]] == wanted[at < len(keys)]
    return here, at[here]


def by_text(text: np.ndarray, key: np.ndarray, texts: int) -> list[np.ndarray]:
    """The keys of each text."""
    order = np.argsort(text, kind="stable")
    return np.split(key[order], np.searchsorted(text[order], np.arange(1, texts)))


class Shared(NamedTuple):
    """Values of frequent keys by ascending key."""

    keys: np.ndarray
    values: np.ndarray

    def __call__(self, text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts and values of the keys that are here, then the texts and keys of all others."""
        order = np.argsort(key)  # neighbours in the table are looked up one after the other
        text, key = text[order], key[order]
        here, at = looked_up(self.keys, key)
        return text[here], self.values[at], text[~here], key[~here]


def possible(found: list[Runs], tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and keys of the runs that may have a term: their states, and from three words on the runs without the first word, have one too."""
    texts, keys = [], []
    for length, run in enumerate(found, 1):
        some = in_table(tree, run.key)
        if length > 1:
            some[some] = in_table(tree, run.state[some])
        if length > 2:
            some[some] = in_table(tree, run.shorter[some])
        texts.append(run.text[some])
        keys.append(run.key[some])
    return np.concatenate(texts), np.concatenate(keys)


def score_texts(
    docs: DataFrame, training: Column, growth: Growth = Growth(), most_shared: int = MOST_SHARED, most_words: int = MOST_WORDS
) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words between ASCII white space, ASCII letters lower-cased, and an
    end. Documents where ``training`` is true are learnt from, all are scored.
    base_score is the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) with the
    token's count c, all tokens N and distinct tokens V of the training texts;
    n_known counts the tokens with c > 0. score is the suffix tree's log10
    probability, which is base_score where no words before are known. Null texts
    count as empty: they have the end alone. Repeated rows are scored each.
    ``most_shared`` and ``most_words`` only bound how many terms and counts go to
    every task.
    """
    spark = docs.sparkSession
    texts = docs.where(training).select(F.col("text").cast("string"))
    tokens = step(count_words(texts))
    vocabulary = tokens.where(F.col("key") != END)
    all_tokens, distinct, ends = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("key") == END, F.col("n"))), F.lit(0))).first()
    below = math.log10(all_tokens + 0.5 * (distinct + 1))
    tree = learn_tree(texts, tokens, 10**below, growth)
    shared, frequent = F.col("n") >= shared_from(tree, most_shared), F.col("n") >= shared_from(vocabulary, most_words)
    rare_terms, rare_words = tree.where(~shared).select("key", "term"), vocabulary.where(~frequent)
    any_rare = bool(rare_terms.limit(1).count())
    tree_table = spark.sparkContext.broadcast(key_table(tree, 2 * TABLE_BITS))
    terms = spark.sparkContext.broadcast(Shared(*gathered(tree.where(shared), "term", np.float64)))
    counts = spark.sparkContext.broadcast(Shared(*gathered(vocabulary.where(frequent), "n", np.int64)))

    def score(batch: pa.RecordBatch) -> dict:
        texts = split(batch)
        found = runs(texts, growth.reach)
        text, key = found[0].text, found[0].key
        word = (key != BEGINNING) & (key != END)
        known, n, text, key = counts.value(text[word], key[word])
        having, term, others, other_keys = terms.value(*possible(found, tree_table.value))
        return {
            "row": batch.column("row"),
            "doc_id": batch.column("doc_id"),
            "n_tokens": [len(words) + 1 for words in texts],
            "n_known": np.bincount(known, minlength=len(texts)) + (ends > 0),
            "logs": np.bincount(known, np.log10(n + 0.5), len(texts)) + math.log10(ends + 0.5),
            "context": np.bincount(having, term, len(texts)),
            "words": by_text(text, key, len(texts)),
            "runs": by_text(others, other_keys, len(texts)) if any_rare else [None] * len(texts),
        }

    schema = "row long, doc_id long, n_tokens long, n_known long, logs double, context double, words array<long>, runs array<long>"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"))
    scored = step(map_batches(numbered, score, schema))
    found = scored.select("row", F.explode("words").alias("key")).join(rare_words, "key", "left")
    sums = step(found.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs")))
    result = scored.drop("words", "runs").join(sums, "row", "left")
    if any_rare:
        found = scored.select("row", F.explode("runs").alias("key")).join(rare_terms, "key")
        result = result.join(step(found.groupBy("row").agg(F.sum("term").alias("rare_terms"))), "row", "left")
        result = result.withColumn("context", F.col("context") + F.coalesce("rare_terms", F.lit(0.0)))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * below
    return result.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("context")).alias("score"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that the model doesn't learn from: crc32 of the id's text modulo 5 is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table, learnt from the four fifths that aren't held out."""
    scored = score_texts(read(spark, tables_dir, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
