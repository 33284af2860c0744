"""Prepares the ``documents`` table for training a language model.

Each stage takes (spark, docs, tables_dir) and returns the rows that it keeps.
A stage's result is written as a Parquet table and read again as the next one's
input, so a run can go on after the last stage that ended. All stages but the
last return the columns of their input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import contamination, pieces, repeats, simhash, toxicity
from assayer.llm.frames import document_key, read, written


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose doc_id isn't in ``dropped``; rows without an id are never dropped by it."""
    same_id = F.col("docs.doc_id") == F.col("dropped.doc_id")
    return docs.alias("docs").join(dropped.select("doc_id").alias("dropped"), same_id, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the lexicon, learnt from labels that aren't held out, calls toxic."""
    labels = read(spark, tables_dir, "labels").where(~toxicity.held_out())
    scored = toxicity.toxicity(docs, toxicity.learn_lexicon(docs, labels))
    return without(docs, scored.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of repeated rows."""
    found = simhash.near_duplicates(docs)
    left = without(docs, found.where("doc_id <> component_id"))
    return left.select(F.struct("*").alias("row"), *document_key()).dropDuplicates(["doc_id", "text_key"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents of which nothing is left go.

    A character that loses some of its bytes goes as a whole. n_chars becomes the
    new text's length.
    """
    left = repeats.without_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")), carried="row", as_text=True)
    left = left.where("n_removed = 0 or kept <> ''")
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))}
    changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))
    return left.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark."""
    found = contamination.contaminated(docs, read(spark, tables_dir, "benchmark"))
    return without(docs, found.where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids of every document that is left: doc_id, ids, and the end of each id's span in the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(docs, model).select("doc_id", "ids", "ends")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
