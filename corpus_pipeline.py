"""A training corpus from raw documents, in stages.

``STAGES`` lists ``(name, function)``; each function takes ``(spark, docs,
sf_dir)``, where ``docs`` is what the stage before kept, and returns a
DataFrame.  All but the last return the columns of ``documents``.  Each stage's
result is written before the next one reads it, so a lost executor costs one
stage's work at most.

Null texts count as empty.  Rows that repeat an id are judged one by one, an
empty table gives an empty result, and further columns are passed on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.llm import exact, mixing, pieces, quality, simhash
from audiencelens.sources.tables import read_table
from audiencelens.sources.workspace import new_run_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good text more likely than not."""
    return quality.keep_good(docs, quality.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return exact.without_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs, words_per_shingle=3, max_bits=3)


def repeat_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: each up to three times, some not at all."""
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(5, 2, 1), max_epochs=3)
    return mixing.repeated(mixed).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids, ready for training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs, model).select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_pieces"))


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", repeat_to_weights),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; their results go to a new folder under ``spark.checkpoint.dir``."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
