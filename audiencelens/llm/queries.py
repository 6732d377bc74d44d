"""The operators applied to a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.llm import (
    alignment,
    codes,
    embeddings,
    exact,
    language,
    licenses,
    lines,
    mixing,
    packing,
    pieces,
    quality,
    simhash,
    tokens,
    urls,
)
from audiencelens.llm.components import saved
from audiencelens.operators.sizing import broadcast_if_small
from audiencelens.sources.tables import read_table


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with sources weighing 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "repetitions")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = simhash.near_duplicates(docs, words_per_shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's line counts and the digest of its text without the lines that others share."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    kept = lines.drop_shared_lines(docs, min_chars=20, min_documents=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of identical texts and whether it is the one that stays, the latest."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return exact.exact_duplicates(docs, keep="largest")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates and its group of them."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return embeddings.near_duplicate_vectors(vectors, min_cosine=0.95)


URL_RULES = [
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page may be used, by URL rules and by the page's other addresses."""
    return urls.judge_pages(read_table(spark, tables_dir, "pages", "page_id", "url", "html"), URL_RULES)


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives back its text.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    docs = pieces.encode(docs, model, exact="exact")
    return docs.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "exact")


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, and whether it stays."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    scored = quality.score_quality(docs, quality.train(docs))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language; one document in four teaches nothing, to judge the rest by."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify_language(docs.drop("lang"), model).drop("text")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in each document, and the families that a comparison confirms."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = licenses.find_licenses(docs, licenses.train(docs)).drop("text")
    confirmed = F.transform(F.filter("licenses", lambda n: n["confirmed"]), lambda n: n["family"])
    return found.withColumn("families", F.array_sort(F.array_distinct(confirmed)))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = tokens.encode_words(read_table(spark, tables_dir, "documents", "doc_id", "text"), tokenizer, end=1, packed=True)
    pieces = packing.cut(docs.drop("text"), capacity=2048)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("total_length").alias("doc_tokens"))
    return packing.pack(pieces, capacity=2048)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as a code of four bytes, its error, and the error of all embeddings with its label."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label")
    books = codes.train(vectors, parts=4, entries=256, rounds=4, scale=1024)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    coded = saved(codes.encode(vectors, books).drop("embedding").where(F.col("code").isNotNull()))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda n: F.lower(F.lpad(F.hex(n), 2, "0")))
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def groups_text(found: alignment.Alignment) -> str:
    """The groups of an alignment as ``a1,a2|b1;a3|b2,b3``."""
    sides = []
    for ids, ends in ((found.ids_a, found.ends_a), (found.ids_b, found.ends_b)):
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pc.cast(pa.array(ids), pa.string()))
        sides.append(pc.binary_join(lists, ","))
    groups = pc.binary_join_element_wise(*sides, "|")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(groups)], pa.int32()), groups), ";")[0].as_py()


def groups_sha256(found: alignment.Alignment) -> str:
    """Digest of the groups; an empty text if there are none."""
    return hashlib.sha256(groups_text(found).encode()).hexdigest() if len(found.ends_a) else ""


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual its links are.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return alignment.count_links(docs, *files, columns={"groups_sha256": ("string", groups_sha256)})[0]
