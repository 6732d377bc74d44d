"""Remove lines that many documents share, such as headers, menus and notices.

Every line's normalised text is hashed, the documents that hold each hash are
counted, and a line found in too many documents goes from all but one of them.
Only hashes and positions are shuffled to find the lines to drop; documents are
put together again from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``id, body, position, key`` for each line of ``docs`` (``id, body, text``) of at least ``min_chars``.

    ``key`` is a 128-bit hash of the line, lower-cased and without white space at its ends.
    """
    lines = docs.select("id", "body", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("position", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.char_length("line") >= min_chars)
    return lines.select("id", "body", "position", F.struct(F.xxhash64("line").alias("x"), F.xxhash64(F.lit(1), "line").alias("y")).alias("key"))


def drop_shared_lines(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    min_chars: int = 20,
    min_documents: int = 3,
) -> DataFrame:
    """One row ``id, text, n_lines, n_dropped`` per row of ``df``, with shared lines taken out of ``text``.

    A line is shared when at least ``min_documents`` different ids hold it.  It
    stays, as often as it occurs, in the document with the largest id and goes
    from all others.  Lines under ``min_chars`` characters always stay.
    ``n_lines`` counts the lines before dropping; a null or empty text is one
    empty line.  Rows that repeat an id count as one document, and each is
    returned.  Rows without an id lose shared lines but make none shared.
    """
    docs = df.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.select("id", F.xxhash64("text").alias("body"), "text")
    keys = line_keys(docs, min_chars)
    holders = keys.select("key", "id").distinct().groupBy("key").agg(F.count("id").alias("documents"), F.max("id").alias("last"))
    shared = holders.where(F.col("documents") >= min_documents).select("key", "last")
    dropped = (
        keys.join(shared, "key")
        .where(~F.col("id").eqNullSafe(F.col("last")))
        .groupBy(F.col("id").alias("drop_id"), F.col("body").alias("drop_body"))
        .agg(F.collect_set("position").alias("dropped"))
    )
    same = F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("body") == F.col("drop_body"))
    docs = docs.join(dropped, same, "left").select("id", F.split("text", "\n").alias("lines"), "dropped")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(stay, lambda p: F.get("lines", p)))
    return docs.select(
        F.col("id").alias(id),
        F.array_join(kept, "\n").alias(text),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
