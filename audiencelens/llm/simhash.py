"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked.

A fingerprint has one bit per bit of a 64-bit shingle hash: 1 when more than
half of the document's shingle hashes have it.  Fingerprints within
``max_bits`` differing bits are found by hashing into balls that meet in the
middle, so no two fingerprints are compared unless they share a variant:

* of the differing bits, at least one lies in some block of the fingerprint.
  Leaving that block out brings an odd distance down to an even one, at most
  ``max_bits - 1``, and its half is the ball's radius;
* every fingerprint emits, for each block left out, all variants within that
  radius, and two fingerprints in reach of each other share at least one;
* fingerprints that share a variant are verified by counting differing bits.

Copies are folded into one fingerprint first, so a group of copies costs as
much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.components import connected_components, saved

BITS = 64
SHINGLE_HASH_SEED = 42
# Shingle hashes are turned into bit counts this many at a time, which bounds memory for long texts.
COUNT_CHUNK = 1 << 16


def fingerprint_of(text: str | None, words_per_shingle: int) -> int:
    """SimHash of one text as an unsigned 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Shingles count as often as they occur; a text with fewer
    words than a shingle takes has one shingle of all its words, a text
    without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), COUNT_CHUNK):
        spans = zip(starts[at : at + COUNT_CHUNK].tolist(), ends[at : at + COUNT_CHUNK].tolist())
        hashes = b"".join([digest(joined[a:b], SHINGLE_HASH_SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def with_fingerprints(df: DataFrame, text: str = "text", words_per_shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """``df`` with the SimHash of ``text`` in column ``name``, as a signed 64-bit number.

    A null text has the fingerprint of an empty one, zero.
    """

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            unsigned = np.fromiter((fingerprint_of(t.as_py(), words_per_shingle) for t in texts), np.uint64, len(texts))
            yield pa.array(unsigned.view(np.int64))

    return df.withColumn(name, fingerprints(F.col(text)))


def ball(max_bits: int) -> list[tuple[int, int]]:
    """``(kept bits, flipped bits)`` masks of every variant that a fingerprint emits for ``max_bits``.

    For an even distance the whole fingerprint is kept.  An odd distance leaves
    out one of ``max_bits`` blocks at a time, or one of two for a distance of one.
    """
    full = (1 << BITS) - 1
    blocks = [0]
    if max_bits % 2:
        edges = np.linspace(0, BITS, max(max_bits, 2) + 1).astype(int).tolist()
        blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    out = []
    for block in blocks:
        bits = [1 << i for i in range(BITS) if not block >> i & 1]
        for radius in range(max_bits // 2 + 1):
            out += [(full & ~block, sum(flips)) for flips in combinations(bits, radius)]
    return out


def fingerprint_links(fingerprints: DataFrame, name: str = "fingerprint", max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits, each once."""
    signed = np.array(ball(max_bits), np.uint64).view(np.int64).tolist()
    masks = F.expr("array(" + ",".join(f"named_struct('kept', {k}L, 'flipped', {f}L)" for k, f in signed) + ")")
    variants = fingerprints.where(F.col(name).isNotNull()).select(F.col(name).alias("a")).distinct()
    variants = variants.select("a", F.inline(masks)).select(
        "a", F.col("a").bitwiseAND(F.col("kept")).bitwiseXOR(F.col("flipped")).alias("variant")
    )
    others = variants.select(F.col("a").alias("b"), "variant")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Variants are many times as large as Spark estimates, so neither side may be broadcast.
    return variants.join(others.hint("merge"), "variant").where(close).select("a", "b").distinct()


def near_duplicates(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row ``id, fingerprint, component_id`` per row of ``df``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``max_bits`` bits apart, the row's own included; the
    rows with ``id = component_id`` are one document of each group.  Null and
    empty texts have fingerprint zero and are linked like any other.  Rows that
    repeat an id are each returned.  A row without an id takes its group's
    component, which is null when no row of the group has an id.
    """
    found = _judged(df, id, text, words_per_shingle, max_bits)
    return found.select(F.col("id").alias(id), "fingerprint", "component_id")


def _judged(df: DataFrame, id: str, text: str, words_per_shingle: int, max_bits: int) -> DataFrame:
    rows = df.select(F.col(id).alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    prints = saved(with_fingerprints(rows, words_per_shingle=words_per_shingle).drop("text"))
    return prints.join(fingerprint_groups(prints, max_bits), "fingerprint")


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, smallest, component_id``: the smallest id that has it, and that of all it is linked to."""
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    groups = connected_components(fingerprint_links(smallest, max_bits=max_bits))
    groups = smallest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return groups.join(lowest, "component").select("fingerprint", "smallest", "component_id")


def without_near_duplicates(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """The rows of ``df`` that are alone or have the smallest id of their group, with the same columns.

    Rows of a group that repeat its smallest id all stay.  Rows without an id
    stay when no row of their group has one.
    """
    found = _judged(df, id, text, words_per_shingle, max_bits)
    kept = found.where(F.col("id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("id").alias("kept_id"), F.col("body").alias("kept_body"))
    rows = df.select(F.col(id).alias("id"), F.xxhash64(text).alias("body"), F.struct("*").alias("row"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("body") == F.col("kept_body"))
    return rows.join(kept, same, "left_semi").select("row.*")
