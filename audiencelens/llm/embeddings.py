"""Near-duplicate vectors by cosine, found through random-hyperplane signatures.

A hyperplane puts two vectors on the same side with a probability that depends
only on their angle.  The signs for a few hyperplanes form a bucket number, and
vectors are compared only within a bucket; several tables of buckets make it
near certain that a linked pair meets in one.  The bits per table follow the
number of vectors, so buckets keep their size as the input grows, and the
number of tables follows from the recall asked for.

What is shuffled for every table is small: a row number, the bucket and a code
of 128 more signs.  Linked vectors differ in few of these signs, so a row whose
code is unlike all others of its bucket leaves the table.  Only the rows that
stay are joined with their vectors and compared exactly.

Small buckets are then compared several at a time, and large ones as all pairs
of blocks of bounded size, each block pair its own task.  A pair counts only in the
first table where it meets, so link counts add up without a list of all pairs.
Equal vectors are folded into one beforehand.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.components import connected_components, saved

BUCKET_ROWS = 256
BLOCK_ROWS = 2048
STRIP_ROWS = 256
MAX_TABLE_BITS = 48
CODE_BITS = 128


def table_plan(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables that find a pair at ``min_cosine`` with probability ``recall``."""
    bits = min(MAX_TABLE_BITS, max(0, round(math.log2(max(vectors, 1) / BUCKET_ROWS))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, 1 if meet == 1 else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def most_differing_signs(min_cosine: float, miss: float) -> int:
    """In how many signs of their codes two vectors at ``min_cosine`` differ at most, but for a chance of ``miss``."""
    p = math.acos(min_cosine) / math.pi
    below = 0.0
    for n in range(CODE_BITS):
        below += math.comb(CODE_BITS, n) * p**n * (1 - p) ** (CODE_BITS - n)
        if 1 - below <= miss:
            return n
    return CODE_BITS


def sides(vectors: np.ndarray, planes: int, seed: int) -> np.ndarray:
    """Whether each vector lies above each of ``planes`` random hyperplanes.

    Works on whole numbers that float64 adds without rounding, so a vector gets
    the same sides on every machine and beside any other vectors.
    """
    normals = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], planes))
    whole = np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * 2**15)
    return whole @ np.rint(normals * 2**10) > 0


def bucket_numbers(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """One bucket number per vector and table."""
    return sides(vectors, tables * bits, seed).reshape(len(vectors), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def sign_codes(vectors: np.ndarray, seed: int) -> np.ndarray:
    """``CODE_BITS`` signs per vector, as 64-bit integers."""
    return np.packbits(sides(vectors, CODE_BITS, seed + 1), axis=1).view(np.int64)


def links_in_block(rows: pd.DataFrame, min_cosine: float, bits: int, tables: int, seed: int) -> pd.DataFrame:
    """``node, links, root`` of the linked vectors of one pair of blocks, or of several small buckets.

    ``links`` counts the copies linked to a vector that no earlier table has
    counted; ``root`` is one vector for all that are connected here.
    """
    vectors = np.array(rows["vector"].tolist(), dtype=np.float64)
    units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    copies, block = rows["copies"].to_numpy(), rows["block"].to_numpy()
    same_block = rows["first"].iloc[0] == rows["second"].iloc[0]
    place = rows["place"].to_numpy()
    table = place % tables
    buckets, numbered = np.zeros((len(rows), table.max()), np.int64), np.zeros(len(rows), bool)
    links, root = np.zeros(len(rows)), np.arange(len(rows))
    found = []
    for at in range(0, len(rows), STRIP_ROWS):
        a, b = np.nonzero(units[at : at + STRIP_ROWS] @ units.T >= min_cosine)
        a += at
        pair = (a < b) & (place[a] == place[b]) & (same_block | (block[a] != block[b]))
        a, b = a[pair], b[pair]
        if buckets.shape[1] and len(a):
            linked = np.zeros(len(rows), bool)
            linked[a] = linked[b] = True
            missing = linked & ~numbered
            if missing.any():
                buckets[missing] = bucket_numbers(vectors[missing], bits, tables, seed)[:, : buckets.shape[1]]
                numbered |= missing
            for earlier in range(buckets.shape[1]):
                new = (table[a] <= earlier) | (buckets[a, earlier] != buckets[b, earlier])
                a, b = a[new], b[new]
        links += np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        found.append((a.astype(np.int32), b.astype(np.int32)))
    a, b = (np.concatenate(x) for x in zip(*found))
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node, "links": links.astype(np.int64), "root": node[root]})[links > 0]


def near_duplicate_vectors(
    df: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = 0.95,
    recall: float = 0.9999,
    seed: int = 0,
) -> DataFrame:
    """One row ``id, n_links, component_id, kept`` per row of ``df``.

    Vectors are linked when their cosine, in double precision, is at least
    ``min_cosine``; a pair just at it is found with probability ``recall``,
    closer ones with more.  ``n_links`` counts the rows linked directly,
    ``component_id`` is the smallest id reachable over links, the row's own
    included, and ``kept`` marks the rows that carry it.  Vectors that are null,
    empty or zero, or hold a null, infinite or NaN component, link with nothing,
    and neither do vectors of different lengths.  Rows may share an id; each
    still has its own links.  Rows without an id link like others but are never
    kept, and a group of only such rows has a null ``component_id``.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    key = F.when(usable, F.struct(F.xxhash64(vector).alias("x"), F.xxhash64(F.lit(1), vector).alias("y")))
    rows = df.select(F.col(id).alias("id"), key.alias("key"), F.col(vector).alias("vector"))
    distinct = saved(
        rows.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    # Saved partitions keep their rows in order, so these numbers are the same whenever they are computed.
    distinct = distinct.withColumn("node", F.monotonically_increasing_id())
    bits, tables = table_plan(distinct.count(), min_cosine, recall)

    @F.pandas_udf("struct<places:array<long>,x:long,y:long>")
    def signs_of(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"places": pd.Series([None] * len(vectors), dtype=object), "x": 0, "y": 0})
        for _, same in vectors.groupby(vectors.map(len)):
            values = np.array(same.tolist(), dtype=np.float64)
            places = bucket_numbers(values, bits, tables, seed) * tables + np.arange(tables)
            out.loc[same.index, "places"] = pd.Series(list(places), index=same.index, dtype=object)
            out.loc[same.index, ["x", "y"]] = sign_codes(values, seed)
        return out

    signs = distinct.select("node", F.size("vector").alias("length"), signs_of("vector").alias("signs"))
    signs = signs.select("node", "length", F.explode("signs.places").alias("place"), "signs.x", "signs.y")
    a, b = signs.alias("a"), signs.alias("b")
    differing = F.expr("bit_count(a.x ^ b.x) + bit_count(a.y ^ b.y)")
    alike = differing <= most_differing_signs(min_cosine, (1 - recall) / 10)
    met = (F.col("a.place") == F.col("b.place")) & (F.col("a.length") == F.col("b.length"))
    placed = saved(a.join(b, met & (F.col("a.node") != F.col("b.node")) & alike, "left_semi").select("node", "length", "place"))

    bucket = ["length", "place"]
    large = placed.groupBy(*bucket).count().where(F.col("count") > BLOCK_ROWS)
    large = large.select(*bucket, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    pools = placed.count() // BUCKET_ROWS + 1
    pool = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("place"), F.lit(pools))).otherwise(-1 - F.col("place"))
    placed = placed.join(large, bucket, "left").withColumns({"pool": pool, "blocks": F.coalesce("blocks", F.lit(1))})
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.join(distinct.select("node", "copies", "vector"), "node")
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    found = saved(
        placed.groupBy("length", "pool", "first", "second").applyInPandas(
            lambda block: links_in_block(block, min_cosine, bits, tables, seed), "node long, links long, root long"
        )
    )
    groups = connected_components(found, "node", "root").join(distinct.select("node", "least"), "node")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "component").select("node", "component_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select("key", "node", "least", "copies").join(links, "node", "left").join(groups, "node", "left")
    n_links = F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))
    component = F.coalesce("component_id", "least", "id")
    return rows.select("id", "key").join(known, "key", "left").select(
        F.col("id").alias(id),
        n_links.alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
