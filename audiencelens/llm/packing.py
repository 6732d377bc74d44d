"""Pack documents of token ids into sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full ones and a rest.  How the
pieces share sequences is decided on the histogram of their lengths alone
(shortest-pack-first): from the longest length to the shortest, pieces go to
the emptiest sequences that still have room, and new ones are opened only when
there is none.  Sequences filled alike are kept as one pattern with a count, so
the work on Spark's driver depends on the sequence length, not on the number of
documents.

Pieces of one length are interchangeable.  Each gets a rank among them, and a
table of rank ranges tells which sequence it goes to and at which place.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from audiencelens.llm.components import saved

# Pieces of one length are numbered in this many independent parts.
SLOTS = 1024
PLACED = ("sequence_id", "offset")


@dataclass(frozen=True)
class Placement:
    """``count`` pieces of ``length``, from ``rank`` on, that lie at ``offset`` of the sequences from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def pack_histogram(pieces: Mapping[int, int], capacity: int) -> list[Placement]:
    """Places for all pieces, given how many there are of each length; ordered by length and rank.

    Every sequence is filled from 0 on without gaps, and sequence numbers have none either.
    """
    # Patterns by the room left: first sequence and number of sequences.
    patterns: dict[int, list[tuple[int, int]]] = {room: [] for room in range(capacity + 1)}
    placements, opened = [], 0
    for length in sorted((n for n, count in pieces.items() if count), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"no piece may have length {length}")
        rank, left = 0, pieces[length]
        while left:
            room = next((r for r in range(capacity, length - 1, -1) if patterns[r]), None)
            if room is None:
                needed = -(-left // (capacity // length))
                patterns[capacity].append((opened, needed))
                opened += needed
                continue
            first, sequences = patterns[room].pop()
            taken = min(sequences, left)
            if taken < sequences:
                patterns[room].append((first + taken, sequences - taken))
            patterns[room - length].append((first, taken))
            placements.append(Placement(length, rank, taken, first, capacity - room))
            rank, left = rank + taken, left - taken
    return sorted(placements, key=lambda p: (p.length, p.rank))


def cut(df: DataFrame, capacity: int, ids: str = "ids") -> DataFrame:
    """``df`` with one row per piece of at most ``capacity`` ids.

    ``ids`` is an array, or binary with four bytes per id.  It then holds the piece's own ids.  Added columns, which replace any of
    the same name: ``start`` (ids before the piece), ``length`` and
    ``total_length`` (ids of the whole row).  Null and empty lists give no row.
    """
    if isinstance(df.schema[ids].dataType, BinaryType):
        size = F.shiftright(F.octet_length(ids), 2)

        def part(start: Column) -> Column:
            return F.substring(ids, start * 4 + 1, F.lit(capacity * 4))
    else:
        size = F.size(ids)

        def part(start: Column) -> Column:
            return F.slice(ids, start + 1, capacity)

    # No filter on the size: it would be pushed below the step that makes the ids, which then runs twice.
    starts = F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(capacity)))
    pieces = F.transform(starts, lambda s: F.struct(s.alias("start"), F.least(size - s, F.lit(capacity)).alias("length"), part(s).alias("ids")))
    others = [c for c in df.columns if c not in (ids, "start", "length", "total_length")]
    rows = df.select(*others, size.cast("long").alias("total_length"), F.explode(pieces).alias("piece"))
    return rows.select(
        *others,
        F.col("piece.ids").alias(ids),
        F.col("piece.start").cast("long").alias("start"),
        F.col("piece.length").cast("long").alias("length"),
        "total_length",
    )


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each goes to and its ``offset`` there.

    Only the column ``length``, from 1 to ``capacity``, decides; all others are
    passed on, and columns named like the added ones are replaced.  Rows may
    repeat.  An empty table gives an empty result.  ``pieces`` is saved once, so
    leave out ids that are not needed later.
    """
    others = [c for c in pieces.columns if c not in PLACED]
    # Saved partitions keep their rows in order, so these numbers are the same whenever they are computed.
    rows = saved(pieces.select(F.struct(*others).alias("row"), F.col(length).cast("int").alias("size")))
    rows = rows.select("*", F.pmod(F.spark_partition_id(), F.lit(SLOTS)).alias("slot"), F.monotonically_increasing_id().alias("at"))
    counts = saved(rows.groupBy("size", "slot").agg(F.count("*").alias("pieces")))
    histogram = {r["size"]: r["pieces"] for r in counts.groupBy("size").agg(F.sum("pieces").alias("pieces")).collect()}
    placements = pack_histogram(histogram, capacity)
    table = np.array([(p.length, p.rank, p.sequence, p.offset) for p in placements], np.int64).reshape(-1, 4)

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        sizes, ranks = sizes.to_numpy(), ranks.to_numpy()
        keys = (table[:, 0] << 48) + table[:, 1]
        found = table[np.searchsorted(keys, (sizes.astype(np.int64) << 48) + ranks, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(found[:, 2] + ranks - found[:, 1]), pa.array(found[:, 3])], list(PLACED))

    # At most one row per length and slot: small at every size of the input.
    before = F.sum("pieces").over(Window.partitionBy("size").orderBy("slot")) - F.col("pieces")
    first = F.broadcast(counts.select("size", "slot", before.alias("before")))
    own = F.row_number().over(Window.partitionBy("size", "slot").orderBy("at")) - 1
    ranked = rows.withColumn("own", own).join(first, ["size", "slot"])
    placed = ranked.select("row", place("size", (F.col("own") + F.col("before")).cast("long")).alias("place"))
    return placed.select(*(F.col("row")[c].alias(c) for c in others), "place.*")
