"""Align the tokens that two tokenizers make of the same texts, and count which tokens go together.

Tokens are laid over the bytes of the text.  Where tokens of both tokenizers end
at the same byte, the text is cut; the tokens between two cuts form a group that
says the same in both vocabularies.  Every token of a group is linked with every
one of the other tokenizer's.  How many documents link two ids tells how well
they match, for instance to carry embeddings or probabilities over from one model
to another.

The first tokenizer is a byte-level BPE, the second a SentencePiece model.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from audiencelens.llm.components import saved
from audiencelens.operators.sizing import broadcast_if_small
from audiencelens.sources.workspace import new_run_folder

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Groups with more links than this are linked by distinct ids, so that repeats take no memory.
MANY_LINKS = 4096


@dataclass(frozen=True)
class Alignment:
    """Ids of one text by both tokenizers; group ``i`` ends before ``ends_a[i]`` and ``ends_b[i]``.

    All are empty for a text without tokens.
    """

    ids_a: np.ndarray
    ids_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each group."""
        return np.diff(self.ends_a, prepend=0), np.diff(self.ends_b, prepend=0)

    @property
    def n_links(self) -> int:
        n_a, n_b = self.sizes
        return int(n_a @ n_b)

    def links(self, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked pairs, each as ``a * base + b``, and how many links each has."""
        (n_a, n_b), links = self.sizes, self.sizes[0] * self.sizes[1]
        single = self.ends_a[links == 1] - 1, self.ends_b[links == 1] - 1
        pairs, times = [self.ids_a[single[0]] * base + self.ids_b[single[1]]], [np.ones(len(single[0]), np.int64)]
        few = np.flatnonzero((links > 1) & (links <= MANY_LINKS))
        group = np.repeat(few, links[few])
        place = np.arange(len(group)) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
        a = self.ends_a[group] - 1 - place // n_b[group]
        b = self.ends_b[group] - 1 - place % n_b[group]
        pairs.append(self.ids_a[a] * base + self.ids_b[b])
        times.append(np.ones(len(group), np.int64))
        for g in np.flatnonzero(links > MANY_LINKS):
            a, of_a = np.unique(self.ids_a[self.ends_a[g] - n_a[g] : self.ends_a[g]], return_counts=True)
            b, of_b = np.unique(self.ids_b[self.ends_b[g] - n_b[g] : self.ends_b[g]], return_counts=True)
            pairs.append((a[:, None] * base + b).ravel())
            times.append((of_a[:, None] * of_b).ravel())
        found, at = np.unique(np.concatenate(pairs), return_inverse=True)
        return found, np.bincount(at, np.concatenate(times), len(found)).astype(np.int64)


def _none() -> Alignment:
    return Alignment(*(np.zeros(0, np.int64) for _ in range(4)))


def printed_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers, made from the contents of their files."""

    def __init__(self, byte_level: str, piece_model: bytes) -> None:
        model = json.loads(byte_level)
        special = {t["content"] for t in model["added_tokens"]}
        byte_of = printed_bytes()
        tokens = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.lengths_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.lengths_a[list(tokens.values())] = list(map(len, tokens))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = range(self.b.vocab_size())
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]
        self.lengths_b = np.array(list(map(len, self.bytes_b)), np.int64)

    def align(self, text: str | None) -> Alignment:
        """The alignment of a space followed by ``text``; none where a tokenizer changes the text."""
        if not text:
            return _none()
        whole = " " + text
        a, b = self.a.encode_ordinary(whole), self.b.encode(text)
        whole = whole.encode()
        if self.a.decode_bytes(a) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return _none()
        ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
        # No token is empty, so the ends of each side rise.
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        return Alignment(ids_a, ids_b, last_a + 1, last_b + 1)


# The last pair of tokenizers that this Python process was sent.
_latest: dict[bytes, Aligner] = {}


def _same_aligner(digest: bytes, byte_level: str, piece_model: bytes) -> Aligner:
    if digest not in _latest:
        _latest.clear()
        _latest[digest] = Aligner(byte_level, piece_model)
    return _latest[digest]


def _column(values: list, kind: pa.DataType) -> pa.Array:
    if pa.types.is_struct(kind):
        return pa.StructArray.from_arrays([_column(list(x), kind.field(i).type) for i, x in enumerate(zip(*values))], fields=list(kind))
    if pa.types.is_list(kind):
        ends = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*values, np.zeros(0, np.int64)]), kind.value_type))
    return pa.array(values, kind)


def align(
    df: DataFrame, byte_level: str, piece_model: str, columns: Mapping[str, tuple[str, Callable[[Alignment], object]]], text: str = "text"
) -> DataFrame:
    """``df`` with ``columns`` taken from the alignment of each whole ``text``.

    ``byte_level`` is the path of a byte-level BPE's JSON file whose ids are in
    the order of its merges, ``piece_model`` that of a SentencePiece model; both
    are read by Spark's driver.  Each column has a name, a type in SQL and a
    function of the ``Alignment``, for instance
    ``{"ids_a": ("array<int>", lambda x: x.ids_a)}``.  Null and empty texts, and
    those that a tokenizer doesn't keep as they are, have no tokens.  Names of
    special tokens are ordinary text.  Columns of the same names are replaced.
    """
    with open(byte_level, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model, "rb") as file:
        pieces = file.read()
    digest = hashlib.sha256(definition.encode() + pieces).digest()
    types = {name: T._parse_datatype_string(kind) for name, (kind, _) in columns.items()}
    functions = [function for _, function in columns.values()]

    @F.arrow_udf(T.StructType([T.StructField(name, kind) for name, kind in types.items()]))
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _same_aligner(digest, definition, pieces)
        whole = pa.struct([(name, to_arrow_type(kind)) for name, kind in types.items()])
        for texts in batches:
            rows = []
            for t in texts:
                found = aligner.align(t.as_py())
                rows.append([function(found) for function in functions])
            yield _column(rows, whole)

    others = [c for c in df.columns if c not in types]
    rows = df.select(F.struct(*others).alias("row"), aligned(F.col(text)).alias("found"))
    return rows.select(*(F.col("row")[c].alias(c) for c in others), *(F.col("found")[c].alias(c) for c in types))


COUNTED = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def count_links(
    df: DataFrame,
    byte_level: str,
    piece_model: str,
    columns: Mapping[str, tuple[str, Callable[[Alignment], object]]] | None = None,
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Each row's links, weighed by all rows, and the table of linked ids behind it.

    The first result is ``df`` without ``text``, with ``columns`` as in
    ``align`` and with ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``,
    the links to one of the ids most often linked to their first id; and
    ``count_sum``, the sum over links of the rows that have the same link.  The
    second has ``a``, ``b``, ``documents`` and ``best``, the most documents that
    any ``b`` shares with that ``a``.  Texts are read once; the links are kept in
    the shared work folder.
    """
    base = sentencepiece.SentencePieceProcessor(model_file=piece_model).vocab_size()
    wanted = {
        "n_a": ("long", lambda x: len(x.ids_a)),
        "n_b": ("long", lambda x: len(x.ids_b)),
        "n_groups": ("long", lambda x: len(x.ends_a)),
        "n_links": ("long", lambda x: x.n_links),
        **(columns or {}),
        "links": ("struct<pairs:array<long>,times:array<int>>", lambda x: x.links(base)),
    }
    spark, folder = df.sparkSession, new_run_folder(df.sparkSession, "alignment")
    others = [c for c in df.columns if c not in (text, *COUNTED, *(columns or {}))]
    aligned = align(df.select(F.struct(*others).alias("row"), F.col(text).alias("text")), byte_level, piece_model, wanted)
    aligned.select("*", F.monotonically_increasing_id().alias("at")).drop("text").write.parquet(folder)
    rows = spark.read.parquet(folder)
    links = rows.select("at", F.inline(F.arrays_zip("links.pairs", "links.times"))).toDF("at", "pair", "times")
    counts = links.groupBy("pair").agg(F.count("*").alias("documents"))
    a = F.expr(f"pair div {base}")
    counts = saved(counts.withColumn("best", F.max("documents").over(Window.partitionBy(a))))
    weighed = links.join(broadcast_if_small(counts), "pair").groupBy("at").agg(
        F.sum(F.when(F.col("documents") == F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    found = rows.drop("links").join(weighed, "at", "left").select(
        *(F.col("row")[c].alias(c) for c in others),
        *(c for c in wanted if c != "links"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
    )
    return found, counts.select(a.alias("a"), (F.col("pair") % base).alias("b"), "documents", "best")
