"""SentencePiece encoding and decoding over a lattice that is read as a stream.

Reading a text left to right, each position keeps one backpointer: the last
piece of the best segmentation that ends there.  What "best" means comes from
the model.  For a unigram model it is the largest sum of scores (Viterbi).  For
a BPE model it is the segmentation that merging would give, recognised piece by
piece: two pieces may follow each other only if merging their joined text gives
the same two pieces, and exactly one path passes that test at every position.

Only positions within the longest piece's length can still be continued, so
that is all the window keeps.  Once the paths of all of them go through one
boundary, everything before it is final: its ids are committed and the window
moves on.  A text without such a boundary for long is held no further back than
its last one.

Ids equal those of the SentencePiece library, with one difference: a literal
U+2581, which the library turns into a space, is written as its three byte
pieces, so that every text is decoded to exactly what was encoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, fields
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
NEVER = float("inf")
# Encoded words that a Python worker remembers in each generation of its memory; tested pairs of pieces are twice as many.
REMEMBERED = 150_000


class Memory:
    """The results of the most recent distinct calls; half of them go when it is full."""

    def __init__(self) -> None:
        self.new: dict = {}
        self.old: dict = {}

    def get(self, key):
        found = self.new.get(key)
        if found is None and (found := self.old.get(key)) is not None:
            self.put(key, found)
        return found

    def put(self, key, value) -> None:
        if len(self.new) >= REMEMBERED:
            self.old, self.new = self.new, {}
        self.new[key] = value


@dataclass
class Pieces:
    """A SentencePiece vocabulary; small enough to be sent to every executor with the code."""

    digest: str
    texts: list[str]
    scores: list[float]
    unknown: int
    bytes_at: list[int]
    matchable: list[bool]
    unigram: bool
    prefix_space: bool
    words: Memory = field(default_factory=Memory, init=False, repr=False)
    pairs: dict[int, bool] = field(default_factory=dict, init=False, repr=False)
    steps: dict[int, list] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a ``.model`` file.  Models that rewrite characters or drop spaces are refused."""
        with open(path, "rb") as file:
            data = file.read()
        model = model_format.ModelProto()
        model.ParseFromString(data)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep every character can be decoded exactly")
        kinds = model_format.ModelProto.SentencePiece
        at = {p.piece: i for i, p in enumerate(model.pieces)}
        return cls(
            digest=hashlib.sha256(data).hexdigest(),
            texts=[p.piece for p in model.pieces],
            scores=[p.score for p in model.pieces],
            unknown=next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN),
            bytes_at=[at[f"<0x{b:02X}>"] for b in range(256)] if model.trainer_spec.byte_fallback else [],
            matchable=[p.type in (kinds.NORMAL, kinds.USER_DEFINED) for p in model.pieces],
            unigram=model.trainer_spec.model_type == model_format.TrainerSpec.UNIGRAM,
            prefix_space=rules.add_dummy_prefix,
        )

    def __reduce__(self):
        return _same_pieces, (self.digest, *(getattr(self, f.name) for f in fields(self) if f.init and f.name != "digest"))

    @cached_property
    def ids(self) -> dict[str, int]:
        return {t: i for i, t in enumerate(self.texts) if self.matchable[i]}

    @cached_property
    def costs(self) -> dict[str, float]:
        return {t: -self.scores[i] for t, i in self.ids.items()}

    @cached_property
    def matches(self) -> ahocorasick.Automaton:
        """Finds every piece in a text, by where it ends."""
        found = ahocorasick.Automaton()
        for text, i in self.ids.items():
            found.add_word(text, i)
        found.make_automaton()
        return found

    @cached_property
    def sizes(self) -> list[int]:
        return [len(t) for t in self.texts]

    @cached_property
    def unknown_cost(self) -> float:
        return max(self.costs.values(), default=0.0) + 10

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids), default=1)

    @cached_property
    def words_of(self) -> re.Pattern:
        """Splits a text where no piece can reach across: around lone line ends, and before spaces."""
        lone = "".join(c for c in "\n\r\t" if not any(c in t for t in self.ids))
        if any(SPACE in t.lstrip(SPACE) for t in self.ids):
            return re.compile(f"[{lone}]|[^{lone}]+" if lone else "(?s).+")
        return re.compile(f"[{lone}]|{SPACE}+[^{SPACE}{lone}]*|[^{SPACE}{lone}]+" if lone else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

    def merging(self, i: int) -> list[tuple[str, str, float]]:
        """How merging builds piece ``i``: its first part, its last part and the cost of the next merge, by step.

        The best-scored neighbours merge first, the leftmost of equal ones.
        Empty if merging never builds the piece.
        """
        steps = self.steps.get(i)
        if steps is None:
            parts, costs, steps = list(self.texts[i]), self.costs, []
            while len(parts) > 1:
                joined = [p + q for p, q in zip(parts, parts[1:])]
                best = min(joined, key=lambda piece: costs.get(piece, NEVER))
                if best not in costs:
                    break
                steps.append((parts[0], parts[-1], costs[best]))
                at = joined.index(best)
                parts[at : at + 2] = [best]
            steps = [*steps, (parts[0], parts[0], NEVER)] if len(parts) == 1 else []
            self.steps[i] = steps
        return steps

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves a border between these pieces; a start or an unknown character is negative.

        Both sides merge on their own, in order of cost, until a merge across the border comes first.
        """
        after = self.merging(right)
        if left < 0 or not after:
            return bool(after)
        before, costs, i, j = self.merging(left), self.costs, 0, 0
        while before:
            _, last, left_cost = before[i]
            first, _, right_cost = after[j]
            across = costs.get(last + first, NEVER)
            if across < left_cost and across <= right_cost:
                return False
            if left_cost == right_cost == NEVER:
                return True
            if left_cost <= right_cost:
                i += 1
            else:
                j += 1
        return False

    def test(self, pair: int, left: int, right: int) -> bool:
        """``may_follow``, remembered under ``pair``."""
        if len(self.pairs) >= 2 * REMEMBERED:
            self.pairs.clear()
        fits = self.pairs[pair] = self.may_follow(left, right)
        return fits

    def within_window(self, text: str) -> list[int]:
        """What ``stream`` gives for a text that fits in its window, of a BPE model: nothing is committed before the end."""
        sizes, count, pairs = self.sizes, len(self.texts), self.pairs
        last = [-1] * (len(text) + 1)
        for at, i in self.matches.iter(text):
            if last[at + 1] < 0:
                before = last[at + 1 - sizes[i]]
                pair = before * count + i if before >= 0 else ~i
                if pairs[pair] if pair in pairs else self.test(pair, before, i):
                    last[at + 1] = i
        out, end = [], len(text)
        while end:
            i = last[end]
            out.append(i if i >= 0 else ~ord(text[end - 1]))
            end -= sizes[i] if i >= 0 else 1
        out.reverse()
        return out

    def stream(self, text: str) -> Iterator[int]:
        """The ids of ``text``, a few at a time, each as soon as nothing that follows can change it.

        A character that no piece covers comes as the complement of its code point.
        """
        sizes, count, longest, pairs, unigram = self.sizes, len(self.texts), self.longest, self.pairs, self.unigram
        start = 0  # everything before is committed
        last = {0: -1}  # by position: the piece that ends there
        paid = {0: 0.0}  # by position: the cost of its path, for a unigram model
        settled = 0  # no piece that is still to come ends here or before
        for at, i in chain(self.matches.iter(text), [(len(text), -1)]):
            while settled < at:
                settled += 1
                if unigram and text[settled - 1] not in self.ids:
                    cost = paid[settled - 1] + self.unknown_cost
                    if cost < paid.get(settled, NEVER):
                        last[settled], paid[settled] = ~ord(text[settled - 1]), cost
                elif settled not in last:
                    last[settled] = ~ord(text[settled - 1])
                if settled - start >= 2 * longest and settled % longest == 0:
                    done = self._common_boundary(last, start, settled + 1 - longest)
                    if done > start:
                        yield from self._path(last, start, done)
                        last = {k: x for k, x in last.items() if k >= done}
                        paid = {k: x for k, x in paid.items() if k >= done}
                        start = done
            if i < 0:
                break
            end = at + 1
            if unigram:
                cost = paid[end - sizes[i]] - self.scores[i]
                if cost < paid.get(end, NEVER):
                    last[end], paid[end] = i, cost
            elif end not in last:
                before = last[end - sizes[i]]
                pair = before * count + i if before >= 0 else ~i
                if pairs[pair] if pair in pairs else self.test(pair, before, i):
                    last[end] = i
        yield from self._path(last, start, len(text))

    def _size(self, i: int) -> int:
        return self.sizes[i] if i >= 0 else 1

    def _common_boundary(self, last: dict[int, int], start: int, open_from: int) -> int:
        """The latest boundary on the paths of all positions from ``open_from`` on, which are the ones to go on from."""
        alive = {i for i in last if i >= open_from}
        while len(alive) > 1:
            furthest = max(alive)
            alive.remove(furthest)
            alive.add(max(start, furthest - self._size(last[furthest])))
        return alive.pop()

    def _path(self, last: dict[int, int], start: int, end: int) -> list[int]:
        out = []
        while end > start:
            out.append(last[end])
            end -= self._size(out[-1])
        return out[::-1]

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            packed = self.packed
            parts = self.stream(word) if self.unigram or len(word) > 2 * self.longest else self.within_window(word)
            found = b"".join([packed[i] if i >= 0 else self._packed_bytes(chr(~i)) for i in parts])
            if len(word) <= 4 * self.longest:
                self.words.put(word, found)
        return found

    @cached_property
    def packed(self) -> list[bytes]:
        return [np.int32(i).tobytes() for i in range(len(self.texts))]

    def _packed_bytes(self, text: str) -> bytes:
        ids = [self.bytes_at[b] for b in text.encode("utf-8", "replace")] if self.bytes_at else [self.unknown]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        out = []
        for k, part in enumerate(text.split(SPACE) if text else []):
            if k:
                out.append(self._packed_bytes(SPACE))
            part = part.replace(" ", SPACE)
            if not k and self.prefix_space:
                part = SPACE + part
            words = self.words_of.findall(part)
            found = list(map(self.words.new.get, words))
            if None in found:
                found = [self._word(w) if f is None else f for w, f in zip(words, found)]
            out += found
        return np.frombuffer(b"".join(out), np.int32)

    @cached_property
    def raw(self) -> list[bytes]:
        raw = [t.replace(SPACE, " ").encode() if ok else b"" for t, ok in zip(self.texts, self.matchable)]
        for b, i in enumerate(self.bytes_at):
            raw[i] = bytes([b])
        raw[self.unknown] = " ⁇ ".encode()
        return raw

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        ids = ids.tolist()
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix_space and text.startswith(" ") else text


# The last vocabulary that this Python process was sent, with what it remembers from earlier tasks.
_latest: list[Pieces] = []


def _same_pieces(digest: str, *rest) -> Pieces:
    if not _latest or _latest[0].digest != digest:
        _latest[:] = [Pieces(digest, *rest)]
    return _latest[0]


def encode(df: DataFrame, model: str, text: str = "text", ids: str = "ids", exact: str | None = None) -> DataFrame:
    """``df`` with the piece ids of ``text`` in the array column ``ids``.

    ``model`` is the path of a SentencePiece ``.model`` file that Spark's driver
    can read.  Whole texts are encoded.  A null text has null ids, an empty one
    has none.  If ``exact`` names a column, it tells whether decoding the ids
    gives back the text.  Columns of these names are replaced.
    """
    pieces = Pieces.load(model)
    check = exact is not None

    @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, same = [], []
            for t in texts:
                t = t.as_py() or ""
                found.append(pieces.encode(t))
                same.append(pieces.decode(found[-1]) == t if check else None)
            ends = pa.array(np.cumsum([0, *map(len, found)], dtype=np.int32))
            joined = pa.array(np.concatenate([*found, np.zeros(0, np.int32)]))
            columns = [pa.ListArray.from_arrays(ends, joined, mask=texts.is_null()), pa.array(same, pa.bool_())]
            yield pa.StructArray.from_arrays(columns, ["ids", "exact"])

    added = {ids: "ids"} | ({exact: "exact"} if check else {})
    rows = df.select(F.struct(*(c for c in df.columns if c not in added)).alias("row"), encoded(F.col(text)).alias("found"))
    return rows.select("row.*", *(F.col(f"found.{part}").alias(name) for name, part in added.items()))


def decode(df: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``df`` with the text that the array column ``ids`` stands for in ``text``, replacing any of that name.

    Null ids give a null text.  Bytes that are no valid UTF-8 come out as U+FFFD.
    """
    pieces = Pieces.load(model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            ids, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
            found = (pieces.decode(ids[a:b]) if ok else None for a, b, ok in zip(ends, ends[1:], rows.is_valid().to_pylist()))
            yield pa.array(found, pa.string(), size=len(rows))

    return df.withColumn(text, decoded(F.col(ids)))


def library(model: str) -> sentencepiece.SentencePieceProcessor:
    """The same model in the SentencePiece library, to compare with."""
    return sentencepiece.SentencePieceProcessor(model_file=model)
