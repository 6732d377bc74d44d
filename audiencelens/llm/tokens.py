"""Token ids by the vocabularies of the ``tokenizers`` library, for tokenizers that drop white space.

Most texts take a short cut.  The end of each word is marked, for a whole text at
once by the kinds of its characters; the words are then encoded as bytes, with
the mark as one more byte, by a faster library.  That gives the same ids where
the tokenizer lowers case, splits by ``WORDS`` and merges bytes in the order of
its ids, and where a text holds only characters that all Unicode versions treat
alike.

All other texts go through ``tokenizers`` itself.  Text between two spaces is
encoded the same whatever stands around it, so each Python worker remembers the
ids of the latest distinct chunks and calls the library only for new ones.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from audiencelens.llm.alignment import printed_bytes
from audiencelens.llm.pieces import Memory

# Separators for ``str.split``, but ordinary characters for the library.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
# Longer chunks are not remembered.
LONGEST_CHUNK = 64
# Texts of these characters need no Unicode normalisation: ASCII, Latin with precomposed accents but for the
# dotted capital I, Cyrillic, kana, long-standing Chinese characters, and common punctuation.
PLAIN = re.compile(
    r"[\x01-\x7F\u00A1-\u012F\u0131-\u0148\u014A-\u017E\u0400-\u045F\u2010-\u2027\u2030-\u203A\u20AC"
    r"\u3001-\u3011\u3041-\u3096\u30A1-\u30FA\u30FC\u4E00-\u9FA5\uFF01-\uFF5E]*"
)
# Follows every word of a marked text.
END = "\0"
# Words that can be marked: short endings, else runs of letters, single numbers, and runs of other characters.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = re.compile("'(?:[stmd]|re|ve|ll)")
SPACE, LETTER, NUMBER, OTHER = range(4)


def takes_marked_words(model: dict) -> bool:
    """Whether marked texts give the same ids as the tokenizer."""
    steps = [[step["type"] for step in (model[part] or {}).get(name, [])] for part, name in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
    if steps != [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]] or model["model"].get("end_of_word_suffix") != "</w>":
        return False
    split, ids = model["pre_tokenizer"]["pretokenizers"][0], model["model"]["vocab"]
    merges = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    ordered = merges == sorted(merges) and all(ids[c] < merges[0] and ids[c + "</w>"] < merges[0] for c in printed_bytes())
    return ordered and split["pattern"].get("Regex") == WORDS and split["invert"] and split["behavior"] == "Removed"


@cache
def kinds() -> np.ndarray:
    """The kind of each 16-bit character."""
    found = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(1 << 16)], np.uint8)
    found[[*range(9, 14), 32]] = SPACE
    return found


def marked_words(text: str) -> str:
    """A text of ``PLAIN`` characters in lower case, with ``END`` behind every word."""
    text = text.lower() + " "
    chars = np.frombuffer(text.encode("utf-16-le"), "<u2")
    kind = kinds()[chars]
    last = np.append((kind[:-1] != kind[1:]) | (kind[:-1] == NUMBER), False) & (kind != SPACE)
    for found in ENDINGS.finditer(text):
        at = found.start()
        if not at or kind[at - 1] != OTHER:
            last[at], last[found.end() - 1] = False, True
    return np.insert(chars, np.flatnonzero(last) + 1, ord(END)).tobytes().decode("utf-16-le")


class ChunkEncoder:
    """A tokenizer, given as the text of its JSON file, with a memory of encoded chunks."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.chunks = Memory()
        model = json.loads(definition)
        self.special = [t["content"] for t in model["added_tokens"]]
        self.marks = takes_marked_words(model)

    @cached_property
    def marked(self) -> tiktoken.Encoding:
        """The vocabulary for marked texts."""
        model = json.loads(self.definition)
        byte_of = printed_bytes()
        tokens = {
            bytes(byte_of[c] for c in token.removesuffix("</w>")) + END.encode() * token.endswith("</w>"): i
            for token, i in model["model"]["vocab"].items()
            if token not in self.special
        }
        return tiktoken.Encoding("words", pat_str=rf"[^\s{END}]+{END}", mergeable_ranks=tokens, special_tokens={})

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of ``text``, by marked words where they give the same."""
        text = text or ""
        if self.marks and PLAIN.fullmatch(text) and not any(token in text for token in self.special):
            return np.array(self.marked.encode_ordinary(marked_words(text)), np.int32)
        return np.frombuffer(self.encode(text), np.int32)

    def _new_ids(self, chunk: str) -> bytes:
        ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, np.int32).tobytes()
        if len(chunk) <= LONGEST_CHUNK:
            self.chunks.put(chunk, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        chunks = [text] if SEPARATORS.search(text) else text.split()
        found = list(map(self.chunks.new.get, chunks))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    ids = self.chunks.get(chunks[i])
                    found[i] = self._new_ids(chunks[i]) if ids is None else ids
        return b"".join(found)


# The last tokenizer that this Python process was sent, with what it remembers from earlier tasks.
_latest: list[ChunkEncoder] = []


def _same_encoder(definition: str) -> ChunkEncoder:
    if not _latest or _latest[0].definition != definition:
        _latest[:] = [ChunkEncoder(definition)]
    return _latest[0]


def encode_words(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", end: int | None = None, packed: bool = False) -> DataFrame:
    """``df`` with the token ids of ``text`` in the array column ``ids``, which replaces any of that name.

    ``packed`` gives them as little-endian 32-bit integers in one binary value, which takes less memory.

    ``tokenizer`` is the path of a tokenizer's JSON file that Spark's driver can
    read; it must split texts at white space and drop it.  No special tokens
    are added but ``end``, if given, behind every text.  A null text counts as
    empty.  Whole texts are encoded.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    last = np.array([] if end is None else [end], np.int32)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _same_encoder(definition)
        for texts in batches:
            found = []
            for t in texts:
                found += [encoder.ids(t.as_py()), last]
            ends = np.cumsum([0, *map(len, found)])[::2]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))

    @F.arrow_udf("binary")
    def encoded_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, behind = _same_encoder(definition), last.astype("<i4").tobytes()
        for texts in batches:
            yield pa.array([encoder.ids(t.as_py()).astype("<i4", copy=False).tobytes() + behind for t in texts], pa.binary())

    return df.withColumn(ids, (encoded_bytes if packed else encoded)(F.col(text)))
