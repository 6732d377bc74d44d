"""Alignment of two tokenizers against plain Python over every pair of tokens."""

import collections
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from audiencelens.llm import alignment
from audiencelens.llm.queries import groups_text

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs public tokenizer files")

# Invented texts: copies, white space, bytes outside the vocabularies, names of special tokens and a long run.
TEXTS = [
    "The quick brown foxes jumped over unbelievably lazy dogs.",
    "The quick brown foxes jumped over unbelievably lazy dogs.",
    "Donaudampfschifffahrtsgesellschaft  \n\n\tdéjà vu 日本語のテキスト 👩‍👩‍👧",
    "<|endoftext|> <s> it's </s> <0x41> \x00\x1c",
    "ab" * 3000,
    "a literal ▁ is changed by one of them",
    None,
    "",
    " ",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(files):
    """Per text: ids, groups and links, found by comparing the byte range of every token."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    byte_of = alignment.printed_bytes()

    def bytes_of_piece(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in TEXTS:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        raw_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        raw_b = [bytes_of_piece(i) for i in ids_b]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            found.append(([], [], []))
            continue
        ends_a, ends_b = ([sum(map(len, raw[: i + 1])) for i in range(len(raw))] for raw in (raw_a, raw_b))
        cuts = [0, *sorted(set(ends_a) & set(ends_b))]
        groups = [([i for i, e in zip(ids_a, ends_a) if s < e <= t], [i for i, e in zip(ids_b, ends_b) if s < e <= t]) for s, t in zip(cuts, cuts[1:])]
        found.append((ids_a, ids_b, groups))
    return found


@pytest.mark.parametrize("many_links", [1, 4096])
def test_links_equal_plain_python(spark, files, plain, many_links, monkeypatch):
    monkeypatch.setattr(alignment, "MANY_LINKS", many_links)
    df = spark.createDataFrame([(i // 2, t, "clash", "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string, at string")
    columns = {"groups": ("string", groups_text), "ids_b": ("array<int>", lambda x: x.ids_b)}
    found, table = alignment.count_links(df, *files, columns=columns)
    links = [collections.Counter((a, b) for g in groups for a in g[0] for b in g[1]) for *_, groups in plain]
    documents = collections.Counter(pair for own in links for pair in own)
    best = collections.defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    assert {(r.a, r.b): (r.documents, r.best) for r in table.collect()} == {p: (n, best[p[0]]) for p, n in documents.items()}
    want = [
        (
            i // 2, "clash", len(ids_a), len(ids_b), len(groups), own.total(),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), ids_b,
            sum(n for p, n in own.items() if documents[p] == best[p[0]]), sum(n * documents[p] for p, n in own.items()),
        )
        for i, ((ids_a, ids_b, groups), own) in enumerate(zip(plain, links))
    ]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_an_empty_table(spark, files):
    found, table = alignment.count_links(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert found.columns == ["doc_id", *alignment.COUNTED] and found.count() == table.count() == 0
