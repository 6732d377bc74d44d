"""Packing against the tokenizers library: every id once, no gaps, little padding."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from audiencelens.llm.packing import cut, pack, pack_histogram
from audiencelens.llm.tokens import ChunkEncoder, encode_words, marked_words

# A small byte-level tokenizer in which every byte is a token; enough where no vocabulary files are at hand.
BYTES = """{"version":"1.0","truncation":null,"padding":null,"added_tokens":[],"normalizer":null,
"pre_tokenizer":{"type":"WhitespaceSplit"},"post_processor":null,"decoder":null,
"model":{"type":"BPE","dropout":null,"unk_token":"?","continuing_subword_prefix":null,"end_of_word_suffix":null,
"fuse_unk":false,"byte_fallback":false,"ignore_merges":false,"vocab":{"a":0,"b":1,"ab":2,"?":3},"merges":["a b"]}}"""


@pytest.fixture(scope="module")
def small_tokenizer(tmp_path_factory):
    path = tmp_path_factory.mktemp("tokenizer") / "bytes.json"
    path.write_text(BYTES)
    return str(path)


def test_every_id_lies_in_one_place(spark, small_tokenizer):
    draw = random.Random(3)
    # Invented texts: copies, a very long one, nulls and an empty one; ids repeat and one is null.
    texts = ["".join(draw.choices("ab c", k=draw.randint(1, 90))) for _ in range(300)] + ["ab b"] * 200 + [None, "", " \n", "a" * 5000]
    rows = [(None if i == 7 else i // 2, t, "clash", "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string, offset string").repartition(5)
    docs = encode_words(df, small_tokenizer, end=9)
    packed = pack(cut(docs, 32), 32)
    assert set(packed.columns) == {"doc_id", "text", "ids", "start", "length", "total_length", "sequence_id", "offset"}
    library = Tokenizer.from_str(BYTES)
    want = sorted((str(i), t or "", k, (library.encode(t or "").ids + [9])[k : k + 32]) for i, t, *_ in rows for k in range(0, len(library.encode(t or "").ids) + 1, 32))
    pieces = packed.collect()
    assert sorted((str(r.doc_id), r.text or "", r.start, r.ids) for r in pieces) == want
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and r.length == len(r.ids)
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(filled) == list(range(len(filled))) and max(filled.values()) <= 32
    assert sum(filled.values()) > 0.98 * 32 * len(filled)
    assert pack(cut(docs.limit(0), 32), 32).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 300), max_size=40))
def test_histogram_packing_places_each_rank_once(pieces):
    used, ranks = {}, {}
    for p in pack_histogram(pieces, 40):
        assert p.rank == ranks.get(p.length, 0)
        ranks[p.length] = p.rank + p.count
        for k in range(p.count):
            used.setdefault(p.sequence + k, []).append((p.offset, p.length))
    assert ranks == {n: count for n, count in pieces.items() if count}
    for places in used.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 40
    assert sorted(used) == list(range(len(used)))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs public tokenizer files")
def test_remembered_chunks_give_the_ids_of_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, encoder = Tokenizer.from_str(definition), ChunkEncoder(definition)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t\x1c\x85'sSİſΣσ́éE1<|endoftext|>")), max_size=60))
    def same(text):
        for t in (text, "it's <|endoftext|>" + text):
            assert np.frombuffer(encoder.encode(t), np.int32).tolist() == library.encode(t, add_special_tokens=False).ids

    same()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs public tokenizer files")
def test_marked_words_give_the_ids_of_the_library(spark):
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(11)
    usual = [*map(chr, range(1, 0x180)), *"'sS'tTlLvVeE  \n\t\x1c…—€", *"ЖёяΣσ日本のカー、ｆ！", "<|endoftext|>", "<|EndOfText|>"]
    texts = ["".join(draw.choices(usual, k=draw.randint(0, 40))) for _ in range(4000)]
    texts += ["  We'll see 'tis it's 1234 INTERNATIONALISATION,ok\u00a0!", "a\0b", "e\u0301", None, "ab " * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.ids for r in encode_words(df, path).collect()}
    library = Tokenizer.from_file(path)
    wrong = [t for i, t in enumerate(texts) if found[i] != library.encode(t or "", add_special_tokens=False).ids]
    assert not wrong, wrong[:5]


def test_every_word_is_marked_at_its_end():
    assert marked_words("It's 12,\nL'Été ''s") == "it|'s| 1|2|,|\nl|'|été| ''|s| ".replace("|", "\0")
    assert marked_words("") == " "


def test_packed_ids_are_cut_like_arrays(spark):
    lists = [(1, list(range(10))), (2, [7]), (3, []), (4, None), (5, [70_000] * 8)]
    arrays = cut(spark.createDataFrame(lists, "doc_id long, ids array<int>"), capacity=4).collect()
    values = [(i, None if x is None else b"".join(n.to_bytes(4, "little") for n in x)) for i, x in lists]
    packed = cut(spark.createDataFrame(values, "doc_id long, ids binary"), capacity=4).collect()
    assert [tuple(r)[:1] + tuple(r)[2:] for r in packed] == [tuple(r)[:1] + tuple(r)[2:] for r in arrays]
    assert [[int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)] for r in packed] == [r.ids for r in arrays]


@pytest.mark.parametrize("packed", [True, False])
def test_each_text_is_encoded_once(spark, small_tokenizer, packed):
    docs = encode_words(spark.createDataFrame([(1, "ab b"), (2, None)], "doc_id long, text string"), small_tokenizer, packed=packed)
    pieces = cut(docs.drop("text"), 2)
    assert [(r.doc_id, r.length) for r in pieces.collect()] == [(1, 2)]
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1, plan
