"""Document operators against plain Python over the same rows, unusual ones included."""

import collections
import dataclasses
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from audiencelens.llm import exact, language, licenses, lines, mixing, pieces, quality, simhash

SCHEMA = "doc_id long, text string, source string, lang string, size string, hash string"
WORDS = "the river bends past old mills and quiet farms where herons wait for fish in the cold light of dawn".split()


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, shared lines, nulls, a very long text and clashing column names."""
    draw = random.Random(7)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 120))) + ".\nA header that many pages share" for _ in range(60)]
    texts += texts[:20] + [texts[0]] * 30 + [None, "", None, " \t\n", "one", "One", "x " * 30_000, "Ünï\r\n çödé 日本\n"]
    texts += [" ".join(texts[1].split()[:-1] + ["changed"]), "a header THAT many pages share \nrest"]
    return [(i, t, (None, "b", "a")[i % 3], "en", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("least_spread", [1 << 20, 64])
def test_exact_duplicates(docs, rows, none, keep, least_spread, monkeypatch):
    monkeypatch.setattr(exact, "LEAST_SPREAD_BYTES", least_spread)  # with 64, copies are spread over parts
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    best = {t: (min if keep == "smallest" else max)(ids) for t, ids in groups.items()}
    want = {(i, best[t], len(ids), i == best[t], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact.exact_duplicates(docs, keep=keep).collect()} == want
    left = exact.without_exact_duplicates(docs, keep=keep)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(best.values())
    assert exact.exact_duplicates(none).count() == exact.without_exact_duplicates(none).count() == 0


def test_copies_of_empty_texts_are_spread(spark, monkeypatch):
    monkeypatch.setattr(exact, "LEAST_SPREAD_BYTES", 1 << 10)
    df = spark.createDataFrame([(i, None if i % 2 else "") for i in range(400)], "doc_id long, text string")
    runs = exact._sorted_runs(df.selectExpr("doc_id AS id", "coalesce(text, '') AS text"), "smallest")
    assert max(r.run_size for r in runs.collect()) < 100
    assert {(r.keep_id, r.group_size) for r in exact.exact_duplicates(df).collect()} == {(0, 400)}
    assert [r.doc_id for r in exact.without_exact_duplicates(df).collect()] == [0]


def test_exact_duplicates_keep_one_of_repeated_rows(docs):
    twice = docs.unionByName(docs)
    assert twice.count() == 2 * docs.count()
    kept = exact.without_exact_duplicates(twice)
    assert kept.count() == exact.without_exact_duplicates(docs).count()


def test_shared_lines(docs, rows, none):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans(lines.UPPER, lines.LOWER))

    holders = collections.defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = set()
    for i, text, *_ in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want.add((i, "\n".join(kept), len(every), len(every) - len(kept)))
    assert {tuple(r) for r in lines.drop_shared_lines(docs).collect()} == want
    assert lines.drop_shared_lines(none).count() == 0


def test_mix_reaches_its_targets(docs, rows, none):
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(5, 2, 1))
    found = mixed.collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5), mixing.cycled_weights(5, 2, 1)).collect())
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes
    for source in (None, "a", "b"):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert own[0].target <= 3 * own[0].source_size and all(r.taken == r.repetitions * r["size"] for r in own)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(sizes.values()))
    assert mixing.repeated(mixed).count() == sum(r.repetitions for r in found)
    assert mixing.mix_sources(none, mixing.cycled_weights(1)).count() == 0


def test_capped_shares_go_to_the_others():
    assert mixing.fill_to_caps([10, 100, 100], [8, 1, 1], 210, 3) == pytest.approx([30, 90, 90])


def test_near_duplicates(docs, rows, none):
    def fingerprint(text):
        words = [w.translate(str.maketrans(lines.UPPER, lines.LOWER)) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in rows}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == component
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(component.values()))
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_every_close_pair_of_fingerprints_is_found(spark, max_bits):
    draw = np.random.default_rng(max_bits)
    base = draw.integers(-(2**63), 2**63 - 1, 40)
    near = [int(x) ^ int(np.bitwise_or.reduce(np.int64(1) << draw.choice(63, k, replace=False))) for x in base for k in range(1, 5)]
    every = sorted({*base.tolist(), *near})
    want = {(a, b) for i, a in enumerate(every) for b in every[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    table = spark.createDataFrame([(x,) for x in every], "fingerprint long")
    assert {tuple(r) for r in simhash.fingerprint_links(table, max_bits=max_bits).collect()} == want


def test_fingerprint_variants_are_never_broadcast(spark):
    # The table is far below the broadcast limit, its variants are not.
    table = spark.range(50_000).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.fingerprint_links(table, max_bits=3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_pieces_equal_the_library_and_decode_exactly(docs, rows, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = pieces.library(model), pieces.Pieces.load(model)
    draw = random.Random(3)
    texts = [t for _, t, *_ in rows if t] + ["".join(draw.choices("abet hinrs\nAB.é日", k=draw.randint(1, 300))) for _ in range(300)]
    for text in [*texts, "aeitnsro" * 500, "a    b  ", "\x00\t"]:
        assert own.encode(text).tolist() == library.encode(text)
    encoded = pieces.encode(docs, model, exact="same")
    found = pieces.decode(encoded, model, text="decoded").collect()
    assert all(r.decoded == r.text and r.same for r in found)
    assert own.decode(own.encode("a literal ▁ stays")) == "a literal ▁ stays"
    assert pieces.encode(none, model).count() == 0


def test_quality_keeps_prose_and_drops_junk(spark, none):
    draw = random.Random(5)
    prose = [" ".join(draw.choices(WORDS, k=80)).capitalize() + ". " + " ".join(draw.choices(WORDS, k=9)) + "." for _ in range(150)]
    junk = [" ".join(w.upper() + "!!" for w in draw.choices(WORDS, k=60)) for _ in range(20)]
    junk += [" ".join(w + draw.choice(["###", "%%%"]) for w in draw.choices(WORDS, k=60)) for _ in range(20)]
    texts = [*prose, *junk, None, "", " \n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.train(df)
    assert {r.doc_id for r in quality.keep_good(df, model).collect()} == set(range(len(prose)))
    assert quality.keep_good(none, quality.train(none)).count() == 0


def test_language_of_texts_kept_out_of_training(spark):
    draw = random.Random(5)
    german = "der fluss fließt an alten mühlen und stillen höfen vorbei wo reiher im kalten licht auf fische warten".split()
    texts = [(" ".join(draw.choices(w, k=30)), lang) for _ in range(60) for w, lang in ((WORDS, "en"), (german, "de"))]
    df = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.train(df.where("doc_id < 80"), per_language=40)
    found = language.identify_language(df.where("doc_id >= 80"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3 = 15")], "doc_id long, text string")
    assert {(r.lang_pred, r.score, r.accepted) for r in language.identify_language(odd, model).collect()} == {("und", 0.0, False)}


def test_license_notices(spark, docs):
    model = licenses.train(docs)
    texts = ["Prose.\nReleased under the MIT License.\nMore prose", "the license plate of the old mill", None, "", "x\n\nAll rights reserved."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(n.paragraph, n.family) for n in r.licenses if n.confirmed] for r in licenses.find_licenses(df, model).collect()}
    assert found == {0: [(1, "mit")], 1: [], 2: [], 3: [], 4: [(2, "reserved")]}


@pytest.fixture(scope="module")
def license_model(docs):
    return licenses.train(docs)


def confirmed(model, text):
    return {family for _, family, _, there in model.find(text) if there}


def test_every_license_of_a_paragraph(license_model):
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    assert confirmed(license_model, both) == {"mit", "apache"}
    far = " ".join(["Released under the MIT License.", *WORDS * 5, "All rights reserved.", *WORDS * 5, "Licensed under CC BY-NC 4.0."])
    assert confirmed(license_model, far) == {"mit", "reserved", "cc-nc"}


@pytest.mark.parametrize(
    "family, text",
    [
        ("gpl", " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by"),
        ("bsd", "# Redistribution and use in source and binary forms, with or\n# without modification, are permitted provided that"),
        ("cc-nc", "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License."),
        ("apache", "Licensed under the Apache\nLicense, Version 2.0"),
    ],
)
def test_wrapped_license_notices(license_model, family, text):
    found = license_model.find("Prose about a river.\n\n" + text + "\n\nMore prose.")
    assert [(f, there) for _, f, _, there in found if there] == [(family, True)]
    assert confirmed(license_model, text.replace("\n", "\r\n")) == {family}


@pytest.mark.parametrize(
    "families, text",
    [
        ("gpl", "SPDX-License-Identifier: GPL-2.0-only"),
        ("gpl", "Licensed under the GNU General Public License v3.0"),
        ("gpl", "This file is distributed under the GPLv2."),
        ("gpl", "subject to the terms and conditions of version 2 of the GNU General Public License"),
        ("gpl", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation"),
        ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
        ("lgpl", "it is released under the GNU Library General Public License"),
        ("lgpl", "SPDX-License-Identifier: LGPL-3.0-only"),
        ("agpl", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
        ("agpl", "SPDX-License-Identifier: AGPL-3.0-or-later"),
        ("bsd", "SPDX-License-Identifier: BSD-2-Clause"),
        ("bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
        ("bsd", "Distributed under the 3-clause BSD license"),
        ("isc", "SPDX-License-Identifier: ISC"),
        ("isc", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that"),
        ("mit", "The MIT License (MIT)\n\nCopyright (c) 2020"),
        ("mit", "License: MIT"),
        ("mpl", "SPDX-License-Identifier: MPL-1.1"),
        ("apache", "Published under Apache-2.0"),
        ("apache mit", "SPDX-License-Identifier: MIT OR Apache-2.0"),
        ("apache mit", "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
        ("gpl lgpl", "Available under the GNU General Public License or the GNU Lesser General Public License."),
        ("cc-by", "Available under the Creative Commons Attribution 3.0 Unported licence. Share it."),
        ("cc-by-sa", "Text is available under the Creative Commons Attribution-ShareAlike License"),
        ("cc-by-sa", "https://creativecommons.org/licenses/by-sa/4.0/"),
        ("cc-by-nd", "Licensed under CC BY-ND 3.0"),
        ("cc-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("public-domain", "SPDX-License-Identifier: CC0-1.0"),
        ("", "Das Foto kommt mit einer Creative-Commons-License mit Namensnennung."),
        ("", "She studied at MIT and wrote about the GNU General Public License."),
        ("", "An Apache helicopter crossed the public domain of the old mill."),
    ],
)
def test_license_families(license_model, families, text):
    assert confirmed(license_model, text) == set(families.split())


def test_the_classifier_names_the_family(license_model):
    untaught = dataclasses.replace(license_model, weights=license_model.weights * 0, bias=license_model.bias * 0)
    text = "Released under the MIT License.\nLicensed under the GNU General Public License v3.0\nAll rights reserved."
    assert confirmed(license_model, text) == {"mit", "gpl", "reserved"} and not untaught.find(text)


def test_tables_that_teach_no_language(spark, docs, none):
    for df in (none, docs.withColumn("lang", F.lit(None).cast("string"))):
        found = language.identify_language(docs, language.train(df)).collect()
        assert {(r.lang_pred, r.score, r.accepted) for r in found} == {("und", 0.0, False)}


def test_documents_without_words_are_not_repeated_beyond_the_cap(spark):
    rows = [(i, "" if i % 2 else "a few words", "small") for i in range(40)] + [(100 + i, "many more words " * 50, "large") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, mixing.cycled_weights(1, 9), max_epochs=3).collect()
    assert max(r.repetitions for r in mixed) == 3
