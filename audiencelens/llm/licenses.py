"""Find licence notices in documents and name their licence family.

A logistic regression over the words and word pairs of known notices judges
windows of each line and across line ends.  It is trained on the notices
themselves, whole, cut and with words missing, against ordinary paragraphs of
the corpus, so that "no licence" is a class of its own whose scores are
calibrated.  A family that the classifier names is confirmed where the text
declares one of its licences by name, or holds most word pairs of a notice that
names none, also when the notice is wrapped over lines.  A line can hold notices
of several families, and look-alike names are told apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.linear import Sparse, softmax, train_softmax

# Short notices by which licences are usually declared, by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "reserved": ["All rights reserved.", "No part of this publication may be reproduced without permission."],
}
# Names of licences by family.  One of them is a notice where the text declares it.
NAMES = {
    "apache": ["apache license", "apache licence", "apache software license", "apache"],
    "mit": ["mit license", "mit licence", "expat license", "mit"],
    "bsd": ["bsd license", "bsd licence", "bsd style license", "bsd"],
    "gpl": ["gnu general public license", "gnu general public licence", "gnu gpl", "gpl", "gplv2", "gplv3"],
    "lgpl": [
        *(f"gnu {kind} {name}" for kind in ("lesser", "library") for name in ("general public license", "general public licence", "gpl")),
        *("lesser general public license", "gnu lgpl", "lgpl", "lgplv2", "lgplv3"),
    ],
    "agpl": [
        *("gnu affero general public license", "gnu affero general public licence", "affero general public license"),
        *("gnu affero gpl", "gnu agpl", "agpl", "agplv3"),
    ],
    "isc": ["isc license", "isc licence", "isc"],
    "mpl": ["mozilla public license", "mozilla public licence", "mpl"],
    "cc-by": ["creative commons attribution", "creative commons by", "cc by", "licenses by"],
    "public-domain": ["public domain", "creative commons zero", "cc0"],
}
# Names of the Creative Commons licences with further terms, to learn from.
CC_NAMES = {
    "cc-nc": ["cc by nc", "cc by nc sa", "cc by nc nd", "creative commons attribution noncommercial", "creative commons attribution non commercial"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs"],
}
# What may follow the name of the plain Creative Commons licence and makes it another one.
CC_TERMS = re.compile(r"(?: (?:nc|non ?commercial|sa|share ?alike|nd|no ?deriv\w*)\b)+")
# Words that declare a licence named up to ``REACH`` words later, or that follow the name in a title.
DECLARING = set("licensed relicensed released distributed published available provided dedicated placed terms subject governed covered identifier creativecommons".split())
TITLES = {"copyright", "licensed", "definitions"}
REACH = 12
# A name of one word must follow one of ``LEADS``, with nothing but ``LINKS``, numbers and other names between.
LEADS = {"under", "identifier", "license", "licence", "licenses"}
LINKS = set("the a an either of both terms version v or and with only later clause new modified simplified style exception at your option".split())
UNKNOWN = ""
WORD = re.compile(r"\w+")
WINDOW, STEP = 60, 30
LAST_WORDS = 4
PHRASES = defaultdict(list)
for _family, _names in NAMES.items():
    for _name in _names:
        PHRASES[_name.split()[0]].append((_name.split(), _family))


def lowered(words: list[str]) -> list[str]:
    return " ".join(words).lower().split(" ") if words else []


def declared(words: list[str], low: list[str]) -> list[tuple[int, int, str]]:
    """Start, end and family of each licence that ``words`` declare by name; ``low`` has them in lower case."""
    found = []
    for at in [i for i, w in enumerate(low) if w in PHRASES]:
        for name, family in PHRASES[low[at]]:
            end = at + len(name)
            if low[at:end] != name:
                continue
            after = low[end : end + REACH]
            if len(name) > 1:
                start = next((i for i in range(at - 1, max(-1, at - REACH - 1), -1) if low[i] in DECLARING), None)
                if start is None and not TITLES & set(after):
                    continue
                start = at if start is None else start
            else:
                start = at - 1
                while start >= 0 and (low[start] in LINKS or low[start].isdigit() or low[start] in PHRASES and low[start] not in LEADS):
                    start -= 1
                led = start >= 0 and low[start] in LEADS
                # In German, "mit" is an ordinary word.
                if words[at] == "mit" and low[at - 1] not in ("licenses", "identifier") or not (led or after[:1] == ["licensed"]):
                    continue
                start = start if led else at
            if family == "cc-by" and (others := CC_TERMS.match(" " + " ".join(after))):
                end += len(others[0].split())
                kinds = others[0].replace(" ", "")
                if "nc" in kinds or "noncommercial" in kinds:
                    family = "cc-nc"
                else:
                    family = "cc-by-nd" if "nd" in kinds or "noderiv" in kinds else "cc-by-sa"
            found.append((start, end, family))
    return found


def terms(words: list[str]) -> list[str]:
    """Words and neighbouring pairs."""
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@dataclass
class LicenseModel:
    """Weights of the terms that occur in notices; other terms only lengthen a paragraph."""

    families: list[str]
    terms: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    least_score: float
    notices: dict[tuple[str, str], list[tuple[str, set[tuple[str, str]], int]]]

    def columns(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Shares of known terms, and of unknown words in the last column."""
        known = [self.terms[t] for t in set(terms(words)) if t in self.terms]
        strange = sum(w not in self.terms for w in words) / len(words)
        return np.array([*known, len(self.terms)]), np.append(np.full(len(known), 1.0), 4 * strange)

    def chances(self, words: list[str]) -> np.ndarray:
        """Likelihood of each family."""
        columns, values = self.columns(words)
        return softmax(values @ self.weights[columns] + self.bias)

    def score_of(self, family: str, words: list[str]) -> float:
        """Likelihood of ``family`` if the classifier names it for ``words``, else 0.

        A name stands last, perhaps behind other names, so the last words and the
        last word behind the first one are judged too.
        """
        found = [self.chances(part) for part in (words, words[-LAST_WORDS:], [words[0], words[-1]])]
        return max((float(chances.max()) for chances in found if self.families[int(chances.argmax())] == family), default=0.0)

    def confirmed(self, words: list[str], low: list[str]) -> list[tuple[int, int, str]]:
        """Start, end and family of every notice that is really in ``words``; ``low`` has them in lower case."""
        found = declared(words, low)
        for at, pair in enumerate(zip(low, low[1:])):
            if pair in self.notices:
                for family, notice, place in self.notices[pair]:
                    # A few words may have been put in before or after this pair.
                    start, end = max(0, at - place - 3), at - place + len(notice) + 4
                    if len(notice.intersection(zip(low[start:end], low[start + 1 : end]))) >= 0.75 * len(notice):
                        found.append((max(0, at - place), min(end - 3, len(low)), family))
        return found

    def find(self, text: str | None) -> list[tuple[int, str, float, bool]]:
        """Line number, family, score and confirmation of each notice in ``text``.

        A notice may run over several lines and counts for the one it begins on.
        Every family of a line is given, once and with its best score.
        """
        lines = [WORD.findall(line) for line in (text or "").split("\n")]
        ends = list(accumulate(map(len, lines)))
        words = [w for line in lines for w in line]
        low = lowered(words)
        best = {}

        def note(at: int, family: str, there: bool, score: float) -> None:
            key = (bisect_right(ends, at), family)
            best[key] = max(best.get(key, (False, 0.0)), (there, score))

        # The classifier names the family; the comparison only confirms it.
        spans = []
        for start, end, family in self.confirmed(words, low):
            if score := self.score_of(family, low[start:end]):
                note(start, family, True, score)
                spans.append((start, end, family))
        # Notices in other words: in windows of each line, then in windows across line ends.
        known = [i for i, (a, b) in enumerate(zip(low, low[1:])) if f"{a} {b}" in self.terms]
        within = [(at, min(at + WINDOW, e)) for s, e in zip([0, *ends], ends) for at in range(s, max(s + 1, e - STEP), STEP) if s < e]
        across = [(max(0, e - STEP), e + STEP) for e in sorted(set(ends)) if 0 < e < len(low)]
        for windows in (within, across):
            named = []
            for start, end in windows:
                inside = known[bisect_left(known, start) : bisect_left(known, end - 1)]
                if inside:
                    chances = self.chances(low[start:end])
                    k = int(chances.argmax())
                    family = self.families[k]
                    if k and chances[k] >= self.least_score and not any(f == family and s < end and e > start for s, e, f in spans):
                        at = max(inside, key=lambda i: self.weights[self.terms[f"{low[i]} {low[i + 1]}"], k])
                        note(at, family, False, float(chances[k]))
                        named.append((start, end, family))
            spans = spans + named
        return sorted((line, family, score, there) for (line, family), (there, score) in best.items())


def compared(notices: dict[str, list[str]]) -> dict[tuple[str, str], list[tuple[str, set[tuple[str, str]], int]]]:
    """Notices that name no licence, by pairs of words: family, all pairs, and the pair's place.

    Each is listed under so many of its pairs that one of them is left wherever
    three quarters of all are.
    """
    found = defaultdict(list)
    for family, texts in notices.items():
        for words in (WORD.findall(t.lower()) for t in texts if not declared(WORD.findall(t), WORD.findall(t.lower()))):
            pairs = list(zip(words, words[1:]))
            rarest = sorted(set(pairs), key=lambda p: -min(map(len, p)))[: len(set(pairs)) // 4 + 1]
            for pair in rarest:
                found[pair].append((family, set(pairs), pairs.index(pair)))
    return dict(found)


def named_notices(family: str) -> list[str]:
    """Short notices made of the names of a family's licences, to learn from."""
    names = NAMES.get(family, []) + CC_NAMES.get(family, [])
    return [f"{lead} {name} {version}" for name in names for lead, version in (("licensed under the", "version 2 0"), ("identifier", "3 0"))]


def train(df: DataFrame, id: str = "doc_id", text: str = "text", paragraphs: int = 3000, precision: float = 0.99, seed: int = 0) -> LicenseModel:
    """Learn from ``NOTICES`` against about ``paragraphs`` ordinary paragraphs of ``df``, picked by hash.

    Paragraphs that hold a known notice don't count as ordinary.  Scores from
    the model's ``least_score`` on are right in at least ``precision`` of the
    examples kept back.
    """
    draw = np.random.default_rng(seed)
    words = {f: [WORD.findall(n.lower()) for n in notices + named_notices(f)] for f, notices in NOTICES.items()}
    vocabulary = {t: i for i, t in enumerate(sorted({t for ws in words.values() for w in ws for t in terms(w)}))}
    families = [UNKNOWN, *NOTICES]
    model = LicenseModel(families, vocabulary, np.zeros((len(vocabulary) + 1, len(families))), np.zeros(len(families)), 0.0, compared(NOTICES))
    lines = df.select(F.col(id).alias("id"), F.posexplode(F.split(text, "\n")).alias("at", "line")).where(F.col("line").rlike(r"\w"))
    share = min(1.0, paragraphs / max(1, lines.count()))
    spot = F.pmod(F.xxhash64(F.lit(seed), "id", "at"), F.lit(1 << 30)) / float(1 << 30)
    ordinary = [WORD.findall(r["line"]) for r in lines.where(spot < share).select("line").limit(2 * paragraphs).collect()]
    ordinary = [[x.lower() for x in w[:WINDOW]] for w in ordinary if w and not model.confirmed(w, lowered(w))]
    examples = [(w, 0) for w in ordinary]
    for k, family in enumerate(NOTICES, 1):
        for notice in words[family]:
            for _ in range(60):
                kept = [w for w in notice if draw.random() > 0.08] or notice
                around = ordinary[draw.integers(len(ordinary))][: draw.integers(0, 20)] if ordinary else []
                examples.append((around + kept if draw.random() < 0.5 else kept + around, k))
            # A few words of a notice, as ordinary prose has them, are no notice.
            for _ in range(20):
                at, size = draw.integers(len(notice)), draw.integers(1, 3)
                examples.append((notice[at : at + size] + (ordinary[draw.integers(len(ordinary))][:20] if ordinary else ["text"] * 10), 0))
    order = draw.permutation(len(examples))
    rows = [model.columns(examples[i][0]) for i in order]
    truth = np.array([examples[i][1] for i in order])
    taught = np.arange(len(rows)) % 5 != 0
    data = Sparse.of([r for r, t in zip(rows, taught) if t])
    model.weights, model.bias = train_softmax(data, np.eye(len(families))[truth[taught]], len(vocabulary) + 1)
    tested = [(softmax(v @ model.weights[c] + model.bias), y) for (c, v), y, t in zip(rows, truth, taught) if not t]
    named = sorted(((float(p.max()), int(p.argmax()) == y) for p, y in tested if p.argmax()), reverse=True)
    right = np.cumsum([ok for _, ok in named]) / np.arange(1, len(named) + 1)
    enough = np.flatnonzero(right >= precision)
    model.least_score = named[enough[-1]][0] if len(enough) else 1.0
    return model


def find_licenses(df: DataFrame, model: LicenseModel, text: str = "text", name: str = "licenses") -> DataFrame:
    """``df`` with the notices found in ``text``: ``paragraph``, ``family``, ``score`` and ``confirmed``.

    ``paragraph`` is the number (from 0) of the line on which the notice begins.
    Whole texts are scanned.  Null and empty texts have none.  A column of that
    ``name`` is replaced.
    """
    keys = ("paragraph", "family", "score", "confirmed")

    @F.arrow_udf("array<struct<paragraph:int,family:string,score:double,confirmed:boolean>>")
    def notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct(zip(keys, (pa.int32(), pa.string(), pa.float64(), pa.bool_()))))
        for texts in batches:
            found = ([dict(zip(keys, n)) for n in model.find(t.as_py())] for t in texts)
            yield pa.array(found, kind, size=len(texts))

    return df.withColumn(name, notices(F.col(text)))
