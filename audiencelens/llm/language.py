"""Language identification from averaged subword embeddings.

Every run of one to three letters, with word ends marked, is hashed to an
embedding; a text is the average of its embeddings, and a linear softmax turns
that into a likelihood for each language.  Embeddings and softmax are trained
together by stochastic gradient descent on a bounded sample with as many texts
of each language.  Part of the sample is kept back to calibrate the scores and
to set the score below which a prediction should be rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.linear import Sparse, softmax

BUCKETS = 1 << 16


@cache
def letters_by_code() -> np.ndarray:
    """By code point: its letter in lower case, or a space for anything but a letter."""
    every = map(chr, range(sys.maxunicode + 1))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in every], np.uint32)


def subwords(text: str) -> np.ndarray:
    """A bucket for each run of one to three letters; white space, digits and marks only end words."""
    a = letters_by_code()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    between = a == 32
    between[1:] &= between[:-1]
    between[0] = False
    a = a[~between]
    two = a[:-1] * np.uint32(1_000_003) + a[1:]
    three = two[:-1] * np.uint32(1_000_003) + a[2:]
    runs = np.concatenate([a[a != 32], two + np.uint32(1), three[a[1:-1] != 32] + np.uint32(2)])
    return runs * np.uint32(2_654_435_761) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # by bucket: what its embedding adds to each language's score
    bias: np.ndarray
    warmth: float  # scores are divided by it, which makes their likelihoods match their accuracy
    least_score: float  # predictions below should be rejected

    @cached_property
    def by_language(self) -> np.ndarray:
        return np.ascontiguousarray(self.table.T)

    def predict(self, text: str | None) -> tuple[str | None, float]:
        """The likeliest language and its likelihood; none for a text without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return None, 0.0
        found = subwords(text)
        total = np.array([scores.take(found).sum() for scores in self.by_language])
        chances = softmax((total / len(found) + self.bias) / self.warmth)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    per_language: int = 500,
    max_languages: int = 1000,
    size: int = 16,
    epochs: int = 12,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language in ``df``, picked by a hash of the id.

    Rows without a language or without letters teach nothing; if there are no
    others, the model knows no language.  Predictions with
    the model's ``least_score`` or more are right in at least ``precision`` of
    the texts kept back.  More than ``max_languages`` is an error.
    """
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"))
    rows = rows.where(F.col("language").isNotNull())
    counts = rows.groupBy("language").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    rates = df.sparkSession.createDataFrame([(r["language"], per_language / r["count"]) for r in counts], "language string, rate double")

    @F.pandas_udf("struct<columns:array<int>,values:array<double>>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(subwords(t), return_counts=True) for t in texts]
        return pd.DataFrame({"columns": [c for c, _ in found], "values": [n / n.sum() for _, n in found]})

    spot = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) / float(1 << 30)
    picked = rows.join(F.broadcast(rates), "language").where((spot < F.col("rate")) & F.col("text").rlike(r"\p{L}"))
    picked = picked.select("language", hashed("text").alias("x"), spot.alias("spot")).limit(2 * per_language * len(counts)).collect()
    picked.sort(key=lambda r: (r["spot"], r["language"]))
    languages = sorted(r["language"] for r in counts)
    truth = np.array([languages.index(r["language"]) for r in picked])
    data = [(np.array(r["x"]["columns"]), np.array(r["x"]["values"])) for r in picked]
    kept_back = np.arange(len(data)) % 4 == 3
    table, bias = _descend([x for x, k in zip(data, kept_back) if not k], truth[~kept_back], len(languages), size, epochs, seed)
    tested = [values @ table[columns] + bias for (columns, values), k in zip(data, kept_back) if k]
    warmth, least = _calibrate(np.array(tested).reshape(-1, len(languages)), truth[kept_back], precision)
    return LanguageModel(languages, table, bias, warmth, least)


def _descend(data: list, truth: np.ndarray, classes: int, size: int, epochs: int, seed: int, batch: int = 16, rate: float = 2.0):
    draw = np.random.default_rng(seed)
    embeddings, weights = draw.normal(0, 0.3, (BUCKETS, size)), draw.normal(0, 0.3, (size, classes))
    bias = np.zeros(classes)
    for epoch in range(epochs):
        order, step = draw.permutation(len(data)), rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            x = Sparse.of([data[i] for i in some])
            mean = np.add.reduceat(embeddings[x.columns] * x.values[:, None], x.starts[:-1])
            wrong = softmax(mean @ weights + bias)
            wrong[np.arange(len(some)), truth[some]] -= 1
            wrong /= len(some)
            back = wrong @ weights.T
            weights -= step * mean.T @ wrong
            bias -= 0.1 * step * wrong.sum(axis=0)
            np.add.at(embeddings, x.columns, -10 * step * x.values[:, None] * back[x.rows])
    return embeddings @ weights, bias


def _calibrate(scores: np.ndarray, truth: np.ndarray, precision: float) -> tuple[float, float]:
    if not len(truth):
        return 1.0, 0.0
    own = np.arange(len(truth)), truth
    warmth = min(np.geomspace(0.05, 20, 60), key=lambda w: -np.log(softmax(scores / w)[own] + 1e-12).mean())
    chances = softmax(scores / warmth)
    order = np.argsort(-chances.max(axis=1), kind="stable")
    right = np.cumsum((chances.argmax(axis=1) == truth)[order]) / np.arange(1, len(truth) + 1)
    enough = np.flatnonzero(right >= precision)
    return float(warmth), float(chances.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, its ``score`` from 0 to 1, and whether the prediction is ``accepted``.

    Only ``text`` is used, all of it.  A text that is null or has no letter gets
    ``und`` with score 0, not accepted.  Columns of these names are replaced.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        for texts in batches:
            found = (dict(zip(("lang", "score"), model.predict(t.as_py()))) for t in texts)
            yield pa.array(found, kind, size=len(texts))

    names = {"lang_pred", "score", "accepted"}
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in names]
    found = df.select(F.struct("*").alias("row"), predicted(F.col(text)).alias("found"))
    return found.select(
        *kept,
        F.coalesce("found.lang", F.lit("und")).alias("lang_pred"),
        F.col("found.score").alias("score"),
        (F.col("found.lang").isNotNull() & (F.col("found.score") >= model.least_score)).alias("accepted"),
    )
