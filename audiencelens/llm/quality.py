"""Quality classifier learned without labels, from heuristics that vote on each document.

1. Several simple heuristics vote good, bad or nothing on every document.
2. Expectation-maximisation over the counts of all vote patterns estimates how
   far each heuristic can be trusted and, from that, how likely a document with
   each pattern is good.  No labelled document is needed.
3. A hashed linear scorer learns those likelihoods from the documents' own
   characters on a bounded sample, and then scores every document, also those
   on which the heuristics are silent or disagree.

Vote patterns are few, however many documents there are, so their counts cover
the whole corpus and still fit anywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.components import saved
from audiencelens.llm.linear import Sparse, softmax, train_softmax

GOOD, BAD, SILENT = 1, 0, -1
LABELLERS = ("symbols", "letters", "capitals", "repetition", "stutter", "sentences", "decoration", "lone_marks")
FEW_WORDS = 20
# Marks twice at the end of a word, and words of marks alone.
DECORATED = re.compile(rb"([!-/:-@\[-`{-~])\1(?=\s|\Z)")
LONE_MARKS = re.compile(rb"\s[!-/:-@\[-`{-~]+(?=\s|\Z)")

# Characters as the scorer sees them: letters by case, digits, white space, and every ASCII mark as itself.
FOLDED = np.arange(256, dtype=np.uint32) % 128
FOLDED[128:] = ord("a")
FOLDED[ord("a") : ord("z") + 1] = ord("a")
FOLDED[ord("A") : ord("Z") + 1] = ord("A")
FOLDED[ord("0") : ord("9") + 1] = ord("0")
FOLDED[[9, 11, 12, 13]] = ord(" ")
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
SUMMARY_BUCKETS = 32

LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
UPPER = np.array([65 <= b <= 90 for b in range(256)])
DIGIT = np.array([48 <= b <= 57 for b in range(256)])
PLAIN_MARK = np.array([chr(b) in ".,;:!?'\"()-/" or 48 <= b <= 57 for b in range(256)])
SPACE = np.array([b in b" \t\n\x0b\x0c\r" for b in range(256)])


def measures(text: str) -> dict[str, float]:
    """The shares that the heuristics judge, of the whole text."""
    data = text.encode("utf-8", "replace")
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    visible, letters = max(1, int(seen[~SPACE].sum())), max(1, int(seen[LETTER].sum()))
    words = data.split()
    count = max(1, len(words))
    return {
        "words": len(words),
        "symbols": int(seen[~(LETTER | PLAIN_MARK | SPACE)].sum()) / visible,
        "letters": int(seen[LETTER].sum()) / max(1, visible - int(seen[DIGIT].sum())),
        "capitals": int(seen[UPPER].sum()) / letters,
        "repetition": max(Counter(words).values(), default=0) / count,
        "stutter": sum(map(eq, words, words[1:])) / count,
        "sentences": int(seen[ord(".")] + seen[ord("!")] + seen[ord("?")]) / count,
        "decoration": len(DECORATED.findall(data)) / count,
        "lone_marks": len(LONE_MARKS.findall(data)) / count,
    }


def votes_on(m: dict[str, float]) -> list[int]:
    """One vote for each of ``LABELLERS``.  Texts without words are bad; short ones get fewer votes."""
    if not m["words"]:
        return [BAD] * len(LABELLERS)
    enough = m["words"] >= FEW_WORDS

    def share(name: str, good: float, bad: float, judged: bool = True) -> int:
        if not judged:
            return SILENT
        return GOOD if m[name] <= good else BAD if m[name] >= bad else SILENT

    return [
        share("symbols", 0.02, 0.10),
        GOOD if m["letters"] >= 0.85 else BAD if m["letters"] < 0.55 else SILENT,
        share("capitals", 0.3, 0.7, m["words"] > 2),
        share("repetition", 0.2, 0.4, enough),
        share("stutter", 0.05, 0.3, enough),
        SILENT if not enough else GOOD if 0.01 <= m["sentences"] <= 0.5 else BAD if m["sentences"] < 0.002 else SILENT,
        share("decoration", 0.05, 0.3),
        share("lone_marks", 0.05, 0.2),
    ]


def _pattern(m: dict[str, float]) -> str:
    return ",".join(map(str, votes_on(m)))


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: how likely each is good, and each labeller's accuracy.

    ``patterns`` has a row per pattern and a vote per labeller.  Bad documents
    come in kinds, one for each labeller, which finds at least half of its own
    kind; what the others say of that kind is estimated, so labellers that
    overlap are not counted as independent witnesses.  An accuracy is the share
    of right votes on bad documents (of the labeller's own kind) and on good
    ones.
    """
    good, bad = (patterns == GOOD).astype(float), (patterns == BAD).astype(float)
    labellers = patterns.shape[1]
    own = np.arange(labellers)
    # By kind of document, the last one good: the share of good votes from each labeller, and the kind's own share.
    on = np.vstack([np.where(np.eye(labellers, dtype=bool), 0.1, 0.95), np.full(labellers, 0.99)])
    prior = np.append(np.full(labellers, 0.2 / labellers), 0.8)
    for _ in range(rounds):
        kinds = softmax(good @ np.log(on).T + bad @ np.log(1 - on).T + np.log(prior))
        weight = kinds.T * counts
        said_good, said_bad = weight @ good, weight @ bad
        on = (said_good + 1) / (said_good + said_bad + 2)
        on[own, own] = np.minimum(on[own, own], 0.5)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + labellers + 1)
    return kinds[:, -1], np.stack([1 - on[own, own], on[-1]], axis=1)


def features(text: str, m: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features: shares of folded character triples, and the measures in steps."""
    folded = FOLDED[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    triples = (folded[:-2] << 14 | folded[1:-1] << 7 | folded[2:]) * np.uint32(2_654_435_761)
    seen = np.bincount(triples >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    columns = np.flatnonzero(seen)
    seen = seen[columns]
    steps = [i * SUMMARY_BUCKETS + min(SUMMARY_BUCKETS - 1, int(10 * m[name])) for i, name in enumerate(LABELLERS)]
    values = np.concatenate([np.sqrt(seen / max(1, len(triples))), np.full(len(steps), 0.5)])
    return np.concatenate([columns, BUCKETS + np.array(steps)]), values


@dataclass
class QualityModel:
    """Trained scorer, and the labellers' estimated accuracies on bad and good documents."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, tuple[float, float]]

    def score(self, text: str | None) -> float:
        """How likely ``text`` is good; 0 for a text without words."""
        if not text or text.isspace():
            return 0.0
        columns, values = features(text, measures(text))
        return float(1 / (1 + np.exp(-(self.weights[columns] @ values + self.bias))))


def train(df: DataFrame, id: str = "doc_id", text: str = "text", sample: int = 4000) -> QualityModel:
    """Learn a scorer from the votes on all of ``df``; its linear part from about ``sample`` documents.

    The sample is spread over the vote patterns, so that rare kinds of
    documents are in it, and picked by a hash of id and text.
    """

    @F.arrow_udf("string")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (_pattern(measures(t.as_py() or "")) for t in texts)
            yield pa.array(found, pa.string(), size=len(texts))

    rows = df.select(F.xxhash64(F.lit("quality"), id, text).alias("key"), F.col(text).alias("text"))
    voted = saved(rows.select("key", vote("text").alias("pattern")))
    counted = voted.groupBy("pattern").count().collect()
    if not counted:
        return QualityModel(np.zeros(BUCKETS + SUMMARY_BUCKETS * len(LABELLERS)), 0.0, {})
    patterns = np.array([[int(v) for v in r["pattern"].split(",")] for r in counted])
    counts = np.array([r["count"] for r in counted], dtype=float)
    likely, accuracy = trust(patterns, counts)
    # Each pattern gives in proportion to the root of its size, so common ones don't crowd out the rest.
    wanted = np.maximum(np.sqrt(counts) / np.sqrt(counts).sum() * sample, 1)
    rates = [(r["pattern"], float(w / c), float(p)) for r, w, c, p in zip(counted, wanted, counts, likely)]
    rates = df.sparkSession.createDataFrame(rates, "pattern string, rate double, likely double")

    @F.arrow_udf("struct<columns:array<int>,values:array<double>>")
    def example(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("columns", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])
        for texts in batches:
            found = (features(t := x.as_py(), measures(t)) for x in texts)
            yield pa.array((dict(zip(("columns", "values"), f)) for f in found), kind, size=len(texts))

    spot = F.pmod("key", F.lit(1 << 30)) / float(1 << 30)
    chosen = voted.join(F.broadcast(rates), "pattern").where(spot < F.col("rate"))
    chosen = chosen.select("key", "likely").distinct().limit(2 * sample)
    picked = rows.where(F.col("text").rlike(r"\S")).join(F.broadcast(chosen), "key").limit(2 * sample)
    picked = picked.select(example("text").alias("x"), "likely").select("x.*", "likely").collect()
    good = np.array([r["likely"] for r in picked])
    data = Sparse.of([(r["columns"], r["values"]) for r in picked])
    weights, bias = train_softmax(data, np.stack([1 - good, good], axis=1), BUCKETS + SUMMARY_BUCKETS * len(LABELLERS))
    accuracies = {name: (float(a), float(b)) for name, (a, b) in zip(LABELLERS, accuracy)}
    return QualityModel(weights[:, 1] - weights[:, 0], float(bias[1] - bias[0]), accuracies)


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", name: str = "quality_score") -> DataFrame:
    """``df`` with the likelihood, 0 to 1, that ``text`` is good; 0 for null, empty and blank texts.

    A column of that ``name`` is replaced.
    """

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((model.score(t.as_py()) for t in texts), pa.float64(), size=len(texts))

    return df.withColumn(name, scores(F.col(text)))


def keep_good(df: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose ``text`` is good with a likelihood of at least ``least``, with the same columns."""
    scored = score_quality(df.select(F.struct("*").alias("row"), F.col(text).alias("text")), model)
    return scored.where(F.col("quality_score") >= least).select("row.*")
