"""A demographic classifier learned from the panel: multinomial naive Bayes on usage time.

Each subscriber is described by ``x = log(1 + total_duration)`` per app.  For
each class ``c`` (gender M/F, age band 1-5) training sums the features of the
labelled subscribers per app, ``N[c, a]``, and scoring computes::

    score(m, c) = log prior(c) + sum_a x[m, a] * log((N[c, a] + alpha) / (N[c] + alpha * V))

with Laplace smoothing ``alpha`` over the ``V`` apps seen in training.  Both
steps are grouped aggregations; the per-app parameter table (apps x 7) is the
only broadcast side and is size-checked.  Probabilities are the softmax of the
class scores.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.operators.sizing import broadcast_if_small

GENDER_CLASSES = ("M", "F")
BAND_CLASSES = (1, 2, 3, 4, 5)
ALPHA = 1.0


def usage_features(summary: DataFrame) -> DataFrame:
    """``mdn, app_id, x``: log-scaled usage time per non-empty subscriber and app.

    Usage without an app says nothing, but its subscriber is kept, with ``x = 0``.
    """
    pos = F.greatest(F.col("total_duration"), F.lit(0)).cast("double")
    return (
        summary.where(F.length("mdn") > 0)
        .select("mdn", "app_id", F.when(F.length("app_id") > 0, F.log1p(pos)).otherwise(0.0).alias("x"))
    )


def _class_cols():
    return [("g_" + c, F.col("gender_label") == c) for c in GENDER_CLASSES] + [
        (f"b_{b}", F.col("age_band") == b) for b in BAND_CLASSES
    ]


def train_naive_bayes(features: DataFrame, answers: DataFrame, alpha: float = ALPHA) -> tuple[DataFrame, dict]:
    """Per-app log-likelihood gains (one column per class) and the per-class constants.

    ``answers`` has ``mdn, gender_label, age_band``.  Returns the parameter table
    ``app_id, w_<class>...`` and a dict of class constants (a handful of numbers).
    """
    labelled = answers.where(F.col("gender_label").isNotNull() | F.col("age_band").isNotNull())
    train = features.where(F.length("app_id") > 0).join(broadcast_if_small(labelled), "mdn", "inner")
    cols = _class_cols()
    per_app = train.groupBy("app_id").agg(
        *[F.sum(F.when(cond, F.col("x")).otherwise(F.lit(0.0))).alias("n_" + name) for name, cond in cols]
    )
    totals = per_app.agg(F.count(F.lit(1)).alias("vocab"), *[F.sum("n_" + n).alias("n_" + n) for n, _ in cols]).first()
    users = train.select("mdn", "gender_label", "age_band").dropDuplicates(["mdn"])
    counts = users.agg(*[F.count(F.when(cond, F.lit(1))).alias("u_" + n) for n, cond in cols]).first()
    vocab = int(totals["vocab"] or 0)
    consts = {"vocab": vocab}
    for prefix, names in (("g_", [f"g_{c}" for c in GENDER_CLASSES]), ("b_", [f"b_{b}" for b in BAND_CLASSES])):
        group_users = sum(int(counts["u_" + n] or 0) for n in names)
        for n in names:
            prior = math.log((int(counts["u_" + n] or 0) + 1.0) / (group_users + len(names)))
            denom = float(totals["n_" + n] or 0.0) + alpha * max(vocab, 1)
            consts[n] = {"prior": prior, "per_unit": math.log(alpha) - math.log(denom)}
    params = per_app.select(
        "app_id",
        *[(F.log(F.col("n_" + n) + F.lit(alpha)) - F.lit(math.log(alpha))).alias("w_" + n) for n, _ in cols],
    )
    return params, consts


def score_naive_bayes(features: DataFrame, params: DataFrame, consts: dict) -> DataFrame:
    """Per subscriber: predicted gender and band with their posterior probabilities."""
    names = [n for n, _ in _class_cols()]
    joined = features.join(broadcast_if_small(params), "app_id", "left")
    sums = joined.groupBy("mdn").agg(
        F.sum("x").alias("x_total"),
        *[F.sum(F.col("x") * F.coalesce(F.col("w_" + n), F.lit(0.0))).alias("s_" + n) for n in names],
    )
    score = {
        n: F.lit(consts[n]["prior"]) + F.col("x_total") * F.lit(consts[n]["per_unit"]) + F.col("s_" + n)
        for n in names
    }

    def softmax_best(group: list[str], labels: list):
        top = F.greatest(*[score[n] for n in group])
        norm = None
        for n in group:
            e = F.exp(score[n] - top)
            norm = e if norm is None else norm + e
        best = None
        for n, lab in reversed(list(zip(group, labels))):
            cond = score[n] == top
            best = F.when(cond, F.lit(lab)) if best is None else F.when(cond, F.lit(lab)).otherwise(best)
        return best, F.lit(1.0) / norm, F.exp(score[group[0]] - top) / norm

    g_names = [f"g_{c}" for c in GENDER_CLASSES]
    b_names = [f"b_{b}" for b in BAND_CLASSES]
    g_best, g_p, male_p = softmax_best(g_names, list(GENDER_CLASSES))
    b_best, b_p, _ = softmax_best(b_names, list(BAND_CLASSES))
    return sums.select(
        "mdn",
        g_best.alias("gender"),
        male_p.alias("male_prob"),
        b_best.cast("int").alias("age_band"),
        b_p.alias("age_band_prob"),
    )
