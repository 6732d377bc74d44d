"""Surveyed panel answers: cleaning, agreement with profiles, and weights learned from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.operators.profiles import dominant_segments
from audiencelens.operators.sizing import broadcast_if_small
from audiencelens.schemas import AGE


def gender_label(raw):
    """``'M'``/``'F'`` from free-text answers (trimmed, any case, ``m``/``male``/``f``/``female``), else NULL."""
    clean = F.lower(F.regexp_replace(raw, r"^\s+|\s+$", ""))
    return F.when(clean.isin("m", "male"), F.lit("M")).when(clean.isin("f", "female"), F.lit("F"))


def latest_answers(panel: DataFrame) -> DataFrame:
    """One answer per ``mdn``: the latest ``recorded_at`` (ties: greatest gender text, then band).

    Columns ``mdn, gender_label, age_band``.
    """
    pick = F.max_by(
        F.struct("gender", "age_band"), F.struct("recorded_at", "gender", "age_band")
    ).alias("a")
    latest = panel.groupBy("mdn").agg(pick)
    return latest.select("mdn", gender_label(F.col("a.gender")).alias("gender_label"), F.col("a.age_band").alias("age_band"))


def profile_agreement(profiles: DataFrame, answers: DataFrame) -> DataFrame:
    """Confusion counts ``kind, label, predicted, subscribers`` for gender and age band."""
    seg = dominant_segments(profiles).select(
        "mdn",
        F.when(F.col("gender_segment") == "male", F.lit("M"))
        .when(F.col("gender_segment") == "female", F.lit("F"))
        .otherwise(F.lit("none"))
        .alias("pred_gender"),
        F.col("age_band").cast("string").alias("pred_band"),
    )
    joined = seg.join(broadcast_if_small(answers), "mdn", "inner")
    # One pass over the join: each panel subscriber yields up to two (kind, label, predicted) rows.
    pairs = F.array(
        F.when(
            F.col("gender_label").isNotNull(),
            F.struct(F.lit("gender").alias("kind"), F.col("gender_label").alias("label"), F.col("pred_gender").alias("predicted")),
        ),
        F.when(
            F.col("age_band").isNotNull(),
            F.struct(
                F.lit("age_band").alias("kind"),
                F.col("age_band").cast("string").alias("label"),
                F.col("pred_band").alias("predicted"),
            ),
        ),
    )
    exploded = joined.select(F.explode(pairs).alias("p")).where(F.col("p").isNotNull()).select("p.*")
    return exploded.groupBy("kind", "label", "predicted").agg(F.count(F.lit(1)).alias("subscribers"))


def weights_from_panel(summary: DataFrame, answers: DataFrame) -> DataFrame:
    """Per app used by labelled panel subscribers: gender and age-band shares of usage time.

    ``male``/``female`` are the time shares of 'M'/'F' users among gender-labelled
    users; ``age1..age5`` the shares by band among band-labelled users; all zero
    when a group's time totals 0.
    """
    labelled = answers.where(F.col("gender_label").isNotNull() | F.col("age_band").isNotNull())
    usage = summary.where(F.length("app_id") > 0).select("mdn", "app_id", "total_duration")
    joined = usage.join(broadcast_if_small(labelled), "mdn", "inner")
    t = F.col("total_duration")
    zero = F.lit(0).cast("long")

    def time_where(cond):
        return F.coalesce(F.sum(F.when(cond, t)), zero)

    # (mdn, app_id) pairs are unique in the summary, so a plain count counts users.
    agg = joined.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("labelled_users"),
        time_where(F.col("gender_label") == "M").alias("t_m"),
        time_where(F.col("gender_label") == "F").alias("t_f"),
        *[time_where(F.col("age_band") == i).alias(f"t_{i}") for i in range(1, 6)],
    )
    g_total = F.col("t_m") + F.col("t_f")
    a_total = F.col("t_1") + F.col("t_2") + F.col("t_3") + F.col("t_4") + F.col("t_5")

    def share(part, total):
        return F.when(total != 0, part / total).otherwise(F.lit(0.0)).cast("double")

    return agg.select(
        "app_id",
        "labelled_users",
        share(F.col("t_m"), g_total).alias("male"),
        share(F.col("t_f"), g_total).alias("female"),
        *[share(F.col(f"t_{i}"), a_total).alias(c) for i, c in zip(range(1, 6), AGE)],
    )


def weight_drift(catalogue_shares: DataFrame, panel_weights: DataFrame) -> DataFrame:
    """Per app in both: L1 distance between catalogue weight shares and panel-estimated shares.

    ``catalogue_shares`` has ``app_id`` and the seven shares of the current
    weights; ``panel_weights`` is the output of :func:`weights_from_panel`.
    """
    est = panel_weights.select("app_id", "labelled_users", *[F.col(c).alias("p_" + c) for c in ("male", "female") + AGE])
    joined = catalogue_shares.join(est, "app_id", "inner")

    def l1(cols):
        total = None
        for c in cols:
            term = F.abs(F.col(c) - F.col("p_" + c))
            total = term if total is None else total + term
        return total

    return joined.select("app_id", "labelled_users", l1(("male", "female")).alias("gender_l1"), l1(AGE).alias("age_l1"))


def backtest(answers: DataFrame, profiles: dict[str, DataFrame]) -> DataFrame:
    """How often profiles name the surveyed gender and age band: one row per kind and set of profiles.

    ``profiles`` are named by the weights they were built with.  ``labelled``
    counts all ``answers`` of a kind, ``profiled`` those with a profile and
    ``correct`` those whose dominant segment is the answer; ``accuracy`` is
    correct / labelled, NULL without labels.
    """
    answers = broadcast_if_small(answers)
    rows = None

    def judged(kind: str, label: Column, predicted: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), label.alias("label"), predicted.alias("predicted"))

    for name, built in profiles.items():
        segments = dominant_segments(built).select("mdn", "gender_segment", F.col("age_band").cast("string").alias("predicted_band"))
        gender = F.when(F.col("gender_segment") == "male", F.lit("M")).when(F.col("gender_segment") == "female", F.lit("F"))
        kinds = F.array(
            judged("gender", F.col("gender_label"), gender),
            judged("age_band", F.col("age_band").cast("string"), F.col("predicted_band")),
        )
        joined = answers.join(segments, "mdn", "left").select(
            F.lit(name).alias("weights"), F.col("gender_segment").isNotNull().alias("profiled"), F.explode(kinds).alias("k")
        )
        rows = joined if rows is None else rows.unionByName(joined)
    known = F.col("k.label").isNotNull()
    counts = rows.groupBy("k.kind", "weights").agg(
        F.count_if(known).alias("labelled"),
        F.count_if(known & F.col("profiled")).alias("profiled"),
        F.count_if(F.coalesce(F.col("k.label") == F.col("k.predicted"), F.lit(False))).alias("correct"),
    )
    # Every kind and set of profiles has a row, also without any answer.
    named = [(kind, name) for kind in ("gender", "age_band") for name in profiles]
    expected = answers.sparkSession.createDataFrame(named, "kind string, weights string")
    zero = F.lit(0).cast("long")
    counted = expected.join(counts, ["kind", "weights"], "left").select(
        "kind", "weights", *(F.coalesce(c, zero).alias(c) for c in ("labelled", "profiled", "correct"))
    )
    return counted.withColumn("accuracy", F.when(F.col("labelled") > 0, F.col("correct") / F.col("labelled")))
