"""The panel-trained classifier beats the majority class on held-out panel subscribers."""

from pyspark.sql import functions as F

from audiencelens.operators.classifier import score_naive_bayes, train_naive_bayes, usage_features
from audiencelens.operators.panel import latest_answers
from audiencelens.plans import common
from audiencelens.sources import tables


def test_held_out_accuracy_beats_majority(spark, data_root):
    folder = f"{data_root}/sf0.1"
    features = usage_features(common.usage_summary(spark, folder)).checkpoint(eager=True)
    answers = latest_answers(tables.panel_labels(spark, folder))
    held_out = F.pmod(F.xxhash64("mdn"), F.lit(4)) == 0
    params, consts = train_naive_bayes(features, answers.where(~held_out))
    test = answers.where(held_out & F.col("gender_label").isNotNull())
    scored = score_naive_bayes(features, params, consts).join(test, "mdn", "inner")
    rows = scored.select("gender", "gender_label").collect()
    assert len(rows) >= 20
    accuracy = sum(r.gender == r.gender_label for r in rows) / len(rows)
    majority = max(sum(r.gender_label == g for r in rows) for g in ("M", "F")) / len(rows)
    assert accuracy > majority, (accuracy, majority)


def test_every_subscriber_is_scored_once(spark, sf001):
    from audiencelens.plans.panel import train_demographic_classifier

    out = train_demographic_classifier(spark, sf001)
    n = out.count()
    assert n == out.select("mdn").distinct().count()
    subscribers = common.usage_summary(spark, sf001).where(F.length("mdn") > 0).select("mdn").distinct().count()
    assert n == subscribers
    bad = out.where((F.col("male_prob") < 0) | (F.col("male_prob") > 1) | ~F.col("gender").isin("M", "F"))
    assert bad.count() == 0
