"""Jobs that use the surveyed panel: agreement, learned weights and a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.operators.calibration import calibrate, fit_calibrations, squared_errors
from audiencelens.operators.classifier import score_naive_bayes, train_naive_bayes, usage_features
from audiencelens.functions.scores import float32_shares_sql
from audiencelens.operators.panel import backtest, latest_answers, profile_agreement, weight_drift, weights_from_panel
from audiencelens.schemas import AGE, GENDER, SCORES
from audiencelens.operators.profiles import build_profiles
from audiencelens.operators.sizing import broadcast_if_small
from audiencelens.operators.store import loadable_profiles
from audiencelens.operators.weights import attach_weights
from audiencelens.plans import common
from audiencelens.sources import tables
from audiencelens.sources.workspace import new_run_folder, saved, shared_root


def panel_profile_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of panel answers against profile predictions, for gender and age band."""
    answers = latest_answers(tables.panel_labels(spark, tables_dir))
    joined = attach_weights(common.summary_of(spark, tables_dir, answers), common.weights(spark, tables_dir), with_name=False)
    return profile_agreement(loadable_profiles(build_profiles(joined)), answers)


def estimate_app_weights_from_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: gender and age-band weights from the usage time of labelled panel subscribers."""
    answers = latest_answers(tables.panel_labels(spark, tables_dir))
    return weights_from_panel(common.summary_of(spark, tables_dir, answers), answers)


def backtest_panel_weights(summary: DataFrame, catalogue: DataFrame, panel: DataFrame, split: DataFrame) -> DataFrame:
    """Compare profiles by ``catalogue`` weights with those by weights learned from the panel, on held-out subscribers.

    ``split`` names who is held out; their answers are only compared with
    profiles, never learned from.  Only panel subscribers are profiled.
    """
    answers = latest_answers(panel).withColumn("age_band", F.when(F.col("age_band").between(1, 5), F.col("age_band")))
    held_out = split.where("held_out").select("mdn").distinct()
    judged = saved(answers.join(held_out, "mdn", "left_semi").where(F.length("mdn") > 0))
    learned = weights_from_panel(summary, answers.join(held_out, "mdn", "left_anti"))
    learned = saved(learned.select("app_id", *(F.col(c).cast("float").alias(c) for c in SCORES)))
    own = summary.join(judged, "mdn", "left_semi")
    weights = {"catalogue": catalogue, "panel": learned}
    return backtest(judged, {name: build_profiles(attach_weights(own, w, with_name=False)) for name, w in weights.items()})


def weights_from_panel_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether app weights learned from the panel name held-out subscribers better than the catalogue does."""
    return backtest_panel_weights(
        saved(common.summary_of(spark, tables_dir, tables.panel_labels(spark, tables_dir))),
        common.weights(spark, tables_dir),
        tables.panel_labels(spark, tables_dir),
        tables.read_table(spark, tables_dir, "panel_split", "mdn", "held_out"),
    )


def calibrate_by_panel(profiles: DataFrame, panel: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``profiles`` with scores calibrated by the panel, and the errors on held-out subscribers before and after.

    ``split`` names who is held out; their answers only measure the errors.
    """
    answers = latest_answers(panel).withColumn("age_band", F.when(F.col("age_band").between(1, 5), F.col("age_band")))
    held_out = split.where("held_out").select("mdn", F.lit(True).alias("held_out")).distinct()
    surveyed = saved(profiles.join(broadcast_if_small(answers), "mdn").join(held_out, "mdn", "left"))
    models = fit_calibrations(surveyed.where(F.col("held_out").isNull()))
    return calibrate(profiles, models), squared_errors(surveyed.where("held_out"), models)


def calibrated_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles whose scores are probabilities that agree with the panel; also writes the held-out errors."""
    profiles = saved(loadable_profiles(common.profiles(spark, tables_dir)).select("mdn", *SCORES))
    split = tables.read_table(spark, tables_dir, "panel_split", "mdn", "held_out")
    calibrated, errors = calibrate_by_panel(profiles, tables.panel_labels(spark, tables_dir), split)
    errors.write.parquet(new_run_folder(spark, "calibration_errors"))
    return calibrated.select("mdn", *SCORES)


def train_demographic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train naive Bayes on all panel answers and score every subscriber in the log.

    Columns ``mdn, gender, male_prob, age_band, age_band_prob, labelled``.
    """
    # Training and scoring both read the features: materialise them once in the
    # checkpoint folder so the log is scanned and summarised a single time.
    shared_root(spark)
    features = usage_features(common.usage_summary(spark, tables_dir)).checkpoint(eager=True)
    answers = latest_answers(tables.panel_labels(spark, tables_dir))
    params, consts = train_naive_bayes(features, answers)
    scored = score_naive_bayes(features, params, consts)
    labelled = answers.where(F.col("gender_label").isNotNull() | F.col("age_band").isNotNull()).select(
        "mdn", F.lit(True).alias("labelled")
    )
    return scored.join(labelled, "mdn", "left").select(
        "mdn", "gender", "male_prob", "age_band", "age_band_prob",
        F.coalesce("labelled", F.lit(False)).alias("labelled"),
    )


def app_weight_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued app used by labelled panel subscribers: distance between catalogue and panel weights."""
    weights = common.weights(spark, tables_dir)
    shares = weights.select(
        "app_id", *[F.expr(e).alias(c) for e, c in zip(float32_shares_sql(GENDER) + float32_shares_sql(AGE), SCORES)]
    )
    answers = latest_answers(tables.panel_labels(spark, tables_dir))
    return weight_drift(shares, weights_from_panel(common.summary_of(spark, tables_dir, answers), answers))
