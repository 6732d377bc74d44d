"""Profile scores turned into probabilities that agree with surveyed answers.

Each score gets a calibration of its own: the non-decreasing function of the
score that lies closest to the outcomes in the panel (isotonic regression).
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.schemas import AGE, GENDER, SCORES

CALIBRATED = ("male", *AGE)


def outcome(score: str) -> Column:
    """1.0 if the surveyed answer is the one that ``score`` stands for, else 0.0; NULL without an answer."""
    answer = F.col("gender_label") == "M" if score == "male" else F.col("age_band") == AGE.index(score) + 1
    return answer.cast("double")


def tells_something(score: str) -> Column:
    """Whether any score of the same kind, gender or age, is other than zero."""
    return F.greatest(*(F.abs(F.col(c)) for c in (GENDER if score == "male" else AGE))) > 0


def fit_calibrations(surveyed: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """A calibration for each score that anyone in ``surveyed`` (profiles with answers) can teach."""
    models = {}
    for score in CALIBRATED:
        taught = surveyed.where(tells_something(score) & outcome(score).isNotNull())
        # Scores have three decimals, so few rows are left whatever the panel's size.
        points = taught.groupBy(F.col(score).alias("score")).agg(F.avg(outcome(score)).alias("share"), F.count("*").cast("double").alias("weight"))
        points = points.persist()
        if not points.isEmpty():
            regression = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight")
            models[score] = regression.fit(points)
        points.unpersist()
    return models


def calibrate(profiles: DataFrame, models: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """``profiles`` with calibrated scores; the five age scores add up to 1, or are all 0.

    Scores of a kind are NULL where the profile has only zeros, or where there is no calibration.
    """
    others = [c for c in profiles.columns if c not in SCORES]
    rows = profiles
    for score in CALIBRATED:
        if score in models:
            rows = models[score].setFeaturesCol(score).setPredictionCol(f"_{score}").transform(rows)
        else:
            rows = rows.withColumn(f"_{score}", F.lit(None).cast("double"))
    male = F.when(tells_something("male"), F.col("_male"))
    total = sum((F.col(f"_{c}") for c in AGE[1:]), F.col(f"_{AGE[0]}"))
    ages = [F.when(tells_something(c), F.when(total > 0, F.col(f"_{c}") / total).when(total == 0, 0.0)).alias(c) for c in AGE]
    return rows.select(*others, male.alias("male"), (1 - male).alias("female"), *ages)


def squared_errors(surveyed: DataFrame, models: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """``score, profiles, before, after``: mean squared difference from the answers, without and with calibration."""
    answers = ["gender_label", "age_band"]
    after = calibrate(surveyed.select("mdn", *answers, *SCORES, F.struct(*SCORES).alias("raw")), models)
    rows = []
    for score in CALIBRATED:
        known = F.col(score).isNotNull() & outcome(score).isNotNull()
        errors = [F.when(known, F.pow(value - outcome(score), 2)) for value in (F.col("raw")[score], F.col(score))]
        rows.append(F.struct(F.lit(score).alias("score"), errors[0].alias("before"), errors[1].alias("after")))
    errors = after.select(F.explode(F.array(*rows)).alias("e")).select("e.*")
    return errors.groupBy("score").agg(F.count("before").alias("profiles"), F.avg("before").alias("before"), F.avg("after").alias("after"))
