"""Churn risk scoring, its fairness across user groups, and notification uplift.

The classifier is Spark ML logistic regression on standardized per-user
features (distributed L-BFGS), so training and scoring scale like the
feature table itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flag_as_int
from .ordering import exact_quantiles

FEATURE_COLUMNS = ("tenure_days", "active_days", "total_lessons", "total_xp", "total_minutes",
                   "goal_days", "longest_streak", "days_since_active", "sessions", "avg_accuracy",
                   "avg_session_minutes", "notifications", "open_rate", "click_rate")


def is_holdout(user_id: str = "user_id"):
    """Holdout users: lower-case hex MD5 of the decimal user id starts with 0-3."""
    return F.substring(F.md5(F.col(user_id).cast("string")), 1, 1).isin("0", "1", "2", "3")


def _prepare(features: DataFrame) -> DataFrame:
    # A never-active user is idle for longer than any active one: tenure + 1 stands in.
    idle = F.coalesce(F.col("days_since_active"), F.col("tenure_days") + 1)
    return features.select("user_id", *[
        (idle if c == "days_since_active" else F.col(c)).cast("double").alias(c) for c in FEATURE_COLUMNS])


@dataclass
class ChurnModel:
    model: PipelineModel
    scores: DataFrame
    holdout_auc: float


def train_churn_model(features: DataFrame, labels: DataFrame, folder: str | None = None) -> ChurnModel:
    """Fit a churn classifier on non-holdout labelled users and score every feature row.

    Returns the fitted pipeline, the scores (``user_id, churn_score``) and the
    holdout ROC AUC.  With a ``folder``, the pipeline is saved there as
    ``model`` and the AUC as the one-row table ``quality``.
    """
    prepared = _prepare(features)
    labelled = (prepared.join(labels.where(F.col("churn_flag").isNotNull())
                              .select("user_id", flag_as_int("churn_flag").cast("double").alias("label")),
                              "user_id", "inner"))
    train = labelled.where(~is_holdout())
    holdout = labelled.where(is_holdout())
    inputs = list(FEATURE_COLUMNS)
    imputed = [f"{c}__i" for c in inputs]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(model.transform(holdout))
    if folder:
        model.save(f"{folder}/model")
        features.sparkSession.createDataFrame([(auc,)], "holdout_auc double").write.parquet(f"{folder}/quality")
    scores = model.transform(prepared).select(
        "user_id", vector_to_array("probability").getItem(1).alias("churn_score"))
    return ChurnModel(model, scores, auc)


def age_band(age: str = "age"):
    a = F.col(age)
    return (F.when(a.isNull(), F.lit(None)).when(a < 25, "18-24").when(a < 35, "25-34")
            .when(a < 45, "35-44").when(a < 55, "45-54").otherwise("55+"))


def churn_model_fairness(scores: DataFrame, labels: DataFrame, users: DataFrame,
                         threshold: float = 0.5) -> DataFrame:
    """Predicted and actual churn, error rates and calibration gap per demographic group.

    Groups are gender, country, age band, device and premium status; each
    user counts once per distinct group value.
    """
    demo = users.select("user_id", F.col("gender").cast("string").alias("gender"),
                        F.col("country").cast("string").alias("country"),
                        age_band().alias("age_band"), F.col("device_type").alias("device_type"),
                        F.col("is_premium").cast("string").alias("is_premium"))
    stacked = demo.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
        for d in ("gender", "country", "age_band", "device_type", "is_premium")])).alias("s")) \
        .select("user_id", "s.dimension", "s.value").where(F.col("value").isNotNull()).distinct()
    scored = (scores.join(labels.where(F.col("churn_flag").isNotNull())
                          .select("user_id", flag_as_int("churn_flag").alias("y")), "user_id")
              .withColumn("p", (F.col("churn_score") >= threshold).cast("int")))
    j = stacked.join(scored, "user_id")
    agg = j.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("users"), F.avg("churn_score").alias("mean_score"),
        F.avg("p").alias("predicted_rate"), F.avg("y").alias("actual_rate"),
        F.sum(F.when((F.col("p") == 1) & (F.col("y") == 0), 1).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("y") == 0, 1).otherwise(0)).alias("neg"),
        F.sum(F.when((F.col("p") == 0) & (F.col("y") == 1), 1).otherwise(0)).alias("fn"),
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).alias("pos"),
        F.avg((F.col("p") == F.col("y")).cast("int")).alias("accuracy"))
    return agg.select("dimension", "value", "users", "mean_score", "predicted_rate", "actual_rate",
                      (F.col("mean_score") - F.col("actual_rate")).alias("calibration_gap"),
                      F.when(F.col("neg") > 0, F.col("fp") / F.col("neg")).alias("false_positive_rate"),
                      F.when(F.col("pos") > 0, F.col("fn") / F.col("pos")).alias("false_negative_rate"),
                      "accuracy")


def notification_uplift(features: DataFrame, labels: DataFrame, users: DataFrame) -> DataFrame:
    """Stratified estimate of the effect of notification exposure on retention and streak length.

    Treatment: a user's notifications per day of tenure is above the median
    rate.  Users are stratified by tenure quarter-year, premium status and
    learning motivation; the adjusted effect is the size-weighted mean of
    within-stratum differences over strata holding both groups, which removes
    the confounding of tenure (older users have both more notifications and
    longer retention).
    """
    rate = F.col("notifications") / F.greatest(F.col("tenure_days"), F.lit(1))
    base = (features.where(F.col("tenure_days").isNotNull())
            .select("user_id", "longest_streak", rate.alias("rate"),
                    F.floor(F.col("tenure_days") / 91).alias("tenure_q"))
            .join(labels.select("user_id", "retention_days"), "user_id", "left")
            .join(users.groupBy("user_id").agg(F.max("is_premium").alias("premium"),
                                               F.max("learning_motivation").alias("motivation")),
                  "user_id", "left"))
    median_rate = exact_quantiles(base, "rate", [0.5]).select("quantile").scalar()
    treated = base.withColumn("t", (F.col("rate") > median_rate).cast("int"))
    outcomes = treated.select("t", "tenure_q", "premium", "motivation", F.explode(F.array(
        F.struct(F.lit("retention_days").alias("outcome"), F.col("retention_days").cast("double").alias("y")),
        F.struct(F.lit("longest_streak").alias("outcome"), F.col("longest_streak").cast("double").alias("y")),
    )).alias("o")).select("t", "tenure_q", "premium", "motivation", "o.outcome", "o.y").where(F.col("y").isNotNull())
    strata = outcomes.groupBy("outcome", "tenure_q", "premium", "motivation").agg(
        F.count(F.when(F.col("t") == 1, 1)).alias("n1"), F.count(F.when(F.col("t") == 0, 1)).alias("n0"),
        F.avg(F.when(F.col("t") == 1, F.col("y"))).alias("m1"), F.avg(F.when(F.col("t") == 0, F.col("y"))).alias("m0"))
    both = (F.col("n1") > 0) & (F.col("n0") > 0)
    size = F.col("n1") + F.col("n0")
    adjusted = strata.groupBy("outcome").agg(
        (F.sum(F.when(both, size * (F.col("m1") - F.col("m0")))) / F.sum(F.when(both, size))).alias("adjusted_effect"),
        F.count(F.when(both, 1)).alias("strata_used"))
    naive = outcomes.groupBy("outcome").agg(
        F.count(F.when(F.col("t") == 1, 1)).alias("treated_users"),
        F.count(F.when(F.col("t") == 0, 1)).alias("control_users"),
        F.avg(F.when(F.col("t") == 1, F.col("y"))).alias("treated_mean"),
        F.avg(F.when(F.col("t") == 0, F.col("y"))).alias("control_mean"))
    return (naive.join(adjusted, "outcome")
            .select("outcome", "treated_users", "control_users", "treated_mean", "control_mean",
                    (F.col("treated_mean") - F.col("control_mean")).alias("naive_effect"),
                    "adjusted_effect", "strata_used"))
