"""Visit conversion scoring: a logistic model over what is known when a visit starts.

Features are only the visit's own attributes at arrival: traffic tags
(source, campaign, content), device, new or repeat visitor, hour of day and
weekday of the start time, and the landing page. Nothing later in the visit
(other page views, orders) enters, so the score can be used while the visit
is still running.

The label is whether some order names the visit. Visits are split into a
fitting share and a held-out share by a hash of the visit id, so the split
is the same on every run and on every executor, whatever the partitioning.

Everything runs in Spark ML: features are hashed to a fixed width, so no list
of their values is ever built, and logistic regression fits by distributed
gradient aggregation (``treeAggregate``); only the fitted coefficients
live on the driver. Every visit is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.traffic import device_key, ordering_sessions, session_summary

CATEGORICAL = ["utm_source", "utm_campaign", "utm_content", "device_key", "landing_url",
               "hour", "weekday", "is_repeat"]
HASH_BUCKETS = 10_000
FEATURES = 1 << 14  # width of the hashed features, whatever the number of distinct pages
FIT_SHARE = 0.7


def holdout_flag(session_id: Column | str, fit_share: float = FIT_SHARE) -> Column:
    """True for visits held out from fitting, by a stable hash of the visit id."""
    c = F.col(session_id) if isinstance(session_id, str) else session_id
    bucket = F.pmod(F.xxhash64(c), F.lit(HASH_BUCKETS))
    return bucket >= F.lit(int(fit_share * HASH_BUCKETS))


def visit_features(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct visit: its arrival-time features and conversion label."""
    visits = sessions.dropDuplicates(["website_session_id"]).select(
        "website_session_id",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c)
          for c in ("utm_source", "utm_campaign", "utm_content")],
        F.coalesce(device_key("device_type"), F.lit("(none)")).alias("device_key"),
        F.coalesce(F.col("is_repeat_session").cast("string"), F.lit("(none)")).alias("is_repeat"),
        F.coalesce(F.hour("created_at").cast("string"), F.lit("(none)")).alias("hour"),
        F.coalesce(F.dayofweek("created_at").cast("string"), F.lit("(none)")).alias("weekday"),
    )
    landing = session_summary(pageviews).select("website_session_id", "landing_url")
    labelled = visits.join(landing, "website_session_id", "left") \
        .join(ordering_sessions(orders), "website_session_id", "left")
    return labelled.select(
        "website_session_id",
        *[c for c in CATEGORICAL if c != "landing_url"],
        F.coalesce(F.col("landing_url"), F.lit("(none)")).alias("landing_url"),
        F.when(F.col("converted"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        holdout_flag("website_session_id").alias("held_out"),
    )


def conversion_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Hash the features, then fit a logistic regression."""
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="features", numFeatures=FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol="label",
                               regParam=reg_param, maxIter=50)
    return Pipeline(stages=[hasher, model])


def fit_conversion_model(features: DataFrame) -> PipelineModel:
    """Fit on the visits that are not held out."""
    return conversion_pipeline().fit(features.where(~F.col("held_out")))


def score_visits(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(website_session_id, score)`` for every visit; score is P(order) in [0, 1]."""
    scored = model.transform(features)
    return scored.select(
        "website_session_id",
        vector_to_array("probability")[1].cast("double").alias("score"))


def session_conversion_model(sessions: DataFrame, pageviews: DataFrame,
                             orders: DataFrame, model_path: str) -> DataFrame:
    """Fit the model on the fitting share of visits and score every visit.

    The feature table is written to the checkpoint folder first
    (``checkpoint()``), so fitting's several passes and the scoring pass
    reuse it instead of recomputing the page-view aggregation. The fitted
    pipeline is saved to ``model_path`` and scoring uses the saved copy: it
    is the artifact other jobs can score with, and it carries no training
    summary (which holds a reference to the session that tasks cannot
    serialize once the session has used observed metrics).
    """
    features = visit_features(sessions, pageviews, orders).checkpoint()
    fit_conversion_model(features).write().overwrite().save(model_path)
    return score_visits(PipelineModel.load(model_path), features)
