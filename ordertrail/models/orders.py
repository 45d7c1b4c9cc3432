"""Models over per-order features: review rating and cancellation risk.

Features come from the fact table, reduced to one row per confirmation number (package lines
and stored versions repeat an order's measures, so the measures are taken once). Cross-validation
chooses between linear models and boosted trees; the linear ones include one so strongly
regularised that it gives every order nearly the same value, for data in which features say nothing.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import Evaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import minutes_between
from ordertrail.operators.lines import CN
from ordertrail.operators.snapshots import order_snapshot_latest
from ordertrail.session import work_dir

NUMERIC = (
    "executed_revenue", "booked_revenue_at_booking", "booked_revenue_at_move_start",
    "number_of_pros_booked", "number_of_pros_actual", "total_minutes_worked",
    "payment_amount", "deposit_amount", "total_discount_ammount", "promo_amount",
    "appeasement_amount", "pro_payment_total", "number_of_damage_claims", "damage_amount",
)


def order_features(facts: DataFrame) -> DataFrame:
    """One row per confirmation number with numeric features and the review score."""
    start_delay = minutes_between("booked_start_time_at_move_start", "actual_start_time_ts")
    booked_hours = minutes_between("booked_start_time_at_move_start", "booked_end_time_at_move_start") / 60
    lead_days = minutes_between("created_ts", "booked_start_time_at_booking") / 1440
    numeric = [F.max(F.col(c).cast("double")).alias(c) for c in NUMERIC]
    return facts.groupBy(CN).agg(
        *numeric,
        F.max(start_delay.cast("double")).alias("start_delay_minutes"),
        F.max(booked_hours.cast("double")).alias("booked_hours"),
        F.max(lead_days.cast("double")).alias("lead_days"),
        F.max(F.col("affiliated_partner_sfid").isNotNull().cast("double")).alias("has_partner"),
        F.max(F.coalesce(F.col("is_guaranteed"), F.lit(False)).cast("double")).alias("guaranteed"),
        F.max(F.coalesce(F.col("is_longdistance"), F.lit(False)).cast("double")).alias("long_distance"),
        F.max(F.col("package_code").isNotNull().cast("double")).alias("has_package"),
        F.max("order_review_score").alias("order_review_score"),
    )


FEATURES = (*NUMERIC, "start_delay_minutes", "booked_hours", "lead_days", "has_partner",
            "guaranteed", "long_distance", "has_package")


def _prepare(columns: tuple[str, ...]) -> list:
    """A missing measure means none of it (no promos, no damage, no payouts): 0."""
    return [VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="keep")]


def _filled(features: DataFrame) -> DataFrame:
    """Features with missing measures as 0, checkpointed: training passes over them many times
    and must not recompute the fact table each pass."""
    work_dir(features.sparkSession)
    return features.fillna(0.0, subset=list(FEATURES)).checkpoint()


#: Boosted trees are shallow and few: features of one order interact little, and each tree is a pass.
TREES = {"maxDepth": 3, "maxIter": 10, "seed": 1}
REGULARISATION = (0.01, 1.0, 100.0)
FOLDS = 3


def best_model(rows: DataFrame, columns: tuple[str, ...], candidates: list[Estimator], evaluator: Evaluator) -> PipelineModel:
    """The candidate with the best cross-validated score, trained on all rows."""
    pipeline = Pipeline(stages=[])
    grid = ParamGridBuilder().addGrid(pipeline.stages, [[*_prepare(columns), c] for c in candidates]).build()
    search = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=FOLDS, seed=1, parallelism=4)
    return search.fit(rows).bestModel


def rating_model(features: DataFrame) -> PipelineModel:
    """Regression of the mean review rating on order features (rated orders only)."""
    rated = features.filter(F.col("order_review_score").isNotNull())
    label = "order_review_score"
    candidates = [LinearRegression(labelCol=label, regParam=r) for r in REGULARISATION] + [GBTRegressor(labelCol=label, **TREES)]
    return best_model(rated, FEATURES, candidates, RegressionEvaluator(labelCol=label, metricName="mse"))


def rating_prediction(facts: DataFrame, move_order: DataFrame) -> DataFrame:
    """Predicted review rating (1 to 5) for every completed order, next to its actual score."""
    features = _filled(order_features(facts))
    model = rating_model(features)
    completed = order_snapshot_latest(move_order).filter(F.col("order_status") == "COMPLETED")
    scored = model.transform(features.join(completed.select(CN).distinct(), CN, "left_semi"))
    predicted = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
    return scored.select(CN, "order_review_score", predicted.alias("predicted_rating"))


#: What is known while an order is open; revenue, work and payouts come with its completion.
KNOWN_EARLY = ("booked_revenue_at_booking", "booked_revenue_at_move_start", "number_of_pros_booked",
               "promo_amount", "booked_hours", "lead_days", "has_partner", "guaranteed", "long_distance", "has_package")
OPEN_STATUSES = ("BOOKED", "IN_PROGRESS", "DRAFT")


def cancellation_model(finished: DataFrame) -> PipelineModel:
    """Classification of finished orders (``label`` 1: cancelled) by what was known early."""
    candidates = [LogisticRegression(regParam=r) for r in REGULARISATION] + [GBTClassifier(**TREES)]
    return best_model(finished, KNOWN_EARLY, candidates, MulticlassClassificationEvaluator(metricName="logLoss"))


def with_status(facts: DataFrame, move_order: DataFrame) -> DataFrame:
    """Features of every confirmation number with the newest status of its order.

    An order without lines has no facts yet; its missing measures count as 0.
    """
    status = order_snapshot_latest(move_order).filter(F.col(CN).isNotNull()).groupBy(CN).agg(
        F.max("order_status").alias("order_status")
    )
    label = (F.col("order_status") == "CANCELLED").cast("double")
    return _filled(status.join(order_features(facts), CN, "left")).withColumn("label", label)


def cancellation_risk(facts: DataFrame, move_order: DataFrame) -> DataFrame:
    """Probability that each open order ends cancelled, learned from finished orders."""
    rows = with_status(facts, move_order)
    model = cancellation_model(rows.filter(F.col("order_status").isin("COMPLETED", "CANCELLED")))
    scored = model.transform(rows.filter(F.col("order_status").isin(*OPEN_STATUSES)))
    return scored.select(CN, "order_status", vector_to_array("probability")[1].alias("cancel_probability"))
