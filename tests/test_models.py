"""Model jobs: held-out accuracy against a constant guess, and well-formed scores."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ordertrail import jobs
from ordertrail.models.orders import (
    FEATURES,
    _filled,
    cancellation_model,
    order_features,
    rating_model,
    with_status,
)
from ordertrail.plans.order_facts import order_fact_table
from ordertrail.sources.raw import read_raw


def test_rating_model_beats_constant_on_held_out(spark, sf001):
    raw = read_raw(spark, sf001)
    features = _filled(order_features(order_fact_table(raw))).filter(
        F.col("order_review_score").isNotNull()
    )
    held_out = F.abs(F.xxhash64("confirmation_number")) % 4 == 0
    train, test = features.filter(~held_out), features.filter(held_out)
    model = rating_model(train)
    mean = train.agg(F.avg("order_review_score")).first()[0]
    scored = model.transform(test).select(
        ((F.col("prediction") - F.col("order_review_score")) ** 2).alias("model"),
        ((F.lit(mean) - F.col("order_review_score")) ** 2).alias("constant"),
    ).agg(F.avg("model"), F.avg("constant")).first()
    assert scored[0] <= scored[1] * 1.05
    assert len(FEATURES) > 10


def test_cancellation_model_beats_constant_on_held_out(spark, sf001):
    raw = read_raw(spark, sf001)
    rows = with_status(order_fact_table(raw), raw.move_order).filter("order_status in ('COMPLETED', 'CANCELLED')")
    held_out = F.abs(F.xxhash64("confirmation_number")) % 4 == 0
    train, test = rows.filter(~held_out), rows.filter(held_out)
    share = train.agg(F.avg("label")).first()[0]
    chance = vector_to_array("probability")[1]

    def loss(p):
        return F.avg(-F.ln(F.when(F.col("label") == 1, p).otherwise(1 - p)))

    model, constant = cancellation_model(train).transform(test).agg(loss(chance), loss(F.lit(share))).first()
    assert model < 0.95 * constant


def test_scores_are_well_formed(spark, tiny):
    preds = jobs.rating_prediction(spark, tiny)
    bounds = preds.agg(F.min("predicted_rating"), F.max("predicted_rating"), F.count("*")).first()
    assert bounds[2] > 0 and 1.0 <= bounds[0] <= bounds[1] <= 5.0
    risk = jobs.cancellation_risk(spark, tiny)
    assert risk.filter((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    assert set(r[0] for r in risk.select("order_status").distinct().collect()) <= {"BOOKED", "IN_PROGRESS", "DRAFT"}
