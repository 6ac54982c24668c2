"""The booking propensity model ranks held-out loans better than chance."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerflow.plans import funnel_reports


def test_held_out_ranking(spark, medium):
    data = funnel_reports.booking_features(funnel_reports.loan_funnel_run(spark, medium))
    known = data.filter(F.col("label").isNotNull())
    train, held_out = known.randomSplit([0.8, 0.2], seed=7)
    model = funnel_reports.fit_booking_model(train)
    scored = funnel_reports.score_loans(model, held_out).join(held_out.select("loan_id", "label"), "loan_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="booking_score", labelCol="label").evaluate(scored)
    assert auc > 0.6
    assert scored.filter((F.col("booking_score") < 0) | (F.col("booking_score") > 1)).count() == 0


def test_scores_cover_every_open_loan(spark, small):
    scores = funnel_reports.booking_propensity(spark, small)
    data = funnel_reports.booking_features(funnel_reports.loan_funnel_run(spark, small))
    assert scores.count() == data.filter(F.col("label").isNull()).count()
