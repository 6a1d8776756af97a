"""Model queries: held-out quality of the classifier and well-formed cost segments."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from carelake.plans import entrypoints as E


def test_classifier_beats_chance_on_held_out_patients(spark, data_root):
    scored = E.high_cost_patient_classifier(spark, f"{data_root}/sf0.01").cache()
    test = scored.where(F.col("split") == "test").select(
        F.col("score").alias("rawPrediction"), F.col("actual_top_decile").cast("double").alias("label")
    )
    assert test.count() > 50
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)
    assert auc > 0.6, auc
    keys = scored.select("patient_id")
    assert keys.count() == keys.distinct().count()
    scored.unpersist()


def test_segments_cover_patients_and_rise_in_cost(spark, data_root):
    d = f"{data_root}/sf0.01"
    segments = E.patient_cost_segments(spark, d)
    profile = E.patient_profile(spark, d).where(F.col("patient_id").isNotNull())
    assert segments.count() == profile.count()
    means = [
        r.m for r in segments.groupBy("segment").agg(F.avg(F.col("total_paid").cast("double")).alias("m")).orderBy("segment").collect()
    ]
    assert means == sorted(means) and len(means) == 4
    again = {r.patient_id: r.segment for r in E.patient_cost_segments(spark, d).collect()}
    assert again == {r.patient_id: r.segment for r in segments.collect()}
