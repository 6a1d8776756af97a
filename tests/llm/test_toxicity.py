from pyspark.sql import functions as F

from carelake.llm.toxicity import score_toxicity
from tests.llm.conftest import sentence


def labelled(spark, documents):
    """Made-up insults ("blargface") mark the toxic texts."""
    rows = [(i, sentence("en", i) + (" you blargface " if i % 2 else " you friend ") + sentence("en", i + 1), "en") for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    return documents(rows), labels


def test_insults_and_their_misspellings_are_found_in_long_texts(spark, documents):
    docs, labels = labelled(spark, documents)
    long = sentence("en", 5, 20_000)
    cases = documents([(1, long + " you blargfaces " + long, None), (2, long, None), (3, None, None), (4, "", None), (None, "blargface", None), (None, "blargface", None)])
    rows = score_toxicity(cases.withColumn("predicted", F.lit("clash")), docs, labels).collect()
    assert sorted((r.doc_id or 0, r.predicted) for r in rows) == [(0, 1), (0, 1), (1, 1), (2, 0), (3, 0), (4, 0)]
    assert all(0 <= r.score <= 1 for r in rows)


def test_without_examples_every_score_is_zero(spark, documents):
    docs, labels = labelled(spark, documents)
    assert {r.score for r in score_toxicity(docs, docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), docs, labels).count() == 0
