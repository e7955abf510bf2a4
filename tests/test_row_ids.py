"""Features and predictions stay with the review they were derived from."""

from __future__ import annotations

from pyspark.sql import functions as F
from revista.plans import text


def test_text_features_match_their_own_review(spark, sf001):
    features = text.text_features(spark, sf001).groupBy("review_id", F.concat_ws(" ", "normalized").alias("words")).count()
    alone = text.normalize_tokens(spark, sf001).where(F.size("normalized") > 0)
    alone = alone.groupBy("review_id", F.concat_ws(" ", "normalized").alias("words")).count()
    assert features.count() > 1000
    assert features.exceptAll(alone).isEmpty()
    assert alone.exceptAll(features).isEmpty()
