"""Sentiment inputs, splits and the text chain against expected-result SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revista.plans import text
from tests.oracle import assert_same_rows

CASES = [
    (text.sentiment_input, text.SENTIMENT_INPUT_SQL),
    (text.stratified_test_split, text.STRATIFIED_TEST_SPLIT_SQL),
    (text.sentiment_train_split, text.SENTIMENT_TRAIN_SPLIT_SQL),
    (text.split_class_shares, text.SPLIT_CLASS_SHARES_SQL),
    (text.split_sentences, text.SPLIT_SENTENCES_SQL),
    (text.tokenize_reviews, text.TOKENIZE_REVIEWS_SQL),
    (text.lemmatize_tokens, text.LEMMATIZE_TOKENS_SQL),
    (text.normalize_tokens, text.NORMALIZE_TOKENS_SQL),
    (text.embed_tokens, text.EMBED_TOKENS_SQL),
    (text.mean_review_vectors, text.MEAN_REVIEW_VECTORS_SQL),
    (text.vocabulary_terms, text.VOCABULARY_TERMS_SQL),
    (text.term_frequencies, text.TERM_FREQUENCIES_SQL),
    (text.tf_idf_weights, text.TF_IDF_WEIGHTS_SQL),
    (text.embedding_coverage, text.EMBEDDING_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_text_query_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    if query is text.embed_tokens:
        # 100 values per token: compare each vector by its sum and its ends.
        got = query(spark, tables).select(
            "review_id", "position", "token",
            F.aggregate("vector", F.lit(0.0), lambda a, x: a + x).alias("total"),
            F.col("vector")[0].alias("first"), F.col("vector")[99].alias("last"),
        )
        sql = f"SELECT review_id, position, token, list_sum(vector) AS total, vector[1] AS first, vector[100] AS last FROM ({sql}) e"
        assert_same_rows(got, tables, sql)
        return
    assert_same_rows(query(spark, tables), tables, sql)


def test_splits_partition_the_input(spark, sf001):
    rows = text.sentiment_input(spark, sf001)
    train = text.sentiment_train_split(spark, sf001)
    test = text.stratified_test_split(spark, sf001)
    assert train.count() + test.count() == rows.count()
    assert train.select("review_id").intersect(test.select("review_id")).count() == 0
