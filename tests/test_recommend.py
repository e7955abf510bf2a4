"""Recommender inputs, ids and splits against expected-result SQL; model outputs by
their properties."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from revista.operators import recommender as ops
from revista.plans import recommend
from revista.schema import REVIEW_SCHEMA
from revista.session import scratch_path
from tests.oracle import assert_same_rows

CASES = [
    (recommend.recommender_interactions, recommend.RECOMMENDER_INTERACTIONS_SQL),
    (recommend.dense_customer_ids, recommend.DENSE_CUSTOMER_IDS_SQL),
    (recommend.dense_product_ids, recommend.DENSE_PRODUCT_IDS_SQL),
    (recommend.interaction_split, recommend.INTERACTION_SPLIT_SQL),
    (recommend.product_title_lookup, recommend.PRODUCT_TITLE_LOOKUP_SQL),
    (recommend.cold_start_survivors, recommend.COLD_START_SURVIVORS_SQL),
    (recommend.mean_rating_baseline_rmse, recommend.MEAN_RATING_BASELINE_RMSE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recommender_query_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables), tables, sql)


def test_dense_ids_with_many_partitions(spark, sf001):
    from revista.operators.dense_ids import dense_ids

    rows = recommend.recommender_interactions(spark, sf001, "1998-07-15", "2015-12-31")
    got = dense_ids(rows, "product_id", "i", partitions=5).orderBy("product_id").collect()
    assert [r.i for r in got] == list(range(1, len(got) + 1))
    assert [r.product_id for r in got] == sorted(r.product_id for r in got)


def test_als_rmse_on_default_window(spark, sf001):
    als = recommend.als_test_rmse(spark, sf001).first()
    base = recommend.mean_rating_baseline_rmse(spark, sf001).first()
    assert als.train_rows == base.train_rows and als.scored_rows == base.scored_rows
    assert (als.rmse is None) == (als.scored_rows == 0)


def test_als_is_finite_on_a_wide_window(spark, sf001):
    window = ("2012-01-01", "2015-12-31")
    als = recommend.als_test_rmse(spark, sf001, *window).first()
    base = recommend.mean_rating_baseline_rmse(spark, sf001, *window).first()
    assert als.scored_rows == base.scored_rows > 0
    assert 0 <= als.rmse < 10 and base.rmse >= 0


def test_recommendations_are_sorted_distinct_and_short(spark, sf001):
    recs = recommend.recommend_all_users(spark, sf001).collect()
    users = recommend.interaction_split(spark, sf001).where(F.col("split") == "train").select("int_customer_id").distinct()
    assert {r.int_customer_id for r in recs} == {r.int_customer_id for r in users.collect()}
    for r in recs:
        items = [x.int_product_id for x in r.recommendations]
        scores = [x.rating for x in r.recommendations]
        assert len(items) == len(set(items)) <= 10
        assert scores == sorted(scores, reverse=True)
    titled = recommend.recommend_products(spark, sf001)
    per_user = titled.groupBy("int_customer_id").count().agg(F.max("count")).first()[0]
    assert per_user <= 10


def test_requests_get_their_customers_list(spark, sf001):
    answers = recommend.recommend_for_requests(spark, sf001)
    assert answers.groupBy("request_id").count().where("count > 10").count() == 0
    per_customer = answers.groupBy("customer_id", "rank").agg(F.countDistinct("product_id").alias("n"))
    assert per_customer.where("n > 1").count() == 0


def test_inputs_train_no_model_and_an_empty_category_has_no_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(recommend, "fit", None)
    window = ("2015-01-01", "2015-01-31", "no such category")
    for query in (recommend.interaction_split, recommend.product_title_lookup, recommend.cold_start_survivors):
        assert query(spark, sf0001, *window).count() == 0
    base = recommend.mean_rating_baseline_rmse(spark, sf0001, *window).first()
    assert (base.train_rows, base.scored_rows, base.rmse) == (0, 0, None)


def test_first_users_get_the_lists_of_all_users(spark, sf001):
    everyone = {r.int_customer_id: r.recommendations for r in recommend.recommend_all_users(spark, sf001).collect()}
    first = {r.int_customer_id: r.recommendations for r in recommend.recommend_first_users(spark, sf001).collect()}
    assert first == {user: everyone[user] for user in (1, 2, 3) if user in everyone}


def test_changed_tables_are_prepared_again(spark):
    # Ratings made up for the test.
    tables = scratch_path(spark, "tables")
    for customer in (7, 8):
        row = ("US", customer, "R", "P", 1, "T", "PC", "5", 0, 0, "N", "Y", "H", "B", dt.date(2015, 1, 2))
        spark.createDataFrame([row], REVIEW_SCHEMA).write.mode("overwrite").parquet(f"{tables}/reviews.parquet")
        assert [r.customer_id for r in recommend.interaction_split(spark, tables).collect()] == [customer]


WIDE = ("2013-01-01", "2015-12-31")


def test_regularisation_is_chosen_on_training_rows_only(spark, sf001):
    rows = {r.regularisation: r for r in recommend.tune_recommender(spark, sf001, *WIDE, candidates=(0.01, 1.0)).collect()}
    train = ops.with_fold(recommend.interaction_split(spark, sf001, *WIDE).where("split = 'train'")).collect()
    judged = 0
    for fold in range(3):
        others = [r for r in train if r.fold != fold]
        users, items = {r.int_customer_id for r in others}, {r.int_product_id for r in others}
        judged += sum(r.fold == fold and r.int_customer_id in users and r.int_product_id in items for r in train)
    assert {r.validation_rows for r in rows.values()} == {judged}
    best = min(rows.values(), key=lambda r: r.validation_rmse)
    assert [r for r in rows.values() if r.selected] == [best]
    saved = ALSModel.load(f"{recommend.prepared_window(spark, sf001, *WIDE)}/{recommend.TUNED_MODEL}")
    again = ops.model_rmse(saved, recommend.interaction_split(spark, sf001, *WIDE)).first().rmse
    assert best.test_rmse == pytest.approx(again)
    assert all(r.test_rmse is None for r in rows.values() if r is not best)


def test_choice_without_a_result_is_the_smallest():
    assert ops.best_candidate({1.0: (0, None), 0.1: (0, None)}) == 0.1
    assert ops.best_candidate({1.0: (3, 0.5), 0.3: (3, 0.5), 0.1: (3, 0.6)}) == 0.3


def test_recall_of_bestsellers_equals_plain_counting(spark, sf001):
    got = {r.method: r for r in recommend.recommendation_recall(spark, sf001, *WIDE).collect()}
    rows = recommend.interaction_split(spark, sf001, *WIDE).collect()
    train = {(r.int_customer_id, r.int_product_id) for r in rows if r.split == "train"}
    users, items = {u for u, _ in train}, Counter(i for _, i in train)
    judged = {(r.int_customer_id, r.int_product_id) for r in rows if r.split == "test" and r.int_customer_id in users and r.int_product_id in items}
    best = sorted(items, key=lambda i: (-items[i], i))[:10]
    hits = sum(i in best for _, i in judged)
    assert tuple(got["most_reviewed"]) == ("most_reviewed", len({u for u, _ in judged}), len(judged), hits, hits / len(judged))
    assert tuple(got["factors"])[1:3] == tuple(got["most_reviewed"])[1:3] and 0 <= got["factors"].recall <= 1
    none = recommend.recommendation_recall(spark, sf001, "1950-01-01", "1950-01-02").collect()
    assert sorted(map(tuple, none)) == [("factors", 0, 0, 0, None), ("most_reviewed", 0, 0, 0, None)]
