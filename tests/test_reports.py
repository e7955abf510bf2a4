"""Reports and chart aggregates against expected-result SQL."""

from __future__ import annotations

import pytest

from revista.plans import reports
from tests.oracle import assert_same_rows

CASES = [
    (reports.clean_reviews, reports.CLEAN_REVIEWS_SQL),
    (reports.null_count_report, reports.NULL_COUNT_REPORT_SQL),
    (reports.null_counts_long, reports.NULL_COUNTS_LONG_SQL),
    (reports.star_rating_rows, reports.STAR_RATING_ROWS_SQL),
    (reports.avg_product_rating, reports.AVG_PRODUCT_RATING_SQL),
    (reports.describe_review_values, reports.DESCRIBE_REVIEW_VALUES_SQL),
    (reports.word_count_histogram, reports.WORD_COUNT_HISTOGRAM_SQL),
    (reports.sample_product_keys, reports.SAMPLE_PRODUCT_KEYS_SQL),
    (reports.product_performance_sample, reports.PRODUCT_PERFORMANCE_SAMPLE_SQL),
    (reports.review_volume_by_year, reports.REVIEW_VOLUME_BY_YEAR_SQL),
    (reports.verified_bias, reports.VERIFIED_BIAS_SQL),
    (reports.rating_histogram, reports.RATING_HISTOGRAM_SQL),
    (reports.category_rating_interval, reports.CATEGORY_RATING_INTERVAL_SQL),
    (reports.product_rating_interval, reports.PRODUCT_RATING_INTERVAL_SQL),
    (reports.product_rating_summary, reports.PRODUCT_RATING_SUMMARY_SQL),
    (reports.customer_activity, reports.CUSTOMER_ACTIVITY_SQL),
    (reports.top_products_by_category, reports.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (reports.monthly_rating_trend, reports.MONTHLY_RATING_TREND_SQL),
    (reports.helpfulness_by_rating, reports.HELPFULNESS_BY_RATING_SQL),
    (reports.distinct_review_keys, reports.DISTINCT_REVIEW_KEYS_SQL),
    (reports.reviewer_category_focus, reports.REVIEWER_CATEGORY_FOCUS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_reviewers_within_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {r.product_category: (r.customers, r.rows) for r in reports.distinct_review_keys(spark, tables).collect()}
    for r in reports.approx_distinct_reviewers(spark, tables).collect():
        customers, rows = exact[r.product_category]
        assert r.rows == rows
        assert abs(r.approx_customers - customers) <= max(0.05 * customers, 2)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_word_count_quantiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    counts = {}
    for r in reports.clean_reviews(spark, tables).select("product_category", "word_count").collect():
        counts.setdefault(r.product_category, []).append(r.word_count)
    for r in reports.approx_word_count_quantiles(spark, tables).collect():
        values = sorted(counts[r.product_category])
        n = len(values)
        assert r.reviews == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (r.product_category, q, got)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
