"""The eight exploration reports and the chart aggregates built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.functions.ratings import valid_star
from revista.operators import affinity, quality, reports, resampling, sampling
from revista.plans.common import (
    REPORT_END,
    REPORT_START,
    SQL_INT_RATING,
    SQL_RATING_VALUE,
    clean,
    lake_window,
    sql_clean,
    sql_lake,
)


def clean_reviews(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Lake rows with every required field, plus word count and year."""
    return clean(spark, tables, start, end)


def null_count_report(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Null count of each analytical column over the lake window, before cleaning."""
    return quality.null_counts(lake_window(spark, tables, start, end))


def null_counts_long(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The null profile as one (column, null_count) row per column."""
    return quality.null_counts_long(null_count_report(spark, tables, start, end))


def star_rating_rows(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.star_rating_rows(clean(spark, tables, start, end))


def avg_product_rating(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.avg_product_rating(clean(spark, tables, start, end))


def describe_review_values(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.describe_values(clean(spark, tables, start, end))


def word_count_histogram(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.word_count_histogram(clean(spark, tables, start, end))


def sample_product_keys(
    spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END, n: int = sampling.SAMPLE_SIZE, seed: str = sampling.SEED
) -> DataFrame:
    return sampling.sample_keys(clean(spark, tables, start, end), "product_id", n, seed)


def product_performance_sample(
    spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END, n: int = sampling.SAMPLE_SIZE, seed: str = sampling.SEED
) -> DataFrame:
    """Every clean row of the sampled products: product, rating text, date."""
    rows = clean(spark, tables, start, end)
    keys = sampling.sample_keys(rows, "product_id", n, seed)
    return reports.star_rating_rows(sampling.with_keys(rows, keys, "product_id"))


def products_reviewed_together(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The ten products most often reviewed by the same customers, for every product."""
    return affinity.reviewed_together(clean(spark, tables, start, end))


def review_volume_by_year(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.review_volume(clean(spark, tables, start, end))


def verified_bias(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.verified_bias(clean(spark, tables, start, end))


def product_rating_shifts(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """When the ratings of each product changed most, and how."""
    return reports.rating_shifts(clean(spark, tables, start, end).where(valid_star("int_star_rating")))


def verified_bias_interval(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """How much higher verified purchases are rated in each category, with a 95% interval.

    Customers are drawn anew with all their reviews, so repeat reviewers do not make the
    interval too narrow.
    """
    rows = clean(spark, tables, start, end).where(valid_star("int_star_rating") & F.col("verified_purchase").isin("Y", "N"))
    rows = rows.withColumn("verified", F.col("verified_purchase") == "Y")
    found = resampling.difference_interval(rows, "product_category", "customer_id", "int_star_rating", "verified")
    return found.withColumnsRenamed({"rows_a": "verified_rows", "rows_b": "unverified_rows"})


def rating_histogram(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.rating_histogram(star_rating_rows(spark, tables, start, end))


def category_rating_interval(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.category_rating_interval(reports.product_means(clean(spark, tables, start, end)))


def product_rating_interval(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.product_rating_interval(product_performance_sample(spark, tables, start, end))


def product_rating_summary(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.product_rating_summary(clean(spark, tables, start, end))


def customer_activity(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.customer_activity(clean(spark, tables, start, end))


def top_products_by_category(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END, k: int = 10) -> DataFrame:
    return reports.top_products_by_category(clean(spark, tables, start, end), k)


def monthly_rating_trend(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.monthly_rating_trend(clean(spark, tables, start, end))


def helpfulness_by_rating(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.helpfulness_by_rating(clean(spark, tables, start, end))


def distinct_review_keys(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.distinct_review_keys(clean(spark, tables, start, end))


def approx_distinct_reviewers(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.approx_distinct_reviewers(clean(spark, tables, start, end))


def approx_word_count_quantiles(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return reports.approx_word_count_quantiles(clean(spark, tables, start, end))


def reviewer_category_focus(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """How concentrated each reviewer is on one category."""
    return reports.reviewer_category_focus(clean(spark, tables, start, end))


# Expected-result SQL (DuckDB) over the default window, used to test the queries.
CLEAN_REVIEWS_SQL = (
    "SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category, "
    "star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date, "
    f"int_star_rating, word_count, year FROM ({sql_clean()}) c"
)

NULL_COUNT_REPORT_SQL = (
    "SELECT "
    + ", ".join(
        f"count(*) - count({c}) AS {c}"
        for c in [
            "marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
            "product_category", "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase",
            "review_headline", "review_body", "review_date", "int_star_rating",
        ]
    )
    + f" FROM ({sql_lake()}) l"
)

NULL_COUNTS_LONG_SQL = f"UNPIVOT ({NULL_COUNT_REPORT_SQL}) ON COLUMNS(*) INTO NAME \"column\" VALUE null_count"

STAR_RATING_ROWS_SQL = f"SELECT product_id, star_rating, review_date FROM ({sql_clean()}) c"

AVG_PRODUCT_RATING_SQL = (
    f"SELECT product_category, product_id, avg({SQL_RATING_VALUE}) AS avg_stars FROM ({sql_clean()}) c "
    "GROUP BY ALL ORDER BY avg_stars DESC NULLS LAST"
)

DESCRIBE_REVIEW_VALUES_SQL = f"""
WITH v AS (SELECT {SQL_RATING_VALUE} AS s, CAST(helpful_votes AS DOUBLE) AS h, CAST(total_votes AS DOUBLE) AS t
           FROM ({sql_clean()}) c)
SELECT 'count' AS summary, CAST(count(s) AS DOUBLE) AS star_rating, CAST(count(h) AS DOUBLE) AS helpful_votes,
       CAST(count(t) AS DOUBLE) AS total_votes FROM v
UNION ALL SELECT 'mean', avg(s), avg(h), avg(t) FROM v
UNION ALL SELECT 'stddev', stddev_samp(s), stddev_samp(h), stddev_samp(t) FROM v
UNION ALL SELECT 'min', min(s), min(h), min(t) FROM v
UNION ALL SELECT 'max', max(s), max(h), max(t) FROM v
"""

WORD_COUNT_HISTOGRAM_SQL = f"SELECT word_count, count(*) AS review_count FROM ({sql_clean()}) c GROUP BY word_count"

SAMPLE_PRODUCT_KEYS_SQL = f"""
WITH k AS (SELECT DISTINCT product_id FROM ({sql_clean()}) c),
h AS (SELECT product_id, CAST(('0x' || substr(md5('42:' || product_id), 1, 8))::UBIGINT AS BIGINT) AS key_hash FROM k)
SELECT product_id, key_hash, CAST(row_number() OVER (ORDER BY key_hash, product_id) AS INTEGER) AS sample_rank
FROM h ORDER BY key_hash, product_id LIMIT 30
"""

PRODUCT_PERFORMANCE_SAMPLE_SQL = f"""
WITH c AS ({sql_clean()}),
s AS (SELECT product_id FROM ({SAMPLE_PRODUCT_KEYS_SQL}) x)
SELECT product_id, star_rating, review_date FROM c WHERE product_id IN (SELECT product_id FROM s)
"""

REVIEW_VOLUME_BY_YEAR_SQL = (
    f"SELECT year, product_category, count(*) AS review_count FROM ({sql_clean()}) c GROUP BY ALL"
)

VERIFIED_BIAS_SQL = (
    f"SELECT verified_purchase, product_category, avg({SQL_RATING_VALUE}) AS avg_rating "
    f"FROM ({sql_clean()}) c GROUP BY ALL"
)

RATING_HISTOGRAM_SQL = (
    f"SELECT {SQL_INT_RATING} AS int_star_rating, count(*) AS review_count FROM ({STAR_RATING_ROWS_SQL}) r GROUP BY 1"
)

CATEGORY_RATING_INTERVAL_SQL = f"""
WITH p AS ({AVG_PRODUCT_RATING_SQL}),
g AS (SELECT product_category, count(avg_stars) AS products, avg(avg_stars) AS m, stddev_samp(avg_stars) AS sd
      FROM p GROUP BY product_category)
SELECT product_category, products, m AS mean_avg_stars,
       CASE WHEN products >= 2 THEN m - 1.959964 * sd / sqrt(products) END AS ci_low,
       CASE WHEN products >= 2 THEN m + 1.959964 * sd / sqrt(products) END AS ci_high
FROM g
"""

PRODUCT_RATING_INTERVAL_SQL = f"""
WITH p AS (SELECT product_id, {SQL_RATING_VALUE} AS v FROM ({PRODUCT_PERFORMANCE_SAMPLE_SQL}) x),
g AS (SELECT product_id, count(v) AS ratings, avg(v) AS m, stddev_samp(v) AS sd FROM p GROUP BY product_id)
SELECT product_id, ratings, m AS mean_rating,
       CASE WHEN ratings >= 2 THEN m - 1.959964 * sd / sqrt(ratings) END AS ci_low,
       CASE WHEN ratings >= 2 THEN m + 1.959964 * sd / sqrt(ratings) END AS ci_high
FROM g
"""

PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT product_id, count(*) AS reviews,
  count(*) FILTER (WHERE int_star_rating BETWEEN 1 AND 5) AS rated,
  count(*) FILTER (WHERE int_star_rating = 1) AS stars_1,
  count(*) FILTER (WHERE int_star_rating = 2) AS stars_2,
  count(*) FILTER (WHERE int_star_rating = 3) AS stars_3,
  count(*) FILTER (WHERE int_star_rating = 4) AS stars_4,
  count(*) FILTER (WHERE int_star_rating = 5) AS stars_5,
  avg(int_star_rating) FILTER (WHERE int_star_rating BETWEEN 1 AND 5) AS mean_rating,
  min(review_date) AS first_date, max(review_date) AS last_date,
  count(DISTINCT product_title) AS titles
FROM ({sql_clean()}) c GROUP BY product_id
"""

CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id, count(*) AS reviews, count(DISTINCT product_id) AS products,
  avg(int_star_rating) FILTER (WHERE int_star_rating BETWEEN 1 AND 5) AS mean_rating,
  count(*) FILTER (WHERE verified_purchase = 'Y') / count(*) AS verified_share,
  min(review_date) AS first_date, max(review_date) AS last_date
FROM ({sql_clean()}) c GROUP BY customer_id
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH g AS (SELECT product_category, product_id, count(*) AS review_count FROM ({sql_clean()}) c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY review_count DESC, product_id) AS rank FROM g)
SELECT product_category, CAST(rank AS INTEGER) AS rank, product_id, review_count FROM r WHERE rank <= 10
"""

MONTHLY_RATING_TREND_SQL = f"""
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, product_category, count(*) AS review_count,
  avg(int_star_rating) FILTER (WHERE int_star_rating BETWEEN 1 AND 5) AS mean_rating
FROM ({sql_clean()}) c GROUP BY ALL
"""

HELPFULNESS_BY_RATING_SQL = f"""
WITH g AS (SELECT product_category, int_star_rating, count(*) AS reviews,
             CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes, CAST(sum(total_votes) AS BIGINT) AS total_votes
           FROM ({sql_clean()}) c WHERE int_star_rating BETWEEN 1 AND 5 GROUP BY ALL)
SELECT *, CASE WHEN total_votes <> 0 THEN helpful_votes / total_votes END AS helpful_ratio FROM g
"""

DISTINCT_REVIEW_KEYS_SQL = f"""
SELECT product_category, count(DISTINCT product_id) AS products, count(DISTINCT customer_id) AS customers,
  count(DISTINCT review_id) AS reviews, count(*) AS rows
FROM ({sql_clean()}) c GROUP BY product_category
"""

REVIEWER_CATEGORY_FOCUS_SQL = f"""
WITH per AS (SELECT customer_id, product_category, count(*) AS n FROM ({sql_clean()}) c GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_category) AS r FROM per)
SELECT customer_id, sum(n) AS reviews, count(*) AS categories,
  max(product_category) FILTER (WHERE r = 1) AS main_category,
  max(n) FILTER (WHERE r = 1) / sum(n) AS main_share
FROM ranked GROUP BY customer_id
"""

PRODUCTS_REVIEWED_TOGETHER_SQL = f"""
WITH reviewed AS (SELECT DISTINCT customer_id, product_id FROM ({sql_clean()}) c),
customers AS (SELECT product_id, count(*) AS n FROM reviewed GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_customers
  FROM reviewed a JOIN reviewed b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL
),
scored AS (
  SELECT p.*, shared_customers / CAST(a.n + b.n - shared_customers AS DOUBLE) AS similarity
  FROM pairs p JOIN customers a ON p.product_id = a.product_id JOIN customers b ON p.other_product_id = b.product_id
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, shared_customers, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, shared_customers DESC, other_product_id) AS rank FROM scored)
WHERE rank <= 10
"""

PRODUCT_RATING_SHIFTS_SQL = f"""
WITH daily AS (
  SELECT product_id, review_date, count(*) AS n, sum(int_star_rating) AS s
  FROM ({sql_clean()}) c WHERE int_star_rating BETWEEN 1 AND 5 GROUP BY ALL
),
splits AS (
  SELECT product_id, review_date, sum(n) OVER p AS n, sum(s) OVER p AS s, sum(n) OVER e AS b, sum(s) OVER e AS bs
  FROM daily
  WINDOW p AS (PARTITION BY product_id),
    e AS (PARTITION BY product_id ORDER BY review_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
scored AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY ((n * bs - b * s) * (n * bs - b * s) * 1000000000000::HUGEINT) // (b * (n - b)) DESC, review_date
  ) AS place
  FROM splits WHERE b IS NOT NULL
)
SELECT product_id, review_date AS change_date, CAST(b AS BIGINT) AS rows_before, bs / b AS mean_before,
  CAST(n - b AS BIGINT) AS rows_after, (s - bs) / (n - b) AS mean_after,
  CAST((n * bs - b * s) * (n * bs - b * s) AS DOUBLE) / (n * b * (n - b)) AS score
FROM scored WHERE place = 1
"""
