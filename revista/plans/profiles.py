"""Data-quality profiles of the review source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revista.operators import quality
from revista.plans.common import (
    REPORT_END,
    REPORT_START,
    SQL_INT_RATING,
    SQL_RATING_VALUE,
    SQL_WORD_COUNT,
    lake_window,
    reviews,
    sql_lake,
)
from revista.schema import SOURCE_COLUMNS


def star_rating_values(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct raw rating text, how often it occurs and how it parses."""
    return quality.star_rating_values(reviews(spark, tables))


def category_quality_profile(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return quality.category_quality_profile(lake_window(spark, tables, start, end))


def review_row_funnel(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return quality.row_funnel(reviews(spark, tables), start, end)


def duplicate_review_ids(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_review_ids(reviews(spark, tables))


def dedupe_review_rows(spark: SparkSession, tables: str) -> DataFrame:
    return quality.dedupe_rows(reviews(spark, tables))


STAR_RATING_VALUES_SQL = (
    f"SELECT star_rating, count(*) AS rows, {SQL_INT_RATING} AS int_star_rating, {SQL_RATING_VALUE} AS rating_value "
    "FROM reviews GROUP BY star_rating"
)

CATEGORY_QUALITY_PROFILE_SQL = f"""
WITH l AS (SELECT *, {SQL_WORD_COUNT} AS wc FROM ({sql_lake()}) x)
SELECT product_category, count(*) AS rows,
  count(*) FILTER (WHERE star_rating IS NULL) AS null_rating,
  count(*) FILTER (WHERE int_star_rating = -1) AS junk_rating,
  count(*) FILTER (WHERE int_star_rating <> -1 AND NOT int_star_rating BETWEEN 1 AND 5) AS out_of_range,
  count(*) FILTER (WHERE review_body IS NULL) AS null_body,
  count(*) FILTER (WHERE review_body IS NOT NULL AND wc < 3) AS short_body,
  count(*) FILTER (WHERE wc > 2000) AS long_body,
  count(*) FILTER (WHERE helpful_votes > total_votes) AS votes_inverted
FROM l GROUP BY product_category
"""

REVIEW_ROW_FUNNEL_SQL = """
WITH c AS (
  SELECT count(*) AS s,
    count(*) FILTER (WHERE review_id IS NOT NULL) AS k,
    count(*) FILTER (WHERE review_id IS NOT NULL AND review_date BETWEEN DATE '1998-07-15' AND DATE '2015-12-31') AS w,
    count(*) FILTER (WHERE review_id IS NOT NULL AND review_date BETWEEN DATE '1998-07-15' AND DATE '2015-12-31'
      AND customer_id IS NOT NULL AND product_id IS NOT NULL AND product_parent IS NOT NULL
      AND product_title IS NOT NULL AND product_category IS NOT NULL AND star_rating IS NOT NULL
      AND review_body IS NOT NULL) AS cl
  FROM reviews)
SELECT 1 AS stage_order, 'source' AS stage, s AS rows, 0 AS dropped FROM c
UNION ALL SELECT 2, 'has_review_id', k, s - k FROM c
UNION ALL SELECT 3, 'in_window', w, k - w FROM c
UNION ALL SELECT 4, 'clean', cl, w - cl FROM c
"""

_ALL = ", ".join(SOURCE_COLUMNS)

DUPLICATE_REVIEW_IDS_SQL = f"""
WITH r AS (SELECT review_id, count(*) AS rows FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1),
v AS (SELECT review_id, count(*) AS versions FROM (SELECT DISTINCT {_ALL} FROM reviews WHERE review_id IS NOT NULL) d
      GROUP BY review_id)
SELECT r.review_id, r.rows, v.versions FROM r JOIN v USING (review_id)
"""

DEDUPE_REVIEW_ROWS_SQL = f"SELECT DISTINCT {_ALL} FROM reviews"
