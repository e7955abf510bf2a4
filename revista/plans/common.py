"""Shared inputs of the queries: the review source, its lake window, clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.operators import cleaning
from revista.operators.loading import ARCHIVE_END, ARCHIVE_START, window_rows
from revista.sources.tables import read_reviews, read_table
from revista.session import table_path

REPORT_START = ARCHIVE_START
REPORT_END = ARCHIVE_END


def reviews(spark: SparkSession, tables: str) -> DataFrame:
    return read_reviews(spark, table_path(tables, "reviews"))


def lake_window(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The rows a load of start..end puts into the lake, without the load time."""
    return window_rows(reviews(spark, tables), start, end)


def clean(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return cleaning.clean_reviews(lake_window(spark, tables, start, end))


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def table_version(spark: SparkSession, tables: str, *names: str) -> tuple:
    """A value that changes with any file of these tables; reads no column of them."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
    return tuple(table(spark, tables, name).select(file.alias("file")).distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0] for name in names)


# DuckDB fragments of the expected-result SQL of the queries. They restate the
# parsing rules independently of the Spark expressions.
SQL_INT_RATING = (
    "CASE WHEN star_rating IS NULL THEN NULL "
    "WHEN regexp_full_match(star_rating, '[0-9]+') THEN coalesce(TRY_CAST(star_rating AS INTEGER), -1) "
    "ELSE -1 END"
)
SQL_RATING_VALUE = (
    r"CASE WHEN regexp_full_match(star_rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') "
    "THEN TRY_CAST(trim(star_rating) AS DOUBLE) END"
)
SQL_WORD_COUNT = r"len(regexp_split_to_array(review_body, '[ \t\n\r\f\v]+'))"


def sql_lake(start: str = REPORT_START, end: str = REPORT_END) -> str:
    return (
        f"SELECT *, {SQL_INT_RATING} AS int_star_rating FROM reviews "
        f"WHERE review_id IS NOT NULL AND review_date BETWEEN DATE '{start}' AND DATE '{end}'"
    )


def sql_clean(start: str = REPORT_START, end: str = REPORT_END) -> str:
    return (
        f"SELECT *, CAST({SQL_WORD_COUNT} AS INTEGER) AS word_count, CAST(year(review_date) AS INTEGER) AS year "
        f"FROM ({sql_lake(start, end)}) l "
        "WHERE customer_id IS NOT NULL AND review_id IS NOT NULL AND product_id IS NOT NULL "
        "AND product_parent IS NOT NULL AND product_title IS NOT NULL AND product_category IS NOT NULL "
        "AND star_rating IS NOT NULL AND review_body IS NOT NULL AND review_date IS NOT NULL"
    )
