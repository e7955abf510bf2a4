"""The exploration job: eight report folders over a lake window.

Command line::

    python -m revista.plans.explore [lake] [output] [table] [start] [end]

The window's rows are scanned once for the null profile and the row funnel.
The clean rows are then reduced to the few narrow columns the reports use
(the review text becomes its word count) and persisted, so the seven reports
built on them never rescan the wide text column.
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revista.operators import cleaning, reports, sampling
from revista.operators.loading import ARCHIVE_END, ARCHIVE_START, in_window
from revista.plans.cli import job_arguments
from revista.plans.loads import LAKE_TABLE
from revista.plans.common import REPORT_END, REPORT_START, clean, lake_window
from revista.plans.reports import VERIFIED_BIAS_SQL
from revista.schema import ANALYTICAL_COLUMNS, REQUIRED_FOR_REPORTS
from revista.session import get_session, scratch_path
from revista.sources.lake import read_lake
from revista.sources.reports import read_report, write_report

REPORT_NAMES = [
    "null-count",
    "star-rating-dist",
    "avg-product-rating",
    "describe",
    "word-count",
    "product-performance",
    "review-qty-evolution",
    "verified-bias",
]

# Columns of clean rows that any report reads.
REPORT_COLUMNS = [
    "product_id",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "verified_purchase",
    "review_date",
    "word_count",
    "year",
]


def explore(spark: SparkSession, lake: str, output: str, table_name: str = LAKE_TABLE, start=ARCHIVE_START, end=ARCHIVE_END, fmt: str = "csv") -> DataFrame:
    """Write the eight reports for the lake's start..end and return the row funnel."""
    window = read_lake(spark, lake, table_name).where(in_window(start, end))
    return explore_rows(spark, window, output, fmt)


def explore_rows(spark: SparkSession, window: DataFrame, output: str, fmt: str = "csv") -> DataFrame:
    """Write the eight reports over the lake rows ``window``; return the funnel."""
    window = window.select(*ANALYTICAL_COLUMNS)

    is_clean = F.lit(True)
    for c in REQUIRED_FOR_REPORTS:
        is_clean = is_clean & F.col(c).isNotNull()
    profile = window.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ANALYTICAL_COLUMNS],
        F.count(F.lit(1)).alias("_window_rows"),
        F.count_if(is_clean).alias("_clean_rows"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    write_report(profile.select(*ANALYTICAL_COLUMNS), output, "null-count", fmt)

    narrow = cleaning.clean_reviews(window).select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_report(reports.star_rating_rows(narrow), output, "star-rating-dist", fmt)
        write_report(reports.avg_product_rating(narrow), output, "avg-product-rating", fmt)
        write_report(reports.describe_values(narrow), output, "describe", fmt)
        write_report(reports.word_count_histogram(narrow), output, "word-count", fmt)
        sample = sampling.sample_keys(narrow, "product_id")
        write_report(reports.star_rating_rows(sampling.with_keys(narrow, sample, "product_id")), output, "product-performance", fmt)
        write_report(reports.review_volume(narrow), output, "review-qty-evolution", fmt)
        write_report(reports.verified_bias(narrow), output, "verified-bias", fmt)
        counts = profile.select("_window_rows", "_clean_rows").first()
    finally:
        narrow.unpersist()
        profile.unpersist()
    window_rows, clean_rows = counts["_window_rows"], counts["_clean_rows"]
    print(f"rows in window: {window_rows}; clean rows: {clean_rows}; dropped: {window_rows - clean_rows}")
    schema = T.StructType(
        [
            T.StructField("stage", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("dropped", T.LongType()),
        ]
    )
    return spark.createDataFrame([("window", window_rows, 0), ("clean", clean_rows, window_rows - clean_rows)], schema)


def explore_reports(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Write the eight reports over the rows a load of start..end puts in the
    lake, and return the funnel."""
    return explore_rows(spark, lake_window(spark, tables, start, end), scratch_path(spark, "reports"))


VERIFIED_BIAS_SCHEMA = T.StructType(
    [
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("avg_rating", T.DoubleType()),
    ]
)


def report_round_trip(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Write the verified-bias report as CSV (twice, overwriting) and read it back."""
    base = scratch_path(spark, "reports")
    rows = reports.verified_bias(clean(spark, tables, start, end))
    for _ in range(2):
        write_report(rows, base, "verified-bias")
    return read_report(spark, base, "verified-bias", VERIFIED_BIAS_SCHEMA)


REPORT_ROUND_TRIP_SQL = """
SELECT nullif(trim(verified_purchase), '') AS verified_purchase, nullif(trim(product_category), '') AS product_category,
  avg_rating FROM ({verified_bias}) v
""".format(verified_bias=VERIFIED_BIAS_SQL)

EXPLORE_REPORTS_SQL = """
WITH w AS (SELECT * FROM reviews WHERE review_id IS NOT NULL AND review_date BETWEEN DATE '1998-07-15' AND DATE '2015-12-31'),
c AS (SELECT count(*) AS n FROM w WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND product_parent IS NOT NULL
      AND product_title IS NOT NULL AND product_category IS NOT NULL AND star_rating IS NOT NULL AND review_body IS NOT NULL)
SELECT 'window' AS stage, (SELECT count(*) FROM w) AS rows, 0 AS dropped
UNION ALL SELECT 'clean', (SELECT n FROM c), (SELECT count(*) FROM w) - (SELECT n FROM c)
"""


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    args = job_arguments(
        argv,
        ["lake", "output", "table", "start", "end"],
        {"lake": "lake", "output": "reports", "table": LAKE_TABLE, "start": ARCHIVE_START, "end": ARCHIVE_END},
        "explore [lake] [output] [table] [start] [end]",
    )
    spark = get_session("revista-explore")
    explore(spark, args["lake"], args["output"], args["table"], args["start"], args["end"]).show()


if __name__ == "__main__":
    main()
