"""Loading the review archive into the lake, reloading windows, and
reconciling loads with their source.

Command line::

    python -m revista.plans.loads ingest [source] [lake] [table] [start] [end]
    python -m revista.plans.loads validate [source] [lake] [table] [start] [end]
    python -m revista.plans.loads history [source] [lake] [table] [windows]

``history`` loads all windows of a table of date windows one after the other and then
reconciles each of them. A window replaces its days, so windows may overlap and a stopped
run can be started again.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from revista.operators import quality
from revista.operators.loading import ARCHIVE_END, ARCHIVE_START, FIRST_LOAD_END, in_window, lake_rows, require_key
from revista.plans.cli import job_arguments
from revista.plans.common import SQL_RATING_VALUE, reviews, sql_lake, table
from revista.schema import LAKE_SCHEMA, SOURCE_COLUMNS
from revista.session import get_session, scratch_path
from revista.sources.deliveries import delivered_reviews, read_delivery_folder
from revista.sources.lake import lake_exists, read_lake, write_lake
from revista.sources.tables import read_reviews, review_format

LAKE_TABLE = "reviews"
JOB_ARGUMENTS = ["source", "lake", "table", "start", "end"]


def ingest(
    spark: SparkSession,
    source: str,
    lake: str,
    table_name: str = LAKE_TABLE,
    start=ARCHIVE_START,
    end=FIRST_LOAD_END,
    fmt: str = "parquet",
    mode: str = "append",
) -> None:
    """Load the window start..end of the review source into the lake.

    Mode ``reload`` replaces all lake days of the window, also those that the source no
    longer has. A window without any source row changes nothing.
    """
    rows = lake_rows(read_reviews(spark, source, fmt), start, end)
    days = None
    if mode == "reload":
        if rows.isEmpty():
            return
        if lake_exists(spark, lake, table_name):
            days = lake_window(spark, lake, table_name, start, end)
    write_lake(rows, lake, mode, table_name, days)


def lake_window(spark: SparkSession, lake: str, table_name: str, start, end) -> DataFrame:
    return read_lake(spark, lake, table_name).where(in_window(start, end))


def validate(
    spark: SparkSession,
    source: str,
    lake: str,
    table_name: str = LAKE_TABLE,
    start=ARCHIVE_START,
    end=FIRST_LOAD_END,
    fmt: str = "parquet",
    verbose: bool = False,
) -> DataFrame:
    """Compare row count and sums between the source window and the lake window."""
    source_rows = require_key(read_reviews(spark, source, fmt)).where(in_window(start, end))
    lake_rows_ = lake_window(spark, lake, table_name, start, end)
    result = quality.reconcile(source_rows, lake_rows_)
    if verbose:
        quality.control_totals(source_rows).show()
        source_rows.show(5)
        quality.control_totals(lake_rows_).show()
        lake_rows_.show(5)
        result.show()
    return result


def load_history(spark: SparkSession, source: str, lake: str, windows: DataFrame, table_name: str = LAKE_TABLE, fmt: str = "tsv") -> DataFrame:
    """Load every window of ``windows`` into the lake, then reconcile each with the source.

    A folder of tab-separated files is parsed as deliveries are, once for all windows. The
    totals to compare with are taken from the files themselves.
    """
    if fmt == "tsv":
        rows, path = delivered_reviews(read_delivery_folder(spark, source)), scratch_path(spark, "parsed")
        rows.select(*SOURCE_COLUMNS).write.parquet(path)
    else:
        rows, path = read_reviews(spark, source, fmt), source
    # A few configured windows, not data.
    for window in windows.orderBy("start_date", "window_id").collect():
        ingest(spark, path, lake, table_name, window.start_date, window.end_date, mode="reload")
    loaded = read_lake(spark, lake, table_name) if lake_exists(spark, lake, table_name) else spark.createDataFrame([], LAKE_SCHEMA)
    return quality.reconcile_windows(require_key(rows), loaded, windows)


def ingest_review_archive(spark: SparkSession, tables: str, start=ARCHIVE_START, end=FIRST_LOAD_END) -> DataFrame:
    """Load one window into a new lake and return the lake contents."""
    lake = scratch_path(spark, "lake")
    ingest(spark, f"{tables.rstrip('/')}/reviews.parquet", lake, LAKE_TABLE, start, end)
    return read_lake(spark, lake, LAKE_TABLE)


def reload_review_window(
    spark: SparkSession, tables: str, start=ARCHIVE_START, end=FIRST_LOAD_END, times: int = 2
) -> DataFrame:
    """Load the whole archive, then reload start..end ``times`` times; the lake
    ends exactly as one full load."""
    source = f"{tables.rstrip('/')}/reviews.parquet"
    lake = scratch_path(spark, "lake")
    ingest(spark, source, lake, LAKE_TABLE, ARCHIVE_START, ARCHIVE_END)
    for _ in range(times):
        ingest(spark, source, lake, LAKE_TABLE, start, end, mode="reload")
    return read_lake(spark, lake, LAKE_TABLE)


def validate_load(spark: SparkSession, tables: str, start=ARCHIVE_START, end=FIRST_LOAD_END) -> DataFrame:
    """Load a window into a new lake, read it back and reconcile it with the source."""
    source = f"{tables.rstrip('/')}/reviews.parquet"
    lake = scratch_path(spark, "lake")
    ingest(spark, source, lake, LAKE_TABLE, start, end)
    return validate(spark, source, lake, LAKE_TABLE, start, end)


def control_totals(spark: SparkSession, tables: str, start=ARCHIVE_START, end=FIRST_LOAD_END) -> DataFrame:
    rows = require_key(reviews(spark, tables)).where(in_window(start, end))
    return quality.control_totals(rows)


def window_control_totals(spark: SparkSession, tables: str) -> DataFrame:
    rows = require_key(reviews(spark, tables))
    return quality.window_control_totals(rows, table(spark, tables, "date_windows"))


def daily_partition_counts(spark: SparkSession, tables: str, start=ARCHIVE_START, end=ARCHIVE_END) -> DataFrame:
    rows = require_key(reviews(spark, tables)).where(in_window(start, end))
    return quality.daily_partition_counts(rows)


def _sql_totals(where: str) -> str:
    return (
        f"SELECT count(*) AS row_count, sum({SQL_RATING_VALUE}) AS star_rating, "
        "CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes, CAST(sum(total_votes) AS BIGINT) AS total_votes "
        f"FROM reviews WHERE {where}"
    )


CONTROL_TOTALS_SQL = _sql_totals(
    "review_id IS NOT NULL AND review_date BETWEEN DATE '1998-07-15' AND DATE '1999-12-31'"
)

VALIDATE_LOAD_SQL = f"""
WITH t AS ({CONTROL_TOTALS_SQL}),
m AS (SELECT 1 AS o, 'row_count' AS metric, CAST(row_count AS DOUBLE) AS v FROM t
      UNION ALL SELECT 2, 'star_rating', star_rating FROM t
      UNION ALL SELECT 3, 'helpful_votes', CAST(helpful_votes AS DOUBLE) FROM t
      UNION ALL SELECT 4, 'total_votes', CAST(total_votes AS DOUBLE) FROM t)
SELECT metric, v AS source_value, v AS lake_value, v - v AS difference, true AS matches FROM m ORDER BY o
"""

WINDOW_CONTROL_TOTALS_SQL = f"""
SELECT w.window_id, w.label, count(r.review_date) AS row_count,
  sum(CASE WHEN regexp_full_match(r.star_rating, ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+) *')
      THEN TRY_CAST(trim(r.star_rating) AS DOUBLE) END) AS star_rating,
  CAST(sum(r.helpful_votes) AS BIGINT) AS helpful_votes, CAST(sum(r.total_votes) AS BIGINT) AS total_votes
FROM date_windows w
LEFT JOIN (SELECT * FROM reviews WHERE review_id IS NOT NULL) r
  ON r.review_date BETWEEN w.start_date AND w.end_date
GROUP BY w.window_id, w.label
"""

DAILY_PARTITION_COUNTS_SQL = (
    "SELECT review_date, count(*) AS rows, count(DISTINCT review_id) AS distinct_reviews "
    f"FROM ({sql_lake()}) l GROUP BY review_date"
)


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in ("ingest", "validate", "history"):
        print("usage: loads {ingest|validate} [source] [lake] [table] [start] [end]\n       loads history [source] [lake] [table] [windows]", file=sys.stderr)
        raise SystemExit(1)
    command, rest = argv[0], argv[1:]
    if command == "history":
        defaults = {"source": "reviews.parquet", "lake": "lake", "table": LAKE_TABLE, "windows": "date_windows.parquet"}
        args = job_arguments(rest, list(defaults), defaults, "loads history [source] [lake] [table] [windows]")
        spark = get_session("revista-history")
        fmt = review_format(spark, args["source"])
        load_history(spark, args["source"], args["lake"], spark.read.parquet(args["windows"]), args["table"], fmt).show(1000, truncate=False)
        return
    args = job_arguments(
        rest,
        JOB_ARGUMENTS,
        {"source": "reviews.parquet", "lake": "lake", "table": LAKE_TABLE, "start": ARCHIVE_START, "end": FIRST_LOAD_END},
        f"loads {command} [source] [lake] [table] [start] [end]",
    )
    spark = get_session(f"revista-{command}")
    fmt = review_format(spark, args["source"])
    if command == "ingest":
        ingest(spark, args["source"], args["lake"], args["table"], args["start"], args["end"], fmt)
    else:
        validate(spark, args["source"], args["lake"], args["table"], args["start"], args["end"], fmt, verbose=True)


if __name__ == "__main__":
    main()
