"""Delivered review files: loading, quarantine, lateness, audit and merging.

Command line::

    python -m revista.plans.deliveries ingest [deliveries] [lake] [table] [start] [end]
    python -m revista.plans.deliveries merge [deliveries] [lake] [table] [merged]
    python -m revista.plans.deliveries merge-into [deliveries] [lake] [table]
    python -m revista.plans.deliveries history [archive] [deliveries] [lake] [table]

``merge`` writes a new version of the whole lake; ``merge-into`` rewrites only
the days the deliveries change. ``history`` writes every version of each review,
with the period in which it was valid, beside the lake table.
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.operators import deliveries as ops
from revista.operators import differences
from revista.operators import history as versions
from revista.functions.ratings import int_star_rating
from revista.operators.loading import in_window, stamp
from revista.plans.cli import job_arguments
from revista.plans.loads import ARCHIVE_END, ARCHIVE_START, LAKE_TABLE
from revista.schema import LAKE_COLUMNS
from revista.session import checkpoint_root, get_session, scratch_path
from revista.sources import deliveries as parse
from revista.sources.lake import read_lake, write_lake
from revista.sources.tables import read_reviews, read_table

DELIVERY_START = "1998-07-15"
DELIVERY_END = "2016-12-31"
# Bounds that let every dated row through.
ALL_DATES = ("1000-01-01", "9999-12-31")
QUARANTINE_SUFFIX = "_quarantine"
HISTORY_SUFFIX = "_history"


def delivered_lake_rows(deliveries: DataFrame, start=DELIVERY_START, end=DELIVERY_END, at=None) -> DataFrame:
    """Parsed data lines a load of start..end writes, as lake rows."""
    rows = parse.delivered_reviews(deliveries).where(in_window(start, end))
    return stamp(rows, at).select(*LAKE_COLUMNS)


def ingest_files(spark: SparkSession, deliveries: DataFrame, lake: str, table_name: str = LAKE_TABLE, start=DELIVERY_START, end=DELIVERY_END) -> None:
    """Append the window's delivered rows to the lake and write the bad lines
    beside it, parsing every line once."""
    parsed = parse.parsed_data_lines(deliveries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = parsed.where(F.col("review_id").isNotNull() & in_window(start, end))
        rows = stamp(rows.withColumn("int_star_rating", int_star_rating("star_rating")))
        write_lake(rows, lake, "append", table_name)
        write_quarantine(parse.bad_lines(parsed), lake, table_name)
    finally:
        parsed.unpersist()


def write_quarantine(bad: DataFrame, lake: str, table_name: str = LAKE_TABLE) -> str:
    """Write bad lines beside the lake table; lines of a file written before are replaced."""
    path = f"{lake.rstrip('/')}/{table_name}{QUARANTINE_SUFFIX}"
    ordered = bad.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    ordered.write.partitionBy("file_name").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return path


def ingest_review_files(spark: SparkSession, tables: str, start=DELIVERY_START, end=DELIVERY_END) -> DataFrame:
    """Load delivered files into a new lake and return its contents."""
    lake = scratch_path(spark, "lake")
    ingest_files(spark, read_table(spark, tables, "review_files"), lake, LAKE_TABLE, start, end)
    return read_lake(spark, lake, LAKE_TABLE)


def quarantine_review_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the delivered lines that do not parse beside a new lake, and return them."""
    bad = parse.quarantine(read_table(spark, tables, "review_files"))
    path = write_quarantine(bad, scratch_path(spark, "lake"))
    return spark.read.schema(bad.schema).parquet(path).select(*bad.columns)


def delivery_lateness(spark: SparkSession, tables: str) -> DataFrame:
    return ops.delivery_lateness(parse.parsed_data_lines(read_table(spark, tables, "review_files")))


def delivery_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    lines = parse.classify_lines(read_table(spark, tables, "review_files"))
    return ops.file_audit(parse.parse_fields(lines))


def merge(spark: SparkSession, deliveries: DataFrame, lake: str, table_name: str, merged: str) -> DataFrame:
    """Write a new version of the lake at ``merged``: the newest version of
    every review of ``lake`` and the deliveries, one row per review id."""
    archive = read_lake(spark, lake, table_name, versions=True)
    delivered = parse.delivered_reviews(deliveries)
    newest = ops.newest_versions(archive, delivered)
    write_lake(newest, merged, "overwrite", table_name)
    return read_lake(spark, merged, table_name)


# Most delivered review ids that are broadcast to find the days they touch.
MAX_BROADCAST_IDS = 2_000_000


def merge_into(spark: SparkSession, deliveries: DataFrame, lake: str, table_name: str = LAKE_TABLE) -> list:
    """Merge delivered versions into the lake in place, rewriting only the days
    that change.

    The days touched are those holding an archived version of a delivered
    review (found from a two-column scan of the lake) and those the delivered
    versions belong to. Only these partitions are read, merged, checkpointed
    (the merge reads the folders it replaces) and overwritten, also a day left
    without rows. Returns the rewritten days.
    """
    delivered = parse.delivered_reviews(deliveries).where(F.col("review_date").isNotNull())
    delivered = delivered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake_df = read_lake(spark, lake, table_name, versions=True)
        ids = delivered.select("review_id").distinct()
        # Deliveries are small next to the lake: their ids are broadcast when
        # their count allows, so the lake side is only a two-column scan.
        if ids.count() <= MAX_BROADCAST_IDS:
            ids = F.broadcast(ids)
        touched = lake_df.select("review_id", "review_date").join(ids, "review_id", "left_semi")
        checkpoint_root(spark)
        days = touched.select("review_date").union(delivered.select("review_date")).distinct().checkpoint()
        # One row for each calendar day at most; only these partitions are read.
        old = lake_df.join(F.broadcast(days), "review_date", "left_semi")
        merged = ops.newest_versions(old, delivered).checkpoint()
        if not days.isEmpty():
            write_lake(merged, lake, "reload", table_name, days)
        return [r.review_date for r in days.collect()]
    finally:
        delivered.unpersist()


def load_newest(spark: SparkSession, source: str, lake: str, table_name: str = LAKE_TABLE) -> None:
    """Start a lake from an archive with one row per review id: its newest
    archived version (archived copies of edited reviews collapse)."""
    archive = read_reviews(spark, source)
    write_lake(ops.newest_versions(archive), lake, "overwrite", table_name)


def upsert_review_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Load the archive with one version per review, merge every delivery into
    it in place, and return the merged lake."""
    lake = scratch_path(spark, "lake")
    load_newest(spark, f"{tables.rstrip('/')}/reviews.parquet", lake, LAKE_TABLE)
    merge_into(spark, read_table(spark, tables, "review_files"), lake, LAKE_TABLE)
    return read_lake(spark, lake, LAKE_TABLE)


def write_history(spark: SparkSession, archive: DataFrame, deliveries: DataFrame, lake: str, table_name: str = LAKE_TABLE) -> DataFrame:
    """Write all versions of every review beside the lake table, replacing an earlier history."""
    path = f"{lake.rstrip('/')}/{table_name}{HISTORY_SUFFIX}"
    versions.version_history(archive, parse.delivered_reviews(deliveries)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each review of the archive and the deliveries, with its period of validity."""
    archive = read_reviews(spark, f"{tables.rstrip('/')}/reviews.parquet")
    return write_history(spark, archive, read_table(spark, tables, "review_files"), scratch_path(spark, "lake"))


def locate_load_differences(spark: SparkSession, tables: str, start=ARCHIVE_START, end=ARCHIVE_END, lake: DataFrame | None = None) -> DataFrame:
    """The rows in which the archive and the lake differ within a window.

    Without a ``lake``, that of the archive merged with all deliveries is compared.
    """
    source = read_reviews(spark, f"{tables.rstrip('/')}/reviews.parquet").where("review_id is not null")
    lake = upsert_review_lake(spark, tables) if lake is None else lake
    return differences.locate_differences(source.where(in_window(start, end)), lake.where(in_window(start, end)))


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in ("ingest", "merge", "merge-into", "history"):
        print("usage: deliveries {ingest|merge|merge-into|history} ...", file=sys.stderr)
        raise SystemExit(1)
    spark = get_session(f"revista-deliveries-{argv[0]}")
    if argv[0] == "ingest":
        a = job_arguments(
            argv[1:],
            ["deliveries", "lake", "table", "start", "end"],
            {"deliveries": "review_files.parquet", "lake": "lake", "table": LAKE_TABLE, "start": DELIVERY_START, "end": DELIVERY_END},
            "deliveries ingest [deliveries] [lake] [table] [start] [end]",
        )
        ingest_files(spark, spark.read.parquet(a["deliveries"]), a["lake"], a["table"], a["start"], a["end"])
    elif argv[0] == "merge-into":
        a = job_arguments(
            argv[1:],
            ["deliveries", "lake", "table"],
            {"deliveries": "review_files.parquet", "lake": "lake", "table": LAKE_TABLE},
            "deliveries merge-into [deliveries] [lake] [table]",
        )
        merge_into(spark, spark.read.parquet(a["deliveries"]), a["lake"], a["table"])
    elif argv[0] == "history":
        a = job_arguments(
            argv[1:],
            ["archive", "deliveries", "lake", "table"],
            {"archive": "reviews.parquet", "deliveries": "review_files.parquet", "lake": "lake", "table": LAKE_TABLE},
            "deliveries history [archive] [deliveries] [lake] [table]",
        )
        write_history(spark, read_reviews(spark, a["archive"]), spark.read.parquet(a["deliveries"]), a["lake"], a["table"])
    else:
        a = job_arguments(
            argv[1:],
            ["deliveries", "lake", "table", "merged"],
            {"deliveries": "review_files.parquet", "lake": "lake", "table": LAKE_TABLE, "merged": "lake_merged"},
            "deliveries merge [deliveries] [lake] [table] [merged]",
        )
        merge(spark, spark.read.parquet(a["deliveries"]), a["lake"], a["table"], a["merged"])


if __name__ == "__main__":
    main()


# Expected-result SQL (DuckDB) restating the parsing rules over review_files.
_INT_FIELDS = {"customer_id": 2, "product_parent": 5, "helpful_votes": 9, "total_votes": 10}
_FIELD_RE = r'\t("(?:[^"]|"")*"[^\t]*|"[\s\S]*|[^\t]*)'
_CLOSED_RE = r'"((?:[^"]|"")*)"([^\t]*)'


def _sql_value(pos: int) -> str:
    f = f"fields[{pos}]"
    return (
        f"nullif(CASE WHEN regexp_full_match({f}, '{_CLOSED_RE}') "
        f"THEN replace(regexp_extract({f}, '^{_CLOSED_RE}$', 1), '\"\"', '\"') || regexp_extract({f}, '^{_CLOSED_RE}$', 2) "
        f"WHEN {f} LIKE '\"%' THEN replace(substr({f}, 2), '\"\"', '\"') ELSE {f} END, '')"
    )


def _sql_int(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"


def _sql_date(v: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
        f"TRY_CAST(split_part({v}, '-', 1) || '-' || lpad(split_part({v}, '-', 2), 2, '0') || '-' || "
        f"lpad(split_part({v}, '-', 3), 2, '0') AS DATE) END"
    )


_PARSED_SQL = f"""
l AS (SELECT file_name, line_no, arrived_at, regexp_replace(line, '\\r$', '') AS text FROM review_files),
k AS (SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'empty' ELSE 'data' END AS kind FROM l),
f AS (SELECT *, CASE WHEN kind = 'data' THEN regexp_extract_all(chr(9) || text, '{_FIELD_RE}', 1) END AS fields FROM k),
v AS (SELECT *, {_sql_value(3)} AS review_id, {_sql_value(15)} AS date_text,
        {", ".join(f"{_sql_value(p)} AS {n}_text" for n, p in _INT_FIELDS.items())} FROM f),
p AS (SELECT *, {_sql_date("date_text")} AS review_date,
        CASE WHEN len(list_filter(fields, lambda x: x LIKE '"%' AND NOT regexp_full_match(x, '"(?:[^"]|"")*"[^\\t]*'))) > 0
               THEN 'unclosed_quote'
             WHEN len(fields) <> 15 THEN 'field_count'
             WHEN {" OR ".join(f"({n}_text IS NOT NULL AND ({_sql_int(n + '_text')}) IS NULL)" for n in _INT_FIELDS)}
               THEN 'bad_integer'
             WHEN date_text IS NOT NULL AND ({_sql_date("date_text")}) IS NULL THEN 'bad_date' END AS reason
      FROM v)
"""

QUARANTINE_REVIEW_LINES_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_name, line_no, reason, text AS line FROM p WHERE kind = 'data' AND reason IS NOT NULL
"""

DELIVERY_LATENESS_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_name, line_no, review_id, review_date, CAST(arrived_at AS DATE) AS arrival_date,
  CAST(CAST(arrived_at AS DATE) - review_date AS INTEGER) AS days_late
FROM p WHERE kind = 'data' AND review_id IS NOT NULL AND review_date IS NOT NULL
"""

DELIVERY_FILE_AUDIT_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
  count(*) FILTER (WHERE kind = 'empty') AS empty_lines,
  count(*) FILTER (WHERE kind = 'data') AS data_lines,
  count(*) FILTER (WHERE kind = 'data' AND reason IS NOT NULL) AS bad_lines,
  count(*) FILTER (WHERE kind = 'data' AND review_id IS NOT NULL AND review_date IS NOT NULL) AS loadable
FROM p GROUP BY file_name
"""
