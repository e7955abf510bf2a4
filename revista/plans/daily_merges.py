"""Merge delivered review files into the lake day by day, and report what changed.

Command line::

    python -m revista.plans.daily_merges [deliveries] [lake] [table]

The lake must hold one row for each review, as ``revista.plans.deliveries.load_newest``
writes it. All waiting days of deliveries are merged in one pass over the lake. It first writes
the lake days that it will replace beside the lake table. If it is stopped while it replaces
them, the next merge finishes that first, so no row is lost or doubled.
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.functions.dates import utc_date
from revista.operators.deliveries import successive_merges, version_rows
from revista.operators.text import broadcast_if_small
from revista.plans.cli import job_arguments
from revista.plans.deliveries import MAX_BROADCAST_IDS, load_newest
from revista.plans.loads import LAKE_TABLE
from revista.schema import LAKE_COLUMNS, STORED_SCHEMA, VERSION_COLUMNS
from revista.session import checkpoint_root, get_session, scratch_path
from revista.sources.deliveries import delivered_reviews
from revista.sources.lake import read_lake, write_lake
from revista.sources.tables import read_table

PENDING_SUFFIX = "_pending"
COUNTS = ["delivered", "inserted", "updated", "unchanged", "days_changed"]


def of_days(lake: DataFrame, days: DataFrame) -> DataFrame:
    """Lake rows of these days; no other day's files are read. A calendar bounds their number."""
    return lake.where(F.col("review_date").isin([r.review_date for r in days.collect()]))


def stage_days(lake: DataFrame, changed: DataFrame, days: DataFrame, path: str) -> None:
    """Write the new contents of the changed days. A row without a review id stands for
    each day, so that a day left without reviews is replaced too."""
    kept = of_days(lake, days).join(broadcast_if_small(changed.select("review_id"), MAX_BROADCAST_IDS), "review_id", "left_anti")
    rows = kept.unionByName(changed.select(*LAKE_COLUMNS, *VERSION_COLUMNS))
    rows.unionByName(days, allowMissingColumns=True).write.mode("overwrite").parquet(path)


def replace_staged_days(spark: SparkSession, lake: str, table_name: str) -> None:
    """Replace the days that a merge has staged, if there are any, and clear the stage."""
    path = f"{lake.rstrip('/')}/{table_name}{PENDING_SUFFIX}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return
    staged = spark.read.schema(STORED_SCHEMA).parquet(path)
    if not staged.isEmpty():
        days = staged.where("review_id is null").select("review_date")
        write_lake(staged.where("review_id is not null"), lake, "reload", table_name, days)
        spark.createDataFrame([], STORED_SCHEMA).write.mode("overwrite").parquet(path)


def merge_in_order(spark: SparkSession, deliveries: DataFrame, lake: str, table_name: str, merge: Column) -> DataFrame:
    """Merge delivered files into the lake, those with a lower ``merge`` first; a row of counts for each.

    However many merges there are, the lake is read and its changed days are replaced once,
    with what the last merge leaves.
    """
    checkpoint_root(spark)
    replace_staged_days(spark, lake, table_name)
    deliveries = deliveries.withColumn("merge", merge)
    delivered = delivered_reviews(deliveries).where("review_date is not null and merge is not null").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = read_lake(spark, lake, table_name, versions=True)
        ids = broadcast_if_small(delivered.select("review_id").distinct(), MAX_BROADCAST_IDS)
        # Two columns tell which days hold delivered reviews; only those are read in full.
        touched = current.select("review_id", "review_date").join(ids, "review_id", "left_semi").select("review_date").distinct()
        held = of_days(current, touched).join(ids, "review_id", "left_semi")
        merged = successive_merges(held, delivered, "merge").checkpoint()
        changes = merged.where("change <> 'unchanged'")
        changed_days = changes.select("merge", F.explode(F.array("v.review_date", "old_date")).alias("day")).groupBy("merge").agg(F.count_distinct("day").alias("days_changed"))
        counts = merged.groupBy("merge").agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in ("inserted", "updated", "unchanged")])
        lines = delivered.groupBy("merge").agg(F.count(F.lit(1)).alias("delivered"))
        report = deliveries.select("merge").distinct()
        for part in (lines, counts, changed_days):
            report = report.join(part, "merge", "left")
        report = report.fillna(0).checkpoint()
        last = merged.groupBy("review_id").agg(
            F.max_by("v", "merge").alias("v"), F.min_by("old_date", "merge").alias("old_date"), F.bool_or(F.col("change") != "unchanged").alias("changed")
        )
        last = last.where("changed").checkpoint()
        days = last.select(F.explode(F.array("v.review_date", "old_date")).alias("review_date")).where("review_date is not null").distinct().checkpoint()
        if not days.isEmpty():
            stage_days(current, version_rows(last), days, f"{lake.rstrip('/')}/{table_name}{PENDING_SUFFIX}")
            replace_staged_days(spark, lake, table_name)
        return report
    finally:
        delivered.unpersist()


def merge_delivery(spark: SparkSession, deliveries: DataFrame, lake: str, table_name: str = LAKE_TABLE) -> dict[str, int]:
    """Merge delivered files into the lake at once and count what they changed.

    Only days whose reviews change are rewritten. Deliveries must be merged in the order of
    their arrival; repeating them in that order changes nothing.
    """
    found = merge_in_order(spark, deliveries, lake, table_name, F.lit(1)).first()
    return {name: found[name] if found else 0 for name in COUNTS}


def merge_by_day(spark: SparkSession, deliveries: DataFrame, lake: str, table_name: str = LAKE_TABLE) -> DataFrame:
    """Merge the files of each day of arrival (UTC) after those of the days before; a row for each."""
    report = merge_in_order(spark, deliveries, lake, table_name, utc_date("arrived_at"))
    return report.select(F.col("merge").alias("arrival_date"), *COUNTS).orderBy("arrival_date")


def merge_daily_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """What each day's deliveries change in a new lake of the archive."""
    lake = scratch_path(spark, "lake")
    load_newest(spark, f"{tables.rstrip('/')}/reviews.parquet", lake)
    return merge_by_day(spark, read_table(spark, tables, "review_files"), lake)


def main(argv: list[str] | None = None) -> None:
    defaults = {"deliveries": "review_files.parquet", "lake": "lake", "table": LAKE_TABLE}
    a = job_arguments(list(sys.argv[1:] if argv is None else argv), list(defaults), defaults, "daily_merges [deliveries] [lake] [table]")
    spark = get_session("revista-daily-merges")
    merge_by_day(spark, spark.read.parquet(a["deliveries"]), a["lake"], a["table"]).show(1000, truncate=False)


if __name__ == "__main__":
    main()
