"""Find the rows in which two large sets of reviews differ, without comparing equal parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revista.operators.text import broadcast_if_small
from revista.schema import SOURCE_COLUMNS

BRANCHES = 1024  # parts that each day is compared in
# Differing parts up to this many are broadcast to the rows.
BRANCH_BROADCAST_ROWS = 1_000_000


def locate_differences(source: DataFrame, lake: DataFrame, branches: int = BRANCHES) -> DataFrame:
    """Each distinct row that the two sides hold a different number of times, with both numbers.

    A part of a day holds all rows of some review ids. Both sides are first reduced to one
    order-free digest of each part. Whole rows are only compared in the parts whose digests
    differ, so one altered row is found without shuffling all rows.
    """
    sides = source.select(*SOURCE_COLUMNS, F.lit(1).alias("side")).unionByName(lake.select(*SOURCE_COLUMNS, F.lit(-1).alias("side")))
    rows = sides.withColumn("branch", F.pmod(F.xxhash64("review_id"), F.lit(branches)))
    digest, side = F.xxhash64(*SOURCE_COLUMNS), F.col("side")
    parts = rows.groupBy("review_date", "branch").agg(
        F.sum("side").alias("n"),
        # Sums of the two halves cannot overflow, and equal rows of one side do not cancel each other out.
        F.sum(side * digest.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(side * F.shiftrightunsigned(digest, 32)).alias("high"),
    )
    differing = parts.where("n <> 0 or low <> 0 or high <> 0").select(F.col("review_date").alias("day"), F.col("branch").alias("part"))
    differing = broadcast_if_small(differing, BRANCH_BROADCAST_ROWS)
    found = rows.join(differing, F.col("review_date").eqNullSafe(F.col("day")) & (F.col("branch") == F.col("part")), "left_semi")
    counted = found.groupBy(*SOURCE_COLUMNS).agg(F.count_if(side == 1).alias("source_rows"), F.count_if(side == -1).alias("lake_rows"))
    return counted.where("source_rows <> lake_rows")
