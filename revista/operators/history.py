"""All versions of every review, each with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revista.operators.deliveries import newest_versions
from revista.operators.text import broadcast_if_small
from revista.schema import SOURCE_COLUMNS, VERSION_COLUMNS

PERIOD_COLUMNS = ["version", "valid_from", "valid_to", "is_current"]
# Delivered review ids up to this many are broadcast to find their archived versions.
ID_BROADCAST_ROWS = 2_000_000


def version_history(archive: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per version: the source columns, ``version`` and its period of validity.

    The archive gives each review's first version, valid from the start (null). Every
    delivered line that changes a column gives the next one, valid from its arrival.
    Only reviews that were delivered again are put in order; all others have one version.
    """
    delivered = delivered.where("review_id is not null and review_date is not null").select(*SOURCE_COLUMNS, *VERSION_COLUMNS)
    first = newest_versions(archive).select(*SOURCE_COLUMNS)
    again = broadcast_if_small(delivered.select("review_id").distinct(), ID_BROADCAST_ROWS)
    tagged = first.join(again.withColumn("again", F.lit(True)), "review_id", "left")
    single = tagged.where("again is null").select(
        *SOURCE_COLUMNS, F.lit(1).alias("version"), F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current")
    )
    versions = tagged.where("again").select(*SOURCE_COLUMNS).unionByName(delivered, allowMissingColumns=True)
    order = Window.partitionBy("review_id").orderBy(*(F.col(name).asc_nulls_first() for name in VERSION_COLUMNS))
    content = F.struct(*SOURCE_COLUMNS)
    changed = versions.withColumn("repeated", content.eqNullSafe(F.lag(content).over(order))).where("not repeated")
    later = F.lead("arrived_at").over(order)
    chained = changed.select(
        *SOURCE_COLUMNS,
        F.row_number().over(order).alias("version"),
        F.col("arrived_at").alias("valid_from"),
        later.alias("valid_to"),
        later.isNull().alias("is_current"),
    )
    return single.unionByName(chained)


def as_of(history: DataFrame, moment) -> DataFrame:
    """The reviews as they stood at ``moment``: one row for each that existed then."""
    at = F.lit(moment).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*SOURCE_COLUMNS)
