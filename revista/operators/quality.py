"""Control totals, reconciliation and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revista.functions.ratings import int_star_rating, rating_value
from revista.functions.text import word_count
from revista.operators.cleaning import MAX_WORDS, MIN_WORDS
from revista.operators.loading import in_window
from revista.schema import ANALYTICAL_COLUMNS, REQUIRED_FOR_REPORTS, SOURCE_COLUMNS

CONTROL_METRICS = ["row_count", "star_rating", "helpful_votes", "total_votes"]

# Largest lookup table that is broadcast; bigger ones are joined by shuffle.
BROADCAST_ROW_LIMIT = 1_000_000


def control_total_columns() -> list[Column]:
    """Row count and the sums of the decimal rating and both vote columns.

    Ratings are summed as decimals: the total does not depend on the order of the rows.
    """
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.sum(rating_value("star_rating").try_cast("decimal(38,6)")).alias("star_rating"),
        F.sum(F.col("helpful_votes").cast("bigint")).alias("helpful_votes"),
        F.sum(F.col("total_votes").cast("bigint")).alias("total_votes"),
    ]


def control_totals(rows: DataFrame) -> DataFrame:
    """One row of control totals over ``rows``."""
    return rows.agg(*control_total_columns()).withColumn("star_rating", F.col("star_rating").cast("double"))


def _metrics_long(totals: DataFrame, value_name: str, keys: list[str] | None = None) -> DataFrame:
    cols = [F.col(m).cast("double").alias(m) for m in CONTROL_METRICS]
    return totals.select(*(keys or []), *cols).unpivot(keys or [], CONTROL_METRICS, "metric", value_name)


def reconcile(source_rows: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Per metric, the source and lake values, their difference and a match flag."""
    src = _metrics_long(control_totals(source_rows), "source_value")
    lake = _metrics_long(control_totals(lake_rows), "lake_value")
    joined = src.join(lake, "metric", "full")
    order = F.array_position(F.array(*[F.lit(m) for m in CONTROL_METRICS]), F.col("metric"))
    return joined.select(
        "metric",
        "source_value",
        "lake_value",
        (F.col("lake_value") - F.col("source_value")).alias("difference"),
        F.col("lake_value").eqNullSafe(F.col("source_value")).alias("matches"),
    ).orderBy(order)


def window_control_totals(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Control totals of every date window in one pass.

    Rows are first reduced to daily totals. There is at most one for each
    calendar day, so they are broadcast and paired with the windows.
    """
    daily = rows.groupBy("review_date").agg(*control_total_columns())
    w = windows.select("window_id", "label", "start_date", "end_date")
    cond = (F.col("review_date") >= F.col("start_date")) & (F.col("review_date") <= F.col("end_date"))
    paired = w.join(F.broadcast(daily), cond, "left")
    totals = paired.groupBy("window_id", "label").agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.sum("star_rating").cast("double").alias("star_rating"),
        F.sum("helpful_votes").cast("bigint").alias("helpful_votes"),
        F.sum("total_votes").cast("bigint").alias("total_votes"),
    )
    return totals.orderBy("window_id")


def reconcile_windows(source_rows: DataFrame, lake_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Per window and metric, the source and lake values and whether they match."""
    keys = ["window_id", "label"]
    source, lake = (
        _metrics_long(window_control_totals(rows, windows), name, keys) for rows, name in ((source_rows, "source_value"), (lake_rows, "lake_value"))
    )
    joined = source.join(lake, [*keys, "metric"])
    return joined.withColumn("matches", F.col("source_value").eqNullSafe(F.col("lake_value")))


def null_counts(rows: DataFrame, columns: list[str] = ANALYTICAL_COLUMNS) -> DataFrame:
    """One row holding the null count of every column, named after it."""
    return rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def null_counts_long(counts: DataFrame) -> DataFrame:
    """The one-row null profile as (column, null_count) rows."""
    return counts.unpivot([], counts.columns, "column", "null_count")


def row_funnel(source: DataFrame, start, end) -> DataFrame:
    """Rows reaching each loading and cleaning stage, counted in one pass."""
    has_id = F.col("review_id").isNotNull()
    windowed = has_id & in_window(start, end)
    clean = windowed
    for c in REQUIRED_FOR_REPORTS:
        clean = clean & F.col(c).isNotNull()
    counts = source.agg(
        F.count(F.lit(1)).alias("source"),
        F.count_if(has_id).alias("has_review_id"),
        F.count_if(windowed).alias("in_window"),
        F.count_if(clean).alias("clean"),
    )
    stages = ["source", "has_review_id", "in_window", "clean"]
    entries = []
    for i, stage in enumerate(stages):
        prev = F.col(stages[i - 1]) if i else F.col(stage)
        entries.append(
            F.struct(
                F.lit(i + 1).alias("stage_order"),
                F.lit(stage).alias("stage"),
                F.col(stage).alias("rows"),
                (prev - F.col(stage)).alias("dropped"),
            )
        )
    return counts.select(F.inline(F.array(*entries)))


def category_quality_profile(rows: DataFrame) -> DataFrame:
    """Missing, junk and out-of-range ratings, short and long texts and
    inverted vote counts per category (null is its own group)."""
    r = F.col("int_star_rating")
    words = word_count("review_body")
    body = F.col("review_body")
    return rows.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("star_rating").isNull()).alias("null_rating"),
        F.count_if(r == -1).alias("junk_rating"),
        F.count_if((r != -1) & ~r.between(1, 5)).alias("out_of_range"),
        F.count_if(body.isNull()).alias("null_body"),
        F.count_if(body.isNotNull() & (words < MIN_WORDS)).alias("short_body"),
        F.count_if(words > MAX_WORDS).alias("long_body"),
        F.count_if(F.col("helpful_votes") > F.col("total_votes")).alias("votes_inverted"),
    )


def star_rating_values(source: DataFrame) -> DataFrame:
    """Every distinct raw rating text with its count and both parsed readings."""
    counts = source.groupBy("star_rating").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "star_rating",
        "rows",
        int_star_rating("star_rating").alias("int_star_rating"),
        rating_value("star_rating").alias("rating_value"),
    )


def repeated_ids(source: DataFrame) -> DataFrame:
    """Review ids occurring in more than one row, with their row count.

    Only the id column is shuffled, and map-side combining collapses repeats
    before it moves.
    """
    keyed = source.where(F.col("review_id").isNotNull())
    return keyed.groupBy("review_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def duplicate_review_ids(source: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Review ids occurring in several rows, with the number of distinct versions.

    Repeated ids are found from the id column alone; only their rows are then
    compared in full, so the wide rows are shuffled only for the repeated ids.
    """
    repeated = repeated_ids(source)
    ids = repeated.select("review_id")
    if repeated.count() <= limit:
        ids = F.broadcast(ids)
    copies = source.select(*SOURCE_COLUMNS).join(ids, "review_id", "left_semi")
    versions = copies.distinct().groupBy("review_id").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(versions, "review_id").select("review_id", "rows", "versions")


def dedupe_rows(source: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per distinct full row, nulls comparing equal.

    Exact copies share their review id, so a row whose id occurs once is kept
    as it is; only rows with a repeated or null id are compared in full. The
    repeated ids are broadcast while there are few enough of them.
    """
    rows = source.select(*SOURCE_COLUMNS)
    repeated = repeated_ids(rows).select("review_id")
    marked = repeated.withColumn("_repeated", F.lit(True))
    flagged = rows.join(F.broadcast(marked) if repeated.count() <= limit else marked, "review_id", "left")
    single = F.col("review_id").isNotNull() & F.col("_repeated").isNull()
    kept = flagged.where(single).select(*SOURCE_COLUMNS)
    compared = flagged.where(~single).select(*SOURCE_COLUMNS).distinct()
    return kept.unionByName(compared)


def daily_partition_counts(rows: DataFrame) -> DataFrame:
    """Rows and distinct review ids per review_date."""
    return rows.groupBy("review_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("review_id").alias("distinct_reviews"),
    )
