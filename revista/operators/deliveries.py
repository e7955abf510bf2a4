"""Operators over parsed deliveries: lateness, per-file audit and the merge
of delivered versions into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revista.functions.dates import utc_date
from revista.functions.ratings import int_star_rating
from revista.schema import LAKE_COLUMNS, SOURCE_COLUMNS, VERSION_COLUMNS, VERSION_FIELDS


def delivery_lateness(parsed: DataFrame) -> DataFrame:
    """Days between each delivered review's date and its file's arrival (UTC)."""
    keyed = parsed.where(F.col("review_id").isNotNull() & F.col("review_date").isNotNull())
    arrival = utc_date("arrived_at")
    return keyed.select(
        "file_name",
        "line_no",
        "review_id",
        "review_date",
        arrival.alias("arrival_date"),
        F.datediff(arrival, F.col("review_date")).alias("days_late"),
    )


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, data lines, bad lines and loadable rows.

    ``classified`` holds every line with ``kind`` and, for data lines, the parsed
    columns and ``reason``.
    """
    kind = F.col("kind")
    data = kind == "data"
    return classified.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "empty").alias("empty_lines"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & F.col("reason").isNotNull()).alias("bad_lines"),
        F.count_if(data & F.col("review_id").isNotNull() & F.col("review_date").isNotNull()).alias("loadable"),
    )


# Order of the archived versions of one review.
ARCHIVE_PRECEDENCE = ["total_votes", "helpful_votes", "star_rating", "review_headline", "review_body"]


def _versions(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``review_id`` and the version ``v`` of each row; a newer version is a greater struct."""
    rest = [c for c in SOURCE_COLUMNS if c not in ARCHIVE_PRECEDENCE and c != "review_id"]
    keyed = rows.where(F.col("review_id").isNotNull() & F.col("review_date").isNotNull())
    order = [(F.col(n) if n in rows.columns else F.lit(None)).cast(t).alias(n) for n, t in VERSION_FIELDS]
    delivered_row = F.greatest(*[c.isNotNull() for c in order]).alias("delivered")
    payload = [F.col(c) for c in ARCHIVE_PRECEDENCE + rest]
    return keyed.select(*keys, "review_id", F.struct(delivered_row, *order, *payload).alias("v"))


def version_rows(best: DataFrame, at=None) -> DataFrame:
    """Lake rows of the versions ``v``, stamped with the merge time."""
    cols = {c: F.col(f"v.{c}") for c in [*SOURCE_COLUMNS, *VERSION_COLUMNS] if c != "review_id"}
    out = best.select("review_id", *[cols[c].alias(c) for c in cols])
    out = out.withColumn("int_star_rating", int_star_rating("star_rating"))
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return out.withColumn("updated_ts", stamp).select(*LAKE_COLUMNS, *VERSION_COLUMNS)


def newest_versions(archive: DataFrame, delivered: DataFrame | None = None, at=None) -> DataFrame:
    """One row per review_id: its newest version, stamped with the merge time.

    Delivered versions are newer than archived ones, and among them the one that arrived
    last, then by file name and line. Rows of the archive that were delivered once still
    carry these columns, so files merged again later change nothing.

    A single aggregation picks the maximum of a struct whose leading fields are
    the precedence keys; partial aggregation collapses repeated copies before
    the shuffle, and each review id is one small group, so there is no skew.
    """
    allv = _versions(archive)
    if delivered is not None:
        allv = allv.unionByName(_versions(delivered))
    return version_rows(allv.groupBy("review_id").agg(F.max("v").alias("v")), at)


def successive_merges(held: DataFrame, delivered: DataFrame, merge: str) -> DataFrame:
    """What merges in the order of the column ``merge`` do to the delivered reviews.

    ``held`` are their rows before the first merge. A row for each merge and review that it
    delivers: the version ``v`` after it, the date before it (``old_date``) and its
    ``change``: inserted, updated or unchanged.
    """
    first = _versions(held).withColumn(merge, F.lit(None).cast(delivered.schema[merge].dataType))
    best = first.unionByName(_versions(delivered, merge)).groupBy("review_id", merge).agg(F.max("v").alias("v"))
    order = Window.partitionBy("review_id").orderBy(F.col(merge).asc_nulls_first())
    before = F.max("v").over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.max("v").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = best.select("review_id", merge, before.alias("old"), after.alias("v")).where(F.col(merge).isNotNull())
    old, new = (F.struct(*[F.col(f"{v}.{c}") for c in SOURCE_COLUMNS if c != "review_id"]) for v in ("old", "v"))
    change = F.when(F.col("old").isNull(), "inserted").when(old.eqNullSafe(new), "unchanged").otherwise("updated")
    return merged.select(merge, "review_id", "v", F.col("old.review_date").alias("old_date"), change.alias("change"))
