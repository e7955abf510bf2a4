"""Turning source rows into lake rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revista.functions.ratings import int_star_rating
from revista.schema import LAKE_COLUMNS, SOURCE_COLUMNS

# Load windows of the runbook, both ends inclusive.
ARCHIVE_START = "1998-07-15"
FIRST_LOAD_END = "1999-12-31"
ARCHIVE_END = "2015-12-31"


def as_date(value) -> dt.date:
    """Validate a window bound given as text or date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_window(start, end, column: str = "review_date") -> Column:
    """Dates in start..end, both inclusive; null dates are outside."""
    return F.col(column).between(F.lit(as_date(start)), F.lit(as_date(end)))


def require_key(df: DataFrame, key: str = "review_id") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def stamp(df: DataFrame, at=None) -> DataFrame:
    """Add the load time ``updated_ts``: one value for the whole run."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("updated_ts", value)


def lake_rows(source: DataFrame, start=ARCHIVE_START, end=FIRST_LOAD_END, at=None) -> DataFrame:
    """Rows a load of start..end writes: keyed rows in the window, with the
    integer rating and the load time. Repeats stay; nothing is trimmed."""
    rows = require_key(source.select(*SOURCE_COLUMNS)).where(in_window(start, end))
    rows = rows.withColumn("int_star_rating", int_star_rating("star_rating"))
    return stamp(rows, at).select(*LAKE_COLUMNS)


def window_rows(source: DataFrame, start=ARCHIVE_START, end=ARCHIVE_END) -> DataFrame:
    """Lake rows of a window without the load time, for analytical reads."""
    rows = require_key(source.select(*SOURCE_COLUMNS)).where(in_window(start, end))
    return rows.withColumn("int_star_rating", int_star_rating("star_rating"))
