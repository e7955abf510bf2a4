"""Column layout of the review source, the lake and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of a review file, in file order.
SOURCE_FIELDS = [
    ("marketplace", T.StringType()),
    ("customer_id", T.IntegerType()),
    ("review_id", T.StringType()),
    ("product_id", T.StringType()),
    ("product_parent", T.IntegerType()),
    ("product_title", T.StringType()),
    ("product_category", T.StringType()),
    ("star_rating", T.StringType()),
    ("helpful_votes", T.IntegerType()),
    ("total_votes", T.IntegerType()),
    ("vine", T.StringType()),
    ("verified_purchase", T.StringType()),
    ("review_headline", T.StringType()),
    ("review_body", T.StringType()),
    ("review_date", T.DateType()),
]

SOURCE_COLUMNS = [name for name, _ in SOURCE_FIELDS]
REVIEW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SOURCE_FIELDS])

# Columns the loader adds to every lake row.
LAKE_FIELDS = SOURCE_FIELDS + [
    ("int_star_rating", T.IntegerType()),
    ("updated_ts", T.TimestampType()),
]
LAKE_COLUMNS = [name for name, _ in LAKE_FIELDS]
LAKE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LAKE_FIELDS])

# Where a delivered row came from. The lake keeps it, so that a later merge knows which version is newer.
VERSION_FIELDS = [("arrived_at", T.TimestampType()), ("file_name", T.StringType()), ("line_no", T.LongType())]
VERSION_COLUMNS = [name for name, _ in VERSION_FIELDS]
STORED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LAKE_FIELDS + VERSION_FIELDS])

# The analytical projection: source columns plus the parsed rating.
ANALYTICAL_COLUMNS = SOURCE_COLUMNS + ["int_star_rating"]

# Integer columns of the source, checked when delivered text is parsed.
INTEGER_COLUMNS = [n for n, t in SOURCE_FIELDS if isinstance(t, T.IntegerType)]

# Fields a review needs before it enters the reports.
REQUIRED_FOR_REPORTS = [
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "review_body",
    "review_date",
]

PARTITION_COLUMN = "review_date"
