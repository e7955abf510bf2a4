"""Parsing of delivered review files held as one row per text line.

A delivery table has ``file_name``, ``line_no``, ``line`` and ``arrived_at``.
Line 1 of every file is its header and empty lines are skipped; every other
line is a data line. Fields are tab-separated and map by position to the 15
review columns. A field opening with a double quote runs to its closing quote
(quotes removed, a doubled quote stands for one, tabs inside kept); without a
closing quote it takes the rest of the line. Integer fields must be an
optional minus and ASCII digits within INT range, dates a valid
year-month-day with one- or two-digit month and day; anything else becomes
null and the line is reported with a reason.

All of it is column expressions over the line, so parsing runs in parallel
over any number of files with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revista.functions.ratings import int_star_rating
from revista.schema import INTEGER_COLUMNS, SOURCE_FIELDS
from revista.session import balanced
from revista.sources.tables import read_table

# One field with its leading tab: a closed quoted field (possessive, so an
# unclosed field cannot be mistaken for a closed one), an unclosed quoted field
# running to the end of the line, or plain text up to the next tab.
FIELD_PATTERN = r'\t("(?:[^"]|"")*+"[^\t]*|"[\s\S]*|[^\t]*)'
CLOSED_QUOTED = r'\A"((?:[^"]|"")*+)"([^\t]*)\z'
INTEGER_TEXT = r"\A-?[0-9]+\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

FIELD_COUNT = len(SOURCE_FIELDS)

REASON_UNCLOSED_QUOTE = "unclosed_quote"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_INTEGER = "bad_integer"
REASON_BAD_DATE = "bad_date"


def read_deliveries(spark, base: str, name: str = "review_files") -> DataFrame:
    return read_table(spark, base, name)


def read_delivery_folder(spark, path: str) -> DataFrame:
    """The lines of all tab-separated files in a folder, as a delivery table.

    Large files are read in parts, so only header lines have a number (1). Files count as
    arrived when they were last changed.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    header = F.regexp_replace("value", r"\A\x{FEFF}|\r\z", "") == "\t".join(name for name, _ in SOURCE_FIELDS)
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.when(header, F.lit(1).cast("long")).alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def _field_value(raw: Column) -> Column:
    """Text of one raw field: quotes resolved, empty text as null."""
    quoted = F.regexp_extract(raw, CLOSED_QUOTED, 1)
    trailing = F.regexp_extract(raw, CLOSED_QUOTED, 2)
    value = (
        F.when(raw.rlike(CLOSED_QUOTED), F.concat(F.regexp_replace(quoted, '""', '"'), trailing))
        .when(raw.startswith('"'), F.regexp_replace(F.substring(raw, 2, 1 << 30), '""', '"'))
        .otherwise(raw)
    )
    return F.when(value != "", value)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def _parse_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def classify_lines(deliveries: DataFrame) -> DataFrame:
    """Every delivered line with its kind and, for data lines, its raw fields.

    Adds ``text`` (the line without a trailing carriage return), ``kind``
    (``header``, ``empty`` or ``data``) and ``fields`` (raw field texts of data
    lines).
    """
    deliveries = balanced(deliveries)
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    kind = F.when(F.col("line_no") == 1, "header").when(text == "", "empty").otherwise("data")
    fields = F.when(kind == "data", F.regexp_extract_all(F.concat(F.lit("\t"), text), F.lit(FIELD_PATTERN), 1))
    return deliveries.withColumns({"text": text, "kind": kind}).withColumn("fields", fields)


def parse_fields(lines: DataFrame) -> DataFrame:
    """Typed review columns plus a quarantine ``reason`` for classified lines.

    Field texts are resolved once per line (one array transform). The parsed
    values then pass through a one-element explode: a filter on a parsed
    column stays above it instead of being rewritten into the raw-line
    expressions, which would parse each line many times over.
    """
    raw = F.col("fields")
    staged = lines.withColumn("_values", F.transform(raw, _field_value))
    value = {name: F.try_element_at(F.col("_values"), F.lit(pos)) for pos, (name, _) in enumerate(SOURCE_FIELDS, start=1)}

    typed = []
    for name, _ in SOURCE_FIELDS:
        if name in INTEGER_COLUMNS:
            typed.append(_parse_integer(value[name]).alias(name))
        elif name == "review_date":
            typed.append(_parse_date(value[name]).alias(name))
        else:
            typed.append(value[name].alias(name))

    unclosed = F.exists(raw, lambda f: f.startswith('"') & ~f.rlike(CLOSED_QUOTED))
    bad_integer = F.lit(False)
    for name in INTEGER_COLUMNS:
        bad_integer = bad_integer | (value[name].isNotNull() & ~value[name].rlike(INTEGER_TEXT))
        bad_integer = bad_integer | (value[name].rlike(INTEGER_TEXT) & value[name].try_cast("int").isNull())
    date_text = value["review_date"]
    bad_date = date_text.isNotNull() & _parse_date(date_text).isNull()
    reason = (
        F.when(unclosed, REASON_UNCLOSED_QUOTE)
        .when(F.size(raw) != FIELD_COUNT, REASON_FIELD_COUNT)
        .when(bad_integer, REASON_BAD_INTEGER)
        .when(bad_date, REASON_BAD_DATE)
    )
    parsed = F.struct(*typed, reason.alias("reason"))
    base = [c for c in lines.columns if c != "fields"]
    out = staged.select(*base, "fields", F.explode(F.array(parsed)).alias("_parsed"))
    return out.select(*base, "fields", "_parsed.*")


def parsed_data_lines(deliveries: DataFrame) -> DataFrame:
    """Data lines of the deliveries with typed review columns and quarantine reason.

    Keeps ``file_name``, ``line_no``, ``line``, ``text`` and ``arrived_at`` for
    lineage; header and empty lines are dropped.
    """
    lines = classify_lines(deliveries).where(F.col("kind") == "data")
    return parse_fields(lines)


def delivered_reviews(deliveries: DataFrame) -> DataFrame:
    """Data lines as review rows with the integer rating, keyed lines only.

    Only lines with a non-null review_id are kept; the date filter is left to
    the caller.
    """
    parsed = parsed_data_lines(deliveries).where(F.col("review_id").isNotNull())
    return parsed.withColumn("int_star_rating", int_star_rating("star_rating"))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines that have a quarantine reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", F.col("text").alias("line"))


def quarantine(deliveries: DataFrame) -> DataFrame:
    """Bad data lines with the first reason that applies."""
    return bad_lines(parsed_data_lines(deliveries))
