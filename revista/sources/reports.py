"""Report folders: written as CSV with a header, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def report_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def write_report(df: DataFrame, base: str, name: str, fmt: str = "csv") -> str:
    """Replace the report folder ``base/name`` with the rows of ``df``."""
    path = report_path(base, name)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_report(spark: SparkSession, base: str, name: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read a report folder back with its declared schema."""
    path = report_path(base, name)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)
