"""Reading the input tables of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revista.schema import REVIEW_SCHEMA, SOURCE_COLUMNS
from revista.session import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def review_format(spark: SparkSession, path: str) -> str:
    """``tsv`` for a tab-separated file or a folder that holds some, else ``parquet``."""
    if path.endswith((".tsv", ".tsv.gz")):
        return "tsv"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{tsv,tsv.gz}").load(path)
    return "parquet" if files.select("path").isEmpty() else "tsv"


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet", quote: str | None = '"') -> DataFrame:
    """The review source with the declared 15-column schema.

    ``fmt`` is ``parquet`` for a columnar archive or ``tsv`` for tab-separated
    files with a header. Tab-separated fields map by position; a field that
    does not parse as its type becomes null. ``quote=""`` turns quoting off,
    which keeps rows whose body opens a quote that never closes.
    """
    if fmt == "parquet":
        return spark.read.schema(REVIEW_SCHEMA).parquet(path).select(*SOURCE_COLUMNS)
    if fmt == "tsv":
        reader = (
            spark.read.schema(REVIEW_SCHEMA)
            .option("sep", "\t")
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", "true")
            .option("dateFormat", "yyyy-MM-dd")
        )
        if quote is not None:
            reader = reader.option("quote", quote)
        return reader.csv(path)
    raise ValueError(f"unknown review source format: {fmt}")


def texts_frame(spark: SparkSession, texts: list[str]) -> DataFrame:
    """A small table of texts to score (``text_id``, ``review_body``), numbered from 1."""
    return spark.createDataFrame(list(enumerate(texts, start=1)), "text_id long, review_body string")
