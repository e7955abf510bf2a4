"""Prepare a corpus for training: filter, deduplicate, redact, mix and encode documents.

Each stage takes all documents that the stage before kept and returns a DataFrame. All but
the last return the columns of the documents they got. ``run`` applies the stages in turn
and writes each result below the session's checkpoint folder, so a lost executor repeats
one stage at most.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.llm import mixing, private, quality, similar, tokens
from revista.session import get_session, scratch_path, table_path


def carried(docs: DataFrame) -> DataFrame:
    """The columns that the stages work on, and all others in one column that no operator knows."""
    used = [name for name in ("doc_id", "source", "text") if name in docs.columns]
    others = [f"`{name}`" for name in docs.columns if name != "text"]
    return docs.select(*used, F.struct(*others).alias("carried_columns"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with the values they had unless ``changed``."""
    own = {name: F.col(f"carried_columns.`{name}`") for name in docs.columns} | {"text": F.col("text")}
    own |= {name: value for name, value in changed.items() if name in docs.columns}
    return rows.select(*(own[name].alias(name) for name in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are scored too."""
    model = quality.learn_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return unpacked(quality.with_quality(carried(docs), model).where(F.col("score") >= quality.KEEP_SCORE), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each class of near copies, that with the smallest id; null ids come last.

    Rows are told apart by a key of their own, so ids may repeat or be null. Documents
    without words stay.
    """
    path = scratch_path(spark, "keyed_documents")
    carried(docs).withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    classes = similar.similar_classes(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    rows = classes.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = rows.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return unpacked(keyed.join(kept, "row_key", "left_semi"), docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; null texts stay null."""
    found = private.with_spans(carried(docs), private.learn_spans(docs))
    clean = found.withColumn("text", private.redacted(F.col("text"), F.col("spans")))
    return unpacked(clean, docs, n_chars=F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them; texts without words go."""
    return unpacked(mixing.repeat_copies(mixing.mix_sources(carried(docs))), docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, their number and the text they decode to."""
    encoded = tokens.encode_texts(docs, tokens.default_vocabulary(), ["doc_id", "lang", "source"], decode=True)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("near copies", distinct_documents),
    ("personal data", redacted_documents),
    ("source mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(get_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
