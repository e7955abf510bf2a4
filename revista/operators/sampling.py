"""Reproducible samples and splits by seeded key hash.

Membership depends only on the key, so samples and splits are the same under
any partitioning and rows sharing a key always fall on the same side. A split
is a filter on the hash, with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revista.functions.hashing import key_hash, unit_hash

SAMPLE_SIZE = 30
SEED = "42"
TEST_FRACTION = 0.2
INTERACTION_TEST_FRACTION = 0.3


def sample_keys(df: DataFrame, key: str = "product_id", n: int = SAMPLE_SIZE, seed: str = SEED) -> DataFrame:
    """The n distinct keys with the smallest key hash, ties by key.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by a merge
    of n rows per partition, so no key list is ever collected.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    hashed = keys.withColumn("key_hash", key_hash(key, seed))
    top = hashed.orderBy("key_hash", key).limit(n)
    w = Window.orderBy("key_hash", key)
    return top.withColumn("sample_rank", F.row_number().over(w).cast("int")).select(key, "key_hash", "sample_rank")


def with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys`` (a sample of bounded size)."""
    return df.join(F.broadcast(keys.select(key)), key, "left_semi")


def in_test_split(key: Column | str, fraction: float, seed: str = SEED) -> Column:
    return unit_hash(key, seed) < F.lit(fraction)


def stratified_test_split(rows: DataFrame, fraction: float = TEST_FRACTION, seed: str = SEED) -> DataFrame:
    """About ``fraction`` of every rating's rows, chosen by review id hash."""
    return rows.where(in_test_split("review_id", fraction, seed))


def train_split(rows: DataFrame, fraction: float = TEST_FRACTION, seed: str = SEED) -> DataFrame:
    """Rows whose review id is not held out; the exact complement of the test split."""
    return rows.where(~in_test_split("review_id", fraction, seed))


def interaction_key() -> Column:
    return F.concat(F.col("customer_id").cast("string"), F.lit(":"), F.col("product_id"))


def label_interaction_split(rows: DataFrame, fraction: float = INTERACTION_TEST_FRACTION, seed: str = SEED) -> DataFrame:
    """Add ``split``: ``test`` for about ``fraction`` of customer-product pairs."""
    test = in_test_split(interaction_key(), fraction, seed)
    return rows.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def class_shares(splits: DataFrame, by: str = "star_rating") -> DataFrame:
    """Rows and share of each value of ``by`` within each split."""
    counts = splits.groupBy("split", by).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("rows") / total)
