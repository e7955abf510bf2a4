"""Gap-free ids 1, 2, 3, ... in key order, computed in parallel.

Equal to ``dense_rank()`` over the whole key column, without the single
partition such a global window needs: distinct keys are range-partitioned and
sorted, the partitioned rows are checkpointed so their placement is fixed,
each partition is numbered locally, and partition offsets come from a
cumulative sum over one count per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revista.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_ids(df: DataFrame, key: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Distinct non-null keys of ``df`` with their dense rank as ``id_col`` (INT)."""
    return numbered(df.select(key).where(F.col(key).isNotNull()).distinct(), [key], id_col, partitions)


def numbered(rows: DataFrame, order: list, id_col: str, partitions: int | None = None) -> DataFrame:
    """``rows`` with their number (INT, from 1) in an order without ties as ``id_col``."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mono = F.monotonically_increasing_id()
    placed = ranged.select(
        *rows.columns,
        F.spark_partition_id().alias("_part"),
        mono.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    ).checkpoint(eager=True)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total gives each partition's offset.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    found = placed.join(F.broadcast(offsets), "_part")
    return found.select(*rows.columns, (F.col("_offset") + F.col("_local") + 1).cast("int").alias(id_col))
