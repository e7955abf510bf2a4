"""The review lake: Parquet partitioned by review_date.

Three write modes:

* ``append`` adds a batch, as repeated loads of new windows do;
* ``reload`` replaces the days present in the batch and any others named
  (dynamic partition overwrite), so rerunning a window never doubles rows;
* ``overwrite`` replaces the whole table.

Rows are range-partitioned on (review_date, review_id) before the write: busy
days are spread over several tasks while quiet days share one, so file sizes
stay even however steeply volume grows over time.

A streaming load writes to a folder of its own beside the table, because the log
of Spark's file sink hides all files that the stream did not write. Reading the
lake gives the rows of both. A replaced day holds one row without a review id,
which tells when it was replaced: it keeps an emptied day empty and hides the
rows streamed into that day before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.schema import LAKE_COLUMNS, PARTITION_COLUMN, STORED_SCHEMA, VERSION_COLUMNS
from revista.session import checkpoint_root

STREAMED = "_streamed"  # ends the name of the folder of streamed rows

# Aim for about this many bytes of input per write task.
TARGET_TASK_BYTES = 256 * 1024 * 1024
# Upper bound on write tasks; estimates beyond it are treated as unknown.
MAX_WRITE_TASKS = 100_000


def write_partitions(df: DataFrame, target_bytes: int = TARGET_TASK_BYTES) -> int | None:
    """Write tasks for ``df``: its estimated size over ``target_bytes``, at
    least the cluster's default parallelism; None without a usable estimate."""
    spark = df.sparkSession
    floor = spark.sparkContext.defaultParallelism
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return floor
    tasks = -(-size // target_bytes)
    if tasks > MAX_WRITE_TASKS:
        return None
    return max(floor, tasks)


def write_lake(df: DataFrame, path: str, mode: str = "append", table: str | None = None, days: DataFrame | None = None) -> None:
    """Write lake rows partitioned by review_date; ``reload`` also replaces the ``days`` given."""
    if mode not in ("append", "reload", "overwrite"):
        raise ValueError(f"unknown lake write mode: {mode}")
    spark, location = df.sparkSession, lake_location(path, table)
    rows = df.select(*LAKE_COLUMNS, *(c for c in VERSION_COLUMNS if c in df.columns))
    tasks = write_partitions(rows)
    if mode == "overwrite" and _exists(spark, location + STREAMED):
        days = _stored(spark, location + STREAMED)
    if mode == "reload" or days is not None:
        replaced = df.select(PARTITION_COLUMN)
        replaced = replaced if days is None else replaced.union(days.select(PARTITION_COLUMN))
        checkpoint_root(spark)
        # The days may come from the files about to be replaced.
        replaced = replaced.distinct().checkpoint().withColumn("updated_ts", F.current_timestamp())
        rows = rows.unionByName(replaced, allowMissingColumns=True)
    # Very large or unknown inputs: adaptive execution sizes the tasks and splits busy days.
    out = rows.repartitionByRange(tasks, PARTITION_COLUMN, "review_id") if tasks else rows.hint("rebalance", PARTITION_COLUMN)
    writer = out.write.partitionBy(PARTITION_COLUMN).mode("append" if mode == "append" else "overwrite")
    writer.option("partitionOverwriteMode", "dynamic" if mode == "reload" else "static").parquet(location)


def lake_location(path: str, table: str | None = None) -> str:
    return path.rstrip("/") if table is None else f"{path.rstrip('/')}/{table}"


def _exists(spark: SparkSession, location: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def lake_exists(spark: SparkSession, path: str, table: str | None = None) -> bool:
    """Whether anything was ever loaded into this table."""
    location = lake_location(path, table)
    return _exists(spark, location) or _exists(spark, location + STREAMED)


def _stored(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).option("basePath", location).parquet(location)


def read_lake(spark: SparkSession, path: str, table: str | None = None, versions: bool = False) -> DataFrame:
    """Current lake contents, with review_date typed from the declared schema.

    ``versions`` adds where delivered rows came from.
    """
    location = lake_location(path, table)
    columns = LAKE_COLUMNS + VERSION_COLUMNS * versions
    if not _exists(spark, location + STREAMED):
        return _stored(spark, location).where("review_id is not null").select(*columns)
    streamed = _stored(spark, location + STREAMED)
    if not _exists(spark, location):
        return streamed.select(*columns)
    loaded = _stored(spark, location)
    replaced = loaded.where("review_id is null").groupBy(PARTITION_COLUMN).agg(F.max("updated_ts").alias("replaced_ts"))
    # One row for each calendar day at most.
    streamed = streamed.join(F.broadcast(replaced), PARTITION_COLUMN, "left").where("replaced_ts is null or updated_ts > replaced_ts")
    return loaded.where("review_id is not null").select(*columns).unionByName(streamed.select(*columns))
