"""Streaming loads and running totals over delivered review files.

Deliveries land in a folder as Parquet files of their lines (``file_name``,
``line_no``, ``line``, ``arrived_at``), one file per delivery, and are picked up
in arrival order. Each delivery is parsed exactly as the batch loader parses
it. Progress lives in the checkpoint folder, so a stopped job resumes where
it left off and never loads a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from revista.functions.dates import utc_date
from revista.functions.ratings import int_star_rating, rating_value
from revista.operators.loading import in_window
from revista.schema import LAKE_COLUMNS, PARTITION_COLUMN, VERSION_COLUMNS
from revista.sources import deliveries as parse
from revista.sources.lake import STREAMED

SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
# Waiting files that a batch takes. Each batch has fixed costs, such as a lake file for each
# of its days, so many small deliveries are read together.
BATCH_BYTES = 1 << 30

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Lines of the delivery files landing in ``landing``, oldest file first.

    A batch takes the waiting files up to ``bytes_per_batch``, or ``files_per_batch`` of them.
    """
    reader = (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
        # Late deliveries must still be picked up, however old their files.
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    else:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    return reader.parquet(landing)


def counted_lines(lines: DataFrame) -> DataFrame:
    """Parsed data lines with a review id and a date."""
    parsed = parse.parse_fields(parse.classify_lines(lines).where(F.col("kind") == "data"))
    return parsed.where(F.col("review_id").isNotNull() & F.col("review_date").isNotNull())


def _run(writer, available_now: bool, state_of: SparkSession | None = None) -> StreamingQuery:
    """Start the stream. With ``state_of``, its session, the state is a few rows for each batch
    and is kept in as many parts as there are cores: every part costs a task and files in each batch."""
    writer = writer.trigger(availableNow=True) if available_now else writer
    if state_of is None:
        query = writer.start()
    else:
        tasks = state_of.conf.get(SHUFFLE_TASKS)
        state_of.conf.set(SHUFFLE_TASKS, min(int(tasks), state_of.sparkContext.defaultParallelism))
        try:
            query = writer.start()  # takes the settings of this moment
        finally:
            state_of.conf.set(SHUFFLE_TASKS, tasks)
    if available_now:
        query.awaitTermination()
    return query


def ingest_stream(lines: DataFrame, lake: str, checkpoint: str, start, end, available_now: bool = True) -> StreamingQuery:
    """Append the window's parsed rows to the lake table in folder ``lake``, partitioned by review_date.

    They go to the table's folder for streamed rows; ``read_lake`` returns them with the loaded ones.

    The Parquet file sink commits each micro-batch in its log, so a restarted
    job never writes a batch twice; ``updated_ts`` is the batch time. A batch writes one
    file for each of its days, however many tasks parse it.
    """
    rows = counted_lines(lines).where(in_window(start, end))
    rows = rows.withColumn("int_star_rating", int_star_rating("star_rating"))
    rows = rows.withColumn("updated_ts", F.current_timestamp()).select(*LAKE_COLUMNS, *VERSION_COLUMNS)
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    writer = (
        rows.repartition(tasks, PARTITION_COLUMN)
        .writeStream.format("parquet")
        .partitionBy(PARTITION_COLUMN)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer.option("path", lake.rstrip("/") + STREAMED), available_now)


def quarantine_stream(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write every bad delivered data line with its reason as files arrive.

    Runs beside the streaming load on the same landing folder, with its own
    checkpoint; the file sink's log makes each line appear once.
    """
    parsed = parse.parse_fields(parse.classify_lines(lines).where(F.col("kind") == "data"))
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", F.col("text").alias("line"))
    writer = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer.option("path", output), available_now)


def _complete_rollup(state: DataFrame, checkpoint: str, output: str, rollup, available_now: bool) -> StreamingQuery:
    """Keep ``state`` (a streaming aggregate) in the checkpoint and, after each
    micro-batch, replace ``output`` with ``rollup`` of the complete state. The
    replacement is idempotent, so a re-run batch cannot double anything."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rollup(batch).write.mode("overwrite").parquet(output)

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now, state_of=state.sparkSession)


def review_volume_stream(lines: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Running review counts per (year, category) of the delivered lines."""
    rows = counted_lines(lines)
    state = rows.groupBy(F.year("review_date").alias("year"), "product_category").agg(
        F.count(F.lit(1)).alias("review_count")
    )
    return _complete_rollup(state, checkpoint, output, lambda df: df, available_now)


def daily_load_totals_stream(lines: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Running control totals per arrival day of the delivered lines.

    The checkpointed state is kept per (arrival day, file), a few rows per
    delivery, so the number of files per day is an exact count of state rows.
    """
    rows = counted_lines(lines).withColumn("arrival_date", utc_date("arrived_at"))
    state = rows.groupBy("arrival_date", "file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(rating_value("star_rating")).alias("star_rating"),
        F.sum(F.col("helpful_votes").cast("bigint")).alias("helpful_votes"),
        F.sum(F.col("total_votes").cast("bigint")).alias("total_votes"),
    )

    def rollup(df: DataFrame) -> DataFrame:
        return df.groupBy("arrival_date").agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("row_count").alias("row_count"),
            F.sum("star_rating").alias("star_rating"),
            F.sum("helpful_votes").alias("helpful_votes"),
            F.sum("total_votes").alias("total_votes"),
        )

    return _complete_rollup(state, checkpoint, output, rollup, available_now)
