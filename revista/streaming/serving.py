"""Streaming scoring of submitted texts and answering of recommendation
requests with models trained beforehand.

Models and lookup tables are loaded once when the job starts. Repeated submissions are
dropped by a streaming de-duplication whose state is checkpointed, and each
micro-batch writes its answers to a folder named after the batch id, replacing
it when a batch is re-run after a failure, so every key is written once.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revista.plans import recommend, sentiment
from revista.streaming.deliveries import BATCH_BYTES

TEXT_SCHEMA = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)


def landing_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Rows of the files landing in ``landing``.

    A batch takes the waiting files up to ``bytes_per_batch``, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    else:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    return reader.parquet(landing)


def _per_batch(stream: DataFrame, lookups: list[DataFrame], checkpoint: str, output: str, answer, available_now: bool) -> StreamingQuery:
    """Write ``answer`` of every batch; the ``lookups`` stay cached while the job runs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # answers read it more than once
        try:
            answer(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        finally:
            batch.unpersist()

    for lookup in lookups:
        lookup.persist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        for lookup in lookups:
            lookup.unpersist()
    return query


def score_stream(texts: DataFrame, models: str, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Score every new text_id once with the saved text stages and classifier."""
    featurizer, model = sentiment.load_models(models)
    unique = texts.dropDuplicates(["text_id"])

    def answer(batch: DataFrame) -> DataFrame:
        return sentiment.score(featurizer, model, batch.select("text_id", "review_body"), "text_id")

    return _per_batch(unique, [featurizer.lemmas, featurizer.vectors], checkpoint, output, answer, available_now)


def request_stream(requests: DataFrame, recommender: str, category: str, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Answer every new request once from the trained recommender folder."""
    spark = requests.sparkSession
    model = ALSModel.load(f"{recommender}/als")
    customers, products = (spark.read.parquet(f"{recommender}/{name}") for name in ("customers", "products"))
    unique = requests.dropDuplicates(["request_id"])

    def answer(batch: DataFrame) -> DataFrame:
        return recommend.answer_requests(customers, products, model, batch, category)

    return _per_batch(unique, [customers, products], checkpoint, output, answer, available_now)


def read_answers(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """All answers written so far."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(output)
