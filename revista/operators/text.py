"""The text chain: sentences, tokens, lemmas, normalised words, word vectors
and pooled document vectors, plus the term statistics built on them.

Lookups against the lemma and vector tables run on exploded tokens with hash
joins. A table is broadcast only when its row count is under a checked limit;
larger tables are joined by shuffle, where adaptive execution splits the
partitions of very frequent tokens. Documents carry a row id through the
explode, so only the id (never the text) is repeated per token. They are dealt
out by that id before, so their tokens are regrouped in the task that cut them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from revista.functions.text import split_sentences, tokenize_text
from revista.operators.dense_ids import numbered
from revista.sources.lake import MAX_WRITE_TASKS, write_partitions

VECTOR_SIZE = 100
# Positions of a vector that one aggregate sums: Spark compiles none of more than 100 columns.
SUMMED_POSITIONS = 25
# Lookup tables of small rows, such as lemma pairs, are broadcast up to this many
# rows; vector tables up to this many bytes, which is 500,000 vectors of 100 floats.
BROADCAST_ROWS = 500_000
VECTOR_BROADCAST_BYTES = 200_000_000
# Estimated bytes of documents in a task. Their tokens take many times as much, and are
# sorted in memory.
TASK_BYTES = 2 * 1024 * 1024
# Terms kept in a learnt vocabulary.
VOCABULARY_SIZE = 262_144

ROW_ID = "_doc"
BUCKET = "_bucket"
# Buckets for each task: with more than one, tasks get about equally many documents.
TASK_BUCKETS = 4


def sentences(df: DataFrame, text: str = "review_body", out: str = "sentences") -> DataFrame:
    return df.withColumn(out, split_sentences(text))


def tokens(df: DataFrame, text: str = "review_body", out: str = "tokens") -> DataFrame:
    """Word and punctuation tokens of every text, sentence by sentence."""
    return df.withColumn(out, tokenize_text(text))


def lemma_table(lemmas: DataFrame) -> DataFrame:
    """One lemma per form: the smallest in code-point order."""
    return lemmas.groupBy("form").agg(F.min("lemma").alias("lemma"))


def broadcast_if_small(table: DataFrame, limit: int) -> DataFrame:
    """Mark a lookup table for broadcast when its row count is at most
    ``limit``; larger tables are left to a shuffle join."""
    return F.broadcast(table) if table.count() <= limit else table


def clean_word(token: Column) -> Column:
    """Normalisation of one lemma (empty when nothing is left). Lower-case words stay as they are."""
    t = F.regexp_replace(token, r"[^A-Za-z.\-]", "")
    # Only letters, dots and hyphens are left, so stripping non-letters at
    # both ends is stripping dots and hyphens, in one pass.
    t = F.regexp_replace(t, r"^[.\-]+|[.\-]+$", "")
    return F.when(token.rlike("[^a-z]"), F.lower(t)).otherwise(token)


def only_words(rows: DataFrame) -> DataFrame:
    """Token rows whose normalised lemma is not empty.

    Such a lemma has a letter, which is found without normalising it for the filter once more.
    """
    return rows.where(F.col("lemma").rlike("[A-Za-z]") if "lemma" in rows.columns else F.col("word") != "")


def with_row_id(docs: DataFrame) -> DataFrame:
    """Tag every document with a row id.

    Call it on freshly scanned rows, before any shuffle: then a recomputed
    partition gets the same ids and a join back to the documents is right.
    """
    return docs.withColumn(ROW_ID, F.monotonically_increasing_id())


def by_document(docs: DataFrame) -> DataFrame:
    """Deal numbered documents out by their row id, in tasks of a bounded size.

    What is cut from a document then stays in one task, and regrouping it by the row id
    needs no shuffle.
    """
    tasks = write_partitions(docs, TASK_BYTES)
    return docs.repartition(tasks, ROW_ID) if tasks else docs.repartition(ROW_ID)


def by_bucket(docs: DataFrame) -> DataFrame:
    """Deal numbered documents out in buckets (column ``_bucket``), a few to a task.

    What is cut from the documents of a bucket can be grouped without a shuffle.
    """
    tasks = write_partitions(docs, TASK_BYTES)
    docs = docs.withColumn(BUCKET, F.pmod(F.hash(ROW_ID), F.lit(TASK_BUCKETS * (tasks or MAX_WRITE_TASKS))))
    return docs.repartition(tasks, BUCKET) if tasks else docs.repartition(BUCKET)


def token_rows(docs: DataFrame, text: str, keep: list[str], lemmas: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """One row per token position: ``keep`` columns, ``_doc``, ``pos``, ``token``,
    ``lemma`` and ``word`` (the normalised lemma, empty if nothing is left).

    Documents without tokens give one row with null position, so they are not
    lost when rows are regrouped.
    """
    if ROW_ID not in docs.columns:
        docs = by_document(with_row_id(docs))
    ids = _ids(keep)
    withid = docs.select(*ids, tokenize_text(text).alias("_tokens"))
    exploded = withid.select(*ids, F.posexplode_outer("_tokens").alias("pos", "token"))
    lookup = broadcast_if_small(lemma_table(lemmas).withColumnRenamed("form", "token"), limit)
    joined = exploded.join(lookup, "token", "left")
    lemma = F.coalesce(F.col("lemma"), F.col("token"))
    return joined.select(*ids, "pos", "token", lemma.alias("lemma"), clean_word(lemma).alias("word"))


def _ids(keep: list[str]) -> list[str]:
    """The row id followed by the carried columns, without repeating the id."""
    return [ROW_ID] + [k for k in keep if k != ROW_ID]


def _drop_id(df: DataFrame, keep: list[str]) -> DataFrame:
    return df if ROW_ID in keep else df.drop(ROW_ID)


def _ordered(values: Column) -> Column:
    """Values of ``struct(pos, x)`` items collected per group, in position order."""
    return F.transform(F.array_sort(F.collect_list(values)), lambda s: s["x"])


def lemmatized(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Per document: the lemma of every token, in order."""
    item = F.when(F.col("pos").isNotNull(), F.struct(F.col("pos"), F.col("lemma").alias("x")))
    return _drop_id(rows.groupBy(*_ids(keep)).agg(_ordered(item).alias("lemmas")), keep)


def normalized(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Per document: the non-empty normalised words, in order."""
    item = F.when(F.col("word") != "", F.struct(F.col("pos"), F.col("word").alias("x")))
    return _drop_id(rows.groupBy(*_ids(keep)).agg(_ordered(item).alias("normalized")), keep)


def vector_table(vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Vectors by ``word``, in the precision they are stored in, ready to join."""
    width = 4 if vectors.schema["vector"].dataType.elementType == FloatType() else 8
    table = vectors.select(F.col("token").alias("word"), F.col("vector").alias("_vec"))
    return broadcast_if_small(table, VECTOR_BROADCAST_BYTES // (width * size))


def embedded(words: DataFrame, vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """``words`` (one row per word, in ``token``) with the ``vector`` of each, zeros if unknown.

    The words of a bucket of documents (column ``_bucket``) are looked up once each, and their
    rows stay side by side, so equal vectors follow each other and files of them compress well.
    """
    columns = [c for c in words.columns if c not in (BUCKET, "token")]
    places = words.groupBy(BUCKET, "token").agg(F.collect_list(F.struct(*columns)).alias("_places"))
    joined = places.join(vector_table(vectors, size).withColumnRenamed("word", "token"), "token", "left")
    zeros = F.array_repeat(F.lit(0.0), size)
    found = joined.select("token", "_places", F.coalesce(F.col("_vec").cast("array<double>"), zeros).alias("vector"))
    return found.select(F.explode("_places").alias("_place"), "token", "vector").select("_place.*", "token", "vector")


def pooled(rows: DataFrame, vectors: DataFrame, keep: list[str], size: int = VECTOR_SIZE, stable_ids: bool = False) -> DataFrame:
    """Per document with at least one word: ``normalized``, ``tokens`` (its word
    count) and ``avg_wordvec``, the mean of its word vectors with unknown words
    as zeros.

    The mean is one ``sum`` per vector position divided by the word count: plain
    aggregates with map-side combining, each over a part of the positions. Unknown words
    have empty parts, add nothing to the sums and still count in the divisor.

    Collecting the words sorts their rows. With ``stable_ids``, row ids that stay the same
    when the rows are read again, this is done apart, on rows without vectors.
    """
    words, ids = only_words(rows), _ids(keep)
    starts = range(1, size + 1, SUMMED_POSITIONS)
    parts = F.array(*[F.slice("_vec", start, SUMMED_POSITIONS) for start in starts])
    joined = words.join(vector_table(vectors, size).select("word", parts.alias("_parts")), "word", "left")
    empty = F.array(*[F.array() for _ in starts]).cast(joined.schema["_parts"].dataType)
    split = joined.select(*ids, "pos", "word", F.posexplode(F.coalesce("_parts", empty)).alias("_part", "_vec"))
    item = F.struct(F.col("pos"), F.col("word").alias("x"))
    sums = [F.coalesce(F.sum(F.try_element_at("_vec", F.lit(i + 1)).cast("double")), F.lit(0.0)) for i in range(min(size, SUMMED_POSITIONS))]
    count = F.count(F.lit(1))
    found = [] if stable_ids else [F.collect_list(F.when(F.col("_part") == 0, item)).alias("_words")]
    means = split.groupBy(*ids, "_part").agg(count.cast("int").alias("tokens"), F.array(*[total / count for total in sums]).alias("_mean"), *found)
    mean = F.flatten(_ordered(F.struct(F.col("_part"), F.col("_mean").alias("x"))))
    normalized = F.transform(F.array_sort(F.flatten(F.collect_list("_words"))), lambda s: s["x"]).alias("normalized")
    agg = means.groupBy(*ids).agg(F.max("tokens").alias("tokens"), F.slice(mean, 1, size).alias("avg_wordvec"), *([] if stable_ids else [normalized]))
    if stable_ids:
        # A left join is left out of plans that do not use the words.
        agg = agg.join(words.groupBy(ROW_ID).agg(_ordered(item).alias("normalized")), ROW_ID, "left")
    return _drop_id(agg.select(*ids, "normalized", "tokens", "avg_wordvec"), keep)


def text_features(docs: DataFrame, text: str, keep: list[str], lemmas: DataFrame, vectors: DataFrame) -> DataFrame:
    """Normalised words and pooled word vector of every document with a word."""
    return pooled(token_rows(docs, text, keep, lemmas), vectors, keep)


def vocabulary(train_tf: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Terms of the training documents, most frequent first.

    ``train_tf`` holds one row per (document, term) with its ``tf``. term_index
    orders terms by total count descending, then term; only the first
    ``size`` terms are kept. Ranges of the order are numbered in parallel.
    """
    counts = train_tf.groupBy("term").agg(
        F.sum("tf").alias("total_count"),
        F.count(F.lit(1)).alias("doc_freq"),
    )
    found = numbered(counts, [F.col("total_count").desc(), F.col("term")], "_place").where(F.col("_place") <= size)
    return found.select("term", (F.col("_place") - 1).alias("term_index"), "total_count", "doc_freq")


def term_counts(word_rows: DataFrame, keep: list[str]) -> DataFrame:
    """Per document and word: tf, the number of occurrences."""
    words = only_words(word_rows)
    return words.groupBy(*_ids(keep), F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("tf"))


def complaint_terms(docs: DataFrame, words: DataFrame, group: str, top: int = 20) -> DataFrame:
    """The words that are more common in the negative than in the positive texts of a group.

    ``docs`` has a row for each text with its ``label`` (0 negative, 2 positive), ``words``
    one for each of its words. A word counts once for each text. The score is the share of
    negative texts with the word minus that of positive ones.
    """
    negative, positive = F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 2)
    totals = docs.groupBy(F.col(group).alias("key")).agg(negative.alias("negative"), positive.alias("positive")).where("negative > 0 and positive > 0")
    once = words.where("word <> '' and label <> 1").select(ROW_ID, group, "label", "word").distinct()
    counts = once.groupBy(group, F.col("word").alias("term")).agg(negative.alias("negative_reviews"), positive.alias("positive_reviews"))
    joined = counts.join(totals, F.col(group).eqNullSafe(F.col("key")))
    # Over the common denominator, scores of a group compare as whole numbers.
    scored = joined.withColumn("above", F.expr("negative_reviews * positive - positive_reviews * negative")).where("above > 0")
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("above"), "term"))
    score = F.col("negative_reviews") / F.col("negative") - F.col("positive_reviews") / F.col("positive")
    best = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.select(group, "rank", "term", "negative_reviews", "positive_reviews", score.alias("score"))
