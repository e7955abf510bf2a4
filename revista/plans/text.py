"""Sentiment inputs, splits and the text feature chain as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.operators import cleaning, sampling
from revista.operators import lemmas as lemma_ops
from revista.operators import sentences as sentence_ops
from revista.operators import text as ops
from revista.operators.sentiment import TextFeaturizer
from revista.plans.common import SQL_WORD_COUNT, lake_window, table
from revista.session import balanced, checkpoint_root, scratch_path

TRAIN_START = "2010-01-01"
TRAIN_END = "2015-12-31"


def sentiment_input(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    """Rated review texts of 3 to 2000 words with their sentiment label."""
    return balanced(cleaning.sentiment_input(lake_window(spark, tables, start, end)))


def _numbered_input(spark: SparkSession, tables: str, start, end) -> DataFrame:
    """The same rows with ids from the scan, so that a repeated task numbers them alike."""
    return ops.with_row_id(cleaning.sentiment_input(lake_window(spark, tables, start, end)))


def stratified_test_split(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    return sampling.stratified_test_split(sentiment_input(spark, tables, start, end))


def sentiment_train_split(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    return sampling.train_split(sentiment_input(spark, tables, start, end))


def labelled_splits(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    """Sentiment rows of both splits with a ``split`` column (``train``/``test``)."""
    return with_split_name(sentiment_input(spark, tables, start, end))


def with_split_name(rows: DataFrame) -> DataFrame:
    test = sampling.in_test_split("review_id", sampling.TEST_FRACTION)
    return rows.withColumn("split", F.when(test, "test").otherwise("train"))


def split_class_shares(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    return sampling.class_shares(labelled_splits(spark, tables, start, end)).select("split", "star_rating", "rows", "share")


def split_sentences(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    return ops.sentences(sentiment_input(spark, tables, start, end)).select("review_id", "sentences")


def sentence_ends_after_abbreviations(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    """Sentences that go on after abbreviations, which are learnt from the same reviews."""
    docs = balanced(_numbered_input(spark, tables, start, end))
    found = sentence_ops.whole_sentences(docs, *sentence_ops.learn_abbreviations(docs))
    return found.select("review_id", "sentences")


def tokenize_reviews(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    return ops.tokens(sentiment_input(spark, tables, start, end)).select("review_id", "tokens")


def _token_rows(spark, tables, start, end, keep):
    docs = ops.by_document(_numbered_input(spark, tables, start, end))
    return ops.token_rows(docs, "review_body", keep, table(spark, tables, "lemmas"))


def lemmatize_tokens(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    return ops.lemmatized(_token_rows(spark, tables, start, end, ["review_id"]), ["review_id"])


def normalize_tokens(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    return ops.normalized(_token_rows(spark, tables, start, end, ["review_id"]), ["review_id"])


def embed_tokens(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    """One row per normalised word position with its vector (zeros if unknown)."""
    keep = ["review_id", ops.BUCKET]
    rows = ops.token_rows(ops.by_bucket(_numbered_input(spark, tables, start, end)), "review_body", keep, table(spark, tables, "lemmas"))
    words = ops.normalized(rows, keep).select(*keep, F.posexplode("normalized").alias("position", "token"))
    embedded = ops.embedded(words, table(spark, tables, "word_vectors"))
    return embedded.select("review_id", F.col("position").cast("int"), "token", "vector")


def category_complaint_terms(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    """The twenty words that set each category's negative reviews apart from its positive ones."""
    keep = ["product_category", "label"]
    docs = ops.with_row_id(cleaning.sentiment_input(lake_window(spark, tables, start, end), also=("product_category",)))
    return ops.complaint_terms(docs, ops.token_rows(ops.by_document(docs), "review_body", keep, table(spark, tables, "lemmas")), "product_category")


def suggest_missing_lemmas(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    """Suggested lemmas for review words that the dictionary lacks.

    A fifth of the dictionary is held out and suggested for as well, to show how good the
    suggestions are.
    """
    lemmas = table(spark, tables, "lemmas")
    tokens = tokenize_reviews(spark, tables, start, end).select(F.explode("tokens").alias("form"))
    counts = tokens.groupBy("form").agg(F.count(F.lit(1)).alias("occurrences"))
    held_out = sampling.in_test_split("form", sampling.TEST_FRACTION)
    missing = counts.where(F.col("form").rlike(r"\A\p{L}+\z")).join(lemmas, "form", "left_anti")
    missing = missing.select("form", F.lit("reviews").alias("source"), "occurrences", F.lit(None).cast("string").alias("known_lemma"))
    judged = ops.lemma_table(lemmas).where(held_out).join(counts, "form", "left")
    judged = judged.select("form", F.lit("held_out").alias("source"), F.coalesce("occurrences", F.lit(0)).alias("occurrences"), F.col("lemma").alias("known_lemma"))
    known = lemmas.select(F.col("lemma").alias("word")).union(counts.select("form"))
    return lemma_ops.suggest_lemmas(missing.unionByName(judged), lemma_ops.ending_rules(lemmas.where(~held_out)), known)


def mean_review_vectors(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    keep = ["review_id", "label"]
    rows = _token_rows(spark, tables, start, end, keep)
    pooled = ops.pooled(rows, table(spark, tables, "word_vectors"), keep)
    return pooled.select("review_id", "label", "tokens", "avg_wordvec")


def text_features(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    """Normalised words and pooled vector of both splits' rows that keep a word.

    The text stages are saved with their lemmas and vectors, replacing earlier ones. Only
    the row id travels with the tokens; the text is joined back once per document.
    """
    stages = TextFeaturizer("review_body", [ops.ROW_ID], table(spark, tables, "lemmas"), table(spark, tables, "word_vectors"))
    stages.write().overwrite().save(saved_text_stages(spark))
    # Ids come before rows are spread over the cluster: the plan runs once for the
    # tokens and once for the texts, and both must number the rows alike.
    docs = with_split_name(ops.by_document(_numbered_input(spark, tables, start, end)))
    joined = docs.join(stages.transform(docs), ops.ROW_ID)
    return joined.select("split", "review_id", "review_body", "label", "normalized", "avg_wordvec")


def saved_text_stages(spark: SparkSession) -> str:
    """Folder that ``text_features`` saves its stages in."""
    return f"{checkpoint_root(spark)}/models/text_features"


def _split_word_rows(spark, tables, start, end):
    docs = with_split_name(ops.by_document(_numbered_input(spark, tables, start, end)))
    return ops.token_rows(docs, "review_body", ["split", "review_id"], table(spark, tables, "lemmas"))


def vocabulary_terms(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    rows = _split_word_rows(spark, tables, start, end).where(F.col("split") == "train")
    return ops.vocabulary(ops.term_counts(rows, ["split", "review_id"]))


def _vocab_and_tf(spark, tables, start, end):
    """Term counts of both splits and the training vocabulary.

    The counts feed the vocabulary, the document count and the output, so they
    are written once below the checkpoint folder instead of tokenising every text
    three times. The rows of a document follow each other, which Parquet compresses well.
    """
    path = scratch_path(spark, "term_counts")
    rows = _split_word_rows(spark, tables, start, end)
    ops.term_counts(rows, ["split", "review_id"]).write.parquet(path)
    tf = spark.read.parquet(path)
    vocab = ops.vocabulary(tf.where(F.col("split") == "train"))
    return vocab, tf


def term_frequencies(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    vocab, tf = _vocab_and_tf(spark, tables, start, end)
    # The vocabulary has at most VOCABULARY_SIZE rows, so it is broadcast.
    out = tf.join(F.broadcast(vocab.select("term", "term_index")), "term")
    return out.select("split", "review_id", "term", "term_index", "tf")


def tf_idf_weights(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    vocab, tf = _vocab_and_tf(spark, tables, start, end)
    n_docs = tf.where(F.col("split") == "train").select(ops.ROW_ID).distinct().count()
    idf = F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0))
    weights = F.broadcast(vocab.select("term", idf.alias("idf")))
    out = tf.join(weights, "term")
    return out.select("split", "review_id", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def embedding_coverage(spark: SparkSession, tables: str, start=TRAIN_START, end=TRAIN_END) -> DataFrame:
    rows = _split_word_rows(spark, tables, start, end)
    vectors = ops.broadcast_if_small(
        table(spark, tables, "word_vectors").select(F.col("token").alias("word"), F.lit(True).alias("_known")),
        ops.BROADCAST_ROWS,
    )
    words = rows.join(vectors, "word", "left").withColumn("_is_word", F.col("word") != "")
    known = F.col("_is_word") & F.col("_known").isNotNull()
    per_doc = words.groupBy("split", ops.ROW_ID).agg(
        F.count_if(F.col("_is_word")).alias("_words"), F.count_if(known).alias("_known_words")
    )
    docs = per_doc.groupBy("split").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("_words") == 0).alias("empty_documents"),
        F.sum("_words").alias("tokens"),
        F.sum("_known_words").alias("known_tokens"),
    )
    distinct = (
        words.where(F.col("_is_word"))
        .groupBy("split", "word")
        .agg(F.max(F.col("_known").isNotNull()).alias("_k"))
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("distinct_tokens"), F.count_if("_k").alias("known_distinct"))
    )
    out = docs.join(distinct, "split", "left").fillna(0, subset=["distinct_tokens", "known_distinct"])
    coverage = F.when(F.col("tokens") > 0, F.col("known_tokens") / F.col("tokens"))
    return out.select(
        "split", "documents", "empty_documents", "tokens", "known_tokens",
        "distinct_tokens", "known_distinct", coverage.alias("coverage"),
    )


# Expected-result SQL (DuckDB) over the default training window.
_WS = r"[ \t\n\r\f\v]"
_HASH_U = "CAST(('0x' || substr(md5('42:' || review_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0"

SENTIMENT_INPUT_SQL = f"""
SELECT review_id, star_rating, review_body, label, word_count FROM (
  SELECT review_id, star_rating, review_body,
    CASE WHEN star_rating IN ('1', '2') THEN 0 WHEN star_rating = '3' THEN 1 ELSE 2 END AS label,
    CAST({SQL_WORD_COUNT} AS INTEGER) AS word_count
  FROM reviews
  WHERE review_id IS NOT NULL AND review_body IS NOT NULL
    AND review_date BETWEEN DATE '{TRAIN_START}' AND DATE '{TRAIN_END}'
    AND star_rating IN ('1', '2', '3', '4', '5')) s
WHERE word_count BETWEEN 3 AND 2000
"""

STRATIFIED_TEST_SPLIT_SQL = f"SELECT * FROM ({SENTIMENT_INPUT_SQL}) s WHERE {_HASH_U} < 0.2"
SENTIMENT_TRAIN_SPLIT_SQL = f"SELECT * FROM ({SENTIMENT_INPUT_SQL}) s WHERE {_HASH_U} >= 0.2"

SPLIT_CLASS_SHARES_SQL = f"""
WITH s AS (SELECT CASE WHEN {_HASH_U} < 0.2 THEN 'test' ELSE 'train' END AS split, star_rating
           FROM ({SENTIMENT_INPUT_SQL}) x),
g AS (SELECT split, star_rating, count(*) AS rows FROM s GROUP BY ALL)
SELECT split, star_rating, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM g
"""

_SENTENCE_RE = r"(?s)[^ \t\n\r\f\v].*?(?:[.!?]+(?:[ \t\n\r\f\v]|\z)|\z)"
_TOKEN_RE = r"[\p{L}\p{N}]+(?:['.-][\p{L}\p{N}]+)*|[^ \t\n\r\f\v\p{L}\p{N}]".replace("'", "''")
_TRIM = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

SPLIT_SENTENCES_SQL = f"""
SELECT review_id, list_transform(regexp_extract_all(review_body, '{_SENTENCE_RE}', 0), lambda s: trim(s, {_TRIM})) AS sentences
FROM ({SENTIMENT_INPUT_SQL}) x
"""

TOKENIZE_REVIEWS_SQL = f"""
SELECT review_id, regexp_extract_all(review_body, '{_TOKEN_RE}', 0) AS tokens FROM ({SENTIMENT_INPUT_SQL}) x
"""

_TOKENS_LONG = f"""
d AS (SELECT row_number() OVER () AS rid, review_id, label, regexp_extract_all(review_body, '{_TOKEN_RE}', 0) AS toks
      FROM ({SENTIMENT_INPUT_SQL}) x),
t AS (SELECT rid, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM d),
lx AS (SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form),
tl AS (SELECT t.rid, t.pos, coalesce(lx.lemma, t.token) AS lemma FROM t LEFT JOIN lx ON lx.form = t.token),
tn AS (SELECT rid, pos, lemma,
         lower(regexp_replace(regexp_replace(regexp_replace(lemma, '[^A-Za-z.-]', '', 'g'), '^[^A-Za-z]+', ''),
               '[^A-Za-z]+$', '')) AS word FROM tl)
"""

LEMMATIZE_TOKENS_SQL = f"""
WITH {_TOKENS_LONG},
g AS (SELECT rid, list(lemma ORDER BY pos) AS lemmas FROM tn GROUP BY rid)
SELECT d.review_id, coalesce(g.lemmas, []) AS lemmas FROM d LEFT JOIN g USING (rid)
"""

NORMALIZE_TOKENS_SQL = f"""
WITH {_TOKENS_LONG},
g AS (SELECT rid, list(word ORDER BY pos) AS normalized FROM tn WHERE word <> '' GROUP BY rid)
SELECT d.review_id, coalesce(g.normalized, []) AS normalized FROM d LEFT JOIN g USING (rid)
"""

EMBED_TOKENS_SQL = f"""
WITH {_TOKENS_LONG},
w AS (SELECT rid, word, row_number() OVER (PARTITION BY rid ORDER BY pos) - 1 AS position FROM tn WHERE word <> '')
SELECT d.review_id, CAST(w.position AS INTEGER) AS position, w.word AS token,
  coalesce(CAST(v.vector AS DOUBLE[]), list_transform(range(100), lambda i: 0.0::DOUBLE)) AS vector
FROM w JOIN d USING (rid) LEFT JOIN word_vectors v ON v.token = w.word
"""

MEAN_REVIEW_VECTORS_SQL = f"""
WITH {_TOKENS_LONG},
w AS (SELECT rid, pos, word FROM tn WHERE word <> ''),
e AS (SELECT w.rid, w.pos, coalesce(CAST(v.vector AS DOUBLE[]), list_transform(range(100), lambda i: 0.0::DOUBLE)) AS vec
      FROM w LEFT JOIN word_vectors v ON v.token = w.word),
x AS (SELECT rid, unnest(vec) AS val, generate_subscripts(vec, 1) AS idx FROM e),
m AS (SELECT rid, idx, avg(val) AS val FROM x GROUP BY rid, idx),
a AS (SELECT rid, list(val ORDER BY idx) AS avg_wordvec FROM m GROUP BY rid),
n AS (SELECT rid, count(*) AS tokens FROM w GROUP BY rid)
SELECT d.review_id, d.label, CAST(n.tokens AS INTEGER) AS tokens, a.avg_wordvec
FROM d JOIN n USING (rid) JOIN a USING (rid)
"""

_TRAIN_TF = f"""
s AS (SELECT row_number() OVER () AS rid, review_id,
        CASE WHEN {_HASH_U} < 0.2 THEN 'test' ELSE 'train' END AS split,
        regexp_extract_all(review_body, '{_TOKEN_RE}', 0) AS toks FROM ({SENTIMENT_INPUT_SQL}) x),
t AS (SELECT rid, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM s),
lx AS (SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form),
tn AS (SELECT t.rid, lower(regexp_replace(regexp_replace(regexp_replace(coalesce(lx.lemma, t.token),
         '[^A-Za-z.-]', '', 'g'), '^[^A-Za-z]+', ''), '[^A-Za-z]+$', '')) AS word
       FROM t LEFT JOIN lx ON lx.form = t.token),
tf AS (SELECT s.split, s.review_id, tn.rid, tn.word AS term, count(*) AS tf FROM tn JOIN s USING (rid)
       WHERE tn.word <> '' GROUP BY ALL),
vc AS (SELECT term, sum(tf) AS total_count, count(*) AS doc_freq FROM tf WHERE split = 'train' GROUP BY term),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS term_index,
            CAST(total_count AS BIGINT) AS total_count, doc_freq FROM vc)
"""

VOCABULARY_TERMS_SQL = f"WITH {_TRAIN_TF} SELECT term, term_index, total_count, doc_freq FROM vocab WHERE term_index < 262144"

TERM_FREQUENCIES_SQL = f"""
WITH {_TRAIN_TF}
SELECT tf.split, tf.review_id, tf.term, vocab.term_index, tf.tf FROM tf JOIN vocab USING (term)
"""

TF_IDF_WEIGHTS_SQL = f"""
WITH {_TRAIN_TF},
n AS (SELECT count(DISTINCT rid) AS n FROM tf WHERE split = 'train'),
idf AS (SELECT term, ln((n.n + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab, n)
SELECT tf.split, tf.review_id, tf.term, tf.tf, idf.idf, tf.tf * idf.idf AS tfidf FROM tf JOIN idf USING (term)
"""

EMBEDDING_COVERAGE_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS rid,
        CASE WHEN {_HASH_U} < 0.2 THEN 'test' ELSE 'train' END AS split,
        regexp_extract_all(review_body, '{_TOKEN_RE}', 0) AS toks FROM ({SENTIMENT_INPUT_SQL}) x),
t AS (SELECT rid, unnest(toks) AS token FROM s),
lx AS (SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form),
tn AS (SELECT t.rid, lower(regexp_replace(regexp_replace(regexp_replace(coalesce(lx.lemma, t.token),
         '[^A-Za-z.-]', '', 'g'), '^[^A-Za-z]+', ''), '[^A-Za-z]+$', '')) AS word
       FROM t LEFT JOIN lx ON lx.form = t.token),
w AS (SELECT s.split, tn.rid, tn.word, v.token IS NOT NULL AS known FROM tn JOIN s USING (rid)
      LEFT JOIN word_vectors v ON v.token = tn.word WHERE tn.word <> ''),
docs AS (SELECT s.split, count(*) AS documents,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.rid = s.rid)) AS empty_documents
         FROM s GROUP BY s.split),
tok AS (SELECT split, count(*) AS tokens, count(*) FILTER (WHERE known) AS known_tokens,
          count(DISTINCT word) AS distinct_tokens, count(DISTINCT word) FILTER (WHERE known) AS known_distinct
        FROM w GROUP BY split)
SELECT docs.split, docs.documents, docs.empty_documents, coalesce(tok.tokens, 0) AS tokens,
  coalesce(tok.known_tokens, 0) AS known_tokens, coalesce(tok.distinct_tokens, 0) AS distinct_tokens,
  coalesce(tok.known_distinct, 0) AS known_distinct,
  CASE WHEN coalesce(tok.tokens, 0) > 0 THEN tok.known_tokens / tok.tokens END AS coverage
FROM docs LEFT JOIN tok USING (split)
"""
