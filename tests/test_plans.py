"""Physical plans: filters reach the scan, columns are pruned, and no query
evaluates Python code per row."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from revista.operators import text as text_ops
from revista.plans import deliveries, loads, profiles, recommend, reports, text
from revista.session import checkpoint_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        reports.avg_product_rating,
        reports.top_products_by_category,
        reports.product_performance_sample,
        profiles.category_quality_profile,
        loads.window_control_totals,
        deliveries.quarantine_review_lines,
        text.normalize_tokens,
        text.mean_review_vectors,
        text.tf_idf_weights,
        recommend.interaction_split,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_window_filter_and_projection_reach_the_scan(spark, sf001):
    df = reports.verified_bias(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(review_id)" in plan or "GreaterThanOrEqual(review_date" in plan
    # The wide text columns a report does not use are not read.
    assert "review_headline" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_sample_is_a_top_k_not_a_collect(spark, sf001):
    plan = _plan(reports.sample_product_keys(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_dense_ids_do_not_rank_rows_in_one_window(spark, sf001):
    df = recommend.dense_product_ids(spark, sf001, "1998-07-15", "2015-12-31")
    plan = _plan(df)
    assert "dense_rank" not in plan and "DenseRank" not in plan


def test_large_vector_tables_join_without_a_shuffle_by_word(spark):
    # Made-up vectors, as many as common published tables hold.
    vectors = spark.range(400_000).select(F.col("id").cast("string").alias("token"), F.array_repeat(F.lit(0.5).cast("float"), 100).alias("vector"))
    rows = spark.createDataFrame([(1, 0, "7"), (1, 1, "none")], "_doc long, pos int, word string")
    assert "BroadcastHashJoin" in _plan(text_ops.pooled(rows, vectors, []))
    assert text_ops.pooled(rows, vectors, []).first().avg_wordvec == [0.25] * 100


def test_equal_word_vectors_are_written_side_by_side(spark, tmp_path):
    # Made-up reviews of 50 words each, out of 2,000 words with vectors of their own.
    word = F.concat(F.lit("w"), F.translate(F.pmod(F.xxhash64("id", "n"), F.lit(2000)).cast("string"), "0123456789", "abcdefghij"))
    words = spark.range(4000).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(50)))).withColumn("word", word)
    reviews = words.groupBy("id").agg(F.concat_ws(" ", F.collect_list("word")).alias("review_body"))
    columns = [F.lit(None).cast(kind).alias(name) for name, kind in (("product_id", "string"), ("product_title", "string"))]
    reviews = reviews.select(F.concat(F.lit("R"), "id").alias("review_id"), "review_body", F.lit("5").alias("star_rating"), F.lit("2015-01-01").cast("date").alias("review_date"), *columns)
    reviews.write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame([("q", "q")], "form string, lemma string").write.parquet(f"{tmp_path}/lemmas.parquet")
    vector = F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: (F.xxhash64("token", i) / 2.0**63).cast("float"))
    vectors = words.select(F.col("word").alias("token")).distinct().withColumn("vector", vector)
    vectors.write.parquet(f"{tmp_path}/word_vectors.parquet")
    text.embed_tokens(spark, str(tmp_path)).write.parquet(f"{tmp_path}/embedded")
    assert spark.read.parquet(f"{tmp_path}/embedded").count() == 200_000
    written = sum(file.stat().st_size for file in (tmp_path / "embedded").glob("*.parquet"))
    assert written < 200_000 * 800 / 4


def test_mean_vectors_are_summed_by_compiled_aggregates(spark):
    # Made-up words and vectors.
    vectors = spark.createDataFrame([("a", [float(i) for i in range(100)])], "token string, vector array<float>")
    rows = spark.createDataFrame([(1, 0, "a"), (1, 1, "b")], "_doc long, pos int, word string")
    pooled = text_ops.pooled(rows, vectors, [])
    # Spark runs aggregates of more than 100 columns without compiling them.
    assert max(line.count("partial_sum(") for line in _plan(pooled).splitlines()) < 100
    assert pooled.first().avg_wordvec == [i / 2 for i in range(100)]


def test_vocabulary_is_not_ranked_in_one_task(spark):
    counts = spark.range(1000).select(F.lit(1).alias("_doc"), F.col("id").cast("string").alias("term"), (F.col("id") % 7).alias("tf"))
    vocabulary = text_ops.vocabulary(counts, size=500)
    plan = _plan(vocabulary)
    assert "TakeOrderedAndProject" not in plan and "row_number" not in plan
    got = [(r.term_index, r.term) for r in vocabulary.orderBy("term_index").collect()]
    assert got == list(enumerate(sorted(map(str, range(1000)), key=lambda t: (-(int(t) % 7), t))[:500]))


@pytest.mark.parametrize("query", [text.lemmatize_tokens, text.text_features], ids=lambda q: q.__name__)
def test_tokens_are_regrouped_where_they_were_cut(spark, sf001, query):
    lines = _plan(query(spark, sf001)).split("\n")
    deepest = max(i for i, line in enumerate(lines) if "Generate " in line)
    assert not any("Exchange hashpartitioning" in line for line in lines[:deepest] if "_doc" in line and "REPARTITION" not in line)
    # Collecting words sorts rows, so these must not carry vectors.
    assert not any("ObjectHashAggregate" in line and "sum(" in line for line in lines)


def test_term_counts_take_little_disk(spark, tmp_path):
    # Made-up reviews of 40 different words each, out of 1,000.
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda n: F.translate(((F.col("id") * 7 + n * 13) % 1000).cast("string"), "0123456789", "abcdefghij")))
    columns = [F.lit(None).cast("string").alias(name) for name in ("product_id", "product_title")]
    reviews = spark.range(5000).select(F.concat(F.lit("R"), "id").alias("review_id"), words.alias("review_body"), F.lit("5").alias("star_rating"), F.lit("2015-01-01").cast("date").alias("review_date"), *columns)
    reviews.write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame([("q", "q")], "form string, lemma string").write.parquet(f"{tmp_path}/lemmas.parquet")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*"))
    assert text.term_frequencies(spark, str(tmp_path)).count() == 200_000
    assert sum(f.stat().st_size for f in set(root.rglob("*")) - before if f.is_file()) < 5 * 200_000
