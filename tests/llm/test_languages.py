"""Language identification: held-out accuracy, odd texts and columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from revista.llm import languages


def test_held_out_texts_get_their_language(spark, sf001):
    rows = languages.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    judged = rows.where("held_out and lang is not null and lang_pred <> 'und'").select((F.col("lang") == F.col("lang_pred")).cast("int").alias("hit"))
    assert judged.agg(F.avg("hit")).first()[0] > 0.98


def test_odd_texts_have_a_defined_language(spark):
    # Made-up sentences of two languages; extra columns clash with those that are added.
    known = [(k, ("der Hund und die Katze" if k % 2 else "the dog and the cat"), "de" if k % 2 else "en") for k in range(60)]
    odd = [(100, None, "en"), (101, "", None), (102, "12 345 !?", "de"), (103, "DER KATER UND ICH", None), (103, "the " * 50_000, None), (104, "٣ ا", None)]
    df = spark.createDataFrame([*known, *odd], "doc_id long, text string, lang string").withColumn("score", F.lit("x")).withColumn("row", F.lit(1))
    got = languages.with_language(df, languages.learn_languages(df))
    assert set(got.columns) == {*df.columns, "lang_pred"}
    rows = {(r.doc_id, r.text and r.text[:3]): r for r in got.collect()}
    assert len(rows) == 66
    assert [rows[k].lang_pred for k in ((100, None), (101, ""), (102, "12 "), (103, "DER"), (103, "the"))] == ["und", "und", "und", "de", "en"]
    assert rows[100, None].score == 0 and 0 <= rows[104, "٣ ا"].score <= 1


def test_without_a_language_to_learn_all_is_unknown(spark):
    df = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in languages.with_language(df, languages.learn_languages(df), ["doc_id"]).collect()] == [(1, "und", 0.0)]
    assert languages.with_language(df.limit(0), languages.learn_languages(df.limit(0))).count() == 0


def test_a_small_sample_still_counts_whole_texts(spark):
    df = spark.createDataFrame([(k, "naïve café" if k % 2 else "plain words", "fr" if k % 2 else "en") for k in range(4000)], "doc_id long, text string, lang string")
    model = languages.learn_languages(df, sample_texts=100)
    assert model.predict(["café", "words"])["lang_pred"] == ["fr", "en"]


def test_texts_are_scored_alone():
    characters, owner, letters = languages.spelled(["Ab, c", "", "é1"])
    assert "".join(map(chr, characters)) == " ab c   é "
    assert (owner.tolist(), letters.tolist()) == ([0] * 6 + [1] + [2] * 3, [True, False, True])
