"""Edge cases of the column expressions and small operators, on rows made up
for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revista.functions import int_star_rating, key_hash, rating_value, sentiment_label, word_count
from revista.functions.text import normalize_tokens, split_sentences, tokenize_sentences, tokenize_text
from revista.operators import text
from revista.sources import deliveries


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "raw,want",
    [(None, None), ("5", 5), ("05", 5), ("10", 10), ("0", 0), ("4.5", -1), (" 5", -1), ("", -1),
     ("-1", -1), ("five", -1), ("５", -1), ("99999999999", -1), ("n/a", -1)],
)
def test_int_star_rating(spark, raw, want):
    assert _one(spark, int_star_rating, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [(None, None), ("5", 5.0), ("05", 5.0), (" 5", 5.0), ("4.5", 4.5), ("-1", -1.0), ("10", 10.0),
     ("n/a", None), ("five", None), ("", None), ("５", None), ("1e3", None), ("99999999999", 99999999999.0)],
)
def test_rating_value(spark, raw, want):
    assert _one(spark, rating_value, raw) == want


@pytest.mark.parametrize("raw,want", [("1", 0), ("2", 0), ("3", 1), ("4", 2), ("5", 2), ("05", None), (" 5", None), (None, None)])
def test_sentiment_label(spark, raw, want):
    assert _one(spark, sentiment_label, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [("a b c", 3), (" a b", 3), ("a b ", 3), ("", 1), ("a\tb\nc\rd\x0be\x0cf", 6), ("a b", 1), ("a  b", 2)],
)
def test_word_count(spark, raw, want):
    assert _one(spark, word_count, raw) == want


def test_key_hash_example(spark):
    assert _one(spark, key_hash, "R1") == 318204456


def test_sentences_and_tokens(spark):
    body = "Dr. Who is here.  3.5 stars!! Great?!x yes"
    assert _one(spark, split_sentences, body) == ["Dr.", "Who is here.", "3.5 stars!!", "Great?!x yes"]
    tokens = ["I'm", "e-mail", "3.5", "well-made", "U.S.A", ".", "!", ",", "<", "\U0001F600"]
    assert _one(spark, tokenize_text, "I'm e-mail 3.5 well-made U.S.A. !, < \U0001F600") == tokens
    sentences = _one(spark, split_sentences, body)
    by_sentence = spark.createDataFrame([(sentences,)], "v array<string>").select(tokenize_sentences("v")).first()[0]
    assert by_sentence == _one(spark, tokenize_text, body)


def test_normalize_examples(spark):
    got = _one(spark, normalize_tokens, ["I'm", "e-mail", "U.S.A.", "-wow-", "café", "mp3s", "3.5", "!", "\U0001F600"], "v array<string>")
    assert got == ["im", "e-mail", "u.s.a", "wow", "caf", "mps"]


@pytest.mark.parametrize(
    "line,reason,body,date",
    [
        ("US\t1\tR1\tP\t2\tT\tPC\t5\t0\t1\tN\tY\tH\tgood\t2015-1-5", None, "good", dt.date(2015, 1, 5)),
        ("US\t1\tR1\tP\t2\tT\tPC\t5\t0\t1\tN\tY\tH\t\"a\ttab \"\"q\"\"\"\t2015-01-05", None, 'a\ttab "q"', dt.date(2015, 1, 5)),
        ("US\t1\tR1\tP\t2\tT\tPC\t5\t0\t1\tN\tY\tH\t\"open\t2015-01-05", "unclosed_quote", "open\t2015-01-05", None),
        ("US\t1\tR1\tP\t2\tT\tPC\t5\t0\t1\tN\tY\tH\tgood\t2015-01-05\textra", "field_count", "good", dt.date(2015, 1, 5)),
        ("US\tx1\tR1\tP\t2\tT\tPC\t5\t0\t1\tN\tY\tH\tgood\t2015-01-05", "bad_integer", "good", dt.date(2015, 1, 5)),
        ("US\t1\tR1\tP\t2\tT\tPC\t5\t0\t99999999999\tN\tY\tH\tgood\t2015-01-05", "bad_integer", "good", dt.date(2015, 1, 5)),
        ("US\t1\tR1\tP\t2\tT\tPC\t5\t0\t1\tN\tY\tH\tgood\t2015-02-30", "bad_date", "good", None),
        ("US\t1\tR1\tP\t2\tT\tPC\t5\t0\t1\tN\tY\tH\tgood\t13/02/2016", "bad_date", "good", None),
        ("US\t1\tR1\tP\t2\tT\tPC\t5\t0\t1\tN\tY\tH\tgood\t\r", None, "good", None),
        ("US\t1\tR1", "field_count", None, None),
    ],
)
def test_delivered_line_parsing(spark, line, reason, body, date):
    # Delivery lines made up for the test; line 1 is the header.
    rows = [("f.tsv", 1, "header", dt.datetime(2016, 1, 1)), ("f.tsv", 2, line, dt.datetime(2016, 1, 1))]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp")
    got = deliveries.parsed_data_lines(df).collect()
    assert len(got) == 1
    assert (got[0].reason, got[0].review_body, got[0].review_date) == (reason, body, date)


def test_mean_vector_example(spark):
    # Made-up three-word vocabulary with 2-value vectors.
    docs = spark.createDataFrame([("d1", "x y z")], "review_id string, review_body string")
    lemmas = spark.createDataFrame([("q", "q")], "form string, lemma string")
    vectors = spark.createDataFrame([("x", [1.0, 2.0]), ("z", [2.0, 4.0])], "token string, vector array<float>")
    rows = text.token_rows(docs, "review_body", ["review_id"], lemmas)
    got = text.pooled(rows, vectors, ["review_id"], size=2).first()
    assert got.tokens == 3 and got.avg_wordvec == [1.0, 2.0] and got.normalized == ["x", "y", "z"]


def test_lemma_lookup_picks_smallest_and_keeps_length(spark):
    docs = spark.createDataFrame([("d1", "Loved loved !")], "review_id string, review_body string")
    lemmas = spark.createDataFrame([("Loved", "love"), ("Loved", "Love"), ("Loved", "love")], "form string, lemma string")
    rows = text.token_rows(docs, "review_body", ["review_id"], lemmas)
    assert text.lemmatized(rows, ["review_id"]).first().lemmas == ["Love", "loved", "!"]


def test_idf_example(spark):
    # Training documents [a,b,a], [a,c], [a] from the idf definition.
    docs = spark.createDataFrame([("1", "a b a"), ("2", "a c"), ("3", "a")], "review_id string, review_body string")
    lemmas = spark.createDataFrame([("q", "q")], "form string, lemma string")
    tf = text.term_counts(text.token_rows(docs, "review_body", ["review_id"], lemmas), ["review_id"])
    vocab = {r.term: r for r in text.vocabulary(tf).collect()}
    assert vocab["a"].term_index == 0 and vocab["a"].total_count == 4 and vocab["a"].doc_freq == 3
    n = 3
    import math

    assert math.log((n + 1) / (vocab["b"].doc_freq + 1)) == pytest.approx(0.6931, abs=1e-4)


def test_utc_date_ignores_session_time_zone(spark):
    from revista.functions.dates import utc_date

    df = spark.createDataFrame([(dt.datetime(2016, 2, 6, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("t")).first()[0] == dt.date(2016, 2, 6)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2016, 2, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
