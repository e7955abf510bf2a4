"""Sentences after learnt abbreviations."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revista.operators import sentences
from revista.operators.text import with_row_id
from revista.plans import text

TEXTS = "review_id int, review_body string"


def made_up_reviews() -> list[str]:
    """Invented reviews in which every "day" ends a sentence and "Dr", "approx" and "e.g" never do."""
    draw = random.Random(8)
    inner = ["I saw Dr. {name} about it", "It took approx. {n} hours", "We use small parts, e.g. screws, at home", "The box came on a sunny day", "My friend {name} likes it", "They work every day"]
    reviews = []
    for _ in range(300):
        said = [draw.choice(inner).format(name=draw.choice(["Smith", "Jones", "Lee"]), n=draw.randint(2, 9)) for _ in range(4)]
        reviews.append(" ".join(s + draw.choice(".!?.") for s in said))
    return reviews


def test_sentences_go_on_after_learnt_abbreviations(spark):
    docs = with_row_id(spark.createDataFrame(list(enumerate(made_up_reviews())), TEXTS))
    abbreviations, openers = sentences.learn_abbreviations(docs)
    assert {r.abbreviation for r in abbreviations.collect()} == {"dr", "approx", "e.g"}
    cases = {
        "Ask Dr.  Smith. He knows.": ["Ask Dr.  Smith.", "He knows."],
        " It took approx. 3 hours, e.g. today! The end": ["It took approx. 3 hours, e.g. today!", "The end"],
        "I asked the Dr. They knew.": ["I asked the Dr.", "They knew."],
        "What a day. Smith came.": ["What a day.", "Smith came."],
        "See Dr.": ["See Dr."],
        "Dr. Dr. Lee\n": ["Dr. Dr. Lee"],
        "": [],
        " \n": [],
        None: None,
    }
    rows = with_row_id(spark.createDataFrame([*enumerate(cases), *enumerate(cases)], TEXTS))
    got = sentences.whole_sentences(rows, abbreviations, openers).collect()
    assert len(got) == 2 * len(cases)
    assert all(r.sentences == cases[r.review_body] for r in got)


def test_no_texts_have_no_abbreviations(spark):
    none = with_row_id(spark.createDataFrame([], TEXTS))
    abbreviations, openers = sentences.learn_abbreviations(none)
    assert abbreviations.isEmpty() and openers.isEmpty()
    assert sentences.whole_sentences(none, abbreviations, openers).isEmpty()


def test_reviews_lose_no_text(spark, sf001):
    squeezed = lambda rows: sorted((r.review_id, r.t) for r in rows.select("review_id", F.regexp_replace(F.array_join("sentences", ""), r"\s", "").alias("t")).collect())
    whole, cut = text.sentence_ends_after_abbreviations(spark, sf001), text.split_sentences(spark, sf001)
    assert squeezed(whole) == squeezed(cut)
    count = lambda rows: rows.agg(F.sum(F.size("sentences"))).first()[0]
    assert 0.95 * count(cut) < count(whole) <= count(cut)
