"""Lemma suggestions: rules learnt from a small dictionary, and held-out words."""

from __future__ import annotations

from revista.operators import lemmas
from revista.plans import text


def test_rules_follow_the_longest_ending_that_gives_a_known_word(spark):
    pairs = [("liking", "like"), ("biking", "bike"), ("walking", "walk"), ("talking", "talk"), ("jumping", "jump"), ("cats", "cat"), ("boxes", "box"), ("this", "this")]
    rules = lemmas.ending_rules(spark.createDataFrame(pairs, "form string, lemma string"))
    forms = ["hiking", "stalking", "camping", "dogs", "foxes", "bus", "ring", "glass", "", "été"]
    known = [(w,) for w in ("hike", "stalk", "camp", "dog", "fox", "bu", "r", "glas", "ét")]
    got = lemmas.suggest_lemmas(spark.createDataFrame([(f,) for f in forms], "form string"), rules, spark.createDataFrame(known, "word string"))
    suggested = {r.form: r.suggested_lemma for r in got.collect()}
    assert suggested == {"hiking": "hike", "stalking": "stalk", "camping": "camp", "dogs": "dog", "foxes": "fox", "bus": "bus", "ring": "ring", "glass": "glas", "": "", "été": "été"}


def test_held_out_words_get_better_lemmas_than_themselves(spark, sf001):
    rows = text.suggest_missing_lemmas(spark, sf001).collect()
    assert len({r.form for r in rows}) == len(rows)
    judged = [r for r in rows if r.source == "held_out"]
    right, unchanged = (sum(r.known_lemma == value(r) for r in judged) for value in (lambda r: r.suggested_lemma, lambda r: r.form))
    assert len(judged) > 100 and right > 0.8 * len(judged) > unchanged
    assert all(r.occurrences > 0 and r.known_lemma is None for r in rows if r.source == "reviews")
    dictionary = {r.form for r in spark.read.parquet(f"{sf001}/lemmas.parquet").collect()}
    assert not dictionary & {r.form for r in rows if r.source == "reviews"}
