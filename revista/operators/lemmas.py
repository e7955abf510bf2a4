"""Lemmas for words that the dictionary lacks, by the endings its own words change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revista.operators.text import BROADCAST_ROWS, broadcast_if_small, lemma_table

LONGEST_ENDING = 12
CONTEXT = 4  # letters before the changed ones that a rule looks at, at most
LEAST_STEM = 3  # letters that a rule leaves unchanged, at least


def ending_rules(lemmas: DataFrame) -> DataFrame:
    """``ending``, ``removed``, ``added``, ``support``: how often words with an ending change it so.

    A word gives one rule for each length of its ending, from the letters that its lemma
    changes up to ``CONTEXT`` more. Words that are their own lemma give rules too.
    """
    shared = F.expr("array_max(filter(sequence(0, least(length(form), length(lemma))), k -> left(form, k) = left(lemma, k)))")
    changes = lemma_table(lemmas).withColumn("kept", shared).selectExpr("form", "substr(form, kept + 1) as removed", "substr(lemma, kept + 1) as added")
    lengths = F.expr(f"sequence(length(removed), least(length(form), length(removed) + {CONTEXT}))")
    endings = changes.withColumn("k", F.explode(lengths)).where(F.col("k") <= LONGEST_ENDING)
    return endings.groupBy(F.expr("right(form, k)").alias("ending"), "removed", "added").agg(F.count(F.lit(1)).alias("support"))


def suggest_lemmas(forms: DataFrame, rules: DataFrame, known: DataFrame) -> DataFrame:
    """``form`` and ``suggested_lemma``: what the rule for the longest ending makes of it.

    Only results among the ``known`` words count, and of the rules for one ending the most
    frequent one. A form without any keeps its spelling.
    """
    ends = forms.select("form", F.explode(F.sequence(F.lit(0), F.least(F.length("form"), F.lit(LONGEST_ENDING)))).alias("k"))
    ends = ends.withColumn("ending", F.expr("right(form, k)"))
    tried = ends.join(broadcast_if_small(rules, BROADCAST_ROWS), "ending").where(F.length("form") - F.length("removed") >= LEAST_STEM)
    tried = tried.withColumn("word", F.expr("left(form, length(form) - length(removed)) || added"))
    found = tried.join(known.select("word").distinct(), "word", "left_semi").groupBy("form")
    best = found.agg(F.max(F.struct("k", "support", "word")).getField("word").alias("suggested"))
    return forms.join(best, "form", "left").select(*forms.columns, F.coalesce("suggested", "form").alias("suggested_lemma"))
