"""Sentences that do not end at an abbreviation; the abbreviations are learnt from the texts.

A word is an abbreviation if it nearly always has a full stop and the text mostly goes on
after it. Where a text goes on is told by the next word: "Smith" stands inside sentences more
often than at their start, "The" does not. Sure starts are those of texts and after ``!``
and ``?``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revista.functions.text import WHITESPACE
from revista.operators.text import BROADCAST_ROWS, ROW_ID, broadcast_if_small
from revista.session import checkpoint_root

WORD = r"[\p{L}\p{N}]+(?:['.-][\p{L}\p{N}]+)*+"
# A word with the marks that end a sentence after it.
MARKED_WORD = WORD + r"(?:[.!?]++(?=\s|\z))?"
# A sentence with the white space after it, so that joined pieces give the text again.
PIECE = r"(?s)\S.*?(?:[.!?]+(?:\s+|\z)|\z)"
LEAST_OCCURRENCES = 5
STOP_SHARE = 0.8  # of an abbreviation's occurrences within texts have a full stop
ONGOING_SHARE = 0.5  # of those are followed by a word that rather stands inside sentences


def neighbours(texts: DataFrame, text: str) -> DataFrame:
    """One row for each word of the texts: ``form``, the ``marks`` after it and before it
    (``earlier``; null at the start of a text), and the ``next_form`` (null at the end)."""
    form = lambda item: F.regexp_extract(item, WORD, 0)
    marks = lambda item: F.regexp_extract(item, r"[.!?]*\z", 0)

    def row(items: Column) -> Column:
        return F.transform(items, lambda x, i: F.struct(form(x).alias("form"), marks(x).alias("marks"), marks(F.get(items, i - 1)).alias("earlier"), form(F.get(items, i + 1)).alias("next_form")))

    items = texts.select(F.regexp_extract_all(text, F.lit(MARKED_WORD), F.lit(0)).alias("items"))
    return items.select(F.inline(row(F.col("items"))))


def learn_abbreviations(texts: DataFrame, text: str = "review_body") -> tuple[DataFrame, DataFrame]:
    """``abbreviation`` (lower case, without its last stop) and ``opener``, the words that
    rather start sentences than stand inside them."""
    checkpoint_root(texts.sparkSession)
    words = neighbours(texts, text)
    within, stop = F.col("next_form").isNotNull(), F.col("marks") == "."
    forms = words.groupBy("form").agg(
        F.count_if(F.col("earlier").isNull() | F.col("earlier").rlike("[!?]")).alias("starts"),
        F.count_if(F.col("earlier") == "").alias("inside"),
        F.count_if(within).alias("occurrences"),
        F.count_if(within & stop).alias("stops"),
    ).checkpoint()
    starts, inside = forms.agg(F.coalesce(F.sum("starts"), F.lit(0)), F.coalesce(F.sum("inside"), F.lit(0))).first()
    openers = forms.where(F.col("starts") * F.lit(float(inside)) > F.col("inside") * F.lit(float(starts))).select(F.col("form").alias("opener"))
    often = forms.groupBy(F.lower("form").alias("abbreviation")).agg(F.sum("occurrences").alias("n"), F.sum("stops").alias("stops"))
    often = often.where((F.col("n") >= LEAST_OCCURRENCES) & (F.col("stops") >= STOP_SHARE * F.col("n")) & F.col("abbreviation").rlike(r"\A[\p{L}.]+\z"))
    followed = words.where(within & stop).select(F.lower("form").alias("abbreviation"), F.col("next_form").alias("opener"))
    followed = followed.join(broadcast_if_small(often.select("abbreviation"), BROADCAST_ROWS), "abbreviation")
    pairs = followed.groupBy("abbreviation", "opener").agg(F.count(F.lit(1)).alias("n"))
    judged = pairs.join(openers.withColumn("opens", F.lit(True)), "opener", "left").groupBy("abbreviation")
    judged = judged.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("opens").isNull(), F.col("n")).otherwise(0)).alias("ongoing"))
    return judged.where(F.col("ongoing") > ONGOING_SHARE * F.col("n")).select("abbreviation").checkpoint(), openers


def whole_sentences(docs: DataFrame, abbreviations: DataFrame, openers: DataFrame, text: str = "review_body", out: str = "sentences") -> DataFrame:
    """``docs`` with the trimmed sentences of each text.

    A sentence goes on after an abbreviation unless an opener follows. ``docs`` have row ids
    from their scan. Null texts have null sentences, texts of white space none.
    """
    pieces = docs.withColumn("_pieces", F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)))
    last = lambda piece: F.lower(F.regexp_extract(piece, rf"({WORD})\.\s+\z", 1))
    ends = lambda all: F.transform(all, lambda p, i: F.struct(i.alias("at"), last(p).alias("abbreviation"), F.regexp_extract(F.get(all, i + 1), WORD, 0).alias("opener")))
    stops = pieces.select(ROW_ID, F.inline(ends(F.col("_pieces")))).where("abbreviation <> '' and opener is not null")
    stops = stops.join(broadcast_if_small(abbreviations, BROADCAST_ROWS), "abbreviation", "left_semi")
    stops = stops.join(broadcast_if_small(openers, BROADCAST_ROWS), "opener", "left_anti")
    joined = pieces.join(stops.groupBy(ROW_ID).agg(F.collect_list("at").alias("_open")), ROW_ID, "left")
    return joined.withColumn(out, _joined_pieces(F.col("_pieces"), F.col("_open"))).drop("_pieces", "_open")


def _joined_pieces(pieces: Column, open_ends: Column) -> Column:
    """Pieces joined where their ends (numbers from 0) are open, then trimmed."""
    trimmed = lambda piece: F.trim(piece, F.lit(WHITESPACE))
    closed = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), open_ends)
    between = lambda end, i: F.slice(pieces, F.coalesce(F.get(closed, i - 1), F.lit(-1)) + 2, end - F.coalesce(F.get(closed, i - 1), F.lit(-1)))
    return F.when(open_ends.isNull(), F.transform(pieces, trimmed)).otherwise(F.transform(closed, lambda end, i: trimmed(F.array_join(between(end, i), ""))))
