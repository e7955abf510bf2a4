"""Passages that repeat themselves, against a search of all periods."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from revista.llm import periods


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every start and period tried out; a run's period is its smallest."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[d:] == run[:-d] for d in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


def made_up_words(draw: random.Random, size: int) -> list[str]:
    words = [draw.choice("abcé"[: draw.randint(1, 4)]) for _ in range(size)]
    start, period = draw.randrange(size), draw.randint(1, 6)
    return words[:start] + [words[min(start + k % period, size - 1)] for k in range(size - start)] + words[: draw.randint(0, 3)]


def test_longest_lyndon_words_equal_their_definition():
    draw = random.Random(2)
    for _ in range(2000):
        ranks = [draw.randrange(3) for _ in range(draw.randint(0, 16))]
        ranks = [sorted(set(ranks)).index(rank) for rank in ranks]
        ends = [next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks)) for i in range(len(ranks))]
        assert periods.lyndon_lengths(ranks) == [end - i for i, end in enumerate(ends)]


def test_runs_equal_a_search_of_all_periods(spark):
    draw = random.Random(5)
    texts = [made_up_words(draw, draw.randint(1, 60)) for _ in range(1500)]
    df = spark.createDataFrame([(k, " \t\n".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    for row in periods.with_runs(df).collect():
        words, want = texts[row.doc_id], all_runs(texts[row.doc_id])
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), want)
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for k, word in enumerate(words) if k not in gone)


def test_report_names_the_run_with_most_turns(spark):
    rows = [(1, "x a b a b a b a b y " + "c " * 6 + "d"), (2, None), (3, " \n"), (4, "same " * 40), (4, "same " * 40), (5, "a b c")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash")).withColumn("start", F.lit("clash"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = sorted(map(tuple, periods.repetition_report(df).collect()), key=str)
    none = (0, None, None, None, None, digest(""))
    assert got == [
        (1, 2, 10, 6, 1, 6000, digest("1,8,2\n10,6,1\n"), digest("x a b y c d")),
        (2, *none, digest("")),
        (3, *none, digest("")),
        *[(4, 1, 0, 40, 1, 40000, digest("0,40,1\n"), digest("same"))] * 2,
        (5, *none, digest("a b c")),
    ]
    assert periods.repetition_report(df.limit(0)).count() == 0


def test_long_texts_take_time_in_proportion():
    words = [str(k % 7) for k in range(300_000)] + [str(bin(k).count("1") % 2) for k in range(100_000)]
    runs = periods.find_runs(pa.array([" ".join(words)], pa.large_string()))["runs"][0]
    assert {"start": 0, "length": 300_000, "period": 7} in runs
