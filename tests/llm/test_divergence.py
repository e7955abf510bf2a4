"""Differences between sources, against plain counting with exact numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revista.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "text string, lang string, source string"


def plain_differences(rows: list[tuple], least: int) -> set[tuple]:
    """All rows of the result by Python's unbounded whole numbers."""
    documents, counts = defaultdict(Counter), defaultdict(dict)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or ""].setdefault(source or "", Counter()).update(terms)
    found = set()
    for lang, sources in counts.items():
        kept = [term for term, n in documents[lang].items() if n >= least]

        def shares(count, kept=kept):
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 5) // total for term in kept}

        own, whole = {source: shares(count) for source, count in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, mine in own.items():
            pairs = [(-sum(abs(mine[t] - other[t]) for t in kept), name.encode()) for name, other in own.items() if name != source]
            terms = [(whole[t] - mine[t], t.encode()) for t in kept if sources[source][t] and mine[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts with a hot source, ties, nulls, and a source and a language without words."""
    draw = random.Random(3)
    words = [f"{a}{b}{c}" for a in "aÀxZ" for b in "eéI" for c in ["", "n", "漢", "st"]]
    text = lambda: " ".join(draw.choice(words) + draw.choice(["", ",", "-1", "\x00"]) for _ in range(draw.randint(0, 40)))
    found = [(text(), draw.choice(["en", "de", None]), draw.choice(["hot", "hot", "b", "é", None])) for _ in range(400)]
    return [*found, *found[:9], ("", "en", "silent"), (None, "en", "null"), ("12 34", "xx", "one"), (None, "xx", "two"), ("once", "yy", "alone")]


def test_differences_equal_plain_counting(spark, rows, monkeypatch):
    df = spark.createDataFrame(rows, COLUMNS).withColumns({"docs": F.lit("x"), "term": F.lit("y"), "value": F.lit("z")})
    for least, table_rows, block in ((30, 1 << 21, 1 << 20), (3, 50, 7)):
        monkeypatch.setattr(divergence, "TABLE_ROWS", table_rows)
        monkeypatch.setattr(divergence, "BLOCK", block)
        got = divergence.source_differences(df.repartition(5), least).collect()
        assert set(map(tuple, got)) == plain_differences(rows, least)


def test_no_documents_give_no_differences(spark):
    assert divergence.source_differences(spark.createDataFrame([], COLUMNS)).count() == 0


def test_shares_of_huge_counts_are_exact():
    import numpy as np

    counts, total = [0, 7, 10**14, 3 * 10**15], 5 * 10**15
    want = [1 + 10**9 * (n + 5) // (total + 50) for n in counts]
    assert divergence.shares(np.array(counts), np.int64(total), np.int64(10)).tolist() == want
