"""Rating shifts of products and the words of complaints, against plain counting."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from revista.operators import cleaning
from revista.operators import text as ops
from revista.plans import reports, text
from revista.plans.common import lake_window
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rating_shifts_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(reports.product_rating_shifts(spark, tables), tables, reports.PRODUCT_RATING_SHIFTS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_complaint_terms_equal_plain_counting(spark, request, which):
    tables = request.getfixturevalue(which)
    keep = ["product_category", "label"]
    docs = ops.with_row_id(cleaning.sentiment_input(lake_window(spark, tables, text.TRAIN_START, text.TRAIN_END), also=("product_category",)))
    rows = ops.normalized(ops.token_rows(docs, "review_body", keep, spark.read.parquet(f"{tables}/lemmas.parquet")), keep).collect()
    totals, terms = Counter((r.product_category, r.label) for r in rows), defaultdict(Counter)
    for row in rows:
        terms[row.product_category].update((word, row.label) for word in set(row.normalized))
    want = set()
    for category, counts in terms.items():
        negative, positive = totals[category, 0], totals[category, 2]
        if negative and positive:
            scores = {t: Fraction(counts[t, 0], negative) - Fraction(counts[t, 2], positive) for t, _ in counts}
            best = sorted((t for t in scores if scores[t] > 0), key=lambda t: (-scores[t], t.encode()))[:20]
            want |= {(category, rank, t, counts[t, 0], counts[t, 2]) for rank, t in enumerate(best, 1)}
    got = text.category_complaint_terms(spark, tables).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want) > 20
    assert all(r.score > 0 for r in got)
