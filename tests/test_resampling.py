"""Bootstrap intervals: coverage of a known difference, and a plain bootstrap of the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from revista.operators.resampling import difference_interval
from revista.plans import reports


def made_up_customers(draw: np.random.Generator, customers: int) -> list[tuple[int, int, bool]]:
    """Ratings of customers who each rate in their own way; verified ones lie half a star higher."""
    rows = []
    for customer in range(customers):
        own, verified = draw.normal(0, 1), bool(draw.integers(2))
        for _ in range(draw.integers(1, 6)):
            rows.append((customer, round(100 * (3 + own + draw.normal(0, 0.5) + verified / 2)), verified))
    return rows


def test_intervals_hold_the_true_difference_in_about_95_of_100_samples(spark):
    draw = np.random.default_rng(1)
    rows = [(f"sample {k}", *row) for k in range(150) for row in made_up_customers(draw, 200)]
    df = spark.createDataFrame(rows, "sample string, customer int, rating int, verified boolean")
    got = difference_interval(df, "sample", "customer", "rating", "verified", draws=400).collect()
    assert 0.89 <= np.mean([r.ci_low <= 50 <= r.ci_high for r in got]) <= 0.99


def test_interval_equals_a_plain_bootstrap(spark):
    draw = np.random.default_rng(2)
    rows = made_up_customers(draw, 300)
    row = difference_interval(spark.createDataFrame([("x", *r) for r in rows], "g string, customer int, rating int, verified boolean"), "g", "customer", "rating", "verified").first()
    sums = np.zeros((300, 4))
    for customer, rating, verified in rows:
        sums[customer, 0 if verified else 2] += 1
        sums[customer, 1 if verified else 3] += rating
    n, s, m, t = sums.sum(0)
    assert row.difference == pytest.approx(s / n - t / m)
    totals = np.array([sums[draw.integers(0, 300, 300)].sum(0) for _ in range(4000)])
    low, high = np.quantile(totals[:, 1] / totals[:, 0] - totals[:, 3] / totals[:, 2], [0.025, 0.975])
    assert abs(row.ci_low - low) < 0.15 * (high - low) and abs(row.ci_high - high) < 0.15 * (high - low)


def test_one_sided_and_null_groups(spark):
    rows = [("only", 1, 5, True), (None, 1, 5, True), (None, 2, 3, False), (None, 3, 4, False), (None, None, 1, True)]
    got = {r.g: r for r in difference_interval(spark.createDataFrame(rows, "g string, customer int, rating int, verified boolean"), "g", "customer", "rating", "verified").collect()}
    assert tuple(got["only"]) == ("only", 1, 0, None, None, None)
    assert got[None].difference == -0.5 and got[None].ci_low <= got[None].ci_high


def test_bias_counts_match_the_clean_rows_and_reruns_agree(spark, sf001):
    got = {tuple(r) for r in reports.verified_bias_interval(spark, sf001).collect()}
    assert got == {tuple(r) for r in reports.verified_bias_interval(spark, sf001).collect()}
    clean = reports.clean_reviews(spark, sf001).where("int_star_rating between 1 and 5 and verified_purchase in ('Y', 'N')")
    assert sum(r[1] + r[2] for r in got) == clean.count()
