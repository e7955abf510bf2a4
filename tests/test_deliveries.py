"""Delivered-file parsing, quarantine, audit, lateness and merging, checked
against a plain-Python model of the parsing rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from revista.plans import deliveries
from tests import delivery_model as model


def _lines(tables):
    return pq.read_table(f"{tables}/review_files.parquet").to_pylist()


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


# Merge tests write a lake over the whole history (one folder per day), so
# they use the smallest tables.


def test_quarantine_matches_model(spark, tables):
    want = set()
    for r in _lines(tables):
        if model.kind(r["line_no"], r["line"]) != "data":
            continue
        text, _, reason = model.parse_line(r["line"])
        if reason:
            want.add((r["file_name"], r["line_no"], reason, text))
    got = {tuple(r) for r in deliveries.quarantine_review_lines(spark, tables).collect()}
    assert got == want
    assert {w[2] for w in want} >= {"field_count", "bad_integer", "bad_date"}


def test_ingested_rows_match_model(spark, tables):
    start, end = dt.date(1998, 7, 15), dt.date(2016, 12, 31)
    want = Counter()
    for r in _lines(tables):
        if model.kind(r["line_no"], r["line"]) != "data":
            continue
        _, typed, _ = model.parse_line(r["line"])
        d = typed["review_date"]
        if typed["review_id"] is None or d is None or not (start <= d <= end):
            continue
        want[tuple(typed[c] for c in model.COLUMNS) + (model.int_rating(typed["star_rating"]),)] += 1
    lake = deliveries.ingest_review_files(spark, tables)
    cols = model.COLUMNS + ["int_star_rating"]
    got = Counter(tuple(r[c] for c in cols) for r in lake.collect())
    assert got == want
    assert lake.select("updated_ts").distinct().count() == 1


def test_file_audit_matches_model(spark, tables):
    want = defaultdict(lambda: [None, 0, 0, 0, 0, 0])
    for r in _lines(tables):
        w = want[r["file_name"]]
        w[0] = r["arrived_at"]
        w[1] += 1
        k = model.kind(r["line_no"], r["line"])
        if k == "empty":
            w[2] += 1
        elif k == "data":
            w[3] += 1
            _, typed, reason = model.parse_line(r["line"])
            w[4] += reason is not None
            w[5] += typed["review_id"] is not None and typed["review_date"] is not None
    got = {r.file_name: [r.arrived_at, r.lines, r.empty_lines, r.data_lines, r.bad_lines, r.loadable]
           for r in deliveries.delivery_file_audit(spark, tables).collect()}
    assert set(got) == set(want)
    for name, w in want.items():
        g = got[name]
        assert g[1:] == w[1:], name
        assert g[1] == 1 + g[2] + g[3] and g[4] <= g[3]


def test_lateness_matches_model(spark, tables):
    want = set()
    for r in _lines(tables):
        if model.kind(r["line_no"], r["line"]) != "data":
            continue
        _, typed, _ = model.parse_line(r["line"])
        if typed["review_id"] is None or typed["review_date"] is None:
            continue
        arrival = r["arrived_at"].astimezone(dt.timezone.utc).date()
        want.add((r["file_name"], r["line_no"], typed["review_id"], typed["review_date"], arrival,
                  (arrival - typed["review_date"]).days))
    got = {tuple(r) for r in deliveries.delivery_lateness(spark, tables).collect()}
    assert got == want


def _archive_key(row):
    def k(v):
        return (0, "") if v is None else (1, v)
    return (k(row["total_votes"]), k(row["helpful_votes"]), k(row["star_rating"]),
            k(row["review_headline"]), k(row["review_body"]))


@pytest.mark.parametrize("tables", ["sf0001"], indirect=True)
def test_upsert_keeps_one_newest_version(spark, tables):
    best = {}
    for row in pq.read_table(f"{tables}/reviews.parquet").to_pylist():
        if row["review_id"] is None or row["review_date"] is None:
            continue
        key = (0, _archive_key(row))
        cur = best.get(row["review_id"])
        if cur is None or key > cur[0]:
            best[row["review_id"]] = (key, {c: row[c] for c in model.COLUMNS})
    for r in _lines(tables):
        if model.kind(r["line_no"], r["line"]) != "data":
            continue
        _, typed, _ = model.parse_line(r["line"])
        if typed["review_id"] is None or typed["review_date"] is None:
            continue
        key = (1, (r["arrived_at"], r["file_name"], r["line_no"]))
        cur = best.get(typed["review_id"])
        if cur is None or key > cur[0]:
            best[typed["review_id"]] = (key, typed)
    merged = deliveries.upsert_review_lake(spark, tables).collect()
    assert len(merged) == len({r.review_id for r in merged}) == len(best)
    for r in merged:
        want = best[r.review_id][1]
        # Ties among archive copies that differ only outside the precedence
        # columns may resolve either way; the precedence columns must agree.
        for c in ["review_date", "total_votes", "helpful_votes", "star_rating", "review_headline", "review_body"]:
            assert r[c] == want[c], (r.review_id, c)


@pytest.mark.parametrize(
    "query,sql",
    [
        (deliveries.quarantine_review_lines, deliveries.QUARANTINE_REVIEW_LINES_SQL),
        (deliveries.delivery_lateness, deliveries.DELIVERY_LATENESS_SQL),
        (deliveries.delivery_file_audit, deliveries.DELIVERY_FILE_AUDIT_SQL),
    ],
    ids=["quarantine", "lateness", "audit"],
)
def test_delivery_queries_match_sql(spark, tables, query, sql):
    from tests.oracle import assert_same_rows

    assert_same_rows(query(spark, tables), tables, sql)


def test_merge_into_rewrites_only_changed_days_and_is_idempotent(spark, sf0001):
    import os

    from revista.session import scratch_path
    from revista.sources.lake import read_lake

    lake = scratch_path(spark, "lake")
    deliveries.load_newest(spark, f"{sf0001}/reviews.parquet", lake)
    before = {r.review_date for r in read_lake(spark, lake, "reviews").select("review_date").distinct().collect()}
    files = spark.read.parquet(f"{sf0001}/review_files.parquet")
    days = deliveries.merge_into(spark, files, lake)
    assert 0 < len(days) < len(before)
    first = sorted((tuple(r) for r in read_lake(spark, lake, "reviews").drop("updated_ts").collect()), key=repr)
    deliveries.merge_into(spark, files, lake)
    second = sorted((tuple(r) for r in read_lake(spark, lake, "reviews").drop("updated_ts").collect()), key=repr)
    assert first == second
    ids = [r[2] for r in first]
    assert len(ids) == len(set(ids))
    untouched = sorted(before - set(days))[0]
    folder = os.path.join(lake.removeprefix("file:"), "reviews", f"review_date={untouched.isoformat()}")
    assert os.path.isdir(folder)


def test_merge_into_empties_a_day_whose_review_moved(spark):
    from revista.session import scratch_path
    from revista.sources.lake import read_lake, write_lake
    from revista.operators.loading import lake_rows

    # A made-up one-review archive dated 1970 and a delivery moving it to 2016.
    cols = ("marketplace string, customer_id int, review_id string, product_id string, product_parent int, "
            "product_title string, product_category string, star_rating string, helpful_votes int, total_votes int, "
            "vine string, verified_purchase string, review_headline string, review_body string, review_date date")
    archive = spark.createDataFrame(
        [("US", 1, "R1", "P1", 1, "T", "PC", "5", 0, 0, "N", "Y", "H", "old", dt.date(1970, 1, 1))], cols
    )
    lake = scratch_path(spark, "lake")
    write_lake(lake_rows(archive, "1000-01-01", "9999-12-31"), lake, "overwrite", "reviews")
    header = "\t".join(model.COLUMNS)
    line = "US\t1\tR1\tP1\t1\tT\tPC\t4\t1\t2\tN\tY\tH\tnew\t2016-01-05"
    files = spark.createDataFrame(
        [("f.tsv", 1, header, dt.datetime(2016, 2, 1)), ("f.tsv", 2, line, dt.datetime(2016, 2, 1))],
        "file_name string, line_no long, line string, arrived_at timestamp",
    )
    deliveries.merge_into(spark, files, lake)
    rows = read_lake(spark, lake, "reviews").collect()
    assert [(r.review_id, r.review_body, r.review_date) for r in rows] == [("R1", "new", dt.date(2016, 1, 5))]
