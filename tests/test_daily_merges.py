"""Merges of each day's deliveries, against a plain-Python lake."""

from __future__ import annotations

import datetime as dt

import pytest

from revista.plans import daily_merges, deliveries
from revista.schema import REVIEW_SCHEMA, SOURCE_COLUMNS
from revista.session import scratch_path
from revista.sources.lake import read_lake
from tests import delivery_model as model

FILES = "file_name string, line_no long, line string, arrived_at timestamp"


def review(key: str, body: str | None, day: int) -> tuple:
    """A made-up review."""
    return ("US", 1, key, "P1", 1, "T", "PC", "5", 0, 0, "N", "Y", "H", body, dt.date(2015, 1, day))


def delivered(name: str, arrived: dt.datetime, rows: list[tuple]) -> list[tuple]:
    lines = ["\t".join(model.COLUMNS), *("\t".join("" if v is None else str(v) for v in row) for row in rows), "", "broken\tline"]
    return [(name, k, line, arrived) for k, line in enumerate(lines, start=1)]


def contents(spark, lake: str) -> list[tuple]:
    return sorted((tuple(r) for r in read_lake(spark, lake, "reviews").select(*SOURCE_COLUMNS).collect()), key=repr)


@pytest.fixture
def lake(spark):
    path = scratch_path(spark, "lake")
    archive = spark.createDataFrame([review("A", "a", 1), review("B", "b", 1), review("C", None, 2), review("D", "d", 3)], REVIEW_SCHEMA)
    archive.write.parquet(f"{path}/archive")
    deliveries.load_newest(spark, f"{path}/archive", path)
    return path


@pytest.fixture
def files(spark):
    first, second, third = (dt.datetime(2016, 2, day, 12) for day in (1, 2, 3))
    rows = delivered("a.tsv", first, [review("A", "a", 1), review("B", "new", 1), review("C", None, 2), review("E", "e", 4), review("E", "E", 5)])
    rows += delivered("b.tsv", second, [])
    rows += delivered("c.tsv", third, [review("D", "d", 6), review("B", "old", 1), review("B", "new", 1)])
    return spark.createDataFrame(rows, FILES)


AFTER = sorted([review("A", "a", 1), review("B", "new", 1), review("C", None, 2), review("D", "d", 6), review("E", "E", 5)], key=repr)


def test_each_merge_reports_what_it_changed(spark, lake, files):
    got = [tuple(r)[1:] for r in daily_merges.merge_by_day(spark, files, lake).collect()]
    # D moves from one day to another; B is delivered with the text it has.
    assert got == [(5, 1, 1, 2, 2), (0, 0, 0, 0, 0), (3, 0, 1, 1, 2)]
    assert contents(spark, lake) == AFTER
    last = files.where("file_name = 'c.tsv'")
    assert daily_merges.merge_delivery(spark, last, lake) == {"delivered": 3, "inserted": 0, "updated": 0, "unchanged": 2, "days_changed": 0}
    again = [tuple(r)[2:] for r in daily_merges.merge_by_day(spark, files, lake).collect()]
    assert all(r[0] == r[1] == r[3] == 0 for r in again) and contents(spark, lake) == AFTER


def test_many_days_are_merged_with_one_rewrite(spark, lake, monkeypatch):
    # B gets a new text and its old one back, D moves twice, F arrives and changes.
    steps = [[review("B", "new", 1), review("D", "d", 5)], [review("B", "b", 1), review("F", "f", 7)], [review("D", "d", 6), review("F", "F", 7)]]
    rows = [line for day, step in enumerate(steps, start=1) for line in delivered(f"{day}.tsv", dt.datetime(2016, 2, day, 12), step)]
    files = spark.createDataFrame(rows, FILES)
    written, write = [], daily_merges.write_lake
    monkeypatch.setattr(daily_merges, "write_lake", lambda *args: (written.append(args), write(*args)))
    got = [tuple(r)[1:] for r in daily_merges.merge_by_day(spark, files, lake).collect()]
    assert got == [(2, 0, 2, 0, 3), (2, 1, 1, 0, 2), (2, 0, 2, 0, 3)]
    assert len(written) == 1
    assert contents(spark, lake) == sorted([review("A", "a", 1), review("B", "b", 1), review("C", None, 2), review("D", "d", 6), review("F", "F", 7)], key=repr)
    again = [tuple(r)[1:] for r in daily_merges.merge_by_day(spark, files, lake).collect()]
    assert again == [(2, 0, 0, 2, 0)] * 3 and len(written) == 1


@pytest.mark.parametrize("written", [False, True])
def test_a_stopped_merge_is_finished_by_the_next(spark, lake, files, monkeypatch, written):
    write = daily_merges.write_lake

    def stopped(rows, *args):
        if written:
            write(rows.where("review_date > '2015-01-01'"), *args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(daily_merges, "write_lake", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        daily_merges.merge_by_day(spark, files, lake)
    monkeypatch.setattr(daily_merges, "write_lake", write)
    daily_merges.merge_by_day(spark, files, lake)
    assert contents(spark, lake) == AFTER


def test_the_last_lake_equals_one_merge_of_all(spark, sf0001):
    lake = scratch_path(spark, "lake")
    deliveries.load_newest(spark, f"{sf0001}/reviews.parquet", lake)
    rows = daily_merges.merge_by_day(spark, spark.read.parquet(f"{sf0001}/review_files.parquet"), lake).collect()
    assert len(rows) == len({r.arrival_date for r in rows}) > 1
    assert all(r.delivered >= r.inserted + r.updated + r.unchanged for r in rows)
    merged = deliveries.upsert_review_lake(spark, sf0001).select(*SOURCE_COLUMNS).collect()
    assert contents(spark, lake) == sorted((tuple(r) for r in merged), key=repr)
