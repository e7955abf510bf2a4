"""Streaming delivery load and running totals, restarted from their
checkpoints, end as the batch load of the same files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revista.plans import deliveries
from revista.schema import LAKE_COLUMNS, SOURCE_COLUMNS
from revista.session import scratch_path
from revista.sources.lake import read_lake
from revista.streaming import deliveries as stream

HEADER = "\t".join(SOURCE_COLUMNS)


def _file(name: str, arrived: dt.datetime, lines: list[str]):
    # Delivery lines made up for the test, one file per call.
    rows = [(name, 1, HEADER, arrived)]
    rows += [(name, i + 2, line, arrived) for i, line in enumerate(lines)]
    return rows


FILES = [
    _file("drop/2016/01/02/a.tsv", dt.datetime(2016, 1, 2, 8), [
        "US\t1\tR1\tP1\t10\tT\tPC\t5\t1\t2\tN\tY\tH\tGreat.\t2016-01-01",
        "US\t2\tR2\tP2\t11\tT\tBooks\t4\t0\t0\tN\tY\tH\tGood.\t2015-12-30",
        "",
    ]),
    _file("drop/2016/01/09/b.tsv", dt.datetime(2016, 1, 12, 9), [
        "US\t3\tR3\tP1\t10\tT\tPC\tn/a\t0\t1\tN\tN\tH\tHm.\t2016-01-08",
        "US\tx\tR4\tP3\t12\tT\tPC\t2\t0\t0\tN\tN\tH\tBad.\t2016-01-09",
        "US\t1\tR1\tP1\t10\tT\tPC\t5\t1\t2\tN\tY\tH\tGreat.\t2016-01-01",
    ]),
    _file("drop/2016/01/16/c.tsv", dt.datetime(2016, 1, 16, 7), [
        "US\t5\tR5\tP4\t13\tT\tToys\t3\t2\t3\tN\tY\tH\tOk.\t2013-05-05",
    ]),
]
SCHEMA = "file_name string, line_no long, line string, arrived_at timestamp"


def _stage(spark, landing, files):
    for i, rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{i:04d}")


def test_stream_load_restarts_without_loss_or_doubles(spark):
    run = scratch_path(spark, "stream-test")
    indexed = list(enumerate(FILES))
    for part in (indexed[:2], indexed[2:]):
        _stage(spark, f"{run}/landing", part)
        lines = stream.delivery_stream(spark, f"{run}/landing", files_per_batch=1)
        stream.ingest_stream(lines, f"{run}/lake/reviews", f"{run}/checkpoint", "1998-07-15", "2016-12-31")
    got = sorted((tuple(r) for r in read_lake(spark, f"{run}/lake", "reviews").drop("updated_ts").collect()), key=repr)
    all_lines = spark.createDataFrame([r for f in FILES for r in f], SCHEMA)
    want = deliveries.delivered_lake_rows(all_lines, "1998-07-15", "2016-12-31").drop("updated_ts")
    want = sorted((tuple(r) for r in want.collect()), key=repr)
    assert got == want
    assert [r for r in got if r[2] == "R1"] and len([r for r in got if r[2] == "R1"]) == 2
    assert len(LAKE_COLUMNS) - 1 == len(got[0])


def test_stream_volume_and_daily_totals(spark):
    run = scratch_path(spark, "stream-test")
    indexed = list(enumerate(FILES))
    for part in (indexed[:1], indexed[1:]):
        _stage(spark, f"{run}/landing", part)
        stream.review_volume_stream(stream.delivery_stream(spark, f"{run}/landing"), f"{run}/cv", f"{run}/volume")
        stream.daily_load_totals_stream(stream.delivery_stream(spark, f"{run}/landing"), f"{run}/cd", f"{run}/daily")
    volume = {(r.year, r.product_category): r.review_count for r in spark.read.parquet(f"{run}/volume").collect()}
    assert volume == {(2016, "PC"): 4, (2015, "Books"): 1, (2013, "Toys"): 1}
    daily = {r.arrival_date: r for r in spark.read.parquet(f"{run}/daily").collect()}
    assert daily[dt.date(2016, 1, 12)].files == 1 and daily[dt.date(2016, 1, 12)].row_count == 3
    assert daily[dt.date(2016, 1, 12)].star_rating == 7.0
    assert daily[dt.date(2016, 1, 2)].total_votes == 2
    assert sum(r.row_count for r in daily.values()) == 6


def test_a_batch_writes_one_file_for_each_day(spark, tmp_path):
    _stage(spark, str(tmp_path / "landing"), [(i, FILES[0]) for i in range(12)])
    lines = stream.delivery_stream(spark, str(tmp_path / "landing"))
    stream.ingest_stream(lines, str(tmp_path / "lake"), str(tmp_path / "checkpoint"), "1998-07-15", "2016-12-31")
    written = tmp_path / "lake_streamed"
    assert [len(list(day.glob("*.parquet"))) for day in written.glob("review_date=*")] == [1, 1]
    assert spark.read.parquet(str(written)).count() == 24


def test_batches_are_bounded_by_the_size_of_their_files(spark, tmp_path):
    _stage(spark, str(tmp_path / "landing"), [(i, FILES[0]) for i in range(3)])
    lines = stream.delivery_stream(spark, str(tmp_path / "landing"), bytes_per_batch=1)
    stream.ingest_stream(lines, str(tmp_path / "lake"), str(tmp_path / "checkpoint"), "1998-07-15", "2016-12-31")
    written = tmp_path / "lake_streamed"
    assert [len(list(day.glob("*.parquet"))) for day in written.glob("review_date=*")] == [3, 3]


def test_running_counts_keep_their_state_in_few_parts(spark, tmp_path):
    # A made-up delivery of one review.
    line = "\t".join(["US", "1", "R1", "P1", "1", "T", "PC", "5", "0", "0", "N", "Y", "H", "text", "2015-01-02"])
    rows = [("a.tsv", 1, "header", dt.datetime(2016, 1, 1)), ("a.tsv", 2, line, dt.datetime(2016, 1, 1))]
    spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp").write.parquet(f"{tmp_path}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream.review_volume_stream(stream.delivery_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/checkpoint", f"{tmp_path}/volume")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/volume").collect()] == [(2015, "PC", 1)]
    parts = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
