"""A lake shared by batch loads, streaming loads, reloads and repeated merges."""

from __future__ import annotations

import datetime as dt

from revista.plans import deliveries, loads
from revista.schema import REVIEW_SCHEMA, SOURCE_COLUMNS
from revista.session import scratch_path
from revista.sources.lake import read_lake
from revista.streaming import deliveries as stream

LINES = "file_name string, line_no long, line string, arrived_at timestamp"


def review(key: str, day: dt.date, body: str = "Fine."):
    # A review made up for the test.
    return ("US", 1, key, "P1", 1, "T", "PC", "5", 0, 0, "N", "Y", "H", body, day)


def archive(spark, *rows) -> str:
    path = scratch_path(spark, "archive")
    spark.createDataFrame(list(rows), REVIEW_SCHEMA).write.parquet(path)
    return path


def delivery(spark, name: str, arrived: dt.datetime, *rows):
    lines = ["\t".join(SOURCE_COLUMNS)] + ["\t".join(str(v) for v in row) for row in rows]
    return spark.createDataFrame([(name, i, line, arrived) for i, line in enumerate(lines, 1)], LINES).coalesce(1)


def contents(spark, lake: str) -> list[tuple]:
    return sorted((r.review_id, r.review_body, r.review_date.day) for r in read_lake(spark, lake, "reviews").collect())


def test_batch_and_streaming_loads_share_a_lake(spark):
    run = scratch_path(spark, "shared")
    lake, days = f"{run}/lake", [dt.date(2015, 1, n) for n in range(1, 6)]

    def load(source, mode="append"):
        loads.ingest(spark, source, lake, "reviews", days[0], days[-1], mode=mode)

    def drop(n, row):
        delivery(spark, f"{n}.tsv", dt.datetime(2015, 2, n), row).write.parquet(f"{run}/landing/{n}")
        stream.ingest_stream(stream.delivery_stream(spark, f"{run}/landing"), f"{lake}/reviews", f"{run}/checkpoint", days[0], days[-1])

    load(archive(spark, review("A", days[0])))
    drop(1, review("B", days[0]))
    load(archive(spark, review("C", days[1])))
    drop(2, review("D", days[1]))
    assert [r[0] for r in contents(spark, lake)] == ["A", "B", "C", "D"]
    load(archive(spark, review("E", days[0])), "reload")
    assert [r[0] for r in contents(spark, lake)] == ["E"]
    drop(3, review("F", days[0]))
    assert [r[0] for r in contents(spark, lake)] == ["E", "F"]


def test_reload_empties_days_that_the_source_no_longer_has(spark):
    lake, days = scratch_path(spark, "lake"), [dt.date(2015, 1, n) for n in range(1, 5)]
    loads.ingest(spark, archive(spark, *(review(str(d.day), d) for d in days)), lake, "reviews", days[0], days[-1])
    corrected = archive(spark, review("1", days[0], "Better."))
    for _ in range(2):
        loads.ingest(spark, corrected, lake, "reviews", days[0], days[2], mode="reload")
        assert contents(spark, lake) == [("1", "Better.", 1), ("4", "Fine.", 4)]
    loads.ingest(spark, corrected, lake, "reviews", days[3], days[3], mode="reload")
    assert contents(spark, lake) == [("1", "Better.", 1), ("4", "Fine.", 4)]


def test_files_merged_again_later_do_not_bring_back_old_versions(spark):
    lake, days = scratch_path(spark, "lake"), [dt.date(2015, 1, n) for n in range(1, 4)]
    deliveries.load_newest(spark, archive(spark, review("R", days[0], "archived"), review("S", days[0])), lake)
    first = delivery(spark, "a.tsv", dt.datetime(2015, 2, 1), review("R", days[1], "first"))
    second = delivery(spark, "b.tsv", dt.datetime(2015, 2, 2), review("R", days[2], "second"))
    for files in (first, second, first):
        deliveries.merge_into(spark, files, lake)
    assert contents(spark, lake) == [("R", "second", 3), ("S", "Fine.", 1)]
