"""Version history and located differences, against plain replays of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revista.operators import differences, history
from revista.plans import deliveries
from revista.schema import REVIEW_SCHEMA, SOURCE_COLUMNS
from revista.session import scratch_path
from revista.sources.deliveries import delivered_reviews
from revista.sources.tables import read_reviews, read_table

NEVER = dt.datetime(2100, 1, 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_versions_equal_a_replay_in_order_of_arrival(spark, request, which):
    tables = request.getfixturevalue(which)
    got = defaultdict(list)
    for row in deliveries.review_version_history(spark, tables).collect():
        got[row.review_id].append(row)
    replay = defaultdict(list)
    for row in deliveries.ops.newest_versions(read_reviews(spark, f"{tables}/reviews.parquet")).collect():
        replay[row.review_id].append((tuple(row[c] for c in SOURCE_COLUMNS), None))
    lines = delivered_reviews(read_table(spark, tables, "review_files")).where("review_date is not null").collect()
    for row in sorted(lines, key=lambda r: (r.arrived_at, r.file_name.encode(), r.line_no)):
        content = tuple(row[c] for c in SOURCE_COLUMNS)
        if not replay[row.review_id] or replay[row.review_id][-1][0] != content:
            replay[row.review_id].append((content, row.arrived_at))
    assert set(got) == set(replay)
    for key, want in replay.items():
        rows = sorted(got[key], key=lambda r: r.version)
        assert [(tuple(r[c] for c in SOURCE_COLUMNS), r.valid_from) for r in rows] == want
        assert [r.version for r in rows] == list(range(1, len(want) + 1))
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
        assert [r.is_current for r in rows] == [False] * (len(rows) - 1) + [True]


def test_history_gives_the_lake_at_any_time_and_ignores_repeated_deliveries(spark, sf001):
    archive, files = read_reviews(spark, f"{sf001}/reviews.parquet"), read_table(spark, sf001, "review_files")
    lake = scratch_path(spark, "lake")
    versions = deliveries.write_history(spark, archive, files, lake)
    merged = deliveries.upsert_review_lake(spark, sf001)
    assert differences.locate_differences(history.as_of(versions, NEVER), merged).count() == 0
    middle = files.selectExpr("percentile_approx(arrived_at, 0.5)").first()[0]
    early = deliveries.ops.newest_versions(archive, delivered_reviews(files.where(F.col("arrived_at") <= F.lit(middle))))
    assert differences.locate_differences(history.as_of(versions, middle), early).count() == 0
    newest = files.join(files.agg(F.max("arrived_at").alias("arrived_at")), "arrived_at")
    again = files.unionByName(newest.withColumns({"file_name": F.lit("~again"), "arrived_at": F.lit(NEVER)}))
    count = versions.count()
    assert deliveries.write_history(spark, archive, again, lake).count() == count


def test_one_altered_row_is_located(spark, sf001):
    rows = read_reviews(spark, f"{sf001}/reviews.parquet")
    row = rows.where("review_id is not null and review_body is not null").orderBy("review_id", "review_body").first()
    changed = rows.withColumn("review_body", F.when(F.col("review_id") == row.review_id, F.lit("altered")).otherwise(F.col("review_body")))
    found = differences.locate_differences(rows, changed).collect()
    assert {r.review_id for r in found} == {row.review_id}
    assert sum(r.source_rows for r in found) == sum(r.lake_rows for r in found) > 0
    assert differences.locate_differences(rows, rows).count() == 0


def test_differences_equal_plain_counting(spark, odd):
    one = read_reviews(spark, f"{odd}/reviews.parquet")
    other = one.where("pmod(hash(review_id), 5) <> 0").unionByName(one.where("star_rating = '4'"))
    counts = [Counter(tuple(r) for r in df.collect()) for df in (one, other)]
    want = {(*row, counts[0][row], counts[1][row]) for row in {*counts[0], *counts[1]} if counts[0][row] != counts[1][row]}
    got = differences.locate_differences(one, other, branches=3).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_empty_sides_have_no_differences(spark):
    none = spark.createDataFrame([], REVIEW_SCHEMA)
    assert differences.locate_differences(none, none).count() == 0
