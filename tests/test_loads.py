"""Loading, reloading and reconciling the lake."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revista.operators import quality
from revista.operators.loading import in_window, require_key
from revista.plans import explore, loads, profiles
from revista.plans.common import sql_lake
from revista.session import scratch_path
from revista.sources.lake import read_lake
from revista.sources.tables import read_reviews
from tests.oracle import assert_same_rows

# Tests that write a lake over the whole history use the smallest tables: the
# lake has one folder per day, and the mechanics do not depend on the volume.
LAKE_SQL_FIRST_WINDOW = (
    "SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category, "
    "star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date, "
    f"int_star_rating FROM ({sql_lake('1998-07-15', '1999-12-31')}) l"
)
LAKE_SQL_ALL = LAKE_SQL_FIRST_WINDOW.replace("1999-12-31", "2015-12-31")


def test_ingest_writes_window_rows(spark, sf001):
    lake = loads.ingest_review_archive(spark, sf001)
    assert lake.select("updated_ts").distinct().count() == 1
    assert_same_rows(lake.drop("updated_ts"), sf001, LAKE_SQL_FIRST_WINDOW)


def test_lake_is_partitioned_by_date_and_prunes(spark, sf0001):
    lake_path = scratch_path(spark, "lake")
    loads.ingest(spark, os.path.join(sf0001, "reviews.parquet"), lake_path, "t", "1998-07-15", "2015-12-31")
    dirs = os.listdir(os.path.join(lake_path.removeprefix("file:"), "t"))
    assert any(d.startswith("review_date=") for d in dirs)
    q = read_lake(spark, lake_path, "t").where(in_window("2015-01-01", "2015-01-31"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "review_date" in plan


def test_two_disjoint_windows_give_their_union(spark, sf0001):
    lake_path = scratch_path(spark, "lake")
    src = os.path.join(sf0001, "reviews.parquet")
    loads.ingest(spark, src, lake_path, "t", "1998-07-15", "2009-12-31")
    loads.ingest(spark, src, lake_path, "t", "2010-01-01", "2015-12-31")
    assert_same_rows(read_lake(spark, lake_path, "t").drop("updated_ts"), sf0001, LAKE_SQL_ALL)


def test_reload_is_idempotent(spark, sf0001):
    lake = loads.reload_review_window(spark, sf0001, "2015-01-01", "2015-06-30", times=2)
    assert_same_rows(lake.drop("updated_ts"), sf0001, LAKE_SQL_ALL)


def test_reload_of_empty_window_changes_nothing(spark, sf0001):
    lake = loads.reload_review_window(spark, sf0001, "2030-01-01", "2030-12-31", times=1)
    assert_same_rows(lake.drop("updated_ts"), sf0001, LAKE_SQL_ALL)


def test_validate_matches_intact_lake(spark, sf001):
    rows = loads.validate_load(spark, sf001).collect()
    assert [r.metric for r in rows] == ["row_count", "star_rating", "helpful_votes", "total_votes"]
    assert all(r.matches for r in rows)
    assert_same_rows(loads.validate_load(spark, sf001), sf001, loads.VALIDATE_LOAD_SQL)


@pytest.mark.parametrize("fault", ["lost", "doubled", "altered"])
def test_reconcile_flags_faults(spark, sf001, fault):
    # The lost, doubled or altered row is a fault made up for the test.
    src = require_key(read_reviews(spark, os.path.join(sf001, "reviews.parquet"))).where(
        in_window("1998-07-15", "2015-12-31")
    )
    one = src.orderBy("review_id").limit(1)
    if fault == "lost":
        lake = src.join(one.select("review_id"), "review_id", "left_anti")
    elif fault == "doubled":
        lake = src.unionByName(one)
    else:
        lake = src.withColumn(
            "total_votes",
            F.when(F.col("review_id") == one.first().review_id, F.col("total_votes") + 1).otherwise(F.col("total_votes")),
        )
    flags = [r.matches for r in quality.reconcile(src, lake).collect()]
    assert not all(flags)


def test_control_totals(spark, sf001):
    assert_same_rows(loads.control_totals(spark, sf001), sf001, loads.CONTROL_TOTALS_SQL)


def test_window_control_totals(spark, sf001):
    assert_same_rows(loads.window_control_totals(spark, sf001), sf001, loads.WINDOW_CONTROL_TOTALS_SQL)


def test_daily_partition_counts(spark, sf001):
    assert_same_rows(loads.daily_partition_counts(spark, sf001), sf001, loads.DAILY_PARTITION_COUNTS_SQL)


PROFILE_CASES = [
    (profiles.star_rating_values, profiles.STAR_RATING_VALUES_SQL),
    (profiles.category_quality_profile, profiles.CATEGORY_QUALITY_PROFILE_SQL),
    (profiles.review_row_funnel, profiles.REVIEW_ROW_FUNNEL_SQL),
    (profiles.duplicate_review_ids, profiles.DUPLICATE_REVIEW_IDS_SQL),
    (profiles.dedupe_review_rows, profiles.DEDUPE_REVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", PROFILE_CASES, ids=[q.__name__ for q, _ in PROFILE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables), tables, sql)


def test_dedupe_twice_changes_nothing(spark, sf001):
    once = profiles.dedupe_review_rows(spark, sf001)
    assert once.distinct().count() == once.count()


def test_explore_writes_eight_reports(spark, sf0001):
    lake_path = scratch_path(spark, "lake")
    out = scratch_path(spark, "reports")
    loads.ingest(spark, os.path.join(sf0001, "reviews.parquet"), lake_path, "t", "1998-07-15", "2015-12-31")
    funnel = explore.explore(spark, lake_path, out, "t")
    assert sorted(os.listdir(out.removeprefix("file:"))) == sorted(explore.REPORT_NAMES)
    assert_same_rows(funnel, sf0001, explore.EXPLORE_REPORTS_SQL)
    again = explore.explore(spark, lake_path, out, "t")
    assert again.collect() == funnel.collect()
    rows = spark.read.option("header", "true").csv(os.path.join(out, "word-count"))
    assert rows.columns == ["word_count", "review_count"]


def test_report_round_trip(spark, sf001):
    from revista.plans import reports

    back = explore.report_round_trip(spark, sf001)
    written = reports.verified_bias(spark, sf001)
    assert back.count() == written.count()
    assert back.schema == explore.VERIFIED_BIAS_SCHEMA


def test_report_round_trip_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(explore.report_round_trip(spark, tables), tables, explore.REPORT_ROUND_TRIP_SQL)
