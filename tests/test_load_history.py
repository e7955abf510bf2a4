"""Loading overlapping windows from a folder of delivered files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revista.operators import quality
from revista.plans import deliveries, loads
from revista.sources.deliveries import delivered_reviews, parsed_data_lines, quarantine, read_delivery_folder
from revista.sources.lake import read_lake
from revista.sources.tables import read_table

WINDOWS = [(1, "spring", "2016-03-01", "2016-05-31"), (2, "april", "2016-04-01", "2016-04-30"), (3, "turned", "2016-05-01", "2016-04-01"), (4, "old", "1950-01-01", "1950-12-31")]


def stage(spark, tables: str, folder) -> str:
    """One text file for each delivered file."""
    folder.mkdir()
    files: dict[str, list] = {}
    for row in read_table(spark, tables, "review_files").orderBy("file_name", "line_no").collect():
        files.setdefault(row.file_name, []).append(row.line)
    for k, lines in enumerate(files.values()):
        (folder / f"part_{k}.tsv").write_bytes("".join(line + "\n" for line in lines).encode())
    return str(folder)


def test_overlapping_windows_load_once_and_match(spark, sf001, tmp_path):
    source, lake = stage(spark, sf001, tmp_path / "files"), str(tmp_path / "lake")
    windows = spark.createDataFrame([(k, name, *map(dt.date.fromisoformat, days)) for k, name, *days in WINDOWS], "window_id long, label string, start_date date, end_date date")
    table = delivered_reviews(read_table(spark, sf001, "review_files"))
    totals = {r.window_id: r for r in quality.window_control_totals(table, windows).collect()}
    for _ in range(2):  # a second run doubles nothing
        got = loads.load_history(spark, source, lake, windows).collect()
        assert len(got) == 16 and all(r.matches for r in got)
        assert all(r.source_value == totals[r.window_id][r.metric] for r in got)
    loaded = read_lake(spark, lake, "reviews")
    want = table.where("review_date between '2016-03-01' and '2016-05-31'")
    assert loaded.count() == want.count() > 100
    assert loaded.select("review_id", "review_body").exceptAll(want.select("review_id", "review_body")).isEmpty()


def test_a_folder_parses_like_the_table_of_its_lines(spark, odd, tmp_path):
    folder, table = read_delivery_folder(spark, stage(spark, odd, tmp_path / "files")), read_table(spark, odd, "review_files")
    one, other = (parsed_data_lines(lines).where("review_date is not null").select("text", "review_id", "customer_id", "review_date", "reason") for lines in (folder, table))
    assert one.count() == other.count() > 0
    assert one.exceptAll(other).isEmpty()


def test_bad_lines_written_again_are_replaced(spark, sf001, tmp_path):
    bad = quarantine(read_table(spark, sf001, "review_files"))
    first = bad.select("file_name").orderBy("file_name").first()[0]
    for part in (bad.where(F.col("file_name") == first), bad, bad):
        path = deliveries.write_quarantine(part, str(tmp_path))
    stored = spark.read.schema(bad.schema).parquet(path).select(*bad.columns)
    assert stored.count() == bad.count() > 0
    assert stored.exceptAll(bad).isEmpty()
