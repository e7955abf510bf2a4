"""Loading and validating a folder of tab-separated files from the command line."""

from __future__ import annotations

from pyspark.sql import functions as F

from revista.plans import loads
from revista.sources.lake import read_lake
from revista.sources.tables import read_table


def test_folder_of_tsv_files_loads_like_the_table(spark, sf001, tmp_path, capsys):
    rows = read_table(spark, sf001, "reviews").where("review_id is not null and review_date between '2001-01-01' and '2003-12-31'")
    rows = rows.where(~F.coalesce(F.col("review_body"), F.lit("")).rlike('["\\n\\r\\t\\\\\\\\]'))
    folder, lake = str(tmp_path / "source"), str(tmp_path / "lake")
    rows.repartition(3).write.option("sep", "\t").option("header", "true").csv(str(tmp_path / "csv"))
    (tmp_path / "source").mkdir()
    for k, part in enumerate(sorted((tmp_path / "csv").glob("part-*.csv"))):
        (tmp_path / "source" / f"reviews_{k}.tsv").write_bytes(part.read_bytes())
    loads.main(["ingest", folder, lake, "reviews", "2001-01-01", "2003-12-31"])
    loads.main(["validate", folder, lake, "reviews", "2001-01-01", "2003-12-31"])
    loaded = read_lake(spark, lake, "reviews").select("review_id", "customer_id", "review_date")
    assert loaded.count() == rows.count() > 0
    assert loaded.exceptAll(rows.select("review_id", "customer_id", "review_date")).isEmpty()
    assert "false" not in capsys.readouterr().out.lower()
