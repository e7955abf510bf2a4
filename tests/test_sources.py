"""Review files read with the declared schema, and report folders."""

from __future__ import annotations

import datetime as dt
import os

from revista.schema import SOURCE_COLUMNS
from revista.session import scratch_path
from revista.sources.tables import read_reviews

HEADER = "\t".join(SOURCE_COLUMNS)
# Review lines made up for the test, with a junk integer, a bad date and an
# unclosed quote.
LINES = [
    "US\t1\tR1\tP1\t10\tTitle\tPC\t5\t1\t2\tN\tY\tGreat\tLoved it.\t2015-01-05",
    "US\tx\tR2\tP1\t10\tTitle\tPC\t4.5\t\t\tN\tY\tOk\tFine.\t2015-01-06",
    "US\t3\tR3\tP2\t11\tOther\tBooks\t3\t0\t0\tN\tN\tHm\tMeh.\tnope",
    'US\t4\tR4\tP2\t11\tOther\tBooks\t2\t0\t0\tN\tN\tBad\t"open quote here\t2015-01-07',
]


def _write(folder: str) -> str:
    path = os.path.join(folder.removeprefix("file:"), "reviews.tsv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *LINES]) + "\n")
    return path


def test_tsv_reader_types_fields_and_nulls_bad_ones(spark):
    path = _write(scratch_path(spark, "tsv"))
    rows = {r.review_id: r for r in read_reviews(spark, path, fmt="tsv").collect()}
    assert rows["R1"].customer_id == 1 and rows["R1"].review_date == dt.date(2015, 1, 5)
    assert rows["R2"].customer_id is None and rows["R2"].star_rating == "4.5" and rows["R2"].helpful_votes is None
    assert rows["R3"].review_date is None


def test_tsv_reader_without_quoting_keeps_unclosed_quote_rows(spark):
    path = _write(scratch_path(spark, "tsv"))
    quoted = {r.review_id: r for r in read_reviews(spark, path, fmt="tsv").collect()}
    plain = {r.review_id: r for r in read_reviews(spark, path, fmt="tsv", quote="").collect()}
    assert quoted["R4"].review_date is None
    assert plain["R4"].review_date == dt.date(2015, 1, 7)
    assert plain["R4"].review_body == '"open quote here'
